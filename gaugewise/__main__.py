"""Run one job: ``python -m gaugewise <job> <tables-folder> [<output-folder>]``.

Without an output folder the first rows are printed; with one, the result is
written there as Parquet.
"""

from __future__ import annotations

import sys

from gaugewise.plans.catalog import JOBS
from gaugewise.session import local_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    spark = local_session()
    df = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("errorifexists").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
