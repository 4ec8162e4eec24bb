"""Reference SQL: independent statements of what some jobs return.

Each ``<name>.sql`` file beside this module is written for DuckDB over the
landed tables registered as views under their own names.  The test suite
runs them and compares their rows with the Spark jobs of the same name.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    with open(os.path.join(HERE, "sql", f"{name}.sql")) as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(os.path.join(HERE, "sql")) if f.endswith(".sql"))
