"""Snapshot sinks.

Plain Parquet has no merge, so every write goes to a new snapshot folder and
is read back from there; a plan never overwrites a path it is reading.  Spark
writes ``_SUCCESS`` last, which makes a finished folder the commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugewise.session import new_path


def write_snapshot(df: DataFrame, name: str, root: str | None = None, partition_by: list[str] | None = None,
                   fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new snapshot of table ``name`` and return its path."""
    path = new_path(df.sparkSession, "tables", name) if root is None else root
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def snapshot(df: DataFrame, name: str, **kwargs) -> DataFrame:
    """Write ``df`` as a new snapshot and return the snapshot read back.

    Reading the written files cuts the lineage, so later stages restart from
    the snapshot instead of recomputing the plan after a lost executor.
    """
    path = write_snapshot(df, name, **kwargs)
    return df.sparkSession.read.schema(df.schema).parquet(path)

