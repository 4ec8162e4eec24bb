"""Tables that outlast a run: merged scores, logs, model versions and alias moves.

Plain Parquet has no merge, so a table is the list of folders that hold its
rows, kept in numbered manifests.  A run writes its rows to a new folder first
and creates the next manifest after Spark has finished it.  A run stopped in
between changes nothing.  A manifest is never overwritten, so of two runs at the
same time one fails instead of losing the other's rows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Names the shared folder in which tables are kept; without it every run starts from the landed tables.
SETTING = "spark.gaugewise.state.dir"


class State:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession) -> State | None:
        """The state that the session names, if any."""
        folder = spark.conf.get(SETTING, None)
        return cls(spark, folder) if folder else None

    def _at(self, *parts: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *parts]))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _manifests(self, table: str) -> list[int]:
        fs, path = self._at(table, "manifests")
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted((int(n) for n in names if n.isdigit()), reverse=True)

    def paths(self, table: str) -> list[str]:
        """The folders that hold the table now; none before its first change."""
        for number in self._manifests(table):
            fs, path = self._at(table, "manifests", f"{number:08d}")
            stream = fs.open(path)
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            if text.endswith("\n"):  # one cut short by a lost run doesn't count
                return json.loads(text)
        return []

    def next_number(self, table: str) -> int:
        return max(self._manifests(table), default=0) + 1

    def write(self, table: str, rows: DataFrame) -> str:
        """Write rows to a folder of their own; they belong to the table once a manifest lists it."""
        path = f"{self.folder}/{table}/rows/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, table: str, number: int, paths: list[str]) -> None:
        """Make ``paths`` the table; fails if another run has taken ``number`` since it was asked for."""
        fs, path = self._at(table, "manifests", f"{number:08d}")
        stream = fs.create(path, False)
        stream.write(bytearray((json.dumps(paths) + "\n").encode()))
        stream.close()
