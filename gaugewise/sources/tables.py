"""Typed readers for the landed tables.

Every table is read with an explicit schema, so a change upstream fails at
the scan instead of silently changing a type downstream.  Parquet pushes the
filters and the column selection of later operators into these scans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewise.operators.features import FEATURE_TYPES
from gaugewise.sources.sinks import write_snapshot
from gaugewise.sources.state import State

PAGE_FEATURE = ("struct<properties: struct<time: string, value: string, approval_status: string, "
                "qualifier: string, last_modified: string>>")
WEATHER_DAILY = ("struct<time: array<string>, precipitation_sum: array<double>, "
                 "temperature_2m_max: array<double>, temperature_2m_min: array<double>>")
TREE_NODE = "struct<feature: string, threshold: double, left: int, right: int, gain: double, value: double>"
OBSERVATION = "struct<date: string, streamflow_cfs: double, precip_mm: double, tmax_c: double, tmin_c: double>"

SCHEMAS = {
    "sites": ("site_id string, name string, latitude double, longitude double, "
              "drainage_area_sqmi double, timezone string, installed_on date, status string"),
    "gauge_records": ("site_id string, date date, streamflow_cfs double, approval_status string, "
                      "qualifier string, last_modified timestamp, precip_mm double, tmax_c double, "
                      "tmin_c double"),
    "gauge_pages": (f"page_id bigint, site_id string, fetched_at timestamp, page_no int, "
                    f"features array<{PAGE_FEATURE}>, links array<struct<rel: string, href: string>>"),
    "weather_payloads": (f"request_id bigint, site_id string, requested_at timestamp, latitude double, "
                         f"longitude double, start_date string, end_date string, daily {WEATHER_DAILY}"),
    "scored_days": ("site_id string, date date, prediction double, actual double, persistence double, "
                    "model_run_id string, error double, se_model double, se_persistence double, "
                    "scored_at timestamp"),
    "model_runs": ("run_id string, parent_run_id string, experiment string, kind string, site_id string, "
                   "method string, started_at timestamp, ended_at timestamp, status string, "
                   "params map<string,string>, metrics map<string,double>, tags map<string,string>"),
    "trials": ("trial_id bigint, search_run_id string, method string, trial_no int, "
               "params map<string,double>, fold_rmse array<double>, started_at timestamp, duration_s double"),
    "model_versions": ("site_id string, version int, run_id string, registered_at timestamp, "
                       "promoted boolean, reason string"),
    "alias_events": "event_id bigint, site_id string, alias string, version int, action string, at timestamp",
    "alerts": ("logged_at timestamp, as_of date, site_id string, status string, action string, reason string, "
               "pi double, threshold double, drift_evaluated boolean, drift_share double, is_anomaly boolean, "
               "rows_scored bigint, duration_s double, rows_per_s double, nonfinite_predictions bigint, "
               "model_age_days double"),
    "forecast_requests": (f"request_id bigint, site_id string, received_at timestamp, "
                          f"observations array<{OBSERVATION}>"),
    "model_trees": f"run_id string, tree_no int, nodes array<{TREE_NODE}>",
    "best_params": ("campaign_run_id string, site_id string, method string, search_run_id string, best_trial_id bigint, "
                    "best_cv_rmse double, test_rmse double, params map<string,double>"),
    "features": ", ".join(f"{name} {kind}" for name, kind in FEATURE_TYPES.items()),
}


def table_path(root: str, name: str) -> str:
    """Path of a landed table: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The tables of one folder by name: ``Tables(spark, root).scored_days``.

    Where the session names a state folder, tables that an earlier run changed
    come from there, and changes are left there for the next run.  Otherwise
    only this object remembers its changes, and a new run starts from the
    landed tables again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.state = State.of(spark)
        self.changed: dict[str, list[str]] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(*self._paths(name))

    def lacking(self, name: str, columns: list[str]) -> DataFrame:
        """Sites with rows in files that lack one of the columns: (site_id, lacks), the first such column.

        Reading with a declared schema fills an absent column with NULL.  Only
        files without a single value in a column have their own schema read.
        """
        rows = getattr(self, name).withColumn("file", F.col("_metadata.file_path"))
        suspects = rows.groupBy("file").agg(*[F.count(c).alias(c) for c in columns]).where(" or ".join(f"{c} = 0" for c in columns)).collect()
        absent = [(r["file"], next((c for c in columns if r[c] == 0 and c not in self.spark.read.parquet(r["file"]).columns), None)) for r in suspects]
        files = self.spark.createDataFrame([a for a in absent if a[1]], "file string, lacks string")
        return rows.select("site_id", "file").join(files, "file").groupBy("site_id").agg(F.min("lacks").alias("lacks"))

    def has(self, name: str) -> bool:
        """Whether a run has changed the table."""
        return bool(self.state.paths(name) if self.state else self.changed.get(name))

    def _paths(self, name: str) -> list[str]:
        return (self.state.paths(name) if self.state else self.changed.get(name)) or [table_path(self.root, name)]

    def _put(self, name: str, rows: DataFrame, kept: list[str], number: int | None) -> DataFrame:
        types = self.spark.createDataFrame([], SCHEMAS[name]).schema
        rows = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in types])
        if self.state:
            paths = [*kept, self.state.write(name, rows)]
            self.state.commit(name, number, paths)
        else:
            self.changed[name] = paths = [*kept, write_snapshot(rows, name)]
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole table and return it read back."""
        number = self.state.next_number(name) if self.state else None
        return self._put(name, rows, [], number)

    def append(self, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Add rows to the table and return it whole.

        Rows whose ``key`` is there already are left out, so a repeated run adds
        nothing.  Columns that the rows lack are null.
        """
        number = self.state.next_number(name) if self.state else None
        kept = self._paths(name)
        there = self.spark.read.schema(SCHEMAS[name]).parquet(*kept).select(*key).hint("merge")  # a log grows too long for a broadcast
        return self._put(name, rows.join(there, key, "left_anti"), kept, number)
