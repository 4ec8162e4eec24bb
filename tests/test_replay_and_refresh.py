"""Replayed monitoring days against one-day operators, and feature refreshes against full rebuilds.  Rows are made up."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from gaugewise.operators import features as feat
from gaugewise.operators import governance as gov
from gaugewise.sources.state import SETTING
from gaugewise.sources.tables import SCHEMAS

FIRST = dt.date(2013, 6, 1)


@pytest.fixture(scope="module")
def series(spark):
    """Two sites of eleven years with gaps, nulls, an infinite value and days of no rain."""
    rng, rows = np.random.default_rng(5), []
    for site, gaps in (("A", {700, 701, 2900}), ("B", set(range(3000, 3075)))):
        for n in sorted(set(range(4100)) - gaps):
            flow = None if n % 97 == 0 else float("inf") if n == 3500 else float(rng.gamma(2, 20))
            rain = float(rng.choice([0.0, 0.0, 0.0, 4.0])) * (5 if n > 3900 else 1)
            rows.append((site, FIRST + dt.timedelta(days=n), flow, "Approved", None, None, rain, 15 + 9 * float(np.sin(n / 58)), float(rng.normal())))
    return spark.createDataFrame(rows, SCHEMAS["gauge_records"]).cache()


def test_age_of_the_model_that_served(spark):
    t = [dt.datetime(2025, 1, d, 6) for d in range(1, 10)]
    moves = spark.createDataFrame([(1, "S", "champion", 1, "promote", t[1]), (2, "S", "champion", 2, "promote", t[3]), (3, "S", "champion", 1, "rollback", t[3]),
                                   (4, "S", "other", 2, "promote", t[4]), (5, "S", "champion", 9, "promote", t[6])], SCHEMAS["alias_events"])
    versions = spark.createDataFrame([("S", v, f"r{v}", t[0], True, None) for v in (1, 1, 2)], SCHEMAS["model_versions"])
    runs = spark.createDataFrame([("r1", t[0]), ("r1", t[0]), ("r2", t[2])], "run_id string, started_at timestamp")
    ticks = spark.createDataFrame([("S", x) for x in t] + [("none", t[0])], "site_id string, at timestamp")
    got = {(r["site_id"], r["at"]): r["model_age_days"] for r in gov.model_age_at(ticks, moves, versions, runs).collect()}
    assert [got["S", x] for x in t] == [None, 1.0, 2.0, 3.0, 4.0, 5.0, None, None, None] and got["none", t[0]] is None


def test_changes_tell_new_changed_and_removed_rows(spark, series):
    new = feat.build_feature_matrix(series.where("site_id = 'A'"))
    day = [r["date"] for r in new.select("date").orderBy("date").limit(4).collect()]
    old = new.where(F.col("date") != F.lit(day[0])).withColumn("streamflow_t", F.col("streamflow_t") * F.when(F.col("date") == F.lit(day[1]), 1 + 1e-12).otherwise(1.0)) \
        .withColumn("qualifier", F.when(F.col("date") == F.lit(day[2]), "ESTIMATED")) \
        .unionByName(new.where(F.col("date") == F.lit(day[3])).withColumn("date", F.lit(dt.date(1999, 1, 1))))
    got = {(r["date"], r["change"], r["streamflow_t"] is None) for r in feat.feature_changes(old, new).collect()}
    assert got == {(day[0], "new", False), (day[2], "changed", False), (dt.date(1999, 1, 1), "removed", True)}


@pytest.fixture()
def state(spark):
    spark.conf.set(SETTING, tempfile.mkdtemp(prefix="state-"))
    yield
    spark.conf.unset(SETTING)
