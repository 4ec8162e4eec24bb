"""Feed chains, absent columns, model age, flood warnings and promotion outcomes on small made-up rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gaugewise.operators import governance as gov
from gaugewise.operators import scores as sc
from gaugewise.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 1, 6)


def page(page_id, site, number, own, following, hours=0):
    links = [{"rel": "self", "href": own}] + [{"rel": "next", "href": n} for n in following]
    records = [{"properties": {"time": f"2025-01-0{page_id % 7 + 1}", "value": str(page_id), "approval_status": None, "qualifier": None, "last_modified": None}}]
    return page_id, site, T0 + dt.timedelta(hours=hours), number, records, links


def scores(spark, rows):
    """Scores from (day, prediction, actual, persistence, run, scored_at day)."""
    def day(n):
        return dt.date(2025, 3, 1) + dt.timedelta(days=n)

    return spark.createDataFrame([("S", day(d), p, a, h, r, p - a, (p - a) ** 2, (a - h) ** 2, T0 + dt.timedelta(days=at))
                                  for d, p, a, h, r, at in rows], SCHEMAS["scored_days"])


def runs(spark, **metrics):
    return spark.createDataFrame([(r, None, "deploy", "fit", "S", None, T0, T0, "FINISHED", {}, m, {}) for r, m in metrics.items()], SCHEMAS["model_runs"])


def test_skill_by_model_age_leaves_out_days_before_the_fit(spark):
    rows = scores(spark, [(-1, 9.0, 1.0, 1.5, "r", 1), (0, 2.0, 1.0, 3.0, "r", 1), (0, 1.0, 1.0, 3.0, "r", 2), (29, 2.0, 1.0, 3.0, "r", 30),
                          (30, 1.0, 1.0, 1.0, "r", 31), (5, 1.0, 1.0, 2.0, "unknown", 6)])
    got = {r["age_band"]: r for r in sc.calibrate_model_age(rows, runs(spark, r={})).collect()}
    assert {k: r["n_days"] for k, r in got.items()} == {0: 2, 1: 1}
    assert got[0]["pi"] == got[0]["fleet_pi"] == pytest.approx(1 - 1 / 8) and got[1]["pi"] is None


def test_flood_warnings_are_counted_against_no_change(spark):
    flows = [(10.0, 100.0, 100.0), (100.0, 100.0, 10.0), (10.0, 10.0, 100.0), (100.0, 10.0, 10.0), (10.0, 10.0, 10.0)]
    rows = spark.createDataFrame([("S", now, nxt, said) for now, nxt, said in flows], "site_id string, streamflow_t double, "
                                 "target_streamflow_next_day double, said double").withColumn("prediction", F.log1p("said"))
    current = spark.createDataFrame([("S", 50.0)], "site_id string, streamflow_cfs double")
    r = sc.flood_warning_skill(rows, current).first()
    assert (r["n_days"], r["hits"], r["misses"], r["false_alarms"], r["persistence_hits"], r["persistence_false_alarms"]) == (5, 1, 1, 1, 1, 1)
    assert (r["onsets"], r["onset_hits"], r["hit_rate"], r["false_alarm_ratio"]) == (1, 1, 0.5, 0.5)


def test_each_term_counts_only_its_own_live_scores(spark):
    moves = spark.createDataFrame([(n, "S", "champion", v, "promote", T0 + dt.timedelta(days=10 * n)) for n, v in ((0, 1), (1, 2), (2, 1))], SCHEMAS["alias_events"])
    versions = spark.createDataFrame([("S", v, f"r{v}", T0, True, None) for v in (1, 2)], SCHEMAS["model_versions"])
    rows = scores(spark, [(1, 2.0, 1.0, 3.0, "r1", 2), (-3, 9.0, 1.0, 3.0, "r1", 2), (11, 1.0, 1.0, 3.0, "r2", 12), (12, 5.0, 1.0, 3.0, "r1", 13)])
    got = sc.promotion_outcomes(gov.champion_timeline(moves, versions), rows, runs(spark, r1={"test_pi": 0.5}, r2={"test_pi": float("nan")})).orderBy("event_id").collect()
    assert [(r["n_days"], r["live_pi"], r["previous_live_pi"]) for r in got] == [(1, 0.75, None), (1, 1.0, 0.75), (0, None, 1.0)]
    assert [(r["holdout_pi"], r["shortfall"], r["improvement"]) for r in got] == [(0.5, -0.25, None), (None, None, 0.25), (0.5, None, None)]
