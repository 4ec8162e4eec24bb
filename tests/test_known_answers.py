"""Known answers on small hand-built frames."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from gaugewise.operators import features as feat
from gaugewise.operators import governance as gov
from gaugewise.operators import requests as rq
from gaugewise.operators import scores as sc

D0 = dt.date(2024, 1, 1)


def record(spark, n=52, site="S1"):
    """A rising flow with a step every fourth day, and rain every sixth."""
    rows = []
    for i in range(n):
        rows.append((site, D0 + dt.timedelta(days=i), 50.0 + 10 * (i % 4) + i, "Approved", None, dt.datetime(2024, 5, 9),
                     2.5 if i % 6 == 0 else 0.0, 8.0 + i % 3, -1.0 + i % 2))
    return spark.createDataFrame(rows, "site_id string, date date, streamflow_cfs double, approval_status string, "
                                       "qualifier string, last_modified timestamp, precip_mm double, tmax_c double, "
                                       "tmin_c double")


def test_first_feature_row(spark):
    fm = feat.build_feature_matrix(record(spark)).orderBy("date").collect()
    assert len(fm) == 52 - 31
    first = fm[0]  # flows 78, 89 and 100 on the last three days
    assert first["streamflow_t"] == 100 and first["streamflow_lag_30"] == 50
    assert first["target_log_streamflow_next_day"] == pytest.approx(math.log(112))
    assert first["streamflow_roll_mean_3d"] == pytest.approx(89)
    assert first["precip_sum_7d"] == pytest.approx(5.0)


def test_memory_cap_keeps_short_windows(spark):
    names = feat.predictor_names(10)
    assert "streamflow_roll_mean_7d" in names and "streamflow_roll_mean_14d" not in names
    assert "streamflow_lag_7" in names and "streamflow_lag_14" not in names


def test_series_do_not_affect_each_other(spark):
    both = record(spark, site="A").unionByName(record(spark, site="B").withColumn("streamflow_cfs", F.col("streamflow_cfs") * 3))
    a_alone = feat.build_feature_matrix(record(spark, site="A")).drop("is_high_flow_anomaly").collect()
    a_mixed = feat.build_feature_matrix(both).where("site_id = 'A'").drop("is_high_flow_anomaly").collect()
    assert sorted(map(tuple, a_alone)) == sorted(map(tuple, a_mixed))


def test_future_never_changes_a_predictor(spark):
    base = record(spark)
    changed = base.withColumn("streamflow_cfs", F.when(F.col("date") > D0 + dt.timedelta(days=40), 9999.0)
                              .otherwise(F.col("streamflow_cfs")))
    cols = ["date", *feat.PREDICTORS]
    a = {r["date"]: r for r in feat.build_feature_matrix(base, drop_incomplete=False).select(cols).collect()}
    b = {r["date"]: r for r in feat.build_feature_matrix(changed, drop_incomplete=False).select(cols).collect()}
    for d in a:
        if d <= D0 + dt.timedelta(days=40):
            assert a[d] == b[d]


def scores_frame(spark, actual, pred, pers, site="S1"):
    rows = [(site, D0 + dt.timedelta(days=i), p, a, s, "r", p - a, (p - a) ** 2, (s - a) ** 2, dt.datetime(2024, 6, 1))
            for i, (a, p, s) in enumerate(zip(actual, pred, pers))]
    return spark.createDataFrame(rows, "site_id string, date date, prediction double, actual double, "
                                       "persistence double, model_run_id string, error double, se_model double, "
                                       "se_persistence double, scored_at timestamp")


@pytest.mark.parametrize("off,pi", [(0.0, 1.0), (0.25, 0.75), (0.5, 0.0), (1.0, -3.0)])
def test_pi_by_distance(spark, off, pi):
    """Persistence is off by a half each day."""
    actual = [2.0, 2.5, 1.5, 2.25]
    frame = scores_frame(spark, actual, [a + off for a in actual], [a - 0.5 for a in actual])
    assert sc.score_accuracy(frame).first()["pi"] == pytest.approx(pi)


def test_pi_uses_days_with_both_errors(spark):
    rows = [("S1", D0 + dt.timedelta(days=i), p, 1.0, 1.5, "r", None, e, 0.25, dt.datetime(2024, 6, 1))
            for i, (p, e) in enumerate([(1.25, 0.0625)] * 5 + [(None, None)] * 7)]
    df = spark.createDataFrame(rows, "site_id string, date date, prediction double, actual double, persistence double, "
                                     "model_run_id string, error double, se_model double, se_persistence double, "
                                     "scored_at timestamp")
    out = sc.score_accuracy(df).first()
    assert out["pi"] == pytest.approx(0.75) and out["n_pairs"] == 5


def test_rolling_pi_needs_full_window(spark):
    df = scores_frame(spark, [2.0] * 70, [2.5] * 70, [3.0] * 70)
    vals = [r["rolling_pi"] for r in sc.rolling_pi(df, 25).orderBy("date").collect()]
    assert all(v is None for v in vals[:24]) and all(v is not None for v in vals[24:])


def test_upsert_is_idempotent(spark):
    df = scores_frame(spark, [1.0, 2.0], [1.1, 2.1], [1.0, 2.0])
    later = df.withColumn("scored_at", F.lit(dt.datetime(2024, 7, 1))).withColumn("prediction", F.col("prediction") + 1)
    once = sc.upsert_scores(df.unionByName(later))
    twice = sc.upsert_scores(once.unionByName(later))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["prediction"] for r in once.collect()} == {2.1, 3.1}


@pytest.mark.parametrize("c,promote", [(0.35, True), (0.30, True), (0.28, True), (0.279, False), (0.10, False),
                                       (float("nan"), False), (float("inf"), False), (None, False)])
def test_gate_tolerance_boundary(spark, c, promote):
    df = spark.createDataFrame([(c, 0.30)], "c double, h double")
    p, reason, _ = gov.gate_verdict(F.col("c"), F.col("h"), F.lit(True))
    assert df.select(p.alias("p")).first()["p"] is promote


def test_gate_without_champion_promotes(spark):
    df = spark.createDataFrame([(0.1, None)], "c double, h double")
    p, reason, _ = gov.gate_verdict(F.col("c"), F.col("h"), F.lit(False))
    row = df.select(p.alias("p"), reason.alias("r")).first()
    assert row["p"] and row["r"].startswith("no champion yet")


def registry(spark, promoted, champion):
    versions = spark.createDataFrame([("S", v, f"run{v}", dt.datetime(2024, 1, v), p, "x") for v, p in promoted],
                                     "site_id string, version int, run_id string, registered_at timestamp, "
                                     "promoted boolean, reason string")
    events = spark.createDataFrame([(1, "S", "champion", champion, "promote", dt.datetime(2024, 2, 1))],
                                   "event_id bigint, site_id string, alias string, version int, action string, "
                                   "at timestamp")
    return versions, events


@pytest.mark.parametrize("promoted,champion,target", [
    ([(1, True), (2, True), (3, True)], 3, 2),
    ([(1, True), (2, True), (3, True)], 2, 1),
    ([(1, True), (2, True), (3, False)], 2, 1),
    ([(1, True), (2, False)], 1, None),
])
def test_rollback_cases(spark, promoted, champion, target):
    versions, events = registry(spark, promoted, champion)
    row = gov.rollback_targets(versions, gov.resolve_champion(events, versions)).first()
    assert row["rollback_to"] == target and row["ok"] is (target is not None)


def test_purged_split_sizes(spark):
    rows = [("S", D0 + dt.timedelta(days=i)) for i in range(100)]
    df = spark.createDataFrame(rows, "site_id string, date date")
    def count(out):
        return out.groupBy("split").count().collect()

    c0 = {r["split"]: r["count"] for r in count(feat.purged_split(df, test_rows=20, purge_rows=0))}
    c10 = {r["split"]: r["count"] for r in count(feat.purged_split(df, test_rows=20, purge_rows=10))}
    assert c0 == {"train": 80, "test": 20}
    assert c10 == {"train": 70, "purge": 10, "test": 20}


def test_expanding_folds_never_look_ahead(spark):
    rows = [("S", D0 + dt.timedelta(days=i), "train") for i in range(60)]
    folds = feat.expanding_folds(spark.createDataFrame(rows, "site_id string, date date, split string")).collect()
    for f in range(5):
        train = [r["date"] for r in folds if r["fold"] == f and r["role"] == "train"]
        val = [r["date"] for r in folds if r["fold"] == f and r["role"] == "validate"]
        assert len(val) == 10 and max(train) < min(val)


SIGNALS = "site_id string, passed boolean, quality_reason string, nonfinite_predictions bigint, model_age_days double, " \
          "pi double, is_anomaly boolean, flow double, times_p99 double, drift_evaluated boolean, drift_share double, " \
          "dataset_drift boolean"


def sound_record(spark, n=1500, end=dt.date(2027, 1, 1)):
    rows = [("S", end - dt.timedelta(days=n - 1 - i), 80.0 + i % 30, "Approved", None, dt.datetime(2026, 8, 3), i % 4 / 2, 12.0, 3.5)
            for i in range(n)]
    return spark.createDataFrame(rows, "site_id string, date date, streamflow_cfs double, approval_status string, "
                                       "qualifier string, last_modified timestamp, precip_mm double, tmax_c double, "
                                       "tmin_c double")


def test_request_contract_rejects(spark):
    def obs(n, flow=10.0):
        return [((dt.date(2026, 1, 1) + dt.timedelta(days=i)).isoformat(), flow, 1.0, 5.0, 1.0) for i in range(n)]
    reqs = spark.createDataFrame([(1, "S", dt.datetime(2026, 3, 1), obs(30)), (2, "S", dt.datetime(2026, 3, 1), obs(36, -5.0)),
                                  (3, "S", dt.datetime(2026, 3, 1), obs(36)), (4, "X", dt.datetime(2026, 3, 1), obs(36))],
                                 "request_id bigint, site_id string, received_at timestamp, observations array<struct<"
                                 "date: string, streamflow_cfs: double, precip_mm: double, tmax_c: double, tmin_c: double>>")
    sites = spark.createDataFrame([("S",)], "site_id string")
    got = {r["request_id"]: r["reject_reason"] for r in rq.request_contract(reqs, sites).collect()}
    assert got == {1: "too_short", 2: "bad_observation", 3: None, 4: "unknown_site"}
    feats = rq.request_feature_row(rq.request_contract(reqs, sites).where("accepted")).first()
    assert feats["scorable"] and feats["as_of_date"] == dt.date(2026, 2, 5)


def test_reference_hour_does_not_depend_on_the_session_zone(spark):
    at = F.concat(F.lit("2026-12-31"), F.lit("T06:00:00Z")).cast("timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for name in ("UTC", "America/Chicago"):
            spark.conf.set("spark.sql.session.timeZone", name)
            seen.add(spark.range(1).select(F.unix_timestamp(at)).first()[0])
        assert len(seen) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
