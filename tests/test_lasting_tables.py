"""What a run leaves for the next one: merged scores, logs, versions and alias moves.  All rows are made up."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gaugewise.plans.registry import promotion_gate_job, resolve_champion_job, rollback_champion_job
from gaugewise.plans.scoring import score_span_job, upsert_scores_job
from gaugewise.sources.state import SETTING, State
from gaugewise.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2025, 3, 1)


@pytest.fixture()
def landed(spark):
    """A folder of landed tables, and a state folder that the session names."""
    folder = tempfile.mkdtemp(prefix="landed-")
    spark.conf.set(SETTING, tempfile.mkdtemp(prefix="state-"))

    def land(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    land("model_versions", [("S", 1, "r1", T0, True, "first"), ("S", 2, "r2", T0 + dt.timedelta(days=9), None, None)])
    land("alias_events", [(7, "S", "champion", 1, "promote", T0)])
    land("model_runs", [(r, None, "deploy", "fit", "S", None, T0, T0, "FINISHED", {}, m, {}) for r, m in
                        (("r1", {"test_pi": 0.2}), ("r2", {"test_pi": 0.4, "champion_test_pi": 0.2}))])
    land("alerts", [(T0, T0.date(), "S", "ok", "none", "", 0.1, 0.0, True, 0.0, False, 1, None, None, 0, 1.0)])
    land("scored_days", [("S", dt.date(2025, 1, 1), 1.0, 1.0, 1.0, "r1", 0.0, 0.0, 0.0, T0)])
    yield folder
    spark.conf.unset(SETTING)


def test_a_promotion_and_a_rollback_hold_for_the_next_run(spark, landed):
    def serving():
        return resolve_champion_job(spark, landed).first()["version"]

    assert serving() == 1
    assert [(r["version"], r["promote"]) for r in promotion_gate_job(spark, landed).collect()] == [(2, True)]
    assert serving() == 2 and promotion_gate_job(spark, landed).count() == 0
    assert rollback_champion_job(spark, landed, dt.datetime(2027, 2, 1)).first()["rollback_to"] == 1
    assert serving() == 1 and Tables(spark, landed).alias_events.count() == 3


def test_appending_twice_adds_nothing_and_other_days_stay(spark, landed):
    def log(day):
        at = T0 + dt.timedelta(days=day)
        rows = spark.createDataFrame([(at, at.date(), "S", "ok")], "logged_at timestamp, as_of date, site_id string, status string")
        return Tables(spark, landed).append("alerts", rows, ["site_id", "as_of", "logged_at"]).count()
    assert [log(1), log(1), log(2), log(1)] == [2, 2, 3, 3]


def test_a_run_stopped_before_its_manifest_changes_nothing(spark, landed):
    state, rows = State.of(spark), Tables(spark, landed).scored_days
    state.write("scored_days", rows.withColumn("prediction", F.lit(9.0)))
    assert state.paths("scored_days") == [] and Tables(spark, landed).scored_days.first()["prediction"] == 1.0
    number = state.next_number("scored_days")
    upsert_scores_job(spark, landed)
    assert len(state.paths("scored_days")) == 1
    with pytest.raises(Exception, match="already exists|exists"):
        state.commit("scored_days", number, ["elsewhere"])


def test_without_a_state_folder_runs_start_from_the_landed_tables(spark, landed):
    spark.conf.unset(SETTING)
    for _ in range(2):
        assert promotion_gate_job(spark, landed).count() == 1
    assert resolve_champion_job(spark, landed).first()["version"] == 1


def test_scores_of_a_span_join_the_stored_history(spark, landed, sf001):
    """On whole tables: a second span starts from what the first one left."""
    first = score_span_job(spark, sf001, "2026-05-01", "2026-05-10").count()
    before = Tables(spark, sf001).scored_days.count()
    assert first > 0
    score_span_job(spark, sf001, "2026-05-11", "2026-05-12")
    again = Tables(spark, sf001).scored_days
    assert again.count() >= before and again.groupBy("site_id", "date").count().where("count > 1").isEmpty()
    with pytest.raises(ValueError, match="no feature rows"):
        score_span_job(spark, sf001, "1990-01-01", "1990-01-02")
