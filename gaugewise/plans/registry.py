"""Jobs over the model registry: champion, age, gate, rollback and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from gaugewise.operators import features as feat
from gaugewise.operators import governance as gov
from gaugewise.plans.scoring import merged_scores_of
from gaugewise.plans.series import feature_matrix_of
from gaugewise.sources.sinks import snapshot
from gaugewise.sources.tables import Tables

MONITOR_AT = dt.datetime(2027, 1, 1, 6, 0, 0)
PASS_START, PASS_END, PASS_DURATION_S = "2026-12-01", "2026-12-31", 10.0


def utc(ts: dt.datetime) -> F.Column:
    """An instant given as a naive UTC time, independent of the session zone."""
    return F.lit(ts.strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")


def champions_of(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gov.resolve_champion(t.alias_events, t.model_versions)


def resolve_champion_job(spark: SparkSession, root: str) -> DataFrame:
    """Each site's serving version and run id."""
    return champions_of(spark, root)


def model_age_job(spark: SparkSession, root: str) -> DataFrame:
    """Age of each site's serving model at the monitoring time."""
    return gov.model_age(champions_of(spark, root), Tables(spark, root).model_runs, utc(MONITOR_AT))


def system_health_job(spark: SparkSession, root: str) -> DataFrame:
    """Health of the December scoring pass per site."""
    ages = gov.model_age(champions_of(spark, root), Tables(spark, root).model_runs, utc(MONITOR_AT))
    return gov.system_health(merged_scores_of(spark, root), ages, PASS_START, PASS_END, PASS_DURATION_S)


def gate_candidates(t: Tables, at: dt.datetime, runs: DataFrame | None = None) -> DataFrame:
    """Gate the ungated versions, of ``runs`` if given: move the alias of promoted ones, then record the verdicts.

    A run lost between the two steps gates the same versions again; the alias
    moves that are there already aren't repeated.
    """
    versions = t.model_versions if runs is None else t.model_versions.join(runs, "run_id", "left_semi").select(*t.model_versions.columns)
    verdicts = snapshot(gov.promotion_gate(versions, t.model_runs, t.alias_events), "gate_verdicts")
    moves = verdicts.where("promote").select("site_id", "version", utc(at).alias("at"))
    t.append("alias_events", gov.alias_moves(t.alias_events, moves, "promote"), ["site_id", "version", "at"])
    t.replace("model_versions", gov.record_gate(t.model_versions, verdicts))
    return verdicts


def promotion_gate_job(spark: SparkSession, root: str, at: dt.datetime = MONITOR_AT) -> DataFrame:
    """Gate every ungated candidate; record verdicts and move the alias for promotions."""
    return gate_candidates(Tables(spark, root), at)


def rollback_champion_job(spark: SparkSession, root: str, at: dt.datetime = MONITOR_AT) -> DataFrame:
    """Where a rollback moves each site's alias; the moves are added to the alias events."""
    t = Tables(spark, root)
    targets = snapshot(gov.rollback_targets(t.model_versions, gov.resolve_champion(t.alias_events, t.model_versions)), "rollback_targets")
    moves = targets.where("ok").select("site_id", F.col("rollback_to").alias("version"), utc(at).alias("at"))
    t.append("alias_events", gov.alias_moves(t.alias_events, moves, "rollback"), ["site_id", "version", "at"])
    return targets


def version_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Each site's ten newest versions."""
    t = Tables(spark, root)
    return gov.version_history(t.model_versions, t.model_runs, champions_of(spark, root))


def champion_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """Champion alias intervals per site."""
    t = Tables(spark, root)
    return gov.champion_timeline(t.alias_events, t.model_versions)


def score_provenance_job(spark: SparkSession, root: str) -> DataFrame:
    """Which champion was serving when each stored score was made."""
    t = Tables(spark, root)
    return gov.score_provenance(merged_scores_of(spark, root), t.alias_events, t.model_versions)


def recent_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Each site's eight most recent decisions."""
    return gov.recent_alerts(Tables(spark, root).alerts)


def alert_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    """When each site entered and left an alarm."""
    return gov.alert_transitions(Tables(spark, root).alerts)
