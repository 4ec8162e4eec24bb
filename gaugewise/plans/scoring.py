"""Jobs over stored scores: merge, rolling PI and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gaugewise.models.trees import score_days
from gaugewise.operators import anomaly as an
from gaugewise.operators import features as feat
from gaugewise.operators import governance as gov
from gaugewise.operators import scores as sc
from gaugewise.plans.series import current_records_of, feature_matrix_of
from gaugewise.sources.sinks import snapshot
from gaugewise.sources.tables import Tables


def merged_scores_of(spark: SparkSession, root: str) -> DataFrame:
    return sc.upsert_scores(Tables(spark, root).scored_days)


def upsert_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge stored scores, newest per site and day, into a new snapshot."""
    return Tables(spark, root).replace("scored_days", merged_scores_of(spark, root))


def rolling_pi_job(spark: SparkSession, root: str) -> DataFrame:
    """PI over the 90 scored rows ending on each day."""
    return sc.rolling_pi(merged_scores_of(spark, root), 90)


def score_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE, NSE and PI of each site's merged scores."""
    return sc.score_accuracy(merged_scores_of(spark, root))


def skill_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast skill per site, year and month."""
    return sc.skill_by_month(merged_scores_of(spark, root))


def calibrate_pi_job(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-PI alarm calibration at 30, 60 and 90 rows."""
    return sc.calibrate_pi(merged_scores_of(spark, root))


def breach_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days with 90-row PI below zero, longest first."""
    return sc.breach_runs(sc.rolling_pi(merged_scores_of(spark, root), 90))


def attach_predictions_of(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return feat.scored_features(current_records_of(spark, root, feat.BASE), merged_scores_of(spark, root), columns)


def attach_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows joined to their merged scores."""
    return attach_predictions_of(spark, root, ["streamflow_t", "precip_mm", "tmax_c", "tmin_c", feat.LABEL])


def restate_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored scores against the flows now on record, which replace them."""
    restated = snapshot(sc.restate_scores(merged_scores_of(spark, root), feature_matrix_of(spark, root)), "restated_scores")
    Tables(spark, root).replace("scored_days", restated)
    return restated


def flood_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Each site's high-flow events, their peaks and the forecaster's skill at the time."""
    # written first: a filter on the flag would repeat the whole quantile expression
    flags = snapshot(an.seasonal_anomaly(current_records_of(spark, root, ["streamflow_cfs"])), "seasonal_flags")
    return an.flood_events(flags, sc.rolling_pi(merged_scores_of(spark, root), 90))


def score_span_job(spark: SparkSession, root: str, start: str = "2026-01-01", end: str = "2026-06-30") -> DataFrame:
    """Score every day from ``start`` to ``end`` with each site's serving model; merge into the stored scores."""
    t = Tables(spark, root)
    in_span = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    current = current_records_of(spark, root, feat.BASE).withColumn("in_span", in_span)
    span = snapshot(feat.build_feature_matrix(current, columns=[feat.LABEL, *feat.PREDICTORS], only="in_span"), "span_features")
    scores = snapshot(score_days(span, gov.resolve_champion(t.alias_events, t.model_versions), t.model_trees), "span_scores")
    if scores.isEmpty() and span.isEmpty():
        raise ValueError(f"no feature rows from {start} to {end}")
    t.replace("scored_days", sc.upsert_scores(t.scored_days.unionByName(scores.withColumn("scored_at", F.current_timestamp()))))
    return scores


def calibrate_model_age_job(spark: SparkSession, root: str) -> DataFrame:
    """How skill fades as a serving model ages, in bands of 30 days."""
    t = Tables(spark, root)
    return sc.calibrate_model_age(t.scored_days, t.model_runs)


def flood_warning_skill_job(spark: SparkSession, root: str) -> DataFrame:
    """The forecaster judged as a flood warning at every site."""
    return sc.flood_warning_skill(snapshot(attach_predictions_of(spark, root, ["target_streamflow_next_day", "streamflow_t"]).select(
        "site_id", "prediction", "target_streamflow_next_day", "streamflow_t"), "scored_features"), current_records_of(spark, root, ["streamflow_cfs"]))


def promotion_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each promoted model kept the promise of its hold-out."""
    t = Tables(spark, root)
    return sc.promotion_outcomes(gov.champion_timeline(t.alias_events, t.model_versions), t.scored_days, t.model_runs)
