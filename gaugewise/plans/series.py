"""Jobs over gauge records: current records, features, splits and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugewise.operators import features as feat
from gaugewise.operators import records as rec
from gaugewise.sources.sinks import snapshot
from gaugewise.sources.tables import Tables


def current_records_of(spark: SparkSession, root: str, columns: list[str] = rec.RAW_COLUMNS[2:]) -> DataFrame:
    return rec.current_records(Tables(spark, root).gauge_records, columns)


def feature_matrix_of(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The feature matrix, or only the predictors and targets that ``columns`` names."""
    current = current_records_of(spark, root, feat.BASE) if columns else current_records_of(spark, root)
    return feat.build_feature_matrix(current, columns=columns)


def current_records_job(spark: SparkSession, root: str) -> DataFrame:
    """The current record per site and day, newest revision winning."""
    return current_records_of(spark, root)


def build_feature_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the feature matrix for every site and write it as a new snapshot."""
    return snapshot(feature_matrix_of(spark, root), "feature_matrix")


def latest_feature_row_job(spark: SparkSession, root: str) -> DataFrame:
    """Each site's newest unlabelled row: can it be scored, and what is missing."""
    return feat.latest_feature_row(current_records_of(spark, root, feat.BASE)).select(
        "site_id", "as_of_date", "scorable", "missing_predictors")


def purged_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Train, purge and test labels for every feature row."""
    return feat.purged_split(feature_matrix_of(spark, root, feat.NUMBERED)).select("site_id", "date", "split")


def expanding_folds_job(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding-window folds over each site's training rows."""
    return feat.expanding_folds(feat.purged_split(feature_matrix_of(spark, root, feat.NUMBERED)))


def calendar_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing days inside each site's record."""
    return rec.calendar_gaps(Tables(spark, root).gauge_records)
