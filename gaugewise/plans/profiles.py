"""Profile jobs: per-site tables behind exploratory charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugewise.operators import profile as pr
from gaugewise.plans.series import current_records_of, feature_matrix_of


def series_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """Span, rows, provisional rows and NULL counts per site and column."""
    return pr.series_overview(current_records_of(spark, root))


def value_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Flow minimum, median, mean and maximum per site."""
    return pr.value_summary(current_records_of(spark, root))


def flow_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """60-bin flow histograms per site, raw and log1p."""
    return pr.flow_histogram(current_records_of(spark, root, ["streamflow_cfs"]))


def monthly_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly flow quartiles and whiskers per site."""
    return pr.monthly_box_stats(current_records_of(spark, root))


def provenance_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Days per approval status and qualifier per site."""
    return pr.provenance_counts(current_records_of(spark, root))


def estimated_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated or ice-affected days per site and month."""
    return pr.estimated_by_month(current_records_of(spark, root))


def provisional_tail_job(spark: SparkSession, root: str) -> DataFrame:
    """The provisional tail of each site's record."""
    return pr.provisional_tail(current_records_of(spark, root))


def driver_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    """Drivers ranked by absolute correlation with next-day log flow."""
    return pr.driver_correlation(feature_matrix_of(spark, root))


def pair_density_job(spark: SparkSession, root: str) -> DataFrame:
    """2-D cell counts for persistence and rain against next-day log flow."""
    return pr.pair_density(feature_matrix_of(spark, root))


def event_response_job(spark: SparkSession, root: str) -> DataFrame:
    """Flow response around heavy-rain events."""
    return pr.event_response(current_records_of(spark, root))
