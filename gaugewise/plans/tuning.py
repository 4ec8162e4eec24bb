"""Jobs over search records: CV scores, convergence, comparison, selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugewise.operators import tuning as tn
from gaugewise.sources.sinks import write_snapshot
from gaugewise.sources.tables import Tables


def scored_trials_of(spark: SparkSession, root: str) -> DataFrame:
    return tn.cross_validate(Tables(spark, root).trials)


def cross_validate_job(spark: SparkSession, root: str) -> DataFrame:
    """Every trial's mean per-fold RMSE."""
    return scored_trials_of(spark, root).drop("params", "fold_rmse")


def search_convergence_job(spark: SparkSession, root: str) -> DataFrame:
    """Best score so far after each trial."""
    return tn.search_convergence(scored_trials_of(spark, root))


def comparison_of(spark: SparkSession, root: str) -> DataFrame:
    return tn.compare_methods(scored_trials_of(spark, root), Tables(spark, root).model_runs)


def compare_methods_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per search; also written as CSV with a header."""
    cmp = comparison_of(spark, root)
    path = write_snapshot(cmp.coalesce(1), "method_comparison", fmt="csv", header=True)
    return cmp.sparkSession.read.schema(cmp.schema).option("header", True).csv(path)


def select_best_params_job(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's winning method and parameters, kept for training."""
    best = tn.select_best_params(comparison_of(spark, root), scored_trials_of(spark, root))
    return Tables(spark, root).replace("best_params", best)


def run_log_job(spark: SparkSession, root: str) -> DataFrame:
    """The log of every fit, campaign, search and trial."""
    t = Tables(spark, root)
    return tn.run_log(t.model_runs, t.trials)
