"""Training jobs: fit, refit, gate, backtest and search, one model per site and parameter set.

Every fit is logged and its trees are stored before the model can be promoted.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugewise.functions.columns import is_finite
from gaugewise.models import search as srch
from gaugewise.models.forecaster import (TUNED_PARAMS, cross_validate_params, fit_forecasters, holdout_metrics,
                                         params_column, unknown_params)
from gaugewise.models.trees import score_days
from gaugewise.operators import features as feat
from gaugewise.operators import governance as gov
from gaugewise.operators import quality as qa
from gaugewise.operators import records as rec
from gaugewise.operators import scores as sc
from gaugewise.operators import tuning as tn
from gaugewise.plans.checks import AS_OF
from gaugewise.plans.registry import MONITOR_AT, gate_candidates, utc
from gaugewise.sources.sinks import snapshot, write_snapshot
from gaugewise.sources.tables import Tables

#: Checked before a fit: a year of hold-out, the purge gap and some rows to learn from.
TRAINING_MIN_ROWS = 1000
MEASURES = ["test_rmse", "test_mae", "test_nse", "test_pi"]


def split_features(t: Tables, passing_only: bool = False) -> DataFrame:
    """The feature matrix with its split labels, written once; on demand only of sites that pass the quality gate."""
    current = rec.current_records(t.gauge_records)
    if passing_only:
        current = snapshot(current, "current_records")
        current = qa.passing(current, qa.quality_gate(t.sites, current, AS_OF, min_rows=TRAINING_MIN_ROWS, lacking=t.lacking("gauge_records", qa.REQUIRED)))
    return snapshot(feat.purged_split(feat.build_feature_matrix(current, columns=feat.SPLIT_COLUMNS)), "split_features")


def run_key(*parts: str | Column) -> Column:
    """A run id that the same work always gets."""
    return F.md5(F.concat_ws("|", *parts))


def training_params(t: Tables, sites: DataFrame) -> DataFrame:
    """(site_id, params) for every site: those saved for it, else the best saved for any, else the tuned defaults."""
    best = t.best_params if t.has("best_params") else tn.select_best_params(
        tn.compare_methods(tn.cross_validate(t.trials), t.model_runs), tn.cross_validate(t.trials))
    saved = best.where("params is not null").groupBy("site_id").agg(F.min_by("params", F.struct("best_cv_rmse", "campaign_run_id")).alias("own"),
                                                                    F.min("best_cv_rmse").alias("error"))
    any_site = saved.agg(F.min_by("own", F.struct("error", "site_id")).alias("any"))
    return sites.select("site_id").distinct().join(saved, "site_id", "left").crossJoin(any_site).select(
        "site_id", F.coalesce("own", "any", params_column(TUNED_PARAMS)).alias("params"))


def log_fits(t: Tables, fits: DataFrame, scores: DataFrame, at: Column, experiment: str) -> None:
    """Add a run per fit with its parameters and finite scores; ``scores`` has run_id and the measures."""
    names = [c for c in scores.columns if c != "run_id"]
    metrics = F.map_filter(F.create_map(*[x for c in names for x in (F.lit(c), F.col(c).cast("double"))]), lambda _, v: is_finite(v))
    ignored = F.array_join(unknown_params(), ",")
    t.append("model_runs", fits.join(scores, "run_id", "left").select(
        "run_id", *[F.col(c) for c in ("parent_run_id", "method") if c in fits.columns], F.lit(experiment).alias("experiment"),
        F.lit("fit").alias("kind"), "site_id", at.alias("started_at"), at.alias("ended_at"), F.lit("FINISHED").alias("status"),
        F.transform_values("params", lambda _, v: v.cast("string")).alias("params"), metrics.alias("metrics"),
        F.when(ignored != "", F.create_map(F.lit("ignored_params"), ignored)).otherwise(F.expr("cast(map() as map<string,string>)")).alias("tags")),
        ["run_id"])


def fit_and_score(t: Tables, split: DataFrame, fits: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Fit and store a model per row of ``fits``; returns its trees and its hold-out scores by ``keys`` and run_id."""
    trees = snapshot(fit_forecasters(split.where("split = 'train'"), fits), "fitted_trees")
    t.append("model_trees", trees, ["run_id", "tree_no"])
    scored = score_days(split.where("split = 'test'"), fits, trees, [k for k in keys if k != "site_id"])
    return trees, snapshot(holdout_metrics(scored.withColumnRenamed("model_run_id", "run_id"), [*keys, "run_id"]), "holdout_scores")


def rows_by_site(split: DataFrame) -> DataFrame:
    """Training and hold-out rows of every site, and the error of persistence over the latter."""
    test = F.col("split") == "test"
    miss = F.col(feat.LABEL) - F.col("log_streamflow_t")
    return split.groupBy("site_id").agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(test).alias("n_test"),
                                        F.sqrt(F.avg(F.when(test, miss * miss))).alias("persistence_rmse"))


def fit_forecaster_job(spark: SparkSession, root: str, at: dt.datetime = MONITOR_AT) -> DataFrame:
    """Fit every site's forecaster on its training rows at full size; its hold-out scores."""
    t = Tables(spark, root)
    split = split_features(t)
    fits = snapshot(training_params(t, split).withColumn("run_id", run_key(F.lit(f"fit {at}"), "site_id")), "fits_to_make")
    _, scores = fit_and_score(t, split, fits, ["site_id"])
    log_fits(t, fits, scores.select("run_id", *MEASURES), utc(at), "deploy")
    return rows_by_site(split).join(scores.select("site_id", *MEASURES), "site_id", "left").join(
        fits.select("site_id", "run_id"), "site_id")


def refit_search_winners_job(spark: SparkSession, root: str, at: dt.datetime = MONITOR_AT) -> DataFrame:
    """Refit the best trial of every search on all training rows, store the model and score the hold-out."""
    t = Tables(spark, root)
    trials = tn.cross_validate(t.trials)
    comparison = tn.compare_methods(trials, t.model_runs)
    winners = comparison.where("best_cv_rmse is not null").select("search_run_id", "site_id", "method").join(tn.best_trials(trials), "search_run_id")
    fits = snapshot(winners.select("*", F.col("search_run_id").alias("parent_run_id"),
                                   run_key(F.lit("refit"), "search_run_id").alias("run_id")), "refits_to_make")
    split = split_features(t)
    _, scores = fit_and_score(t, split, fits, ["search_run_id"])
    log_fits(t, fits, scores.select("run_id", *MEASURES), utc(at), "tuning")
    out = snapshot(fits.join(rows_by_site(split), "site_id", "left").join(scores.select("search_run_id", *MEASURES), "search_run_id", "left").select(
        "search_run_id", "site_id", "method", F.col("best_trial_id").alias("trial_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_train", "n_test")],
        "persistence_rmse", *MEASURES), "refitted_winners")
    compared = comparison.drop("test_rmse", "test_nse", "test_pi").join(out.select("search_run_id", *MEASURES), "search_run_id", "left")
    write_snapshot(compared.coalesce(1), "method_comparison", fmt="csv", header=True)
    return out


def retrain_and_gate(t: Tables, split: DataFrame, at: dt.datetime = MONITOR_AT, sites: DataFrame | None = None) -> DataFrame:
    """Fit a candidate per site, score it and the serving model on one hold-out, register it, promote it if it passes.

    The serving model is the stored one; where it isn't stored, its score is
    missing.  The run with both scores is logged before the alias can move.
    """
    given = split if sites is None else split.join(sites.select("site_id"), "site_id", "left_semi")
    candidates = training_params(t, given).withColumn("run_id", run_key(F.lit(f"candidate {at}"), "site_id"))
    fits = snapshot(candidates, "candidates")
    champions = gov.resolve_champion(t.alias_events, t.model_versions)
    serving = holdout_metrics(score_days(given.where("split = 'test'"), champions, t.model_trees), ["site_id"]).select(
        "site_id", F.col("test_pi").alias("champion_test_pi"))
    _, scores = fit_and_score(t, given, fits, ["site_id"])
    scores = snapshot(scores.join(rows_by_site(given).select("site_id", "n_train"), "site_id").join(serving, "site_id", "left"), "candidate_scores")
    log_fits(t, fits, scores.select("run_id", "n_train", "n_test", *MEASURES, "champion_test_pi"), utc(at), "deploy")
    newest = t.model_versions.groupBy("site_id").agg(F.max("version").alias("version"))
    t.append("model_versions", scores.join(newest, "site_id", "left").select(
        "site_id", (F.coalesce("version", F.lit(0)) + 1).alias("version"), "run_id", utc(at).alias("registered_at")), ["run_id"])
    verdicts = gate_candidates(t, at, scores.select("run_id"))
    return verdicts.join(scores.select("site_id", "n_test", "test_rmse"), "site_id")


def retrain_and_gate_job(spark: SparkSession, root: str, at: dt.datetime = MONITOR_AT) -> DataFrame:
    """Retrain every site that passes the quality gate, and gate each candidate against the serving model."""
    t = Tables(spark, root)
    return retrain_and_gate(t, split_features(t, passing_only=True), at)


def backtest_job(spark: SparkSession, root: str, horizon_days: int = 365, stale_days: int = 730) -> DataFrame:
    """Fit before a cut-off, score what follows, and calibrate rolling-PI alarms.

    The current model knows every row up to the cut-off, a year before the last
    day on record; a stale one ends two years earlier.  Both score the period
    after the cut-off, each site with its own.
    """
    t = Tables(spark, root)
    features = split_features(t).drop("split")
    cut = features.agg(F.max("date")).first()[0]
    if cut is None:
        cut = MONITOR_AT.date()
    cut -= dt.timedelta(days=horizon_days)
    period, out = features.where(F.col("date") >= F.lit(cut)), None
    params = training_params(t, features)
    for name, end in (("current", cut), ("stale", cut - dt.timedelta(days=stale_days))):
        fits = snapshot(params.withColumn("run_id", run_key(F.lit(f"{name} {end}"), "site_id")), "backtest_fits")
        # the label of a day is the next day's flow, so the last day before the cut-off is left out
        trees = snapshot(fit_forecasters(features.where(F.col("date") < F.lit(end - dt.timedelta(days=1))), fits), "backtest_trees")
        scored = snapshot(score_days(period, fits, trees), "backtest_scores")
        accuracy = sc.score_accuracy(scored).select("site_id", F.col("n_rows").alias("n_scored"), F.col("nse").alias("period_nse"),
                                                    F.col("pi").alias("period_pi"))
        part = accuracy.join(sc.calibrate_pi(scored), "site_id", "left").withColumn("model", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out.select("site_id", "model", "window_rows", "n_scored", "period_nse", "period_pi", "n_windows", "share_below_zero",
                      "episodes", "suggested_threshold")


def measure_trials(train: DataFrame, trees: int) -> srch.Callable[[DataFrame], DataFrame]:
    """A function that cross-validates trials of campaigns named like their sites."""
    def measure(trials: DataFrame) -> DataFrame:
        named = trials.withColumn("trial_id", F.xxhash64("campaign", F.to_json("params")))
        full = F.map_concat(params_column({"n_estimators": trees}), F.map_filter("params", lambda k, _: k != "n_estimators"))
        errors = cross_validate_params(train, named.select("trial_id", F.col("site_id") if "site_id" in trials.columns else
                                                           F.col("campaign").alias("site_id"), full.alias("params")))
        mean = F.aggregate("fold_rmse", F.lit(0.0), lambda a, b: a + b) / F.size("fold_rmse")
        return named.join(errors, "trial_id", "left").withColumn("cv_rmse", mean)
    return measure


def tune_search_job(spark: SparkSession, root: str, trees: int = 40, grid: dict | None = None, random_trials: int = 2,
                    adaptive_trials: int = 2, at: dt.datetime = MONITOR_AT) -> DataFrame:
    """Search every site's parameters by grid, at random and adaptively; compare the methods and save the winners.

    Every trial is cross-validated on five expanding folds of its site.  The
    defaults are a trial run; ``trees=300, grid=GRID, random_trials=40,
    adaptive_trials=40`` is the full budget.  Searches, trials and winners are
    kept, and training reads the winners.
    """
    t = Tables(spark, root)
    train = split_features(t).where("split = 'train'")
    campaigns = snapshot(train.select(F.col("site_id").alias("campaign")).distinct(), "campaigns")
    measure, found = measure_trials(train, trees), None
    nothing = spark.createDataFrame([], "campaign string, params map<string,double>, cv_rmse double")
    points = srch.grid_points(spark, grid or {"max_depth": [3.0, 5.0]})
    searches = {
        "grid": lambda: measure(campaigns.crossJoin(points).withColumnRenamed("no", "trial_no")),
        "random": lambda: measure(srch.random_points(campaigns, random_trials).withColumnRenamed("no", "trial_no")),
        "bayesian": lambda: srch.adaptive_search(campaigns, found.select("campaign", "params", "cv_rmse") if found else nothing, measure, adaptive_trials)}
    for method, search in searches.items():
        started = time.time()
        trials = snapshot(search(), f"{method}_trials").withColumns({
            "method": F.lit(method), "site_id": F.col("campaign"), "parent_run_id": run_key(F.lit(f"campaign {at}"), "campaign"),
            "search_run_id": run_key(F.lit(f"{method} {at}"), "campaign"), "started_at": utc(at)})
        trials = trials.withColumn("trial_id", F.xxhash64("search_run_id", "trial_no")).withColumn("duration_s", F.lit(time.time() - started) / F.greatest(F.lit(trials.count()), F.lit(1)))
        found = trials if found is None else found.unionByName(trials)
    t.append("trials", found, ["trial_id"])
    runs = found.groupBy("search_run_id", "parent_run_id", "site_id", "method").agg(F.sum("duration_s").alias("time_sec")).select(
        F.col("search_run_id").alias("run_id"), "parent_run_id", "site_id", "method", F.lit("search").alias("kind"), F.create_map(F.lit("time_sec"), "time_sec").alias("metrics"))
    whole = runs.unionByName(runs.select(F.col("parent_run_id").alias("run_id"), "site_id", F.lit("campaign").alias("kind")).distinct(), allowMissingColumns=True)
    nil = F.expr("cast(map() as map<string,string>)")
    t.append("model_runs", whole.select("*", F.lit("tuning").alias("experiment"), utc(at).alias("started_at"), utc(at).alias("ended_at"),
                                        F.lit("FINISHED").alias("status"), nil.alias("params"), nil.alias("tags")), ["run_id"])
    scored = tn.cross_validate(found)
    t.replace("best_params", tn.select_best_params(tn.compare_methods(scored, runs), scored))
    best = tn.search_convergence(scored).select("search_run_id", "trial_no", "best_so_far")
    return found.join(best, ["search_run_id", "trial_no"]).select("search_run_id", "site_id", "method", "trial_no", "params", "fold_rmse", "cv_rmse", "best_so_far")


def adaptive_search_job(spark: SparkSession, root: str, trials: int = 8, per_round: int = 4, trees: int = 300,
                        at: dt.datetime = MONITOR_AT) -> DataFrame:
    """Go on with every tuning campaign: propose trials from its past ones, measure them, learn, and propose again.

    All campaigns go through the same rounds together; ``trials=40`` is the full
    budget of a campaign.
    """
    t = Tables(spark, root)
    searches = t.model_runs.where("kind = 'search'").select(F.col("run_id").alias("search_run_id"), F.col("parent_run_id").alias("campaign"), "site_id")
    history = snapshot(tn.cross_validate(t.trials).join(searches, "search_run_id").select("campaign", "site_id", "params", "cv_rmse"), "past_trials")
    sites = history.select("campaign", "site_id").distinct()
    measure = measure_trials(split_features(t).where("split = 'train'"), trees)
    found = srch.adaptive_search(sites, history, lambda asked: measure(asked.join(sites, "campaign")), trials, per_round)
    new = found.select("site_id", F.col("campaign").alias("campaign_run_id"), "trial_no", "params", "fold_rmse", "cv_rmse")
    t.append("trials", found.withColumns({"search_run_id": run_key(F.lit(f"adaptive {at}"), "campaign"), "method": F.lit("bayesian"), "started_at": utc(at)})
             .withColumn("trial_id", F.xxhash64("search_run_id", "trial_no")), ["trial_id"])
    return new
