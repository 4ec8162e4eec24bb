"""Stored daily scores: merging, the persistence index and accuracy.

All metrics are in log1p space.  The persistence index (PI) compares the
model with "tomorrow equals today": 1 is perfect, 0 ties persistence and a
negative value loses to it.  Rolling PI is a ratio of rolling sums over scored
rows (not days), the monitored alarm signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gaugewise.functions.columns import is_finite, ratio

SCORE_COLUMNS = ["site_id", "date", "prediction", "actual", "persistence", "model_run_id", "error",
                 "se_model", "se_persistence", "scored_at"]


def upsert_scores(scored: DataFrame) -> DataFrame:
    """One score per ``(site_id, date)``: the latest ``scored_at`` wins.

    Ties go to the greater run id, then prediction, then actual (NaN above
    every number, NULL below all, as Spark orders doubles).  Values pass
    unchanged.  Idempotent: merging merged rows returns them.
    """
    order = ["scored_at", "model_run_id", "prediction", "actual", "persistence", "error", "se_model",
             "se_persistence"]
    best = F.max(F.struct(*order)).alias("best")
    return (scored.groupBy("site_id", "date").agg(best)
            .select("site_id", "date", *[F.col(f"best.{c}").alias(c) for c in SCORE_COLUMNS[2:]]))


def rolling_pi_column(window_rows: int, model: str = "se_model", persistence: str = "se_persistence") -> F.Column:
    """PI over the ``window_rows`` scored rows ending at each row.

    NULL when the window is short, holds a NULL or non-finite squared error,
    or the persistence sum is not positive.
    """
    w = Window.partitionBy("site_id").orderBy("date").rowsBetween(1 - window_rows, 0)
    good = F.count(F.when(is_finite(model) & is_finite(persistence), 1)).over(w)
    num = F.sum(model).over(w)
    den = F.sum(persistence).over(w)
    return F.when((good == window_rows) & (den > 0), 1 - ratio(num, den))


def rolling_pi(merged: DataFrame, window_rows: int = 90) -> DataFrame:
    """Per site and scored day, PI over the last ``window_rows`` rows."""
    return merged.select("site_id", "date", rolling_pi_column(window_rows).alias("rolling_pi"))


def _accuracy_aggs() -> list:
    usable = is_finite("prediction") & is_finite("actual")
    e = F.when(usable, F.col("prediction") - F.col("actual"))
    a = F.when(usable, F.col("actual"))
    n = F.count(e)
    sse = F.sum(e * e)
    ss_tot = F.var_pop(a) * n
    pair = is_finite("se_model") & is_finite("se_persistence")
    sm = F.sum(F.when(pair, F.col("se_model")))
    sp = F.sum(F.when(pair, F.col("se_persistence")))
    return [
        n.alias("n_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(ss_tot != 0, 1 - ratio(sse, ss_tot)).alias("nse"),
        F.count(F.when(pair, 1)).alias("n_pairs"),
        F.when(sp != 0, 1 - ratio(sm, sp)).alias("pi"),
    ]


def score_accuracy(merged: DataFrame) -> DataFrame:
    """RMSE, MAE, NSE and PI per site over its merged scores.

    Usable rows have a finite prediction and actual; PI pairs are dropped
    together when either squared error is missing or non-finite.
    """
    return merged.groupBy("site_id").agg(*_accuracy_aggs())


def skill_by_month(merged: DataFrame) -> DataFrame:
    """Forecast skill per site and calendar month (year and month)."""
    return (merged.groupBy("site_id", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(*_accuracy_aggs())
            .select("site_id", "year", "month", F.col("n_rows").alias("n_days"), "rmse", "nse", "pi"))


def calibrate_pi(merged: DataFrame, windows: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Calibrate the rolling-PI alarm at several window lengths.

    All windows come from one sort of each site's rows.  Per site and window:
    the distribution of the finite values, the share below zero, the number of
    breach episodes and the 1% quantile clipped to [-1, 0] as a threshold.
    """
    wide = merged.select("site_id", "date", *[rolling_pi_column(w).alias(f"pi_{w}") for w in windows])
    long = (wide.select("site_id", "date", F.explode(F.array(*[
        F.struct(F.lit(w).alias("window_rows"), F.col(f"pi_{w}").alias("pi")) for w in windows])).alias("x"))
        .select("site_id", "date", "x.window_rows", "x.pi").where(F.col("pi").isNotNull()))
    prev = F.lag("pi").over(Window.partitionBy("site_id", "window_rows").orderBy("date"))
    long = long.withColumn("starts", (F.col("pi") < 0) & (prev.isNull() | (prev >= 0)))
    q = F.percentile("pi", F.array(F.lit(0.5), F.lit(0.01), F.lit(0.05)))
    out = long.groupBy("site_id", "window_rows").agg(
        F.count("*").alias("n_windows"), q.alias("q"), F.min("pi").alias("min"),
        F.avg((F.col("pi") < 0).cast("double")).alias("share_below_zero"),
        F.count_if("starts").alias("episodes"))
    return out.select("site_id", F.col("window_rows").cast("int"), "n_windows",
                      F.col("q")[0].alias("median"), "min", F.col("q")[1].alias("p01"),
                      F.col("q")[2].alias("p05"), "share_below_zero", "episodes",
                      F.least(F.greatest(F.col("q")[1], F.lit(-1.0)), F.lit(0.0)).alias("suggested_threshold"))


def breach_runs(pi: DataFrame) -> DataFrame:
    """Runs of consecutive scored days with rolling PI below zero, longest first.

    NULL values are removed before runs are formed, so they never break one.
    Gaps and islands: a run is a constant difference of two row numbers.
    """
    rows = pi.where(F.col("rolling_pi").isNotNull()).withColumn("below", F.col("rolling_pi") < 0)
    all_rn = F.row_number().over(Window.partitionBy("site_id").orderBy("date"))
    part_rn = F.row_number().over(Window.partitionBy("site_id", "below").orderBy("date"))
    runs = (rows.withColumn("island", all_rn - part_rn).where("below")
            .groupBy("site_id", "island")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count("*").cast("int").alias("n_days")))
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy(F.desc("n_days"), "start_date"))
    return runs.select("site_id", "start_date", "end_date", "n_days", rank.cast("int").alias("rank"))


def restate_scores(merged: DataFrame, features: DataFrame, window_rows: int = 90) -> DataFrame:
    """Stored scores measured against the flows now on record, with the rolling PI before and after.

    Where the feature matrix has the scored day, its label and log flow
    replace the stored actual and persistence; other days keep theirs.
    Predictions never change, so restating twice equals restating once.
    """
    now = features.select("site_id", "date", F.col("target_log_streamflow_next_day").alias("_actual"),
                          F.col("log_streamflow_t").alias("_persistence"))
    rows = merged.withColumnsRenamed({"se_model": "_se_model", "se_persistence": "_se_persistence"}) \
        .join(now, ["site_id", "date"], "left") \
        .withColumns({"actual": F.coalesce("_actual", "actual"),
                      "persistence": F.coalesce("_persistence", "persistence")})
    rows = rows.withColumn("error", F.col("prediction") - F.col("actual")).withColumns({
        "se_model": F.col("error") * F.col("error"),
        "se_persistence": (F.col("actual") - F.col("persistence")) * (F.col("actual") - F.col("persistence"))})
    return rows.select(*SCORE_COLUMNS,
                       rolling_pi_column(window_rows, "_se_model", "_se_persistence").alias("stored_rolling_pi"),
                       rolling_pi_column(window_rows).alias("rolling_pi"))


def utc_date(instant: str | F.Column) -> F.Column:
    """The UTC calendar date of an instant, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def calibrate_model_age(scored: DataFrame, runs: DataFrame, band_days: int = 30) -> DataFrame:
    """Skill of live scores by the age of their model, per site and over the fleet.

    A score is live when its day is not before the day of the model's fit; days
    that a later model rescored don't count, nor do scores of unknown runs.
    """
    fitted = runs.select(F.col("run_id").alias("model_run_id"), utc_date("started_at").alias("_fitted"))
    live = upsert_scores(scored.join(fitted, "model_run_id").where(F.col("date") >= F.col("_fitted")).select(*SCORE_COLUMNS))
    age = F.datediff("date", "_fitted")
    banded = live.join(fitted, "model_run_id").withColumn("age_band", F.floor(age / band_days).cast("int"))
    accuracy = {"n_rows": "_usable", "n_pairs": "_pairs"}
    site = banded.groupBy("site_id", "age_band").agg(F.count("*").alias("n_days"), *_accuracy_aggs()).withColumnsRenamed(accuracy)
    fleet = banded.groupBy("age_band").agg(*_accuracy_aggs()).select("age_band", F.col("pi").alias("fleet_pi"))
    return site.join(fleet, "age_band").select("site_id", "age_band", "n_days", "rmse", "pi", "fleet_pi")


def flood_warning_skill(scored_features: DataFrame, current: DataFrame) -> DataFrame:
    """Per site, high-flow days foretold, missed and announced falsely, beside a forecast of no change.

    ``scored_features`` are feature rows with their prediction.  High flow begins
    at the site's 0.99 quantile over its whole record.
    """
    level = current.groupBy("site_id").agg(F.percentile("streamflow_cfs", 0.99).alias("threshold_cfs"))
    high = F.col("threshold_cfs")
    rows = scored_features.where(is_finite("prediction")).join(level, "site_id").select(
        "site_id", "threshold_cfs", (F.col("target_streamflow_next_day") >= high).alias("event"),
        (F.expm1("prediction") >= high).alias("warned"), (F.col("streamflow_t") >= high).alias("now"))
    event, warned, now = F.col("event"), F.col("warned"), F.col("now")
    counts = {"hits": event & warned, "misses": event & ~warned, "false_alarms": warned & ~event, "persistence_hits": event & now,
              "persistence_false_alarms": now & ~event, "onsets": event & ~now, "onset_hits": event & ~now & warned}
    out = rows.groupBy("site_id", "threshold_cfs").agg(F.count("*").alias("n_days"), *[F.count_if(c).alias(n) for n, c in counts.items()])
    return out.select("*", F.try_divide("hits", F.col("hits") + F.col("misses")).alias("hit_rate"),
                      F.try_divide("false_alarms", F.col("hits") + F.col("false_alarms")).alias("false_alarm_ratio"))


def promotion_outcomes(timeline: DataFrame, scored: DataFrame, runs: DataFrame) -> DataFrame:
    """What each term of a serving model promised on its hold-out, and how it did live.

    A score belongs to a term when the term's model made it within the term, for
    a day not before the term began.  ``timeline`` has one row per alias move.
    """
    term = timeline.select("event_id", "site_id", F.col("run_id").alias("model_run_id"), "valid_from", "valid_to")
    made = scored.join(term, ["site_id", "model_run_id"]).where(
        (F.col("scored_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("scored_at") < F.col("valid_to")))
        & (F.col("date") >= utc_date("valid_from")))
    once = upsert_scores(made.withColumn("site_id", F.struct("site_id", "event_id")).select(*SCORE_COLUMNS))
    live = once.groupBy("site_id").agg(F.count("*").alias("n_days"), *_accuracy_aggs()).select(
        "site_id.site_id", "site_id.event_id", "n_days", F.col("pi").alias("live_pi"))
    promised = runs.select("run_id", F.try_element_at("metrics", F.lit("test_pi")).alias("_pi"))
    before = F.lag("live_pi").over(Window.partitionBy("site_id").orderBy("valid_from", "event_id"))
    out = timeline.join(live, ["site_id", "event_id"], "left").join(promised, "run_id", "left") \
        .withColumn("holdout_pi", F.when(is_finite("_pi"), F.col("_pi"))).withColumn("previous_live_pi", before)
    return out.select("site_id", "event_id", "valid_from", "valid_to", "version", "action", "run_id",
                      F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"), "holdout_pi", "live_pi",
                      (F.col("holdout_pi") - F.col("live_pi")).alias("shortfall"), "previous_live_pi",
                      (F.col("live_pi") - F.col("previous_live_pi")).alias("improvement"))
