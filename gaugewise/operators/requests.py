"""Forecast requests: the observation contract and per-request features.

A request carries a caller's recent history as an array of observations.  It
is checked with higher-order functions on the array (no explode), and its
features are built with the same window code as stored series, keyed by
request instead of site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gaugewise.operators.features import latest_feature_row

MIN_OBSERVATIONS = 31
BOUNDS = {"streamflow_cfs": (0, 100000), "precip_mm": (0, 500), "tmax_c": (-60, 60), "tmin_c": (-60, 60)}


def obs_date(o: F.Column) -> F.Column:
    """A strict YYYY-MM-DD day, NULL otherwise."""
    d = o["date"]
    return F.when(d.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(d, "yyyy-MM-dd"))


def obs_bad(o: F.Column) -> F.Column:
    bad = obs_date(o).isNull()
    for name, (lo, hi) in BOUNDS.items():
        v = o[name]
        bad = bad | v.isNull() | F.isnan(v) | (v < lo) | (v > hi)
    return bad


def request_contract(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Accept or reject each request before any scoring.

    Reasons in order: too_short, bad_observation, not_consecutive,
    unknown_site.  The site lookup is a join that Spark broadcasts only when
    the site table is under its size threshold.
    """
    obs = F.coalesce(F.col("observations"), F.array())
    dates = F.filter(F.transform(obs, obs_date), lambda d: d.isNotNull())
    n = F.size(obs)
    n_bad = F.size(F.filter(obs, obs_bad))
    first, last = F.array_min(dates), F.array_max(dates)
    consecutive = (F.size(F.array_distinct(dates)) == F.size(dates)) & (F.datediff(last, first) + 1 == F.size(dates))
    known = sites.select("site_id").distinct().withColumn("_known", F.lit(True))
    r = requests.join(known, "site_id", "left")
    reason = (F.when(n < MIN_OBSERVATIONS, "too_short").when(n_bad > 0, "bad_observation")
              .when(~F.coalesce(consecutive, F.lit(False)), "not_consecutive")
              .when(F.col("_known").isNull(), "unknown_site"))
    return r.select("request_id", "site_id", reason.isNull().alias("accepted"), reason.alias("reject_reason"),
                    n.cast("int").alias("n_observations"), n_bad.cast("int").alias("n_bad"),
                    first.alias("first_date"), last.alias("last_date"), "observations", "received_at")


def request_history(accepted: DataFrame) -> DataFrame:
    """One row per observation of each accepted request, as a one-site series."""
    ex = accepted.select("request_id", "site_id", F.explode("observations").alias("o"))
    return ex.select("request_id", "site_id", obs_date(F.col("o")).alias("date"),
                     *[F.col(f"o.{c}").alias(c) for c in BOUNDS])


def request_feature_row(accepted: DataFrame) -> DataFrame:
    """The newest day's predictors of each accepted request, from its own history."""
    return latest_feature_row(request_history(accepted), key="request_id", carry=["site_id"])
