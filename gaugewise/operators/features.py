"""The next-day feature matrix shared by training, scoring and monitoring.

A row dated *t* uses data through *t* and is labelled with the next row's
flow.  Offsets and windows count rows, so they assume a regular calendar,
which the quality gate checks.  A series is one day per row and therefore
bounded by the number of days on record, whatever the volume of re-deliveries:
one task holds a site's series and reads all lags and rolling windows as slices
of it.  Jobs name the columns and days they need, so that no wide rows travel
that are dropped later.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from gaugewise.functions.columns import is_finite, log1p_or_null
from gaugewise.functions.tasks import ship_by_value

ship_by_value(__name__)

LAGS = [("t", 0), ("lag_1", 1), ("lag_2", 2), ("lag_3", 3), ("lag_7", 7), ("lag_14", 14), ("lag_30", 30)]
WINDOWS = [3, 7, 14, 30]
LABEL = "target_log_streamflow_next_day"


def predictor_names(max_memory_days: int = 30) -> list[str]:
    """The ordered predictors; lags and windows longer than the memory are left out."""
    names = ["precip_mm", "tmax_c", "tmin_c"]
    for suffix, k in LAGS:
        if k <= max_memory_days:
            names += [f"streamflow_{suffix}", f"log_streamflow_{suffix}"]
    for n in WINDOWS:
        if n <= max_memory_days:
            names += [f"streamflow_roll_mean_{n}d", f"streamflow_roll_std_{n}d", f"streamflow_roll_min_{n}d",
                      f"streamflow_roll_max_{n}d", f"precip_sum_{n}d", f"precip_mean_{n}d"]
    names += ["temp_mean_c", "temp_range_c"]
    names += [f"temp_mean_roll_{n}d" for n in (7, 30) if n <= max_memory_days]
    names += ["day_of_year_sin", "day_of_year_cos", "month"]
    return names


PREDICTORS = predictor_names()
PROVENANCE = ["approval_status", "qualifier", "last_modified"]
BASE = ["streamflow_cfs", "precip_mm", "tmax_c", "tmin_c"]
#: Columns of the feature table and their types, in order.
FEATURE_TYPES = {"site_id": "string", "date": "date", **dict.fromkeys(BASE, "double"), "approval_status": "string",
                 "qualifier": "string", "last_modified": "timestamp",
                 **dict.fromkeys(["target_streamflow_next_day", LABEL, *PREDICTORS[3:]], "double"),
                 "month": "int", "is_high_flow_anomaly": "int"}


#: Position of a complete row among its site's, and their number.
NUMBERED = ["position", "n_rows"]
#: All of the feature matrix, ready to be split.
SPLIT_COLUMNS = [*list(FEATURE_TYPES)[2:], *NUMBERED]


def moved(column: tuple[np.ndarray, np.ndarray], back: int) -> tuple[np.ndarray, np.ndarray]:
    """Values and missing marks of the row ``back`` rows before each row, or after it if negative."""
    values, missing = column
    at = np.arange(len(values)) - back
    inside = at.clip(0, len(values) - 1)
    return values[inside], missing[inside] | (at != inside)


def over_last(column: tuple[np.ndarray, np.ndarray], n: int, measure) -> tuple[np.ndarray, np.ndarray]:
    """``measure`` of the last ``n`` rows at each row, missing unless all ``n`` exist and are non-null."""
    values, missing = column
    found, lacks = np.zeros(len(values)), np.ones(len(values), bool)
    if len(values) >= n:
        # one line per age of the rows, so that a measure runs down the lines
        by_age = [np.lib.stride_tricks.sliding_window_view(x, len(values) - n + 1) for x in column]
        found[n - 1:], lacks[n - 1:] = measure(by_age[0]), by_age[1].any(axis=0)
    return found, lacks


def deviation(by_age: np.ndarray) -> np.ndarray:
    """Sample standard deviation, exactly 0 for equal values."""
    return (by_age - by_age[0]).std(axis=0, ddof=1)


def series_columns(flow: tuple, rain: tuple, warmth: tuple, max_memory_days: int) -> dict[str, tuple]:
    """Name -> (values, missing marks) of all columns that look at other rows of a site's ordered series."""
    found = {"target_streamflow_next_day": moved(flow, -1)}
    found |= {f"streamflow_{suffix}": moved(flow, k) for suffix, k in LAGS if 0 < k <= max_memory_days}
    for n in (n for n in WINDOWS if n <= max_memory_days):
        found |= {f"streamflow_roll_{name}_{n}d": over_last(flow, n, measure) for name, measure in (
            ("mean", lambda x: x.mean(axis=0)), ("std", deviation), ("min", np.fmin.reduce), ("max", np.maximum.reduce))}
        found[f"precip_sum_{n}d"] = total, lacks = over_last(rain, n, np.add.reduce)
        found[f"precip_mean_{n}d"] = total / n, lacks
        if n in (7, 30):
            found[f"temp_mean_roll_{n}d"] = over_last(warmth, n, lambda x: x.mean(axis=0))
    return found


def interpolated(values: np.ndarray, q: float) -> float:
    """The ``q`` quantile of some values, NaN for none."""
    if not len(values):
        return math.nan
    values, at = np.sort(values), (len(values) - 1) * q
    low, high = values[math.floor(at)], values[math.ceil(at)]
    return low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high


def with_features(series: DataFrame, key: str = "site_id", max_memory_days: int = 30, columns: list[str] | None = None,
                  keep: str = "all", only: str | None = None) -> DataFrame:
    """The series with its targets and predictors, or those of them that ``columns`` names.

    ``keep`` is ``all`` rows, the ``complete`` ones (no target or predictor
    missing) or the ``newest`` of each series.  Of these, the rows where the
    boolean column ``only`` is true come back.
    """
    def derive(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, sort_keys=[("date", "ascending")], null_placement="at_start")).combine_chunks()
        flow, rain, high, low = ((rows[c].to_numpy().astype(float), rows[c].is_null().to_numpy()) for c in BASE)
        with np.errstate(all="ignore"):
            warmth = (high[0] + low[0]) / 2, high[1] | low[1]
            found = series_columns(flow, rain, warmth, max_memory_days)
            kept = np.ones(len(rows), bool)
            if keep == "newest":
                kept[:-1] = False
            elif keep == "complete":
                for name, (values, missing) in {**found, "flow": flow, "rain": rain, "warmth": warmth, "range": (high[0] - low[0], low[1])}.items():
                    kept &= ~missing & ~np.isnan(values)
                    if name in logged:
                        kept &= values > -1
        if "is_high_flow_anomaly" in made:
            found["is_high_flow_anomaly"] = flow[0] >= interpolated(flow[0][~flow[1]], 0.99), flow[1] & False
        if "n_rows" in made:
            found["position"], found["n_rows"] = (kept.cumsum() - 1, ~kept), (np.full(len(rows), kept.sum()), ~kept)
        if only:
            kept &= rows[only].fill_null(False).to_numpy()
        kept = np.flatnonzero(kept)
        rows = rows.take(pa.array(kept))
        for name, kind in made.items():
            values, missing = found[name]
            rows = rows.append_column(name, pa.array(values[kept].astype(kind), mask=missing[kept], from_pandas=False))
        return rows

    wanted = ["target_streamflow_next_day", LABEL, *predictor_names(max_memory_days)] if columns is None else columns
    none = (np.zeros(0), np.zeros(0, bool))
    across = dict.fromkeys(series_columns(none, none, none, max_memory_days), "float64") | dict.fromkeys(NUMBERED, "int64") | {"is_high_flow_anomaly": "int32"}
    made = {n: kind for n, kind in across.items() if n in wanted or n in [w.replace("log_", "") for w in wanted]}
    logged = {"flow", "target_streamflow_next_day", *[f"streamflow_{suffix}" for suffix, _ in LAGS]}
    schema = StructType(list(series.schema))
    for name, kind in made.items():
        schema = schema.add(name, {"float64": "double", "int64": "long", "int32": "integer"}[kind])
    angle = 2 * math.pi * F.dayofyear("date") / 365.25
    own = {"streamflow_t": F.col("streamflow_cfs"), "temp_mean_c": (F.col("tmax_c") + F.col("tmin_c")) / 2,
           "temp_range_c": F.col("tmax_c") - F.col("tmin_c"), "day_of_year_sin": F.sin(angle), "day_of_year_cos": F.cos(angle),
           "month": F.month("date")}
    own |= {w: log1p_or_null(own.get(w.replace("log_", ""), w.replace("log_", ""))) for w in wanted if "log_" in w}
    return series.groupBy(key).applyInArrow(derive, schema).select(
        *series.columns, *[own.get(w, F.col(w)).alias(w) for w in wanted if w not in series.columns])


def build_feature_matrix(current: DataFrame, key: str = "site_id", max_memory_days: int = 30, drop_incomplete: bool = True,
                         columns: list[str] | None = None, only: str | None = None) -> DataFrame:
    """The feature matrix from current records.

    Adds the high-flow flag (flow at or above the site's 0.99 quantile over its
    whole record; it sees the future, so it is never a predictor) and drops
    rows missing a target or any predictor.  Provenance may stay NULL.
    ``columns`` names those wanted besides key and date; without it all come,
    in order.  ``position`` and ``n_rows`` may be asked for, too.  Of the
    rows, those where the boolean column ``only`` is true come back.
    """
    if columns is None:
        columns = [*BASE, *PROVENANCE, "target_streamflow_next_day", LABEL,
                   *[n for n in predictor_names(max_memory_days) if n not in BASE], "is_high_flow_anomaly"]
    given = current.select(key, "date", *BASE, *[c for c in PROVENANCE if c in columns], *([only] if only else []))
    return with_features(given, key, max_memory_days, columns, "complete" if drop_incomplete else "all", only) \
        .select(key, "date", *columns)


def feature_changes(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rows that differ between two feature tables, as ``new``, ``changed`` or ``removed``.

    Doubles are equal within ``tolerance``, absolutely or of the greater
    magnitude.  Values are those of the new table, NULL for removed rows.
    """
    def same(name: str, kind: str) -> F.Column:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        if kind != "double":
            return a.eqNullSafe(b)
        gap = F.abs(a - b)
        near = is_finite(gap) & (gap <= tolerance * F.greatest(F.lit(1.0), F.abs(a), F.abs(b)))
        return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))

    names = [c for c in new.columns if c not in ("site_id", "date")]
    kinds = dict(new.dtypes)
    both = old.select("site_id", "date", F.struct(*names).alias("old")).join(
        new.select("site_id", "date", F.struct(*names).alias("new")), ["site_id", "date"], "full")
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "removed")
              .when(~reduce(and_, [same(n, kinds[n]) for n in names]), "changed"))
    return both.withColumn("change", change).where("change is not null").select("site_id", "date", "change", "new.*")


def apply_changes(features: DataFrame, changes: DataFrame) -> DataFrame:
    """The feature table with the rows of :func:`feature_changes` added, replaced and removed."""
    return features.join(changes.select("site_id", "date"), ["site_id", "date"], "left_anti").unionByName(
        changes.where("change <> 'removed'").drop("change"))


def missing_predictors(names: list[str] | None = None) -> F.Column:
    """Names of the NULL predictors of a row, in predictor order."""
    names = names or PREDICTORS
    return F.filter(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names]), lambda x: x.isNotNull())


def latest_feature_row(current: DataFrame, key: str = "site_id", carry: list[str] | None = None) -> DataFrame:
    """Each series' newest row, with its predictors and what is missing.

    The newest row has no label.
    """
    carry = carry or []
    last = with_features(current.select(key, *carry, "date", *BASE), key, keep="newest")
    return last.select(key, *carry, F.col("date").alias("as_of_date"), *PREDICTORS,
                       missing_predictors().alias("missing_predictors")) \
        .withColumn("scorable", F.size("missing_predictors") == 0)


def purged_split(features: DataFrame, test_rows: int = 365, purge_rows: int = 31) -> DataFrame:
    """Label each feature row train, purge or test, in time order per site.

    The last ``max(1, min(test_rows, n - 1))`` rows are test, the
    ``purge_rows`` before them are dropped from training, the rest train.
    Features that come with ``position`` and ``n_rows`` are not counted again.
    """
    if set(NUMBERED) <= set(features.columns):
        pos, n = map(F.col, NUMBERED)
    else:
        pos = F.row_number().over(Window.partitionBy("site_id").orderBy("date")) - 1
        n = F.count(F.lit(1)).over(Window.partitionBy("site_id"))
    n_test = F.greatest(F.lit(1), F.least(F.lit(test_rows), n - 1))
    first_test = n - n_test
    split = (F.when(pos >= first_test, "test").when(pos >= first_test - purge_rows, "purge").otherwise("train"))
    return features.withColumn("split", split).drop(*NUMBERED)


def expanding_folds(split_rows: DataFrame, k: int = 5, gap: int = 0) -> DataFrame:
    """Expanding-window folds over each site's training rows, without lookahead.

    With ``n`` training rows and block ``b = n div (k + 1)``, fold ``i``
    validates on ``b`` rows starting at ``n - (k - i) * b`` and trains on
    every earlier row (less ``gap`` rows, 0 by default).  Each row fans out
    to at most ``k`` folds.
    """
    train = split_rows.where(F.col("split") == "train").select("site_id", "date")
    w = Window.partitionBy("site_id").orderBy("date")
    rows = (train.withColumn("pos", F.row_number().over(w) - 1)
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("site_id")))
            .withColumn("b", F.floor(F.col("n") / (k + 1))).where(F.col("b") > 0))
    start = F.col("n") - (k - F.col("fold")) * F.col("b")
    role = (F.when((F.col("pos") >= start) & (F.col("pos") < start + F.col("b")), "validate")
            .when(F.col("pos") < start - gap, "train"))
    return (rows.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
            .withColumn("role", role).where(F.col("role").isNotNull())
            .select("site_id", F.col("fold").cast("int"), "date", "role"))


def attach_predictions(features: DataFrame, merged_scores: DataFrame) -> DataFrame:
    """Feature days that were scored, with the score's actual as ``target``."""
    s = merged_scores.select("site_id", "date", F.col("actual").alias("target"), "prediction")
    return features.join(s, ["site_id", "date"], "inner")


def scored_features(current: DataFrame, merged_scores: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`attach_predictions` from current records: features of the scored days only, though read from whole series."""
    scored = merged_scores.select("site_id", "date", F.lit(True).alias("scored"))
    days = current.select("site_id", "date", *BASE).join(scored, ["site_id", "date"], "left")
    return attach_predictions(build_feature_matrix(days, columns=columns, only="scored"), merged_scores)
