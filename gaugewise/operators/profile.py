"""Profiles of each site's record: the tables behind exploratory charts.

Each is one or two aggregates keyed by site.  Where an aggregate needs a
per-site statistic first (a range, a quantile), the statistic is a window
over the same partitioning, so no second shuffle or join-back is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gaugewise.functions.columns import log1p_or_null

PROFILE_COLUMNS = ["streamflow_cfs", "approval_status", "qualifier", "last_modified", "precip_mm", "tmax_c",
                   "tmin_c"]
DRIVERS = ["log_streamflow_t", "streamflow_t", "precip_sum_7d", "precip_sum_3d", "precip_mm", "tmax_c", "tmin_c"]


def _unpivot(df: DataFrame, keys: list[str], pairs: list[tuple[str, F.Column]], name: str, value: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(n).alias(name), c.alias(value)) for n, c in pairs])
    return df.select(*keys, F.explode(arr).alias("_x")).select(*keys, f"_x.{name}", f"_x.{value}")


def series_overview(current: DataFrame) -> DataFrame:
    """Per site and column: span, rows, provisional rows and NULL count, ranked."""
    aggs = [F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("n_rows"),
            F.count_if(F.col("approval_status") == "Provisional").alias("n_provisional")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in PROFILE_COLUMNS]
    per = current.groupBy("site_id").agg(*aggs)
    keys = ["site_id", "first_date", "last_date", "n_rows", "n_provisional"]
    long = _unpivot(per, keys, [(c, F.col(f"null_{c}")) for c in PROFILE_COLUMNS], "column", "n_null")
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy(F.desc("n_null"), "column"))
    return long.select("site_id", "column", "first_date", "last_date", "n_rows", "n_provisional", "n_null",
                       rank.cast("int").alias("null_rank"))


def value_summary(current: DataFrame) -> DataFrame:
    """Minimum, median, mean and maximum of each site's flow, sentinels included."""
    f = F.col("streamflow_cfs")
    return current.groupBy("site_id").agg(F.count(f).alias("n"), F.min(f).alias("min"),
                                          F.percentile(f, 0.5).alias("median"), F.avg(f).alias("mean"),
                                          F.max(f).alias("max"))


def flow_histogram(current: DataFrame, bins: int = 60) -> DataFrame:
    """Counts of flow in equal-width bins, on the raw and the log1p scale.

    Bin ``k`` holds ``lo + (k-1)w <= v < lo + kw``; the last bin also holds the
    maximum.  A constant series is centred in ``[lo - 0.5, lo + 0.5]``.  All
    bins are listed, empty ones with zero.
    """
    f = F.col("streamflow_cfs")
    w = Window.partitionBy("site_id")
    # ranges first, so that a flow travels once and not once per scale
    scales = [F.struct(F.lit(scale).alias("scale"), v.alias("v"), F.min(v).over(w).alias("least"), F.max(v).over(w).alias("most"))
              for scale, v in (("raw", f), ("log1p", log1p_or_null(f)))]
    vals = current.where(f.isNotNull()).select("site_id", F.array(*scales).alias("scales")) \
        .select("site_id", F.inline("scales")).where(F.col("v").isNotNull())
    lo0, hi0 = F.col("least"), F.col("most")
    vals = vals.withColumn("lo", F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)) \
        .withColumn("hi", F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)) \
        .withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    k0 = F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int") + 1
    vals = vals.withColumn("k0", F.least(F.greatest(k0, F.lit(1)), F.lit(bins)))
    edge_lo = F.col("lo") + (F.col("k0") - 1) * F.col("width")
    edge_hi = F.col("lo") + F.col("k0") * F.col("width")
    k = (F.when((F.col("v") < edge_lo) & (F.col("k0") > 1), F.col("k0") - 1)
         .when((F.col("v") >= edge_hi) & (F.col("k0") < bins), F.col("k0") + 1).otherwise(F.col("k0")))
    counts = vals.withColumn("bin", k).groupBy("site_id", "scale", "bin") \
        .agg(F.count("*").alias("n"), F.first("lo").alias("lo"), F.first("width").alias("width"))
    ranges = counts.groupBy("site_id", "scale").agg(F.first("lo").alias("lo"), F.first("width").alias("width"))
    grid = ranges.select("site_id", "scale", "lo", "width",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts.select("site_id", "scale", "bin", "n"), ["site_id", "scale", "bin"], "left")
            .select("site_id", "scale", F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def monthly_box_stats(current: DataFrame) -> DataFrame:
    """Flow quartiles and box-plot whiskers per site and calendar month."""
    f = F.col("streamflow_cfs")
    rows = current.where(f.isNotNull()).select("site_id", F.month("date").alias("month"), f.alias("v"))
    q = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(Window.partitionBy("site_id", "month"))
    rows = rows.withColumn("q", q)
    q1, q3 = F.col("q")[0], F.col("q")[2]
    iqr = q3 - q1
    out = rows.groupBy("site_id", "month").agg(
        F.count("*").alias("n"), F.first("q").alias("q"),
        F.min(F.when(F.col("v") >= q1 - 1.5 * iqr, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= q3 + 1.5 * iqr, F.col("v"))).alias("whisker_high"))
    return out.select("site_id", F.col("month").cast("int"), "n", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
                      (F.col("q")[2] - F.col("q")[0]).alias("iqr"), "whisker_low", "whisker_high")


def provenance_counts(current: DataFrame) -> DataFrame:
    """Days per approval status (NULL left out) and per qualifier (NULL kept)."""
    long = _unpivot(current, ["site_id"], [("approval_status", F.col("approval_status")),
                                           ("qualifier", F.col("qualifier"))], "field", "value")
    long = long.where((F.col("field") == "qualifier") | F.col("value").isNotNull())
    return long.groupBy("site_id", "field", "value").agg(F.count("*").alias("n"))


def estimated_by_month(current: DataFrame) -> DataFrame:
    """Days per site and calendar month whose qualifier says estimated or ice."""
    q = F.col("qualifier")
    hit = q.isNotNull() & ((F.instr(q, "ESTIMATED") > 0) | (F.instr(q, "ICE") > 0))
    return current.where(hit).groupBy("site_id", F.month("date").cast("int").alias("month")) \
        .agg(F.count("*").alias("n"))


def provisional_tail(current: DataFrame) -> DataFrame:
    """Span and size of each site's provisional rows."""
    return current.where(F.col("approval_status") == "Provisional").groupBy("site_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("n"))


def pearson_abs(x: str, y: str) -> F.Column:
    """|corr(x, y)| over rows where both exist; NULL for zero variance or under 2 rows."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
    vx, vy = F.var_pop(xv), F.var_pop(yv)
    ok = (F.count(xv) >= 2) & (vx > 0) & (vy > 0)
    return F.when(ok, F.abs(F.try_divide(F.covar_pop(xv, yv), F.sqrt(vx) * F.sqrt(vy))))


def driver_correlation(features: DataFrame, target: str = "target_log_streamflow_next_day") -> DataFrame:
    """Seven drivers ranked per site by absolute correlation with the label."""
    per = features.groupBy("site_id").agg(*[pearson_abs(d, target).alias(d) for d in DRIVERS])
    long = _unpivot(per, ["site_id"], [(d, F.col(d)) for d in DRIVERS], "feature", "abs_corr")
    order = F.array_position(F.array(*[F.lit(d) for d in DRIVERS]), F.col("feature"))
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy(F.desc_nulls_last("abs_corr"), order))
    return long.select("site_id", "feature", "abs_corr", rank.cast("int").alias("rank"))


def _cell(v: F.Column, lo: F.Column, hi: F.Column, cells: int) -> F.Column:
    raw = F.floor((v - lo) / ((hi - lo) / cells)).cast("int") + 1
    return F.when(lo == hi, F.lit(1)).otherwise(F.least(raw, F.lit(cells)))


def pair_density(features: DataFrame, cells: int = 55, target: str = "target_log_streamflow_next_day") -> DataFrame:
    """2-D counts of today's vs tomorrow's log flow, and of rain vs tomorrow's log flow."""
    w = Window.partitionBy("site_id")
    x, y, p = F.col("log_streamflow_t"), F.col(target), F.col("precip_mm")
    lo_b = F.least(F.min(x).over(w), F.min(y).over(w))
    hi_b = F.greatest(F.max(x).over(w), F.max(y).over(w))
    f = features.select("site_id", x.alias("x"), y.alias("y"), p.alias("p"), lo_b.alias("lo_b"),
                        hi_b.alias("hi_b"), F.min(p).over(w).alias("lo_p"), F.max(p).over(w).alias("hi_p"),
                        F.min(y).over(w).alias("lo_y"), F.max(y).over(w).alias("hi_y"))
    both = F.array(
        F.struct(F.lit("persistence").alias("pair"),
                 _cell(F.col("x"), F.col("lo_b"), F.col("hi_b"), cells).alias("x_cell"),
                 _cell(F.col("y"), F.col("lo_b"), F.col("hi_b"), cells).alias("y_cell")),
        F.struct(F.lit("rain").alias("pair"), _cell(F.col("p"), F.col("lo_p"), F.col("hi_p"), cells).alias("x_cell"),
                 _cell(F.col("y"), F.col("lo_y"), F.col("hi_y"), cells).alias("y_cell")))
    cellsdf = f.select("site_id", F.explode(both).alias("c")).select("site_id", "c.*") \
        .where(F.col("x_cell").isNotNull() & F.col("y_cell").isNotNull())
    return cellsdf.groupBy("site_id", "pair", "x_cell", "y_cell").agg(F.count("*").alias("n"))


def event_response(current: DataFrame, q: float = 0.99, before: int = 2, after: int = 7) -> DataFrame:
    """Flow after heavy rain, relative to the day before the event, by offset.

    Events are rows with rain above the site's ``q`` quantile, away from the
    ends of the record and with a positive base flow.  The offsets are read
    with ``lag`` and ``lead`` in one window pass and exploded per event.
    """
    rows = current.where(F.col("streamflow_cfs").isNotNull() & F.col("precip_mm").isNotNull()) \
        .select("site_id", "date", F.col("streamflow_cfs").alias("f"), F.col("precip_mm").alias("p"))
    w = Window.partitionBy("site_id").orderBy("date")
    wall = Window.partitionBy("site_id")
    offsets = list(range(-before, after + 1))
    series = F.array(*[F.col("f") if k == 0 else (F.lag("f", -k).over(w) if k < 0 else F.lead("f", k).over(w))
                       for k in offsets])
    rows = rows.select("site_id", "p", (F.row_number().over(w) - 1).alias("i"),
                       F.count(F.lit(1)).over(wall).alias("n"),
                       F.percentile("p", q).over(wall).alias("p_q"), F.lag("f", 1).over(w).alias("base"),
                       series.alias("flows"))
    ev = rows.where((F.col("p") > F.col("p_q")) & (F.col("i") > before) & (F.col("i") < F.col("n") - (after + 1))
                    & (F.col("base") > 0))
    ex = ev.select("site_id", "base", F.posexplode("flows").alias("pos", "f")) \
        .select("site_id", (F.col("pos") - before).cast("int").alias("offset"), (F.col("f") / F.col("base")).alias("r"))
    qs = F.percentile("r", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return ex.groupBy("site_id", "offset").agg(F.count("*").alias("n_events"), qs.alias("q")) \
        .select("site_id", "offset", "n_events", F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"),
                F.col("q")[2].alias("p75"))
