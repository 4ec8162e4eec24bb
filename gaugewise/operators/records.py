"""The current record per site and day.

Gauge records arrive again and again: provisional days are re-delivered with
new values, old days are revised years later and some rows are exact copies.
Every series job starts from one current row per ``(site_id, date)``.

The reduction is a single aggregate on ``(site_id, date)``: ``max`` over a
struct whose field order is the precedence (newest revision first).  Spark
compares struct fields left to right with NULL lowest.  Such an aggregate sorts
its rows.  Most days are delivered once, so rows are shuffled first and sorted
once, instead of being sorted before the shuffle, too, where little collapses.
The key includes the day, so no site can make a skewed partition here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gaugewise.functions.columns import nan_to_null

RAW_COLUMNS = ["site_id", "date", "streamflow_cfs", "approval_status", "qualifier", "last_modified",
               "precip_mm", "tmax_c", "tmin_c"]
MEASURES = ["streamflow_cfs", "precip_mm", "tmax_c", "tmin_c"]
# Precedence among rows of one site and day, highest first.
PRECEDENCE = ["last_modified", "streamflow_cfs", "precip_mm", "tmax_c", "tmin_c", "approval_status", "qualifier"]


def _typed(records: DataFrame) -> DataFrame:
    return records.select("site_id", "date", *[nan_to_null(c).alias(c) if c in MEASURES else F.col(c)
                                              for c in RAW_COLUMNS[2:]])


def _newest(rows: DataFrame, precedence: list[str], columns: list[str] = RAW_COLUMNS[2:]) -> DataFrame:
    # what comes after the last wanted column can't change it
    decisive = precedence[:1 + max(map(precedence.index, columns))]
    best = F.max(F.struct(*decisive)).alias("best")
    return (rows.repartition("site_id", "date").groupBy("site_id", "date").agg(best)
            .select("site_id", "date", *[F.col(f"best.{c}").alias(c) for c in columns]))


def current_records(records: DataFrame, columns: list[str] = RAW_COLUMNS[2:]) -> DataFrame:
    """One row per ``(site_id, date)``: the newest revision wins.

    Ties on ``last_modified`` go to the larger flow, rain, tmax, tmin, then the
    greater status and qualifier; NULL and NaN are lowest at every step and
    NaN comes back as NULL.  Values are not cleaned.  ``columns`` names those
    wanted besides site and day.
    """
    return _newest(_typed(records), PRECEDENCE, columns)


def merge_raw_history(history: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert freshly fetched rows into the record history.

    Over the union, the greatest ``last_modified`` wins (NULL lowest); on a tie
    a fetched row beats a stored one, then the precedence of
    :func:`current_records` applies.  Merging the output again with the same
    fetched rows returns the same rows.
    """
    rows = (_typed(history).withColumn("is_new", F.lit(False))
            .unionByName(_typed(fetched).withColumn("is_new", F.lit(True))))
    return _newest(rows, ["last_modified", "is_new", *PRECEDENCE[1:]])


def fetch_revisions(current: DataFrame, fetched: DataFrame) -> DataFrame:
    """What a fetch changes: days it adds and days whose flow it revises."""
    old = current.select("site_id", "date", F.col("streamflow_cfs").alias("old_flow"),
                         F.col("approval_status").alias("old_status"),
                         F.col("last_modified").alias("old_last_modified"), F.lit(True).alias("_old"))
    new = fetched.select("site_id", "date", F.col("streamflow_cfs").alias("new_flow"),
                         F.col("approval_status").alias("new_status"),
                         F.col("last_modified").alias("new_last_modified"))
    j = new.join(old, ["site_id", "date"], "left")
    kind = (F.when(F.col("_old").isNull(), "new")
            .when(~F.col("old_flow").eqNullSafe(F.col("new_flow")), "revised"))
    return (j.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("site_id", "date", "kind", "old_flow", "new_flow",
                    (F.col("new_flow") - F.col("old_flow")).alias("change"),
                    "old_status", "new_status", "old_last_modified", "new_last_modified"))


def calendar_gaps(records: DataFrame) -> DataFrame:
    """Each run of missing days between a site's first and last day.

    Any delivered row marks its day present, whatever its values.  A gap is the
    span between two consecutive present days, found with ``lead`` over the
    distinct days; nothing is materialised per missing day.
    """
    from pyspark.sql import Window

    days = records.select("site_id", "date").distinct()
    nxt = F.lead("date").over(Window.partitionBy("site_id").orderBy("date"))
    return (days.withColumn("next_date", nxt)
            .where(F.datediff("next_date", "date") > 1)
            .select("site_id", F.date_add("date", 1).alias("gap_start"),
                    F.date_sub("next_date", 1).alias("gap_end"),
                    (F.datediff("next_date", "date") - 1).cast("int").alias("n_days")))
