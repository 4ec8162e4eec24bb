"""Jobs that name columns or days get what the whole feature matrix holds there."""

from pyspark.sql import functions as F

from gaugewise.operators import features as feat
from gaugewise.operators import profile as pr
from gaugewise.operators import records as rec


def series(spark, n=80):
    """Made-up flows of two sites; one has a missing flow and a day of no use."""
    rows = spark.range(2 * n).select(
        F.when(F.col("id") < n, "A").otherwise("B").alias("site_id"), F.expr(f"date_add(date'2020-01-01', int(id % {n}))").alias("date"),
        F.when(F.col("id") != 5, 10 + F.col("id") % 7).cast("double").alias("streamflow_cfs"),
        (F.col("id") % 3).cast("double").alias("precip_mm"), F.lit(9.0).alias("tmax_c"), F.lit(1.0).alias("tmin_c"))
    return rows.withColumns({"approval_status": F.lit("ok"), "qualifier": F.lit(None).cast("string"), "last_modified": F.lit(None).cast("timestamp")})


def test_named_columns_equal_the_whole_matrix(spark):
    whole = feat.build_feature_matrix(series(spark))
    names = ["log_streamflow_lag_7", "streamflow_roll_std_30d", "temp_mean_c", feat.LABEL]
    some = feat.build_feature_matrix(series(spark), columns=names)
    assert sorted(some.collect()) == sorted(whole.select("site_id", "date", *names).collect())
    assert whole.groupBy("site_id").count().orderBy("site_id").collect() == [("A", 43), ("B", 49)]


def test_numbered_rows_split_as_counted_ones(spark):
    counted = feat.purged_split(feat.build_feature_matrix(series(spark)), 10, 5).select("site_id", "date", "split")
    numbered = feat.purged_split(feat.build_feature_matrix(series(spark), columns=feat.NUMBERED), 10, 5)
    assert sorted(numbered.collect()) == sorted(counted.collect())


def test_scored_features_read_whole_series(spark):
    scores = series(spark).where("date = '2020-03-10'").select("site_id", "date", F.lit(1.0).alias("actual"), F.lit(2.0).alias("prediction"))
    want = feat.attach_predictions(feat.build_feature_matrix(series(spark)), scores).select("site_id", "date", "streamflow_lag_30", "target", "prediction")
    got = feat.scored_features(series(spark), scores, ["streamflow_lag_30"])
    assert want.count() == 2 and sorted(got.collect()) == sorted(want.collect())


def test_newest_record_of_some_columns(spark):
    rows = spark.createDataFrame([("A", 1, 5.0, 9.0), ("A", 2, 3.0, None), ("A", 2, 3.0, 4.0), ("A", 2, 2.0, 8.0)], "site_id string, at int, streamflow_cfs double, precip_mm double") \
        .select("site_id", F.lit("2020-01-01").cast("date").alias("date"), "streamflow_cfs", F.lit("x").alias("approval_status"), F.lit("y").alias("qualifier"),
                F.timestamp_seconds("at").alias("last_modified"), "precip_mm", F.lit(1.0).alias("tmax_c"), F.lit(1.0).alias("tmin_c"))
    for columns in (["streamflow_cfs"], ["precip_mm"], feat.BASE):
        assert rec.current_records(rows, columns).collect() == rec.current_records(rows).select("site_id", "date", *columns).collect()


def test_histogram_sends_each_flow_once(spark):
    plan = pr.flow_histogram(series(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Window")  # the plan reads from its end to its start
