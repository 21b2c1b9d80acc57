"""Faulty rows are set aside whole, with all their faults."""

import datetime as dt

from pyspark.sql import functions as F

from buyerlens.plans.feed_quality import FEEDS, feed_quality

DAY = dt.datetime(2026, 12, 1, 23, 30, tzinfo=dt.timezone.utc)


def test_quarantine_holds_faulty_rows_once_each(spark, tmp_path):
    """Made-up orders: a good one and its copy, a guest, and rows with one or several faults."""
    orders = [(1, 10, "2026-12-01 10:00:00", "5.00", DAY)] * 2 + [(2, None, "2026-12-01 10:00:00", "0.00", DAY), (3, 99, "n/a", "12,50", DAY), (4, 10, None, "1", DAY)]
    frames = {name: spark.createDataFrame([], "id bigint, profile_id bigint, created_at timestamp, ingested_at timestamp") for name in FEEDS}
    frames["shop_order"] = spark.createDataFrame(orders, "id bigint, profile_id bigint, processed_at string, current_total_price string, ingested_at timestamp")
    frames["member_profile"] = spark.createDataFrame([(10,), (10,), (None,)], "id bigint")
    report = feed_quality(frames, str(tmp_path)).collect()
    assert [tuple(r) for r in report] == [("shop_order", DAY.date(), 5, 1, 1, 1, 2, 1)]
    kept = spark.read.parquet(f"{tmp_path}/shop_order")
    assert kept.columns == [*frames["shop_order"].columns, "faults"]
    assert {r.id: r.faults for r in kept.collect()} == {3: ["unknown_profile", "no_time", "bad_price"], 4: ["no_time"]}
    assert spark.read.parquet(f"{tmp_path}/post_like").count() == 0


def test_rows_are_not_shuffled_to_find_their_profile(spark, tmp_path):
    """Made-up orders of members too many to broadcast, and of one stranger."""
    frames = {name: spark.createDataFrame([], "id bigint, profile_id bigint, created_at timestamp, ingested_at timestamp") for name in FEEDS}
    frames["shop_order"] = spark.range(20_000).select(
        "id", F.when(F.col("id") == 7, -1).otherwise(F.col("id")).alias("profile_id"), F.lit("2026-12-01 10:00:00").alias("processed_at"),
        F.lit("5.00").alias("current_total_price"), F.lit(DAY).alias("ingested_at"))
    frames["member_profile"] = spark.range(20_000)
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "8k")
        report = feed_quality(frames, str(tmp_path))
        assert [tuple(r) for r in report.collect()] == [("shop_order", DAY.date(), 20_000, 0, 0, 1, 0, 0)]
        assert "SortMergeJoin" not in report._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [r.id for r in spark.read.parquet(f"{tmp_path}/shop_order").collect()] == [7]
