"""Segment transitions between two published versions of the segment store.

Every buyer present in either version is matched on profile_id (one full
outer join; each side has one row per buyer, so no key is hot) and counted
by where it came from and where it went. A buyer only in the later version
comes from ``New``; one only in the earlier version goes to ``Gone``. The
revenue change is the exact sum of the later minus the earlier total revenue,
a missing side counting as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..sinks.store import SegmentStore

NEW, GONE = "New", "Gone"
OUTPUT_SCHEMA = "from_segment string, to_segment string, buyers bigint, revenue_change double"


def segment_transitions(before: DataFrame, after: DataFrame, segment: str = "macro_segment") -> DataFrame:
    """Buyers and revenue change per (earlier segment, later segment)."""
    b = before.where(F.col("profile_id").isNotNull()).select(
        "profile_id", F.col(segment).alias("from_segment"),
        F.col("total_revenue").cast("decimal(30,4)").alias("from_revenue"), F.lit(True).alias("in_before"))
    a = after.where(F.col("profile_id").isNotNull()).select(
        "profile_id", F.col(segment).alias("to_segment"),
        F.col("total_revenue").cast("decimal(30,4)").alias("to_revenue"), F.lit(True).alias("in_after"))
    joined = b.join(a, "profile_id", "full_outer")
    from_segment = F.when(F.col("in_before").isNull(), F.lit(NEW)).otherwise(F.col("from_segment"))
    to_segment = F.when(F.col("in_after").isNull(), F.lit(GONE)).otherwise(F.col("to_segment"))
    change = F.coalesce(F.col("to_revenue"), F.lit(0)) - F.coalesce(F.col("from_revenue"), F.lit(0))
    return (joined.groupBy(from_segment.alias("from_segment"), to_segment.alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum(change).cast("double").alias("revenue_change")))


def latest_transitions(store: SegmentStore, segment: str = "macro_segment") -> DataFrame:
    """Transitions between the two most recently committed store versions (empty with fewer)."""
    history = store.versions.history()
    if len(history) < 2:
        return store.spark.createDataFrame([], OUTPUT_SCHEMA)
    (_, before), (_, after) = history[-2], history[-1]
    return segment_transitions(store.read_version(before), store.read_version(after), segment)
