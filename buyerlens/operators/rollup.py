"""Order-side rollup: analysis time, per-buyer totals, recency and lifespan.

One aggregation over the cleaned orders, grouped by ``profile_id`` with
map-side partial aggregation (so a reseller holding a large share of all
orders costs one partial row per input partition, not one hot task). The
null-buyer group is kept in the aggregate because its orders still move the
analysis time; it is removed right after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

MICROS_PER_DAY = 86_400_000_000


def order_groups(clean_orders: DataFrame, *keys: str) -> DataFrame:
    """Per profile_id (null included) and further keys: first and last time, order count, exact revenue."""
    return (clean_orders.groupBy("profile_id", *keys)
            .agg(F.min("processed_at").alias("first_purchase_date"),
                 F.max("processed_at").alias("last_purchase_date"),
                 F.count("id").alias("frequency"),
                 F.sum("current_total_price").alias("revenue_exact")))


def totals_by_period(clean_orders: DataFrame, period: Column) -> DataFrame:
    """``order_groups`` of each period, such as a month, on its own; ``period`` is a column of the orders."""
    return order_groups(clean_orders.withColumn("period", period), "period")


def totals_as_of(by_period: DataFrame, periods: list[dt.date]) -> DataFrame:
    """Each buyer's totals up to and including every period of the list from its first order on.

    Takes the totals of single periods, adds them up in order, and repeats a buyer's
    totals through periods in which it did not order. Orders are thus read once, however
    many periods there are. Totals without a period count from the first one on.
    """
    periods = sorted(periods)
    dated = by_period.withColumn("period", F.coalesce("period", F.lit(periods[0])))
    in_order = Window.partitionBy("profile_id").orderBy("period")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = dated.select(
        "profile_id", "period", F.lead("period").over(in_order).alias("next"),
        F.min("first_purchase_date").over(so_far).alias("first_purchase_date"), F.max("last_purchase_date").over(so_far).alias("last_purchase_date"),
        F.sum("frequency").over(so_far).alias("frequency"), F.sum("revenue_exact").over(so_far).alias("revenue_exact"))
    valid = F.filter(F.array(*map(F.lit, periods)), lambda p: (p >= F.col("period")) & (F.col("next").isNull() | (p < F.col("next"))))
    return running.withColumn("period", F.explode(valid)).drop("next")


def analysis_time_frame(clean_orders: DataFrame) -> DataFrame:
    """One row: the latest valid order time over all orders, null if there is none."""
    return clean_orders.agg(F.max("processed_at").alias("analysis_ts"))


def latest_micros(groups: DataFrame) -> int | None:
    """The analysis time in epoch microseconds, from the per-profile groups (one scalar)."""
    return groups.agg(F.unix_micros(F.max("last_purchase_date")).alias("us")).first()["us"]


def to_micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def elapsed_days(start: Column, end_micros: int | Column | None) -> Column:
    """Whole 24-hour periods from ``start`` to the analysis time (23:00 to 01:00 is 0)."""
    if end_micros is None:
        return F.lit(None).cast("bigint")
    return F.floor((F.lit(end_micros) - F.unix_micros(start)) / F.lit(MICROS_PER_DAY)).cast("bigint")


def buyers_from_groups(groups: DataFrame, analysis_micros: int | Column | None) -> DataFrame:
    """Per buyer rollup plus recency (0 without a valid time) and lifespan (null without one)."""
    return (groups.where(F.col("profile_id").isNotNull())
            .withColumn("total_revenue", F.col("revenue_exact").cast("double"))
            .withColumn("recency_days", F.coalesce(elapsed_days(F.col("last_purchase_date"), analysis_micros), F.lit(0).cast("bigint")))
            .withColumn("lifespan", elapsed_days(F.col("first_purchase_date"), analysis_micros)))


ROLLUP_COLUMNS = ["profile_id", "first_purchase_date", "last_purchase_date", "frequency", "total_revenue"]
RFM_COLUMNS = ROLLUP_COLUMNS + ["recency_days", "lifespan"]
