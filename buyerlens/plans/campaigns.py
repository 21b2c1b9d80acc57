"""Message campaigns: who read, who clicked, and what they ordered afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..operators.events import eligible_profiles
from ..params import SegmentParams
from ..session import stored
from ..sources.orders import current_orders
from ..sources.tables import SourceTables
from .customer_360 import order_side

READ, CLICKED = "MESSAGE_READ", "MESSAGE_CLICKED"
NO_ORDERS = "No Orders"
HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR
TASK_ROWS = 250_000  # clicks and orders that one task sorts


def campaign_messages(tables: SourceTables) -> DataFrame:
    """Messages that members read or clicked, with the campaign named in their metadata.

    Only a text at the top level counts as a campaign; metadata that is no JSON has none.
    """
    named = F.expr("try_variant_get(try_parse_json(metadata), '$.campaign', 'variant')")
    return (tables.activity.where(F.col("type").isin(READ, CLICKED) & F.col("created_at").isNotNull())
            .withColumn("named", named).where(F.schema_of_variant("named") == "STRING")
            .select("profile_id", F.unix_micros("created_at").alias("at"), "id", (F.col("type") == CLICKED).alias("clicked"),
                    F.expr("variant_get(named, '$', 'string')").alias("campaign"))
            .join(eligible_profiles(tables.profiles), "profile_id"))


def credited_orders(clicks: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """Orders (profile_id, at, price) with the campaign of the buyer's last click up to ``days`` before.

    Of clicks at the same instant the greatest id is the last. Each hour of a buyer is
    searched on its own, and hands its last click on to the buyer's later hours. So even a
    buyer with a third of all rows makes no long task. The more rows, the more tasks, so
    that the memory of one does not grow.
    """
    click = F.struct("at", "id", "campaign").alias("click")
    rows = stored(clicks.select("profile_id", "at", click).unionByName(
        orders.select("profile_id", "at", "price", F.lit(True).alias("ordered")), allowMissingColumns=True)
        .withColumn("hour", F.floor(F.col("at") / HOUR)), "clicks-and-orders")
    rows = rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TASK_ROWS + 1), "profile_id", "hour")
    before = Window.partitionBy("profile_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("profile_id", "hour").agg(F.max("click").alias("click")).select(
        "profile_id", "hour", F.max("click").over(before).alias("earlier"))
    so_far = Window.partitionBy("profile_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("click", F.max("click").over(so_far)).where("ordered")
            .join(hours, ["profile_id", "hour"])
            .withColumn("click", F.coalesce("click", "earlier"))
            .where(F.col("at") - F.col("click.at") <= days * DAY)
            .select("profile_id", "click.campaign", "price"))


def campaign_results(tables: SourceTables, params: SegmentParams) -> DataFrame:
    """Readers, clickers and credited orders of every campaign and lifecycle segment.

    An order counts for the campaign its buyer clicked last, within one purchase cycle.
    Orders count in their latest version.
    """
    messages = campaign_messages(tables)
    orders = current_orders(tables.orders, ("profile_id", "processed_at", "current_total_price")).where("profile_id IS NOT NULL AND processed_at IS NOT NULL").select(
        "profile_id", F.unix_micros("processed_at").alias("at"), F.col("current_total_price").alias("price"))
    credited = credited_orders(messages.where("clicked"), orders, params.expected_cycle_days)
    totals = [F.max("clicked").alias("clicked"), F.count("ordered").alias("orders"), F.sum("price").alias("revenue")]
    members = (messages.select("campaign", "profile_id", "clicked")
               .unionByName(credited.withColumn("ordered", F.lit(True)), allowMissingColumns=True)
               .groupBy("campaign", "profile_id").agg(*totals))
    segments = order_side(tables, params).buyers.select("profile_id", "macro_segment")
    return (members.join(segments, "profile_id", "left")
            .groupBy("campaign", F.coalesce("macro_segment", F.lit(NO_ORDERS)).alias("macro_segment"))
            .agg(F.count(F.lit(1)).alias("readers"), F.count_if("clicked").alias("clickers"), F.sum("orders").alias("orders"),
                 F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue")))
