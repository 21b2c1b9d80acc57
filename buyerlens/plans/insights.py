"""Segments and scores over time: past segments, cooling members, activity that precedes purchases, and predictions against revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.timefn import utc_date
from ..operators.events import event_log
from ..operators.group_quantiles import quantiles_by
from ..operators.rollup import totals_as_of, totals_by_period
from ..operators.value import with_value
from ..params import SegmentParams
from ..session import stored
from ..sources.orders import clean_orders, current_orders
from ..sources.tables import SourceTables
from .customer_360 import buyer_facts
from .grouped import grouped_order_side, settings_table
from .reports import engagement_backfill

ALL_DATES = dt.date(1970, 1, 1)


def engagement_trend(tables: SourceTables, params: SegmentParams, dates: list[dt.date]) -> DataFrame:
    """Change of each member's engagement score from one date to the next; a missing score counts as 0.

    Each score is counted once at its own date and once as the earlier score of
    the next, so one grouping replaces a join of the dates.
    """
    dates = sorted(set(dates))
    scores = engagement_backfill(tables, params, dates)
    following = F.create_map(*[F.lit(day) for pair in zip(dates, dates[1:]) for day in pair])
    score, none = F.coalesce("ces_score", F.lit(0)), F.lit(0).cast("bigint")
    now = scores.select("as_of", "profile_id", none.alias("previous"), score.alias("current"))
    before = scores.select(F.try_element_at(following, F.col("as_of")).alias("as_of"), "profile_id",
                           score.alias("previous"), none.alias("current"))
    change = F.col("ces_score") - F.col("previous_score")
    return (now.unionByName(before).where(F.col("as_of") > F.lit(dates[0]))
            .groupBy("as_of", "profile_id")
            .agg(F.sum("previous").alias("previous_score"), F.sum("current").alias("ces_score"))
            .withColumns({"score_change": change, "cooling": change < 0}))


def purchase_attribution(tables: SourceTables, params: SegmentParams, days: int = 90) -> DataFrame:
    """Each order with its buyer's last engagement event on the order's day or up to ``days`` before.

    Events and orders are first reduced to one row per member and day, so the
    window that looks back from an order never holds more than a member's days.
    On one day the event of the highest weight wins, then the first by name.
    """
    orders = stored(current_orders(tables.orders).select(
        "order_number", "profile_id", "current_total_price", utc_date(F.col("processed_at"), tables.spark).alias("day")), "orders")
    last = F.struct(F.col("event_date"), F.col("event_name"))
    events = (event_log(tables, params, start=ALL_DATES, counted=True).groupBy("profile_id", "event_date")
              .agg(F.min(F.struct((-F.col("weight")).alias("order"), "event_name"))["event_name"].alias("event_name"))
              .select("profile_id", F.col("event_date").alias("day"), last.alias("event")))
    bought = orders.where("profile_id IS NOT NULL AND day IS NOT NULL").select("profile_id", "day").distinct()
    by_day = Window.partitionBy("profile_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    credit = (events.unionByName(bought.withColumn("bought", F.lit(True)), allowMissingColumns=True)
              .withColumn("event", F.max("event").over(by_day))
              .where(F.col("bought") & (F.col("event.event_date") >= F.date_sub("day", days)))
              .select("profile_id", "day", "event.event_name", "event.event_date"))
    return (orders.withColumn("current_total_price", F.col("current_total_price").cast("double"))
            .join(credit, ["profile_id", "day"], "left")
            .select("order_number", "profile_id", "current_total_price", "event_name", "event_date"))


def cltv_backtest(tables: SourceTables, params: SegmentParams, split: dt.datetime, end: dt.datetime) -> DataFrame:
    """Lifetime value predicted from the orders before ``split`` beside the revenue from then to ``end``."""
    orders = clean_orders(tables.orders)
    early = orders.where(F.col("processed_at") < F.lit(split))
    later = orders.where((F.col("processed_at") >= F.lit(split)) & (F.col("processed_at") < F.lit(end)))
    predicted = with_value(buyer_facts(tables.with_(orders=early), params)[0], params).select("profile_id", "predicted_cltv")
    revenue = later.groupBy("profile_id").agg(F.sum("current_total_price").alias("revenue"))
    actual = F.coalesce(F.col("revenue"), F.lit(0))
    return predicted.join(revenue, "profile_id", "left").select(
        "profile_id", "predicted_cltv", actual.cast("double").alias("actual_revenue"),
        F.round(F.col("predicted_cltv").cast("decimal(24,2)") - actual, 2).cast("double").alias("prediction_error"))


def segment_history(tables: SourceTables, params: SegmentParams) -> DataFrame:
    """Since when each buyer has been in a lifecycle segment, had the segments been refreshed at every month's end.

    One row per buyer and unbroken run of months with one segment. A month knows the
    orders loaded up to its end, and its clock and cuts come from these; months without
    loads are skipped. Orders without a load time count from the first month on.

    Orders are totalled by buyer and month once. Running totals over the months then
    serve all of them at a time.
    """
    schema = "profile_id bigint, macro_segment string, valid_from date, valid_to date"
    orders = clean_orders(tables.orders, keep=("ingested_at",))
    totals = stored(totals_by_period(orders, F.last_day(utc_date(F.col("ingested_at"), tables.spark))), "monthly-totals")
    months = [row["period"] for row in totals.where("period IS NOT NULL").select("period").distinct().collect()]
    if not months:
        return tables.spark.createDataFrame([], schema)
    groups = stored(totals_as_of(totals, months), "running-totals")
    settings = settings_table(tables.spark, "period", dict.fromkeys(months, params.with_(analysis_ts=None)), "date")
    segments = grouped_order_side(groups, settings, "period").select("profile_id", "macro_segment", F.col("period").alias("month"))
    in_order = Window.partitionBy("profile_id").orderBy("month")
    changed = ~F.lag("macro_segment").over(in_order).eqNullSafe(F.col("macro_segment"))
    return (segments.withColumn("changed", changed.cast("int"))
            .withColumn("run", F.sum("changed").over(in_order))
            .groupBy("profile_id", "run", "macro_segment")
            .agg(F.min("month").alias("valid_from"), F.max("month").alias("valid_to"))
            .drop("run"))


def cohort_value(tables: SourceTables) -> DataFrame:
    """How each month's new buyers develop: who still orders, and what a buyer has brought in so far.

    One row per month of first orders and month since then, up to the latest order of
    anyone, whether or not the cohort ordered in it. Orders count in their latest version.
    The value quantiles cover all buyers of a cohort, those who stopped ordering included.
    """
    orders = current_orders(tables.orders).where("processed_at IS NOT NULL")
    month = F.trunc(utc_date(F.col("processed_at"), tables.spark), "month")
    totals = stored(totals_by_period(orders, month), "monthly-totals")
    first, last = totals.agg(F.min("period"), F.max("period")).first()
    if first is None:
        return tables.spark.createDataFrame([], "cohort_month date, months_since int, buyers bigint, active_buyers bigint, revenue double, "
                                                "value_low double, value_median double, value_high double")
    months = [dt.date(n // 12, n % 12 + 1, 1) for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    buyers = totals.where("profile_id IS NOT NULL")
    cohort = F.trunc(utc_date(F.col("first_purchase_date"), tables.spark), "month").alias("cohort_month")
    running = totals_as_of(buyers, months).select(cohort, "period", F.col("revenue_exact").cast("double").alias("value"))

    began = buyers.withColumn("first_purchase_date", F.min("first_purchase_date").over(Window.partitionBy("profile_id")))
    ordered = began.groupBy(cohort, "period").agg(F.count(F.lit(1)).alias("active"), F.sum("revenue_exact").alias("revenue"))
    key = ["cohort_month", "period"]
    values = quantiles_by(running, key, ["value"], {"low": 0.25, "median": 0.5, "high": 0.75})
    return (running.groupBy(*key).agg(F.count(F.lit(1)).alias("buyers")).join(values, key).join(ordered, key, "left")
            .select("cohort_month", F.round(F.months_between("period", "cohort_month")).cast("int").alias("months_since"), "buyers",
                    F.coalesce("active", F.lit(0)).alias("active_buyers"), F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
                    "value_low", "value_median", "value_high"))
