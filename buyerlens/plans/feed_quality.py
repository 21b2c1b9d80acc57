"""Quality of the arriving feeds: rows that the segmentation would silently drop, zero or double.

Counts per feed and load day show when an export broke. Rows with a fault that somebody
should look into are copied, whole, to a quarantine; the feeds themselves stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.parsing import PRICE_PATTERN, parse_order_time
from ..functions.timefn import utc_date
from ..session import stored

FEEDS = ("shop_order", "post_like", "post_comment", "push_out", "contest_entry", "profile_activity", "post_asset", "community_post",
         "wallet_transaction")
# Faults that put a row into quarantine. A row without a profile is ordinary: guests order too.
FAULTS = ("unknown_profile", "no_time", "bad_price")


def _checks(name: str, feed: DataFrame) -> dict[str, Column]:
    if name != "shop_order":
        return {"no_time": F.col("created_at").isNull(), "bad_price": F.lit(False)}
    price = F.col("current_total_price").cast("string")
    return {"no_time": parse_order_time("processed_at", feed.schema["processed_at"].dataType).isNull(),
            "bad_price": price.isNull() | ~price.rlike(PRICE_PATTERN)}


def unknown_profiles(feeds: Iterable[DataFrame], members: DataFrame) -> DataFrame:
    """The profile ids, as ``stranger``, that stand in the feeds but belong to no member."""
    owners = reduce(DataFrame.union, [feed.select(F.col("profile_id").alias("stranger")) for feed in feeds]).where("stranger IS NOT NULL").distinct()
    return owners.join(members.select(F.col("id").alias("stranger")), "stranger", "left_anti")


def checked_feed(name: str, feed: DataFrame, strangers: DataFrame, kept: Column) -> DataFrame:
    """``kept`` of each of the feed's rows, with its load date and a flag for each finding."""
    rows = feed.select(kept, F.col("profile_id").alias("owner"), utc_date(F.col("ingested_at"), feed.sparkSession).alias("load_date"),
                       F.col("profile_id").isNull().alias("no_profile"), *[check.alias(fault) for fault, check in _checks(name, feed).items()])
    known = rows.join(strangers, F.col("owner") == F.col("stranger"), "left")
    return known.withColumn("unknown_profile", F.col("stranger").isNotNull()).drop("owner", "stranger")


def feed_quality(frames: Mapping[str, DataFrame], quarantine: str) -> DataFrame:
    """Rows, copies and faults per feed and load day; faulty rows go to ``{quarantine}/{feed}`` with the names of their faults.

    ``copies`` are rows beyond the first that are equal in every column. The other counts
    include copies, and a row may be in several.
    """
    flags = ("no_profile", *FAULTS)
    # Only ids meet the members. There are few strangers as a rule, so that the rows need not be shuffled to find theirs.
    strangers = stored(unknown_profiles([frames[name] for name in FEEDS], frames["member_profile"]), "unknown-profiles")
    parts = []
    for name in FEEDS:
        feed, row = frames[name], F.struct(*frames[name].columns)
        faults = F.array_compact(F.array(*[F.when(F.col(fault), F.lit(fault)) for fault in FAULTS]))
        checked_feed(name, feed, strangers, row.alias("row")).select("row.*", faults.alias("faults")).where(F.size("faults") > 0).write.parquet(f"{quarantine.rstrip('/')}/{name}")
        digest = F.unhex(F.sha2(F.to_json(row, {"ignoreNullFields": "false"}), 256))
        parts.append(checked_feed(name, feed, strangers, digest.alias("digest")).select(F.lit(name).alias("table_name"), "load_date", "digest", *flags))
    day = ["table_name", "load_date"]
    # Equal rows meet first, on the way to the shuffle already, so a row repeated very often makes no hot task.
    distinct = reduce(DataFrame.unionByName, parts).groupBy(*day, "digest").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(flag).alias(flag) for flag in flags])
    return distinct.groupBy(*day).agg(F.sum("n").alias("row_count"), (F.sum("n") - F.count(F.lit(1))).alias("copies"), *[F.sum(flag).alias(flag) for flag in flags])
