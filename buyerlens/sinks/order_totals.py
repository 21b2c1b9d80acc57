"""Order totals per buyer, kept between runs: each run adds only the orders loaded since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.parsing import DEFAULT_PRICE_TYPE
from ..operators.rollup import order_groups
from ..sources.orders import clean_orders
from .batch_totals import BatchTotals

SCHEMA = f"profile_id bigint, first_purchase_date timestamp, last_purchase_date timestamp, frequency bigint, revenue_exact {DEFAULT_PRICE_TYPE}"


def order_totals(spark: SparkSession, root: str, merge_every: int = 50) -> BatchTotals:
    """Totals with the columns of ``order_groups``, guests (a null profile) included."""
    merge = {"first_purchase_date": "min", "last_purchase_date": "max", "frequency": "sum", "revenue_exact": "sum"}
    return BatchTotals(spark, root, SCHEMA, merge, merge_every=merge_every)


def add_new_orders(totals: BatchTotals, orders: DataFrame) -> None:
    """Add the orders loaded after those that the totals hold already.

    The latest load time (in microseconds) is the number of the batch, so the totals
    themselves say where to go on. The filter reaches the scan, which skips older files.
    Orders without a load time count if they are there on the first run.
    """
    since, loaded = totals.last_batch(), F.col("ingested_at")
    new = orders if since is None else orders.where(loaded > F.timestamp_micros(F.lit(since)))
    upto = new.agg(F.unix_micros(F.max(loaded)).alias("upto")).first()["upto"]
    if upto is None:
        return
    known = loaded <= F.timestamp_micros(F.lit(upto))
    totals.add(order_groups(clean_orders(new.where(known | loaded.isNull()))), upto)
