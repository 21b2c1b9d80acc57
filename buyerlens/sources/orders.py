"""Order extract, cleaning and the opt-in order cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.parsing import DEFAULT_PRICE_TYPE, parse_order_time, parse_price
from .tables import SourceValidationError

ORDER_COLUMNS = ("id", "profile_id", "processed_at", "current_total_price")
VERSION_COLUMNS = (*ORDER_COLUMNS, "currency", "financial_status", "updated_at")


def extract_orders(orders: DataFrame) -> DataFrame:
    """The four order columns the segmentation needs, every row, no filter.

    Raises naming the first missing column.
    """
    for column in ORDER_COLUMNS:
        if column not in orders.columns:
            raise SourceValidationError(f"table shop_order lacks required column {column}")
    return orders.select(*ORDER_COLUMNS)


def clean_orders(orders: DataFrame, price_type: str = DEFAULT_PRICE_TYPE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed order rows: time as a UTC timestamp, price as an exact decimal.

    Nothing is removed, merged or de-duplicated; unusable times become null
    and unusable prices 0. The price is a decimal so that sums are exact; take
    ``double`` to report single prices of any size. Columns named in ``keep``
    follow unchanged.
    """
    extract_orders(orders)
    schema = orders.schema
    return orders.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("profile_id").cast("bigint").alias("profile_id"),
        parse_order_time("processed_at", schema["processed_at"].dataType).alias("processed_at"),
        parse_price("current_total_price", schema["current_total_price"].dataType, price_type).alias("current_total_price"),
        *keep,
    )


def current_orders(orders: DataFrame, columns: tuple[str, ...] = VERSION_COLUMNS) -> DataFrame:
    """One row per order number: its latest version, with time and price parsed.

    Edits, refunds and repeated exports of an order are thus counted once. Each
    partition keeps one version per order before the shuffle. For that it sorts them, so
    name only the ``columns`` that are needed; time and price are among them always.
    """
    latest = (orders.groupBy("order_number").agg(F.max_by(F.struct(*columns), "updated_at").alias("version"))
              .select("order_number", "version.*"))
    types = orders.schema
    return latest.withColumns({
        "processed_at": parse_order_time("processed_at", types["processed_at"].dataType),
        "current_total_price": parse_price("current_total_price", types["current_total_price"].dataType),
    })


def cap_orders(orders: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` orders by id (nulls last), then version time, then load time.

    Planned as a distributed top-k (each partition keeps its best ``limit``
    rows), so no full sort happens.
    """
    keys = [F.col("id").asc_nulls_last()]
    for column in ("updated_at", "ingested_at"):
        if column in orders.columns:
            keys.append(F.col(column).asc_nulls_last())
    return orders.orderBy(*keys).limit(limit)


def typed_orders_output(clean: DataFrame) -> DataFrame:
    """Cleaned orders as reported: the price as a double."""
    return clean.select("id", "profile_id", "processed_at",
                        F.col("current_total_price").cast("double").alias("current_total_price"))
