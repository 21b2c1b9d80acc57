"""Column expressions that turn raw order text into typed values.

Each row is parsed on its own with built-in, codegen'd expressions: a strict
pattern check first, then Spark's own ``try_cast``. Anything that does not
match the pattern becomes null (time) or zero (price), never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# Order time written 'YYYY-MM-DD HH:MM:SS' or with 'T', optional fraction,
# optional 'Z' or '+HH:MM'/'-HH:MM' offset; year 0000 is not a calendar year.
ORDER_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# A finite decimal number with an optional minus and '.' as the decimal point.
PRICE_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Exact for prices below 10**26 with up to twelve decimal places, and for their sums.
DEFAULT_PRICE_TYPE = "decimal(38,12)"


def parse_order_time(col: Column | str, data_type: T.DataType | None = None) -> Column:
    """Order time as a UTC timestamp; null for anything that is not a real date and time.

    Text without an offset is read as UTC whatever the session time zone is.
    Already-typed timestamps pass through.
    """
    col = F.col(col) if isinstance(col, str) else col
    if data_type is not None and isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return col.cast("timestamp")
    text = col.cast("string")
    zoned = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ORDER_TIME_PATTERN), zoned.try_cast("timestamp"))


def parse_price(col: Column | str, data_type: T.DataType | None = None, price_type: str = DEFAULT_PRICE_TYPE) -> Column:
    """Price as a number; 0 for null, empty, NaN, comma decimals and any other text.

    Negative prices stay. Numeric inputs are cast; NaN and infinities become 0. The type
    is an exact decimal for sums, or ``double`` to keep the value of any finite number.
    """
    col = F.col(col) if isinstance(col, str) else col
    if data_type is not None and not isinstance(data_type, T.StringType):
        parsed = col.try_cast(price_type)
    else:
        text = col.cast("string")
        parsed = F.when(text.rlike(PRICE_PATTERN), text.try_cast(price_type))
    if price_type == "double":
        parsed = F.when(F.abs(parsed) < float("inf"), parsed)
    return F.coalesce(parsed, F.lit(0).cast(price_type))
