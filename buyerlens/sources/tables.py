"""Source tables: names, required columns, declared types and validation.

The segmentation reads ten tenant tables plus the settings table. Each is
addressed by a logical name; the physical name defaults to the export name
and can be remapped. Before any planning, the required columns are checked
for presence and usable types, and each table is projected to exactly the
columns the segmentation reads, so the Parquet scans only read those.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# Logical table name -> default physical table name.
PHYSICAL_NAMES: dict[str, str] = {
    "orders": "shop_order",
    "profiles": "member_profile",
    "likes": "post_like",
    "comments": "post_comment",
    "shares": "push_out",
    "contest_entries": "contest_entry",
    "activity": "profile_activity",
    "assets": "post_asset",
    "posts": "community_post",
    "wallet": "wallet_transaction",
    "settings": "tenant_setting",
}

# Kinds of column, each with the Spark types that are usable for it.
ID, TIME, PRICE, LABEL, FLAG = "id", "time", "price", "label", "flag"

# Physical table -> required column -> kind.
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    "shop_order": {"id": ID, "profile_id": ID, "processed_at": TIME, "current_total_price": PRICE},
    "member_profile": {
        "id": ID,
        "tenant_admin": FLAG,
        "name": LABEL,
        "email": LABEL,
        "photo_asset_id": ID,
        "referred_profile_id": ID,
        "created_at": TIME,
        "last_updated_at": TIME,
    },
    "post_like": {"profile_id": ID, "created_at": TIME, "external_type": LABEL},
    "post_comment": {"profile_id": ID, "created_at": TIME, "external_type": LABEL, "external_id": ID},
    "push_out": {"profile_id": ID, "created_at": TIME, "external_type": LABEL},
    "contest_entry": {"id": ID},
    "profile_activity": {"profile_id": ID, "created_at": TIME, "type": LABEL},
    "post_asset": {"profile_id": ID, "created_at": TIME},
    "community_post": {"profile_id": ID, "created_at": TIME, "post_type": LABEL},
    "wallet_transaction": {"profile_id": ID, "created_at": TIME, "state": LABEL},
}

# Columns kept for jobs on order versions and message campaigns, when present.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_order": ("order_number", "currency", "financial_status", "updated_at", "ingested_at"),
    "profile_activity": ("id", "metadata"),
}

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_TIMES = (T.TimestampType, T.TimestampNTZType, T.StringType)
_NUMBERS = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType, T.StringType)


def type_is_usable(kind: str, data_type: T.DataType) -> bool:
    """Whether a column type is usable for a column of that kind."""
    if kind == ID:
        return isinstance(data_type, _INTEGRAL)
    if kind == TIME:
        return isinstance(data_type, _TIMES)
    if kind == PRICE:
        return isinstance(data_type, _NUMBERS)
    if kind == LABEL:
        return isinstance(data_type, T.StringType)
    if kind == FLAG:
        return isinstance(data_type, T.BooleanType)
    raise ValueError(f"unknown column kind {kind}")


class SourceValidationError(ValueError):
    """A source table lacks a required column or has an unusable type."""


def validation_rows(frames: Mapping[str, DataFrame]) -> list[tuple[str, str, bool, bool]]:
    """One (table, column, present, type_ok) entry per required column."""
    out = []
    for table, required in REQUIRED_COLUMNS.items():
        frame = frames.get(table)
        types = {f.name: f.dataType for f in frame.schema.fields} if frame is not None else {}
        for column, kind in required.items():
            present = column in types
            out.append((table, column, present, present and type_is_usable(kind, types[column])))
    return out


VALIDATION_SCHEMA = "table_name string, column_name string, present boolean, type_ok boolean"


def validation_report(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """The check of every required column as a DataFrame (schema metadata only)."""
    return spark.createDataFrame(validation_rows(frames), VALIDATION_SCHEMA)


def require_valid(frames: Mapping[str, DataFrame], tables: list[str] | None = None) -> None:
    """Raise naming the first table and column that is missing or unusable."""
    for table, column, present, type_ok in validation_rows(frames):
        if tables is not None and table not in tables:
            continue
        if not present:
            raise SourceValidationError(f"table {table} lacks required column {column}")
        if not type_ok:
            kind = REQUIRED_COLUMNS[table][column]
            raise SourceValidationError(f"table {table} column {column} has an unusable type for a {kind} column")


def _declared(frame: DataFrame, table: str) -> DataFrame:
    """Project a table to its required columns with declared types."""
    cols = []
    for column, kind in REQUIRED_COLUMNS[table].items():
        data_type = frame.schema[column].dataType
        if kind == ID:
            cols.append(F.col(column).cast("bigint").alias(column))
        elif kind == TIME and isinstance(data_type, T.TimestampNTZType):
            cols.append(F.col(column).cast("timestamp").alias(column))
        else:
            cols.append(F.col(column))
    for column in OPTIONAL_COLUMNS.get(table, ()):
        if column in frame.columns:
            cols.append(F.col(column))
    return frame.select(*cols)


def declared_table(frame: DataFrame, physical_name: str) -> DataFrame:
    """Validate one table (batch or stream) and project it to its declared columns."""
    require_valid({physical_name: frame}, [physical_name])
    return _declared(frame, physical_name)


class SourceTables:
    """The tenant tables by logical name, each projected to the columns the segmentation reads.

    A table is opened and checked when it is first used, so a job touches only
    the tables it needs. ``settings`` is None where there is none.
    """

    def __init__(self, spark: SparkSession, openers: Mapping[str, Callable[[], DataFrame | None]]):
        self.spark = spark
        self._openers = dict(openers)
        self._opened: dict[str, DataFrame | None] = {}

    def __getattr__(self, name: str) -> DataFrame | None:
        if name not in PHYSICAL_NAMES:
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = self._openers[name]()
        return self._opened[name]

    def with_(self, **frames: DataFrame) -> "SourceTables":
        """The same tables with some replaced."""
        return SourceTables(self.spark, {**self._openers, **{name: partial(_same, df) for name, df in frames.items()}})


def _same(frame: DataFrame | None) -> DataFrame | None:
    return frame


def read_table(spark: SparkSession, path: str, physical_name: str, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read one table ``{path}/{name}.{fmt}``; a failed read is an error, never an empty result."""
    location = f"{path.rstrip('/')}/{physical_name}.{fmt}"
    try:
        return spark.read.format(fmt).options(**(options or {})).load(location)
    except Exception as exc:
        raise IOError(f"cannot read table {physical_name} at {location}: {exc}") from exc


def _tables(spark: SparkSession, names: Mapping[str, str] | None, read: Callable[[str], DataFrame | None]) -> SourceTables:
    def open_table(logical: str, physical: str) -> DataFrame | None:
        frame = read(physical)
        return frame if logical == "settings" else declared_table(frame, PHYSICAL_NAMES[logical])

    names = {**PHYSICAL_NAMES, **(names or {})}
    return SourceTables(spark, {logical: partial(open_table, logical, physical) for logical, physical in names.items()})


def tables_from_frames(frames: Mapping[str, DataFrame], names: Mapping[str, str] | None = None) -> SourceTables:
    """Validate raw frames (keyed by physical name), all at once, and project them to the declared columns."""
    physical = {**PHYSICAL_NAMES, **(names or {})}
    require_valid({PHYSICAL_NAMES[l]: frames.get(physical[l]) for l in PHYSICAL_NAMES if l != "settings"})
    return _tables(next(iter(frames.values())).sparkSession, names, frames.get)


def load_tables(spark: SparkSession, path: str, names: Mapping[str, str] | None = None, fmt: str = "parquet",
                options: Mapping[str, str] | None = None) -> SourceTables:
    """The tenant tables stored under one folder; ``options`` go to Spark's reader."""
    return _tables(spark, names, lambda physical: read_table(spark, path, physical, fmt, options))


def catalog_tables(spark: SparkSession, schema: str, names: Mapping[str, str] | None = None) -> SourceTables:
    """The tenant tables registered in a catalog schema, such as ``warehouse.tenant_42``."""
    return _tables(spark, names, lambda physical: spark.table(f"{schema}.{physical}"))


def load_raw_frames(spark: SparkSession, path: str, names: Mapping[str, str] | None = None,
                    fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read every tenant table as it is, keyed by physical name, for validation reports."""
    names = {**PHYSICAL_NAMES, **(names or {})}
    return {physical: read_table(spark, path, physical, fmt) for logical, physical in names.items() if logical != "settings"}
