"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["member_profile", "shop_order", "post_like", "post_comment", "push_out", "contest_entry",
          "profile_activity", "post_asset", "community_post", "wallet_transaction", "tenant_setting"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (float, Decimal)):
        return round(float(value), places) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def norm_rows(rows, places: int = 6):
    out = [tuple(norm(v, places) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, con, sql: str, places: int = 6):
    expected = con.execute(sql).fetchall()
    got = spark_rows(spark_df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    a, b = norm_rows(got, places), norm_rows(expected, places)
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
