"""The repurchase forecast: accuracy on what followed, and blindness to it."""

import datetime as dt

from pyspark.sql import functions as F

from buyerlens.plans.repurchase import repurchase_forecast
from buyerlens.sources.orders import clean_orders
from buyerlens.sources.tables import load_tables

CUT = dt.date(2026, 11, 1)


def _forecast(tables):
    return {r["profile_id"]: r["purchase_probability"] for r in repurchase_forecast(tables, CUT).collect()}


def test_beats_the_mean_and_reads_nothing_later(spark, sf001):
    tables = load_tables(spark, sf001)
    forecast = _forecast(tables)
    orders = clean_orders(tables.orders)
    later = orders.where((F.col("processed_at") >= "2026-11-01") & (F.col("processed_at") < "2026-12-31"))
    bought = {r["profile_id"] for r in later.select("profile_id").distinct().collect()}
    share = sum(p in bought for p in forecast) / len(forecast)
    error = sum((chance - (p in bought)) ** 2 for p, chance in forecast.items()) / len(forecast)
    assert all(0 <= chance <= 1 for chance in forecast.values())
    assert error <= 0.85 * share * (1 - share)

    known = tables.orders.where((F.col("ingested_at") < "2026-11-01") & (F.substring("processed_at", 1, 10) < "2026-11-02")).repartition(5, "id")
    again = _forecast(tables.with_(orders=known))
    assert again.keys() == forecast.keys()
    assert all(abs(again[p] - chance) < 0.001 for p, chance in forecast.items())


def test_without_history(spark, sf001):
    tables = load_tables(spark, sf001)
    assert _forecast(tables.with_(orders=tables.orders.limit(0))) == {}
    row = tables.orders.limit(1).withColumns({
        "profile_id": F.lit(7).cast("bigint"), "processed_at": F.lit("2026-10-20 10:00:00"), "ingested_at": F.lit("2026-10-21").cast("timestamp")})
    assert _forecast(tables.with_(orders=row)) == {7: 0.5}
    older = row.withColumns({"processed_at": F.lit("2026-03-20 10:00:00"), "profile_id": F.lit(8).cast("bigint")})
    assert all(0 <= chance <= 1 for chance in _forecast(tables.with_(orders=row.union(older.select(row.columns)))).values())
