"""A refresh over kept order totals reads new orders alone and publishes what a full run would."""

import datetime as dt

from pyspark.sql import functions as F

from buyerlens.params import sample_params
from buyerlens.plans.customer_360 import customer_360
from buyerlens.plans.refresh import segment_refresh
from buyerlens.sinks.order_totals import add_new_orders, order_totals
from buyerlens.sinks.store import SegmentStore, to_stored_columns
from buyerlens.sources.tables import load_tables

from .compare import norm_rows, spark_rows

DAY_TWO = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def test_later_runs_read_new_orders_alone(spark, data_dir, tmp_path):
    tables, params = load_tables(spark, f"{data_dir}/odd"), sample_params()
    early = F.col("ingested_at") < F.lit(DAY_TWO)
    store, totals = SegmentStore(spark, f"{tmp_path}/store"), order_totals(spark, f"{tmp_path}/totals")
    segment_refresh(tables.with_(orders=tables.orders.where(early)), store, None, params, totals=totals)
    # The orders of the first day are gone from the source, so the run cannot have read them again.
    segment_refresh(tables.with_(orders=tables.orders.where(~early)), store, None, params, totals=totals)
    expected = norm_rows(spark_rows(to_stored_columns(customer_360(tables, params))))
    assert norm_rows(spark_rows(store.read())) == expected
    # Without new orders nothing is added, and a repeated run publishes the same rows.
    segment_refresh(tables, store, None, params, totals=totals)
    assert norm_rows(spark_rows(store.read())) == expected and len(totals.batches.entries()) == 2


def test_the_load_time_filter_reaches_the_scan(spark, data_dir, tmp_path):
    orders = load_tables(spark, f"{data_dir}/odd").orders
    totals = order_totals(spark, f"{tmp_path}/totals")
    add_new_orders(totals, orders.where(F.col("ingested_at") < F.lit(DAY_TWO)))
    new = orders.where(F.col("ingested_at") > F.timestamp_micros(F.lit(totals.last_batch())))
    assert "GreaterThan(ingested_at" in new._jdf.queryExecution().executedPlan().toString()
