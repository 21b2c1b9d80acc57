"""The history of segments equals refreshing at each month's end."""

from pyspark.sql import functions as F

from buyerlens.params import sample_params
from buyerlens.plans.customer_360 import order_side
from buyerlens.plans.insights import segment_history
from buyerlens.sources.tables import load_tables

from .jobs_run import jobs_of


def test_each_month_equals_its_own_refresh(spark, data_dir):
    tables, params = load_tables(spark, f"{data_dir}/sf0.001"), sample_params()
    orders = tables.orders.where("ingested_at >= '2026-07-01'")
    tables = tables.with_(orders=orders)
    history = segment_history(tables, params).toPandas()
    assert not history.duplicated(["profile_id", "valid_from"]).any()
    months = sorted(set(history.valid_from) | set(history.valid_to))
    for month in (months[0], months[len(months) // 2], months[-1]):
        loaded = orders.where(F.to_date("ingested_at") <= F.lit(month))
        expected = {(r.profile_id, r.macro_segment) for r in order_side(tables.with_(orders=loaded), params).buyers.collect()}
        valid = history[(history.valid_from <= month) & (month <= history.valid_to)]
        assert set(zip(valid.profile_id, valid.macro_segment)) == expected
    for _, runs in history.sort_values("valid_from").groupby("profile_id"):
        assert all(a != b for a, b in zip(runs.macro_segment, runs.macro_segment[1:]))
        assert runs.valid_to.iloc[-1] == months[-1]


def test_more_months_take_no_more_jobs(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.001")

    def run(since):
        some = tables.with_(orders=tables.orders.where(F.col("ingested_at") >= since))
        return jobs_of(spark, lambda: segment_history(some, sample_params()).collect())
    assert run("2021-01-01") <= run("2026-11-01")


def test_no_orders(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    assert segment_history(tables.with_(orders=tables.orders.where("false")), sample_params()).count() == 0
