"""Reports without a SQL statement, checked against a direct recomputation."""

import pytest
from pyspark.sql import functions as F

from buyerlens.operators import engagement as E
from buyerlens.operators import events as EV
from buyerlens.params import all_settings_params, sample_params
from buyerlens.plans import jobs
from buyerlens.plans.customer_360 import customer_360
from buyerlens.sources.tables import load_tables

from .compare import norm_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(df):
    return norm_rows(spark_rows(df))


def test_backfill_equals_one_run_per_date(spark, folder):
    """The one-pass fan-out equals scoring each month end on its own."""
    tables = load_tables(spark, folder)
    got = jobs.engagement_backfill(spark, folder)
    for day in jobs.BACKFILL_DATES:
        params = sample_params(as_of=day)
        raw = E.raw_scores(EV.event_log(tables, params, through=day), day)
        lo, hi = E.score_range(raw)
        expected = E.scale_scores(raw, lo, hi)
        assert rows(got.where(F.col("as_of") == day).drop("as_of")) == rows(expected), day


def test_what_if_equals_full_run_per_version(spark, folder):
    """Re-weighting shared pair aggregates equals a full customer_360 per settings version."""
    tables = load_tables(spark, folder)
    got = jobs.settings_what_if(spark, folder)
    versions = all_settings_params(tables.settings, as_of=sample_params().as_of)
    assert versions
    buyers = tables.orders.where("profile_id IS NOT NULL").select("profile_id").distinct().count()
    for params in versions:
        full = customer_360(tables, params).groupBy("macro_segment", "persona_overlay").count()
        mine = got.where(F.col("version") == params.version).select("macro_segment", "persona_overlay", "buyers")
        assert rows(mine) == rows(full), params.version
        assert mine.agg(F.sum("buyers")).first()[0] == buyers


def test_approx_cuts_within_stated_rank_error(spark, folder):
    from buyerlens.operators.quantiles import DEFAULT_ACCURACY
    from buyerlens.operators.rollup import RFM_COLUMNS
    from buyerlens.plans.customer_360 import buyer_facts

    cuts = jobs.rfm_cuts_approx(spark, folder).first()
    buyers = buyer_facts(load_tables(spark, folder), sample_params())[0].select(*RFM_COLUMNS).cache()
    for column, prefix in (("frequency", "frequency"), ("recency_days", "recency"), ("total_revenue", "revenue")):
        values = buyers.where(F.col(column).isNotNull())
        n = values.count()
        for side, p in (("low", 0.25), ("high", 0.75)):
            v = cuts[f"{prefix}_{side}"]
            below = values.where(F.col(column) < v).count()
            upto = values.where(F.col(column) <= v).count()
            slack = n / DEFAULT_ACCURACY + 1
            # Some rank held by the value lies within the error of the target rank p * n.
            assert below - slack <= p * n <= upto + slack, (column, side)
