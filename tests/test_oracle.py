"""Every query with a plain-SQL statement of its result matches DuckDB at sf0.01."""

import pytest

from buyerlens.operators import rfm_sql as RFM
from buyerlens.plans import insights_sql as INS
from buyerlens.plans import jobs, refresh_jobs
from buyerlens.plans import reports_sql as REP
from buyerlens.plans.campaigns_sql import CAMPAIGN_RESULTS_SQL
from buyerlens.plans.feed_quality_sql import FEED_QUALITY_SQL
from buyerlens.sources import orders_sql as ORD

from .compare import assert_same, duck

CASES = {
    "orders_extract": (jobs.orders_extract, ORD.ORDERS_EXTRACT_SQL),
    "orders_clean": (jobs.orders_clean, ORD.ORDERS_CLEAN_SQL),
    "orders_capped": (jobs.orders_capped, ORD.ORDERS_CAPPED_SQL),
    "analysis_time": (jobs.analysis_time, ORD.ANALYSIS_TIME_SQL),
    "customer_rollup": (jobs.customer_rollup, RFM.CUSTOMER_ROLLUP_SQL),
    "customer_rfm": (jobs.customer_rfm, RFM.CUSTOMER_RFM_SQL),
    "rfm_cuts": (jobs.rfm_cuts, RFM.RFM_CUTS_SQL),
    "rfm_integer_cuts": (jobs.rfm_integer_cuts, RFM.RFM_INTEGER_CUTS_SQL),
    "rfm_cuts_override": (jobs.rfm_cuts_override, RFM.RFM_CUTS_OVERRIDE_SQL),
    "rfm_tiers": (jobs.rfm_tiers, RFM.RFM_TIERS_SQL),
    "rfm_tiers_override": (jobs.rfm_tiers_override, RFM.RFM_TIERS_OVERRIDE_SQL),
    "audience_types": (jobs.audience_types, RFM.AUDIENCE_TYPES_SQL),
    "macro_segments": (jobs.macro_segments, RFM.MACRO_SEGMENTS_SQL),
    "purchase_tiers": (jobs.purchase_tiers, RFM.PURCHASE_TIERS_SQL),
    "segment_names": (jobs.segment_names, RFM.SEGMENT_NAMES_SQL),
    "customer_cltv": (jobs.customer_cltv, RFM.CUSTOMER_CLTV_SQL),
    "tier_bounds": (jobs.tier_bounds, RFM.TIER_BOUNDS_SQL),
    "customer_tier_bounds": (jobs.customer_tier_bounds, RFM.CUSTOMER_TIER_BOUNDS_SQL),
    "segment_mix_summary": (jobs.segment_mix_summary, RFM.SEGMENT_MIX_SUMMARY_SQL),
    "cohort_value": (jobs.cohort_value, INS.COHORT_VALUE_SQL),
    "campaign_results": (jobs.campaign_results, CAMPAIGN_RESULTS_SQL),
    "feed_quality": (refresh_jobs.feed_quality, FEED_QUALITY_SQL),
    "tenant_params": (jobs.tenant_params, REP.TENANT_PARAMS_SQL),
    "source_validation": (jobs.source_validation, REP.SOURCE_VALIDATION_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, folder), con, sql)
