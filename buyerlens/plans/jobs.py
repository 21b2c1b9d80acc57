"""Ready-made jobs: each takes a Spark session and the folder holding the tenant
tables, and returns the result as a DataFrame.

They run with the sample tenant parameters (cycle 30 days, percentiles 0.25
and 0.75, VIP at 5 orders, 3 years, default weights) and the engagement clock
pinned to 2026-12-31, unless the job says otherwise. They are thin: all work
lives in the operators and plans they call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import engagement as E
from ..operators import events as EV
from ..operators import rfm as R
from ..operators.persona import merge_engagement
from ..operators.quantiles import approx_quantiles
from ..operators.value import with_value
from ..operators.rollup import ROLLUP_COLUMNS, RFM_COLUMNS, analysis_time_frame, order_groups
from ..params import SegmentParams, params_from_settings, sample_params
from ..sources.orders import cap_orders, clean_orders, current_orders, extract_orders, typed_orders_output
from ..sources.tables import SourceTables, load_raw_frames, require_valid, load_tables, validation_report
from . import campaigns, insights, reports, repurchase
from .customer_360 import buyer_facts, customer_360 as build_customer_360, engagement_side, order_side

CUSTOM_WEIGHTS = {"like": 3, "ugc": 2.5, "share": 0}
OVERRIDE_HIGH, OVERRIDE_LOW = 2500.0, 0.0
BACKFILL_DATES = [dt.date(2026, 7, 31), dt.date(2026, 8, 31), dt.date(2026, 9, 30),
                  dt.date(2026, 10, 31), dt.date(2026, 11, 30), dt.date(2026, 12, 31)]

FORECAST_CUT = dt.date(2026, 11, 1)


def _tables(spark: SparkSession, sf_dir: str) -> SourceTables:
    return load_tables(spark, sf_dir)


# ---- order side -------------------------------------------------------------

def orders_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four order columns, every row, text left as text."""
    return extract_orders(_tables(spark, sf_dir).orders)


def orders_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every order row with a UTC time (or null) and a numeric price (0 when unusable)."""
    return typed_orders_output(clean_orders(_tables(spark, sf_dir).orders, "double"))


def orders_capped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 1,000 orders by id, version time and load time, cleaned."""
    return typed_orders_output(clean_orders(cap_orders(_tables(spark, sf_dir).orders, 1000), "double"))


def orders_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest version of every order."""
    return (current_orders(_tables(spark, sf_dir).orders)
            .withColumn("current_total_price", F.col("current_total_price").cast("double")))


def analysis_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest valid order time over all orders."""
    return analysis_time_frame(clean_orders(_tables(spark, sf_dir).orders))


def customer_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per buyer: first and last order time, order count, exact revenue."""
    groups = order_groups(clean_orders(_tables(spark, sf_dir).orders))
    return (groups.where(F.col("profile_id").isNotNull())
            .withColumn("total_revenue", F.col("revenue_exact").cast("double"))
            .select(*ROLLUP_COLUMNS))


def _order_side(spark, sf_dir, params: SegmentParams | None = None):
    return order_side(_tables(spark, sf_dir), params or sample_params())


def customer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rollup plus recency and lifespan in whole days up to the analysis time."""
    return buyer_facts(_tables(spark, sf_dir), sample_params())[0].select(*RFM_COLUMNS)


def rfm_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact interpolated 0.25 and 0.75 cuts of frequency, recency and revenue."""
    return R.cuts_frame(spark, _order_side(spark, sf_dir).cuts, "quantile")


def rfm_integer_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The six cuts rounded half to even (0 when null)."""
    return R.integer_cuts_frame(spark, _order_side(spark, sf_dir).cuts)


def _buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-buyer facts with audience, purchase tier and value: everything that needs no population cuts."""
    params = sample_params()
    return with_value(R.with_audience(buyer_facts(_tables(spark, sf_dir), params)[0], params), params)


def _override_params() -> SegmentParams:
    return sample_params(revenue_high_override=OVERRIDE_HIGH, revenue_low_override=OVERRIDE_LOW)


def rfm_cuts_override(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cuts with the revenue cuts fixed by the tenant (high 2500, low 0)."""
    return R.cuts_frame(spark, _order_side(spark, sf_dir, _override_params()).cuts, "effective")


def rfm_cuts_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sketch-based cuts in one pass, rank error far below 1% of buyers."""
    buyers = buyer_facts(_tables(spark, sf_dir), sample_params())[0]
    q = approx_quantiles(buyers, ["frequency", "recency_days", "total_revenue"], [0.25, 0.75])
    return q.select(
        F.col("frequency")[0].alias("frequency_low"), F.col("frequency")[1].alias("frequency_high"),
        F.col("recency_days")[0].alias("recency_low"), F.col("recency_days")[1].alias("recency_high"),
        F.col("total_revenue")[0].alias("revenue_low"), F.col("total_revenue")[1].alias("revenue_high"))


def rfm_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """High / Medium / Low on frequency, revenue and (reversed) recency."""
    return _order_side(spark, sf_dir).buyers.select("profile_id", "f_tier", "m_tier", "r_tier")


def rfm_tiers_override(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tiers with the revenue cuts fixed by the tenant."""
    return _order_side(spark, sf_dir, _override_params()).buyers.select("profile_id", "f_tier", "m_tier", "r_tier")


def audience_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _buyers(spark, sf_dir).select("profile_id", "audience_type")


def macro_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _order_side(spark, sf_dir).buyers.select("profile_id", "macro_segment")


def purchase_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _buyers(spark, sf_dir).select("profile_id", "purchase_tier")


def segment_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _order_side(spark, sf_dir).buyers.select("profile_id", "name_of_segment")


def customer_cltv(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _buyers(spark, sf_dir).select("profile_id", "historical_cltv", "aov", "predicted_cltv")


def tier_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nine reported (dimension, tier) value ranges."""
    return R.tier_bounds_frame(spark, _order_side(spark, sf_dir).cuts)


def customer_tier_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    side = _order_side(spark, sf_dir)
    return R.with_tier_bounds(side.buyers, side.cuts).select(
        "profile_id", "frequency_min", "frequency_max", "monetary_min", "monetary_max", "recency_min", "recency_max")


def segment_mix_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buyers and revenue per lifecycle segment."""
    return reports.segment_mix(_order_side(spark, sf_dir).buyers)


# ---- engagement side --------------------------------------------------------

def eligible_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return EV.eligible_profiles(_tables(spark, sf_dir).profiles)


def _rule_events(rule_name: str):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return EV.event_log_output(EV.event_log(_tables(spark, sf_dir), sample_params(), [rule_name]))

    job.__name__ = "events_" + rule_name.lower().replace(" ", "_")
    job.__doc__ = f"Events of the rule '{rule_name}' in the 90-day window, non-admin members only."
    return job


events_like = _rule_events("Like")
events_comment = _rule_events("Comment")
events_share = _rule_events("Share")
events_profile_completion = _rule_events("Complete profile")
events_contest_like = _rule_events("Contest Like")
events_contest_comment = _rule_events("Contest Comments")
events_email_click = _rule_events("Email click")
events_scratch_card = _rule_events("Scratch a card")
events_creator_post = _rule_events("Creator post")
events_poll = _rule_events("Poll")
events_survey = _rule_events("Survey")
events_quiz = _rule_events("Quiz")
events_contest_participation = _rule_events("Contest participation")
events_referral = _rule_events("Refer a friend")
events_redeem_discount = _rule_events("Redeem discount")
events_purchase_recommendation = _rule_events("Purchase from recommendation")
events_ugc = _rule_events("UGC")
events_redeem_loyalty = _rule_events("Redeem loyalty points")


def _events(spark, sf_dir, params: SegmentParams | None = None, counted: bool = False) -> DataFrame:
    return EV.event_log(_tables(spark, sf_dir), params or sample_params(), counted=counted)


def event_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All eighteen rules' events in one shape, duplicates kept."""
    return EV.event_log_output(_events(spark, sf_dir))


def event_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    return E.event_frequency(_events(spark, sf_dir, counted=True))


def event_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    params = sample_params()
    return E.event_scores(_events(spark, sf_dir, params), params.effective_as_of())


def engagement_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    params = sample_params()
    raw = E.raw_scores(_events(spark, sf_dir, params, counted=True), params.effective_as_of())
    return raw.select("profile_id", F.col("raw_score").cast("double").alias("raw_score"))


def engagement_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    params = sample_params()
    raw = E.raw_scores(_events(spark, sf_dir, params, counted=True), params.effective_as_of())
    return raw.agg(F.min("raw_score").cast("double").alias("min_score"), F.max("raw_score").cast("double").alias("max_score"))


def engagement_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """0-100 engagement score and level per engaged member, highest first."""
    params = sample_params()
    return E.sorted_scores(engagement_side(_tables(spark, sf_dir), params))


def engagement_custom_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores with tenant weights like=3, ugc=2.5, share=0 replacing the defaults."""
    params = sample_params(weight_overrides=CUSTOM_WEIGHTS)
    return E.sorted_scores(engagement_side(_tables(spark, sf_dir), params))


def event_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    params = sample_params()
    return reports.event_mix(_events(spark, sf_dir, params, counted=True), params.effective_as_of())


def engagement_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores as of each month end from July to December 2026."""
    return reports.engagement_backfill(_tables(spark, sf_dir), sample_params(), BACKFILL_DATES)


def engagement_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score changes between the month ends of the back-fill; falling scores are flagged."""
    return insights.engagement_trend(_tables(spark, sf_dir), sample_params(), BACKFILL_DATES)


def purchase_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last engagement event before each order, up to 90 days back."""
    return insights.purchase_attribution(_tables(spark, sf_dir), sample_params())


def cltv_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Value predicted at the end of 2023 beside the revenue of the three years after."""
    start, end = (dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (2024, 2027))
    return insights.cltv_backtest(_tables(spark, sf_dir), sample_params(), start, end)


def cohort_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each month's new buyers over time: how many still order and what they have brought in."""
    return insights.cohort_value(_tables(spark, sf_dir))


def segment_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Since when each buyer has been VIP, Loyal or At Risk, by month-end refreshes."""
    return insights.segment_history(_tables(spark, sf_dir), sample_params())


def campaign_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Who read and clicked each message campaign, by lifecycle segment, and what they then ordered."""
    return campaigns.campaign_results(_tables(spark, sf_dir), sample_params())


def repurchase_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each buyer orders in the two purchase cycles from 2026-11-01 on."""
    return repurchase.repurchase_forecast(_tables(spark, sf_dir), FORECAST_CUT, days=2 * sample_params().expected_cycle_days)


# ---- whole customer view ------------------------------------------------------

def customer_engagement_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables, params = _tables(spark, sf_dir), sample_params()
    merged = merge_engagement(order_side(tables, params).buyers, engagement_side(tables, params))
    return merged.select("profile_id", "ces_score", "engagement_level")


def customer_360(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 28-column segment row of every buyer."""
    return build_customer_360(_tables(spark, sf_dir), sample_params())


def personas(spark: SparkSession, sf_dir: str) -> DataFrame:
    return customer_360(spark, sf_dir).select("profile_id", "persona_overlay", "ces_min", "ces_max")


def persona_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.persona_distribution(customer_360(spark, sf_dir))


def segment_size_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.segment_size(customer_360(spark, sf_dir))


def settings_what_if(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lifecycle segment and persona split under every stored settings version."""
    return reports.settings_what_if(_tables(spark, sf_dir), as_of=sample_params().as_of)


# ---- parameters and validation ---------------------------------------------

def tenant_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current settings with the resolved weight of all 18 keys."""
    return reports.tenant_params(_tables(spark, sf_dir).settings)


def source_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Presence and usable type of every required source column; an error names the first that fails."""
    frames = load_raw_frames(spark, sf_dir)
    require_valid(frames)
    return validation_report(spark, frames)


def current_params(spark: SparkSession, sf_dir: str) -> SegmentParams:
    """Parameters of the latest settings version, with the pinned engagement clock."""
    return params_from_settings(_tables(spark, sf_dir).settings, as_of=sample_params().as_of)
