"""The customer 360 plan: one row per buyer with all segmentation columns.

Plan shape at scale: the orders are scanned once (four columns) and
aggregated by ``profile_id`` with map-side combining; the per-buyer result is
kept and reused for the analysis time, the six cuts (exact, distributed) and
the labels. The activity tables are scanned once each and aggregated by
(profile, event name) and then by profile. The two per-profile results meet
in one left join on ``profile_id``; everything else is a projection.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..operators import engagement as E
from ..operators import events as EV
from ..operators import rfm as R
from ..operators.persona import merge_engagement, with_persona
from ..operators.rollup import buyers_from_groups, latest_micros, order_groups, to_micros
from ..operators.value import with_value
from ..params import SegmentParams
from ..session import stored
from ..sources.orders import clean_orders
from ..sources.tables import SourceTables

OUTPUT_COLUMNS = [
    "profile_id", "first_purchase_date", "last_purchase_date", "frequency", "total_revenue",
    "recency_days", "lifespan", "audience_type", "f_tier", "m_tier", "r_tier", "macro_segment",
    "purchase_tier", "historical_cltv", "aov", "predicted_cltv", "name_of_segment", "ces_score",
    "engagement_level", "persona_overlay", "frequency_min", "frequency_max", "monetary_min",
    "monetary_max", "recency_min", "recency_max", "ces_min", "ces_max",
]

OUTPUT_SCHEMA = (
    "profile_id bigint, first_purchase_date timestamp, last_purchase_date timestamp, frequency bigint, "
    "total_revenue double, recency_days bigint, lifespan bigint, audience_type string, f_tier string, "
    "m_tier string, r_tier string, macro_segment string, purchase_tier string, historical_cltv double, "
    "aov double, predicted_cltv double, name_of_segment string, ces_score bigint, engagement_level string, "
    "persona_overlay string, frequency_min bigint, frequency_max bigint, monetary_min bigint, "
    "monetary_max bigint, recency_min bigint, recency_max bigint, ces_min bigint, ces_max bigint"
)


@dataclass
class OrderSide:
    """Per-buyer order facts plus the population cuts they were labelled with."""

    buyers: DataFrame
    cuts: R.RfmCuts
    analysis_micros: int | None


def buyer_facts(tables: SourceTables, params: SegmentParams, totals: DataFrame | None = None) -> tuple[DataFrame, int | None]:
    """Per-buyer rollup with recency and lifespan, and the analysis time it used.

    ``totals`` are those of all orders, kept from earlier runs; without them the orders are read.
    """
    groups = stored(order_groups(clean_orders(tables.orders)) if totals is None else totals, "order-groups")
    analysis = to_micros(params.analysis_ts) if params.analysis_ts is not None else latest_micros(groups)
    return buyers_from_groups(groups, analysis), analysis


def order_side(tables: SourceTables, params: SegmentParams, totals: DataFrame | None = None) -> OrderSide:
    """Rollup, recency, cuts, tiers, segments and value for every buyer."""
    buyers, analysis = buyer_facts(tables, params, totals)
    cuts = R.compute_cuts(buyers, params)
    labelled = R.with_segments(R.with_tiers(buyers, cuts), params)
    return OrderSide(with_value(labelled, params), cuts, analysis)


def engagement_side(tables: SourceTables, params: SegmentParams) -> DataFrame:
    """Engagement score and level of every scored profile."""
    events = EV.event_log(tables, params, counted=True)
    return E.engagement_scores(events, params.effective_as_of())


def customer_360(tables: SourceTables, params: SegmentParams, totals: DataFrame | None = None) -> DataFrame:
    """The 28-column segment row of every buyer (non-null profile_id of the orders).

    Order totals kept from earlier runs spare reading the orders again.

    The order side (analysis time, cuts) and the engagement side (score range)
    each read a few scalars; they are independent, so their jobs are submitted
    from two threads and share the cluster instead of running one after the other.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        side_job = pool.submit(order_side, tables, params, totals)
        scores_job = pool.submit(engagement_side, tables, params)
        side, scores = side_job.result(), scores_job.result()
    merged = with_persona(merge_engagement(side.buyers, scores))
    return R.with_tier_bounds(merged, side.cuts).select(*OUTPUT_COLUMNS)


def empty_customer_360(spark) -> DataFrame:
    return spark.createDataFrame([], OUTPUT_SCHEMA)
