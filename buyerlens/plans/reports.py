"""Reports over the segmentation: mixes, distributions, back-filled scores,
settings what-if and resolved tenant parameters.

All are aggregates over per-buyer or per-(profile, event) results; sums of
money are exact decimal sums reported as doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ..functions import labels as L
from ..operators import engagement as E
from ..operators import events as EV
from ..operators.persona import merge_engagement, with_persona
from ..operators.rollup import order_groups
from ..params import DEFAULT_WEIGHTS, SegmentParams, all_settings_params, params_from_settings
from ..session import stored
from ..sources.orders import clean_orders
from ..sources.tables import SourceTables
from .grouped import grouped_order_side, grouped_scores, settings_table, weight_table


def segment_mix(buyers: DataFrame) -> DataFrame:
    """Buyers and exact revenue per macro segment."""
    return buyers.groupBy("macro_segment").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("revenue_exact").cast("double").alias("total_revenue"))


def persona_distribution(customers: DataFrame) -> DataFrame:
    """Buyers per (persona, engagement level) pair."""
    return customers.groupBy("persona_overlay", "engagement_level").agg(F.count(F.lit(1)).alias("buyers"))


def segment_size(customers: DataFrame) -> DataFrame:
    """Buyers, revenue, predicted value and champions per segment name."""
    return customers.groupBy("name_of_segment").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum(F.col("total_revenue").cast("decimal(30,4)")).cast("double").alias("total_revenue"),
        F.sum(F.col("predicted_cltv").cast("decimal(30,2)")).cast("double").alias("predicted_cltv_sum"),
        F.count_if(F.col("persona_overlay") == L.CHAMPIONS).alias("champions"))


def event_mix(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Events, distinct members and exact score sum per event name.

    Built on the per-(profile, event name) aggregate, so the distinct count is
    a plain count of pairs: no distinct aggregation over raw events.
    """
    pairs = E.pair_scores(events, as_of)
    return pairs.groupBy("event_name").agg(
        F.sum("event_count").alias("events"),
        F.count(F.lit(1)).alias("profiles"),
        F.sum("score").cast("double").alias("score_sum"))


def engagement_backfill(tables: SourceTables, params: SegmentParams, dates: list[dt.date]) -> DataFrame:
    """Engagement scores as they were at each date, in one pass over the activity.

    Each event is fanned out (a generator, no join) to the dates whose window
    holds it, then scored per (date, profile, event name); min and max are
    per date (one small grouped read) and the scaling is one projection.
    Profile attributes are their current values.
    """
    dates = sorted(set(dates))
    if not dates:
        return tables.spark.createDataFrame([], "as_of date, profile_id bigint, ces_score bigint, engagement_level string")
    span_start = dates[0] - dt.timedelta(days=params.window_days)
    events = EV.event_log(tables, params.with_(as_of=dates[-1]), through=dates[-1], start=span_start, counted=True)
    candidates = F.array(*[F.lit(d) for d in dates])
    in_window = F.filter(candidates, lambda a: (F.col("event_date") <= a)
                         & (F.col("event_date") >= F.date_sub(a, params.window_days)))
    fanned = events.withColumn("as_of", F.explode(in_window))
    raw = stored(E.raw_scores(fanned, "as_of", keys=("as_of",)), "raw-scores")
    ranges = {r["as_of"]: (r["lo"], r["hi"]) for r in
              raw.groupBy("as_of").agg(F.min("raw_score").alias("lo"), F.max("raw_score").alias("hi")).collect()}
    return E.scale_scores_by(raw, "as_of", ranges)


def settings_what_if(tables: SourceTables, as_of: dt.date | None = None) -> DataFrame:
    """Buyers per (version, macro segment, persona) under every stored settings version.

    Activity is aggregated per (profile, event name) and orders per buyer once. These
    rows are then weighted, cut and labelled under all versions at a time.
    """
    versions = all_settings_params(tables.settings, as_of=as_of)
    if not versions:
        return tables.spark.createDataFrame([], "version bigint, macro_segment string, persona_overlay string, buyers bigint")
    runs = {params.version: params for params in versions}
    events = EV.event_log(tables, versions[-1], counted=True)
    pairs = E.pair_scores(events, versions[-1].effective_as_of())
    scores = grouped_scores(pairs, weight_table(tables.spark, "version", runs, "bigint"), "version")

    groups = stored(order_groups(clean_orders(tables.orders)), "order-groups")
    of_versions = groups.withColumn("version", F.explode(F.array(*[F.lit(version).cast("bigint") for version in runs])))
    buyers = grouped_order_side(of_versions, settings_table(tables.spark, "version", runs, "bigint"), "version")
    customers = with_persona(merge_engagement(buyers, scores, "version"))
    return customers.groupBy("version", "macro_segment", "persona_overlay").agg(F.count(F.lit(1)).alias("buyers"))


TENANT_PARAMS_SCHEMA = (
    "weight_key string, weight double, tenant_id string, version bigint, expected_cycle_days int, "
    "bottom_percentile double, top_percentile double, vip_purchase_min int, expected_lifespan_years int, "
    "revenue_high_override double, revenue_low_override double"
)


def tenant_params(settings: DataFrame) -> DataFrame:
    """The latest settings version with the full weight of every engagement key.

    Fails when a required setting is missing.
    """
    p = params_from_settings(settings)
    rows = [(key, float(p.weight(key)), p.tenant_id, p.version, p.expected_cycle_days, p.bottom_percentile,
             p.top_percentile, p.vip_purchase_min, p.expected_lifespan_years, p.revenue_high_override,
             p.revenue_low_override) for key in DEFAULT_WEIGHTS]
    return settings.sparkSession.createDataFrame(rows, TENANT_PARAMS_SCHEMA)
