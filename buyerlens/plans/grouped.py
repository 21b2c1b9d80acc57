"""Several segmentation runs side by side: one per tenant, settings version or date.

Runs differ in their settings, their clock, their quantile cuts and their score range. Here
these are columns of a small table with one row per run, joined by the run's key, instead
of literals of a plan per run. So any number of runs takes the same Spark jobs as one.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import engagement as E
from ..operators import rfm as R
from ..operators.events import RULES, WEIGHT_TYPE
from ..operators.group_quantiles import quantiles_by
from ..operators.rollup import buyers_from_groups, to_micros
from ..operators.value import with_value
from ..params import SegmentParams
from ..session import stored

_SETTINGS = {"expected_cycle_days": "int", "bottom_percentile": "double", "top_percentile": "double", "vip_purchase_min": "int",
             "expected_lifespan_years": "int", "revenue_high_override": "double", "revenue_low_override": "double"}


def settings_table(spark: SparkSession, key: str, runs: Mapping[object, SegmentParams], key_type: str) -> DataFrame:
    """One row per run with its settings; ``run_clock`` is the pinned analysis time in microseconds, if any.

    Like the other tables with a row per run it is stored, so that Spark knows its size when it joins it.
    """
    rows = [(name, *[getattr(p, c) for c in _SETTINGS], to_micros(p.analysis_ts) if p.analysis_ts else None, p.effective_as_of(), p.window_start())
            for name, p in runs.items()]
    columns = ", ".join(f"{name} {kind}" for name, kind in _SETTINGS.items())
    return stored(spark.createDataFrame(rows, f"{key} {key_type}, {columns}, run_clock bigint, as_of date, window_start date").coalesce(1), "run-settings")


def weight_table(spark: SparkSession, key: str, runs: Mapping[object, SegmentParams], key_type: str) -> DataFrame:
    """The weight of every event name in every run."""
    rows = [(name, rule.name, p.weight(rule.weight_key)) for name, p in runs.items() for rule in RULES]
    weights = spark.createDataFrame(rows, f"{key} {key_type}, event_name string, weight double")
    return stored(weights.withColumn("weight", F.col("weight").cast(WEIGHT_TYPE)).coalesce(1), "run-weights")


def grouped_order_side(groups: DataFrame, settings: DataFrame, key: str) -> DataFrame:
    """Segments, value and tier bounds of every buyer in every run.

    ``groups`` holds each run's totals per profile (null included, as guests move the
    clock). The result keeps ``revenue_exact`` and the columns of the settings.
    """
    own = SimpleNamespace(**{name: F.col(name) for name in _SETTINGS})
    latest = groups.groupBy(key).agg(F.unix_micros(F.max("last_purchase_date")).alias("latest"))
    clocks = stored(settings.join(latest, key).withColumn("run_clock", F.coalesce("run_clock", "latest")).drop("latest"), "run-clocks")
    buyers = buyers_from_groups(groups.join(clocks, key), F.col("run_clock"))
    sources = {"frequency": "frequency", "recency_days": "recency", "total_revenue": "revenue"}
    found = quantiles_by(buyers, [key], list(sources), {"low": own.bottom_percentile, "high": own.top_percentile}, clocks.select(key, "bottom_percentile", "top_percentile"))
    renamed = [F.col(f"{column}_{end}").alias(f"cut_{name}_{end}") for column, name in sources.items() for end in ("low", "high")]
    cuts_table = stored(found.select(key, *renamed), "run-cuts")

    quantile = {c: F.col(f"cut_{c}") for c in R.CUT_COLUMNS}
    effective = {**quantile, "revenue_high": F.coalesce(own.revenue_high_override, quantile["revenue_high"]),
                 "revenue_low": F.coalesce(own.revenue_low_override, quantile["revenue_low"])}
    cuts = R.RfmCuts(quantile, effective, {c: F.coalesce(F.rint(x), F.lit(0)).cast("bigint") for c, x in quantile.items()})
    labelled = R.with_segments(R.with_tiers(buyers.join(cuts_table, key), cuts), own)
    return R.with_tier_bounds(with_value(labelled, own), cuts)


def grouped_scores(pairs: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """Engagement score and level of every scored profile in every run.

    ``pairs`` are counts per profile and event name, of each run or shared by all.
    """
    shared = [c for c in (key, "event_name") if c in pairs.columns]
    score = F.col("weight") * E.frequency_boost(F.col("event_count")) * F.col("mult_sum")
    raw = pairs.drop("weight", "score").join(weights, shared).groupBy(key, "profile_id").agg(F.sum(score).cast(E.RAW_TYPE).alias("raw_score"))
    return E.scale_scores_within(stored(raw, "raw-scores"), key)
