"""Engagement scoring: event scores, raw score per profile, 0-100 score and level.

The raw score of a profile is the sum over its events of
``weight x recency_mult x boost(count of that event name)``. Because the
boost depends only on the per-(profile, event name) count, the sum is
regrouped as ``weight x boost(count) x sum(recency_mult)`` per pair: one
partial-aggregated ``groupBy`` instead of a window over every event, so a
member with a third of all activity costs one partial row per partition.
All arithmetic is exact decimal, so ties never depend on summation order.

The global minimum and maximum are two scalars read once; the 0-100 score is
then a projection with literals, no cross join.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import stored
from ..functions.labels import LEVEL_RANGES

MULT_TYPE = "decimal(2,1)"
COUNT_TYPE = "decimal(14,1)"  # with a weight and a boost, products still fit 38 digits unrounded
RAW_TYPE = "decimal(32,14)"

# Recency multiplier by event age in days (first match): <=3, <=14, <=30, <=90, else.
RECENCY_BANDS = [(3, "1.5"), (14, "1.2"), (30, "1.0"), (90, "0.7")]
RECENCY_FLOOR = "0.4"
# Frequency boost by count of the same event (first match): 1, 2-3, 4-7, 8-15, else.
BOOST_BANDS = [(1, "1.0"), (3, "1.2"), (7, "1.4"), (15, "1.6")]
BOOST_TOP = "1.7"


def _dec(text: str) -> Column:
    return F.lit(Decimal(text)).cast(MULT_TYPE)


def days_since(event_date: Column, as_of: dt.date) -> Column:
    """Calendar days from the event date to ``as_of``; negative for future dates."""
    return F.datediff(F.lit(as_of), event_date)


def recency_multiplier(age: Column) -> Column:
    expr = None
    for limit, value in RECENCY_BANDS:
        expr = F.when(age <= limit, _dec(value)) if expr is None else expr.when(age <= limit, _dec(value))
    return expr.otherwise(_dec(RECENCY_FLOOR))


def frequency_boost(count: Column) -> Column:
    expr = None
    for limit, value in BOOST_BANDS:
        expr = F.when(count <= limit, _dec(value)) if expr is None else expr.when(count <= limit, _dec(value))
    return expr.otherwise(_dec(BOOST_TOP))


def _multiplicity(events: DataFrame) -> Column:
    """How many events a row stands for: its count ``n`` for counted event logs, else 1."""
    return F.col("n") if "n" in events.columns else F.lit(1).cast("bigint")


def event_frequency(events: DataFrame) -> DataFrame:
    """Events per profile and event name over the whole window."""
    return events.groupBy("profile_id", "event_name").agg(F.sum(_multiplicity(events)).alias("event_count"))


def event_scores(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Every event with its age, multipliers and exact score.

    Identical events are counted before the shuffle, so the window over a very
    active member holds at most one row per day and weight. Each counted row is
    then repeated as often as it occurred.
    """
    day = ["profile_id", "event_name", "event_date", "weight"]
    counted = events.groupBy(*day).agg(F.sum(_multiplicity(events)).alias("n"))
    counts = F.sum("n").over(Window.partitionBy("profile_id", "event_name"))
    age = days_since(F.col("event_date"), as_of)
    scored = (counted.withColumn("event_count", counts)
              .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))))
              .withColumn("days_since", age)
              .withColumn("recency_mult", recency_multiplier(F.col("days_since")))
              .withColumn("boost", frequency_boost(F.col("event_count"))))
    return scored.select(
        "profile_id", "event_name", "event_date",
        F.col("weight").cast("double").alias("base_weight"),
        F.col("days_since").cast("int").alias("days_since"),
        F.col("recency_mult").cast("double").alias("recency_mult"),
        F.col("event_count").alias("event_frequency"),
        F.col("boost").cast("double").alias("boost"),
        (F.col("weight") * F.col("recency_mult") * F.col("boost")).cast("double").alias("event_score"),
    )


def pair_scores(events: DataFrame, as_of: dt.date | Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (keys..., profile_id, event_name): count, summed multiplier and exact score.

    Takes raw or counted event logs (rows with ``n``).
    """
    as_of_col = F.col(as_of) if isinstance(as_of, str) else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    mult = recency_multiplier(F.datediff(as_of_col, F.col("event_date")))
    n = _multiplicity(events)
    if "n" in events.columns:
        mult = mult * n
    pairs = (events.groupBy(*keys, "profile_id", "event_name")
             .agg(F.sum(n).alias("event_count"),
                  F.sum(mult).cast(COUNT_TYPE).alias("mult_sum"),
                  F.max("weight").alias("weight")))
    return pairs.withColumn("score", F.col("weight") * frequency_boost(F.col("event_count")) * F.col("mult_sum"))


def raw_scores(events: DataFrame, as_of: dt.date, keys: tuple[str, ...] = ()) -> DataFrame:
    """Exact raw score per profile (and per key, e.g. as_of date)."""
    return (pair_scores(events, as_of, keys)
            .groupBy(*keys, "profile_id")
            .agg(F.sum("score").cast(RAW_TYPE).alias("raw_score")))


def score_range(raw: DataFrame) -> tuple[Decimal | None, Decimal | None]:
    """The lowest and highest raw score (two scalars)."""
    row = raw.agg(F.min("raw_score").alias("lo"), F.max("raw_score").alias("hi")).first()
    return row["lo"], row["hi"]


def _level(a: Column, spread: Decimal | None) -> Column:
    if spread is None or spread == 0:
        return F.lit("Very Low")
    hundred = F.lit(Decimal(100)).cast("decimal(3,0)")
    expr = None
    for name, floor, _ in LEVEL_RANGES:
        if name in ("Very Low", "Not Active"):
            continue
        cond = hundred * a >= F.lit(Decimal(floor) * spread)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Very Low"))


def scale_scores(raw: DataFrame, lo: Decimal | None, hi: Decimal | None) -> DataFrame:
    """ces_score = 100 (raw - min) / (max - min) rounded half up; level from the unrounded value.

    Both are computed without division error: the score is
    ``(200 a + s) div (2 s)`` on exact decimals and each level compares
    ``100 a >= bound x s``. Null score and 'Very Low' when max equals min.
    """
    if lo is None or hi is None or hi == lo:
        return raw.select("profile_id", F.lit(None).cast("bigint").alias("ces_score"), F.lit("Very Low").alias("engagement_level"))
    spread = Decimal(hi) - Decimal(lo)
    with_a = raw.withColumn("_a", (F.col("raw_score") - F.lit(Decimal(lo))).cast(RAW_TYPE))
    ces = F.expr(f"(200BD * _a + {spread:f}BD) div {2 * spread:f}BD").cast("bigint")
    return with_a.select("profile_id", ces.alias("ces_score"), _level(F.col("_a"), spread).alias("engagement_level"))


def scale_scores_by(raw: DataFrame, key: str, ranges: dict) -> DataFrame:
    """``scale_scores`` where each value of ``key`` has its own (min, max), in one pass.

    The per-key minimum and spread enter as literal ``when`` chains; a key
    whose max equals its min (or that has no range) gets a null score and
    'Very Low', as in ``scale_scores``.
    """
    usable = {k: (Decimal(lo), Decimal(hi) - Decimal(lo)) for k, (lo, hi) in ranges.items()
              if lo is not None and hi is not None and hi != lo}
    k = F.col(key)
    lo_expr = spread_expr = None
    for value, (lo, spread) in usable.items():
        cond = k == F.lit(value)
        lo_lit, spread_lit = F.lit(lo).cast(RAW_TYPE), F.lit(spread).cast(RAW_TYPE)
        lo_expr = F.when(cond, lo_lit) if lo_expr is None else lo_expr.when(cond, lo_lit)
        spread_expr = F.when(cond, spread_lit) if spread_expr is None else spread_expr.when(cond, spread_lit)
    if lo_expr is None:
        return raw.select(key, "profile_id", F.lit(None).cast("bigint").alias("ces_score"),
                          F.lit("Very Low").alias("engagement_level"))
    return _scaled(raw.withColumns({"_a": (F.col("raw_score") - lo_expr).cast(RAW_TYPE), "_s": spread_expr}), key)


def scale_scores_within(raw: DataFrame, key: str) -> DataFrame:
    """``scale_scores`` within each value of ``key``, for any number of values.

    The ranges are stored, so that Spark knows their size when it joins them.
    """
    ranges = stored(raw.groupBy(key).agg(F.min("raw_score").alias("_lo"), F.max("raw_score").alias("_hi")), "score-ranges")
    spread = F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")).cast(RAW_TYPE))
    return _scaled(raw.join(ranges, key).withColumns({"_a": (F.col("raw_score") - F.col("_lo")).cast(RAW_TYPE), "_s": spread}), key)


def _scaled(with_a: DataFrame, key: str) -> DataFrame:
    """Score and level from the distance to the lowest score (``_a``) and the spread of scores (``_s``, null for none)."""
    ces = F.expr("(200BD * _a + _s) div (2BD * _s)").cast("bigint")
    hundred = F.lit(Decimal(100)).cast("decimal(3,0)")
    level = None
    for name, floor, _ in LEVEL_RANGES:
        if name in ("Very Low", "Not Active"):
            continue
        cond = hundred * F.col("_a") >= F.lit(Decimal(floor)) * F.col("_s")
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    scored = F.col("_s").isNotNull()
    return with_a.select(key, "profile_id",
                         F.when(scored, ces).alias("ces_score"),
                         F.when(scored, level.otherwise(F.lit("Very Low"))).otherwise(F.lit("Very Low"))
                         .alias("engagement_level"))


def engagement_scores(events: DataFrame, as_of: dt.date) -> DataFrame:
    """0-100 score and level for every profile with an event (unsorted)."""
    raw = stored(raw_scores(events, as_of), "raw-scores")
    lo, hi = score_range(raw)
    return scale_scores(raw, lo, hi)


def sorted_scores(scores: DataFrame) -> DataFrame:
    """Scores ordered by ces_score descending (profile_id breaks ties)."""
    return scores.orderBy(F.col("ces_score").desc_nulls_last(), F.col("profile_id"))
