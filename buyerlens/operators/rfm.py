"""RFM: population cuts, tiers, lifecycle segments, purchase tiers and tier bounds.

The cuts are six population scalars computed once (exactly, see
``quantiles``) and then enter the per-buyer plan as literals, so every
per-buyer rule is a narrow projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import labels as L
from ..params import SegmentParams
from .quantiles import exact_quantiles

CUT_COLUMNS = ["frequency_low", "frequency_high", "recency_low", "recency_high", "revenue_low", "revenue_high"]
_DIMENSIONS = {"frequency": "frequency", "recency": "recency_days", "revenue": "total_revenue"}


@dataclass(frozen=True)
class RfmCuts:
    """Quantile cuts (``quantile``), cuts after revenue overrides (``effective``) and whole-number cuts."""

    quantile: dict[str, float | None]
    effective: dict[str, float | None]
    integer: dict[str, int]

    def row(self, which: str = "quantile") -> tuple:
        source = self.quantile if which == "quantile" else self.effective
        return tuple(source[c] for c in CUT_COLUMNS)


def _round_half_even(value: float | None) -> int:
    return 0 if value is None else int(round(value))


def compute_cuts(buyers: DataFrame, params: SegmentParams) -> RfmCuts:
    """Low and high cuts of frequency, recency and revenue over all buyers."""
    low, high = params.bottom_percentile, params.top_percentile
    q = exact_quantiles(buyers, list(_DIMENSIONS.values()), [low, high])
    quantile = {}
    for dim, column in _DIMENSIONS.items():
        quantile[f"{dim}_low"] = q[column][low]
        quantile[f"{dim}_high"] = q[column][high]
    effective = dict(quantile)
    if params.revenue_high_override is not None:
        effective["revenue_high"] = params.revenue_high_override
    if params.revenue_low_override is not None:
        effective["revenue_low"] = params.revenue_low_override
    integer = {c: _round_half_even(quantile[c]) for c in CUT_COLUMNS}
    return RfmCuts(quantile, effective, integer)


def cuts_frame(spark: SparkSession, cuts: RfmCuts, which: str = "quantile") -> DataFrame:
    schema = ", ".join(f"{c} double" for c in CUT_COLUMNS)
    return spark.createDataFrame([cuts.row(which)], schema)


def integer_cuts_frame(spark: SparkSession, cuts: RfmCuts) -> DataFrame:
    schema = ", ".join(f"{c} bigint" for c in CUT_COLUMNS)
    return spark.createDataFrame([tuple(cuts.integer[c] for c in CUT_COLUMNS)], schema)


def _lit(value):
    return F.lit(value).cast("double")


def with_tiers(buyers: DataFrame, cuts: RfmCuts) -> DataFrame:
    """f_tier, m_tier (after overrides) and the reversed r_tier against the population cuts."""
    e = cuts.effective
    return buyers.withColumns({
        "f_tier": L.tier("frequency", _lit(e["frequency_low"]), _lit(e["frequency_high"])),
        "m_tier": L.tier("total_revenue", _lit(e["revenue_low"]), _lit(e["revenue_high"])),
        "r_tier": L.reverse_tier("recency_days", _lit(e["recency_low"]), _lit(e["recency_high"])),
    })


def with_audience(buyers: DataFrame, params: SegmentParams) -> DataFrame:
    """Audience type and purchase tier, which need no population cuts."""
    return buyers.withColumns({
        "audience_type": L.audience_type("lifespan", "frequency", "recency_days", "last_purchase_date",
                                         params.expected_cycle_days),
        "purchase_tier": L.purchase_tier("frequency", params.vip_purchase_min),
    })


def with_segments(buyers: DataFrame, params: SegmentParams) -> DataFrame:
    """Audience type, purchase tier, macro segment and segment name."""
    return (with_audience(buyers, params)
            .withColumn("macro_segment", L.macro_segment("m_tier", "r_tier", "frequency", params.vip_purchase_min))
            .withColumn("name_of_segment", L.segment_name("macro_segment", "audience_type", "purchase_tier")))


def bounds(cuts: RfmCuts) -> dict[tuple[str, str], tuple[int | None, int | None]]:
    """Reported whole-number range of each (dimension, tier); labels only, never the rule."""
    i = cuts.integer
    out = {}
    for dim, cut in (("frequency", "frequency"), ("monetary", "revenue")):
        lo, hi = i[f"{cut}_low"], i[f"{cut}_high"]
        out[(dim, L.HIGH)] = (hi, None)
        out[(dim, L.MEDIUM)] = (lo, hi - 1)
        out[(dim, L.LOW)] = (0, lo - 1)
    lo, hi = i["recency_low"], i["recency_high"]
    out[("recency", L.HIGH)] = (0, lo)
    out[("recency", L.MEDIUM)] = (lo + 1, hi)
    out[("recency", L.LOW)] = (hi + 1, None)
    return out


def tier_bounds_frame(spark: SparkSession, cuts: RfmCuts) -> DataFrame:
    rows = [(dim, tier, lo, hi) for (dim, tier), (lo, hi) in bounds(cuts).items()]
    return spark.createDataFrame(rows, "dimension string, tier string, min_value bigint, max_value bigint")


def with_tier_bounds(buyers: DataFrame, cuts: RfmCuts) -> DataFrame:
    """The six bound columns of each buyer's frequency, revenue and recency tier."""
    b = bounds(cuts)
    out = {}
    for dim, tier_col in (("frequency", "f_tier"), ("monetary", "m_tier"), ("recency", "r_tier")):
        for idx, end in ((0, "min"), (1, "max")):
            expr = F.when(F.col(tier_col) == L.HIGH, F.lit(b[(dim, L.HIGH)][idx]).cast("bigint"))
            expr = expr.when(F.col(tier_col) == L.MEDIUM, F.lit(b[(dim, L.MEDIUM)][idx]).cast("bigint"))
            out[f"{dim}_{end}"] = expr.otherwise(F.lit(b[(dim, L.LOW)][idx]).cast("bigint"))
    return buyers.withColumns(out)
