"""Column expressions for the business labels of a buyer.

All rules are first-match-wins ``when`` chains over columns and literals,
so they stay inside whole-stage code generation. Cuts and settings may be plain
numbers or columns.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

HIGH, MEDIUM, LOW = "High", "Medium", "Low"

# Engagement levels with the score range reported for each, highest first.
LEVEL_RANGES: list[tuple[str, int, int]] = [
    ("Very High", 81, 100),
    ("High", 61, 80),
    ("Medium", 41, 60),
    ("Low", 21, 40),
    ("Very Low", 1, 20),
    ("Not Active", 0, 0),
]
HIGH_LEVELS = ("Very High", "High")
NOT_ACTIVE = "Not Active"

# Persona labels.
CHAMPIONS = "Champions"
HIGH_VALUE_SILENT = "High Value | Silent"
COMMUNITY_BUILDERS = "Community Builders"
ENGAGED_NOT_BUYING = "Emotionally Engaged | Not Buying"
COLD = "Cold"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def tier(value, low, high) -> Column:
    """'High' at or above the high cut, else 'Low' at or below the low cut, else 'Medium'."""
    value = _c(value)
    return F.when(value >= high, HIGH).when(value <= low, LOW).otherwise(MEDIUM)


def reverse_tier(value, low, high) -> Column:
    """For recency, where small is good: 'High' at or below the low cut, 'Low' at or above the high cut."""
    value = _c(value)
    return F.when(value <= low, HIGH).when(value >= high, LOW).otherwise(MEDIUM)


def audience_type(lifespan, frequency, recency_days, last_purchase, cycle_days: int) -> Column:
    """'New', 'Inactive' or 'Returning'; a buyer without a valid order time is 'Returning'."""
    return (F.when((_c(lifespan) <= cycle_days) & (_c(frequency) == 1), "New")
            .when(_c(last_purchase).isNotNull() & (_c(recency_days) > cycle_days), "Inactive")
            .otherwise("Returning"))


def macro_segment(m_tier, r_tier, frequency, vip_min: int) -> Column:
    """'VIP' for high spenders with enough orders, 'At Risk' on a low spend or recency tier, else 'Loyal'."""
    return (F.when((_c(m_tier) == HIGH) & (_c(frequency) >= vip_min), "VIP")
            .when((_c(m_tier) == LOW) | (_c(r_tier) == LOW), "At Risk")
            .otherwise("Loyal"))


def purchase_tier(frequency, vip_min: int) -> Column:
    """The order count as text, capped at '{vip_min}+'."""
    return F.when(_c(frequency) >= vip_min, F.concat(F.lit(vip_min).cast("string"), F.lit("+"))).otherwise(_c(frequency).cast("string"))


def segment_name(macro, audience, tier_label) -> Column:
    """'{macro}_{audience}_Purchase {tier}', e.g. 'VIP_Returning_Purchase 5+'."""
    return F.concat(_c(macro), F.lit("_"), _c(audience), F.lit("_Purchase "), _c(tier_label))


def persona(macro, audience, level) -> Column:
    """Persona from lifecycle segment, audience and engagement level; first match wins."""
    macro, audience, level = _c(macro), _c(audience), _c(level)
    high = level.isin(*HIGH_LEVELS)
    low = ~high | level.isNull()
    return (F.when((macro == "VIP") & (audience == "Returning") & high, CHAMPIONS)
            .when((macro == "VIP") & low, HIGH_VALUE_SILENT)
            .when((macro == "Loyal") & (audience == "Returning") & high, COMMUNITY_BUILDERS)
            .when((macro == "At Risk") & (audience == "Returning") & high, ENGAGED_NOT_BUYING)
            .when((macro == "At Risk") & (audience == "Inactive") & low, COLD)
            .otherwise(F.concat(macro, F.lit(" "), audience, F.lit(" ("), level, F.lit(")"))))


def level_bound(level, which: str) -> Column:
    """Lower ('min') or upper ('max') end of the reported score range of a level; null for others."""
    level = _c(level)
    index = 1 if which == "min" else 2
    expr = None
    for entry in LEVEL_RANGES:
        cond = level == entry[0]
        expr = F.when(cond, F.lit(entry[index]).cast("bigint")) if expr is None else expr.when(cond, F.lit(entry[index]).cast("bigint"))
    return expr.otherwise(F.lit(None).cast("bigint"))


def round_money(col) -> Column:
    """Round to cents as round-half-even of x * 100, divided by 100 (9.125 gives 9.12)."""
    return F.rint(_c(col) * 100.0) / 100.0
