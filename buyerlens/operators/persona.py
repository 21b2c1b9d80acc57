"""Engagement merge and persona overlay."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import labels as L


def merge_engagement(buyers: DataFrame, scores: DataFrame, *keys: str) -> DataFrame:
    """Every buyer keeps its row; buyers without a score get 0 and 'Not Active'.

    Engaged members who never ordered drop out here, after they shaped the
    score range. A scored buyer with a null score (all raw scores equal) gets 0.
    Rows meet by profile and any further ``keys``.
    """
    joined = buyers.join(scores.select(*keys, "profile_id", "ces_score", "engagement_level"), [*keys, "profile_id"], "left")
    return joined.withColumns({
        "ces_score": F.coalesce(F.col("ces_score"), F.lit(0).cast("bigint")),
        "engagement_level": F.coalesce(F.col("engagement_level"), F.lit(L.NOT_ACTIVE)),
    })


def with_persona(customers: DataFrame) -> DataFrame:
    """persona_overlay and the reported score range (ces_min, ces_max) of the level."""
    return customers.withColumns({
        "persona_overlay": L.persona("macro_segment", "audience_type", "engagement_level"),
        "ces_min": L.level_bound("engagement_level", "min"),
        "ces_max": L.level_bound("engagement_level", "max"),
    })
