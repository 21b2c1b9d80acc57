"""Historical and predicted customer lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.labels import round_money
from ..params import SegmentParams


def with_value(buyers: DataFrame, params: SegmentParams) -> DataFrame:
    """historical_cltv, aov and churn-penalised predicted_cltv, each rounded to cents.

    Double arithmetic in this order: age = max(lifespan, 1) / 365,
    rate = frequency / age, value = aov * rate * years, then x0.10 beyond two
    cycles or x0.50 beyond one cycle of recency. Null at frequency 0 or
    without a lifespan; a day-0 buyer is valued at revenue * 365 * years.
    """
    cycle = params.expected_cycle_days
    freq = F.col("frequency").cast("double")
    aov = F.when(F.col("frequency") != 0, F.col("total_revenue") / freq)
    age_years = F.greatest(F.col("lifespan"), F.lit(1)).cast("double") / F.lit(365.0)
    predicted = F.when(F.col("lifespan").isNotNull(), aov * (freq / age_years) * F.lit(params.expected_lifespan_years).cast("double"))
    penalty = (F.when(F.col("recency_days") > 2 * cycle, F.lit(0.10))
               .when(F.col("recency_days") > cycle, F.lit(0.50))
               .otherwise(F.lit(1.0)))
    return buyers.withColumns({
        "historical_cltv": round_money(F.col("total_revenue")),
        "aov": round_money(aov),
        "predicted_cltv": round_money(predicted * penalty),
    })
