"""Which buyers will order again soon, learned from how earlier buyers went on."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.timefn import utc_date, utc_midnight
from ..operators.rollup import totals_as_of, totals_by_period
from ..session import stored
from ..sources.orders import clean_orders
from ..sources.tables import SourceTables

FEATURES = ["rate", "purchases", "recency", "tenure"]


def _features(as_of: Column) -> dict[str, Column]:
    """How often, how recently and for how long a buyer has ordered, on log scales."""
    recency, tenure = (F.datediff(as_of, F.col(f"{end}_purchase_date")) for end in ("last", "first"))
    return {"rate": F.log((F.col("frequency") + 0.5) / (tenure + 200)), "purchases": F.log1p("frequency"),
            "recency": F.log1p(recency), "tenure": F.log1p(tenure)}


def repurchase_forecast(tables: SourceTables, cut: dt.date, days: int = 60, periods: int = 12) -> DataFrame:
    """The probability that each buyer known at ``cut`` orders in the ``days`` from then on.

    A logistic regression learns from the buyers of up to ``periods`` earlier dates, ``days``
    apart, and whether they ordered before the next one. All of these periods end by the
    cut. Only orders made and loaded before the cut are read. Several orders on one day
    count as one purchase. Without any earlier buyer to learn from, each gets 0.5.
    """
    instant = F.lit(utc_midnight(cut))
    known = clean_orders(tables.orders, keep=("ingested_at",)).where(
        (F.col("processed_at") < instant) & (F.col("ingested_at") < instant) & F.col("profile_id").isNotNull())
    purchases = known.select("profile_id", utc_date(F.col("processed_at"), tables.spark).alias("processed_at")).distinct().withColumns(
        {"id": F.lit(1), "current_total_price": F.lit(0)})

    # A purchase belongs to the first date after it, and each date sees all purchases before it.
    ago = F.floor((F.datediff(F.lit(cut), "processed_at") - 1) / days)
    totals = totals_by_period(purchases, F.date_sub(F.lit(cut), (ago * days).cast("int")))
    dates = [cut - dt.timedelta(days=days * n) for n in range(periods + 1)]
    following = F.lead("frequency").over(Window.partitionBy("profile_id").orderBy("period"))
    history = totals_as_of(totals, dates).withColumn("again", (following > F.col("frequency")).cast("double"))
    rows = stored(history.select("profile_id", "again", *[x.alias(name) for name, x in _features(F.col("period")).items()]), "buyer-history")

    buyers, past = rows.where("again IS NULL"), rows.where("again IS NOT NULL")
    if past.isEmpty():
        return buyers.select("profile_id", F.lit(0.5).alias("purchase_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="again", regParam=1e-4, tol=1e-9, maxIter=200).fit(vectors.transform(past))
    return model.transform(vectors.transform(buyers)).select("profile_id", vector_to_array("probability")[1].alias("purchase_probability"))
