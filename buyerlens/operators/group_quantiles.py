"""Exact quantiles of every group in one distributed pass.

Groups can be months, tenants or settings versions: as many as there are, and as unequal
as they come. No group is sorted as a whole. Equal values are counted first. The counts
are then added up by bins so narrow that a group has at most ``STEPS`` of them per doubling
of the value, and running totals over these few bins tell which of them hold the wanted
ranks. Only values of those bins are ranked one by one.

The result is a DataFrame like any other: nothing is read by the driver, and the number of
stages does not depend on the number of groups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import stored

STEPS = 1024


def _bin(x: Column) -> Column:
    """A whole number that never falls as x grows; neighbouring bins are 0.07 % apart."""
    size = F.floor(F.log2(F.abs(x)) * STEPS) + (1 << 21)
    return F.when(x == 0, 0).when(x > 0, size).otherwise(-size).cast("bigint")


def quantiles_by(df: DataFrame, keys: list[str], columns: list[str], probs: Mapping[str, float | Column],
                 settings: DataFrame | None = None) -> DataFrame:
    """One row per group with the interpolated quantile ``{column}_{name}`` of every column and named probability.

    A quantile lies between the values at the ranks around ``p * (n - 1)``. Nulls and NaN
    are skipped; a column without values gives null, and a group without any gives no row,
    as do null keys. A probability may be a column of ``settings``, which has one row per group.
    """
    cells = [F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("x")) for i, c in enumerate(columns)]
    values = df.select(*keys, F.inline(F.array(*cells))).where(F.col("x").isNotNull() & ~F.isnan("x"))
    cell, rows = [*keys, "c"], Window.unboundedPreceding
    counts = stored(values.groupBy(*cell, "x").agg(F.count(F.lit(1)).alias("n")).withColumn("bin", _bin(F.col("x"))), "value-counts")

    in_group = Window.partitionBy(*cell)
    bins = (counts.groupBy(*cell, "bin").agg(F.sum("n").alias("n"))
            .withColumn("before", F.sum("n").over(in_group.orderBy("bin").rowsBetween(rows, 0)) - F.col("n"))
            .withColumn("last", F.sum("n").over(in_group) - 1))
    if settings is not None:
        bins = bins.join(settings, keys)
    places = [(F.lit(p) if isinstance(p, float) else p).cast("double") * F.col("last") for p in probs.values()]
    ranks = F.array(*[F.struct(F.lit(i).alias("q"), F.lit(up).alias("up"), F.least(F.floor(place) + up, F.col("last")).alias("rank"),
                               (place - F.floor(place)).alias("share")) for i, place in enumerate(places) for up in (0, 1)])
    inside = lambda before, n: lambda r: (r["rank"] >= before) & (r["rank"] < before + n)
    wanted = (bins.select(*cell, "bin", "before", F.filter(ranks, inside(F.col("before"), F.col("n"))).alias("ranks"))
              .where(F.size("ranks") > 0))

    in_bin = Window.partitionBy(*cell, "bin").orderBy("x").rowsBetween(rows, 0)
    found = (counts.join(wanted, [*cell, "bin"])
             .withColumn("before", F.col("before") + F.sum("n").over(in_bin) - F.col("n"))
             .select(*cell, "x", F.inline(F.filter("ranks", inside(F.col("before"), F.col("n"))))))
    out = []
    for i, column in enumerate(columns):
        for q, name in enumerate(probs):
            own = (F.col("c") == i) & (F.col("q") == q)
            low, high = (F.max(F.when(own & (F.col("up") == up), F.col("x"))) for up in (0, 1))
            share = F.max(F.when(own, F.col("share")))
            between = F.when(share >= 0.5, high - (high - low) * (1 - share)).otherwise(low + (high - low) * share)
            out.append(F.when(share == 0, low).otherwise(between).alias(f"{column}_{name}"))
    return found.groupBy(*keys).agg(*out)
