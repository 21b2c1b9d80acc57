"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.session import stored

HUBS = 500


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang(sides: DataFrame, keep, links: int) -> DataFrame:
    """Hang the kept neighbours of each node a, and a itself, on the smallest of them all."""
    # Stored, since it is read four times; planned anew for each, one round's plan would fill the driver's memory.
    lowest = stored(sides.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")).select("a", F.least("a", "low").alias("low"), "n"), "lowest")
    # At most 2 * HUBS nodes can have so many neighbours. Theirs stay where they are, instead of meeting in one task.
    hub = F.col("n") * HUBS > links
    near = sides.where(keep).join(F.broadcast(lowest.where(hub).drop("n")), "a", "left")
    others = near.where("low IS NULL").drop("low").join(lowest.where(~hub).drop("n"), "a")
    moved = near.where("low IS NOT NULL").unionByName(others).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return stored(moved.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; component is the smallest node reachable.

    ``links`` has the columns a and b. Alternates large-star and small-star
    contraction: each round is a grouped minimum and a join. The few nodes with very
    many neighbours are joined by broadcast, so no task gathers all of one's neighbours. Rows with a null are ignored.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    before, size = None, links.count()
    while True:
        large = _hang(_both_ways(links), F.col("b") > F.col("a"), size)
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = _hang(down, F.lit(True), size)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before, size = now, now[0]
