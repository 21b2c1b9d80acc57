"""Exact and approximate quantiles over a distributed column.

``exact_quantiles`` returns the linearly interpolated quantile
``x[floor(h)] + frac * (x[floor(h)+1] - x[floor(h)])`` with ``h = p (n - 1)``
without funnelling all values through one task. Spark's exact
``percentile`` merges every distinct value into one buffer, which is fine for
small-range integers but not for revenue over hundreds of millions of buyers.
Instead, two passes:

1. one aggregate finds ``n`` and, from one Greenwald-Khanna sketch
   (``percentile_approx``), values at several probability offsets around
   each target; the narrowest offset whose bracket provably holds both
   target ranks (sketch rank error at most ``n / accuracy``) is chosen;
2. the values up to the bracket's top are grouped by value, with every value
   below the bracket collapsed into one group, and ranked per bracket by a
   running count; the groups holding the two target ranks are read back.
   The ranks are exact whatever the sketch did; if a target rank falls
   outside its bracket, that side is opened and the pass repeated.

Only scalars reach the driver; the ranked slice is a small fraction of the
data (about ``2 * offset``), with equal values collapsed by the grouping.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_ACCURACY = 20_000
# Probability offsets tried around each target, narrowest first.
OFFSET_STEPS = (4, 40, 400, 4000)


@dataclass
class _Target:
    column: str
    p: float
    n: int
    k: int
    k2: int
    frac: float
    lo: float | None = None
    hi: float | None = None
    points: list | None = None
    pi: int = 0
    step: int = -1

    def use_step(self, step: int, offsets: list[float]) -> None:
        """Bracket with the sketch values at offset ``step``; past the last step, open both sides."""
        self.step = step
        if step >= len(offsets):
            self.lo = self.hi = None
            return
        d = offsets[step]
        base = (self.pi * len(offsets) + step) * 2
        self.lo = self.points[base] if self.p - d > 0 else None
        self.hi = self.points[base + 1] if self.p + d < 1 else None


def _interpolate(a: float, b: float, t: float) -> float:
    """Linear interpolation between neighbours, stable at both ends."""
    if t == 0.0:
        return a
    diff = b - a
    return b - diff * (1.0 - t) if t >= 0.5 else a + diff * t


def _offsets(accuracy: int) -> list[float]:
    return [min(1.0, step / accuracy) for step in OFFSET_STEPS]


def _brackets(values: DataFrame, names: list[str], probs: list[float], accuracy: int) -> dict:
    """Pass 1: count and sketch values at every offset below and above each probability."""
    offsets = _offsets(accuracy)
    aggs = []
    for name in names:
        aggs.append(F.count(name).alias(f"n_{name}"))
        points = []
        for p in probs:
            for d in offsets:
                points += [max(0.0, p - d), min(1.0, p + d)]
        aggs.append(F.percentile_approx(name, points, accuracy).alias(f"s_{name}"))
    return values.agg(*aggs).first().asDict()


def _rank_pass(values: DataFrame, targets: dict[int, _Target]) -> tuple[dict[int, dict[int, float]], list[int]]:
    """Pass 2: the values at both target ranks of each target, and the targets whose bracket missed."""
    # One scan: each value joins the slice of every target whose bracket top it does not pass,
    # values below a bracket collapsing into one group; then one grouped count.
    entries = []
    for i, t in targets.items():
        x = F.col(t.column)
        cond = x.isNotNull() if t.hi is None else x <= F.lit(t.hi)
        v = x if t.lo is None else F.when(x < F.lit(t.lo), F.lit(float("-inf"))).otherwise(x)
        entries.append(F.when(cond, F.struct(F.lit(i).alias("b"), v.alias("v"))))
    ranked = (values.select(F.explode(F.array(*entries)).alias("e"))
              .where(F.col("e").isNotNull())
              .groupBy(F.col("e.b").alias("b"), F.col("e.v").alias("v")).count())
    w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("upto", F.sum("count").over(w)).withColumn("start", F.col("upto") - F.col("count"))
    wanted = None
    for i, t in targets.items():
        for rank in {t.k, t.k2}:
            cond = (F.col("b") == i) & (F.col("start") <= rank) & (F.col("upto") > rank)
            wanted = cond if wanted is None else wanted | cond
    picked = ranked.where(wanted).select("b", "v", "start", "upto").collect()
    out: dict[int, dict[int, float]] = {}
    missed = []
    for i, t in targets.items():
        found = {}
        for rank in {t.k, t.k2}:
            hit = [r["v"] for r in picked if r["b"] == i and r["start"] <= rank < r["upto"]]
            if hit and hit[0] != float("-inf"):
                found[rank] = hit[0]
        if len(found) == len({t.k, t.k2}):
            out[i] = found
        else:
            missed.append(i)
    return out, missed


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    accuracy: int = DEFAULT_ACCURACY) -> dict[str, dict[float, float | None]]:
    """Exact interpolated quantiles of several columns; nulls are skipped, None when empty."""
    values = df.select(*[F.col(c).cast("double").alias(f"q{i}") for i, c in enumerate(columns)])
    names = [f"q{i}" for i in range(len(columns))]
    sketch = _brackets(values, names, probs, accuracy)
    offsets = _offsets(accuracy)

    targets: list[_Target] = []
    for name in names:
        n = int(sketch[f"n_{name}"])
        if n == 0:
            continue
        points = sketch[f"s_{name}"]
        for pi, p in enumerate(probs):
            h = p * (n - 1)
            k = int(math.floor(h))
            t = _Target(name, p, n, k, min(k + 1, n - 1), h - k, points=points, pi=pi)
            # The narrowest offset that covers the sketch error plus rounding; none fits tiny n.
            need = n / accuracy + 3
            t.use_step(next((i for i, d in enumerate(offsets) if d * n >= need), len(offsets)), offsets)
            targets.append(t)

    # A target whose ranks fell outside its bracket (beyond the sketch's guarantee) is retried
    # with the next wider bracket, so the ranked slice stays a bounded fraction of the data.
    found: dict[int, dict[int, float]] = {}
    pending = dict(enumerate(targets))
    while pending:
        got, missed = _rank_pass(values, pending)
        found.update(got)
        if any(pending[i].step >= len(offsets) for i in missed):
            raise RuntimeError("exact quantile ranks not found in the fully open range")
        for i in missed:
            pending[i].use_step(pending[i].step + 1, offsets)
        pending = {i: pending[i] for i in missed}

    out: dict[str, dict[float, float | None]] = {c: {p: None for p in probs} for c in columns}
    by_name = dict(zip(names, columns))
    for i, t in enumerate(targets):
        out[by_name[t.column]][t.p] = _interpolate(found[i][t.k], found[i][t.k2], t.frac)
    return out


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One-row DataFrame of sketch quantiles, rank error at most ``n / accuracy``, one lazy pass."""
    return df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c) for c in columns])
