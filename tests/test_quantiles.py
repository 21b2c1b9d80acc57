"""Exact quantiles equal a brute-force interpolated quantile, bracketed or not."""

import random

import numpy as np
import pytest

from buyerlens.operators.quantiles import approx_quantiles, exact_quantiles


@pytest.mark.parametrize("n", [0, 1, 2, 3, 20, 1500, 40000])
def test_exact_quantiles_match_brute_force(spark, n):
    rng = random.Random(n)
    # Many ties (small integers) mixed with spread values, negatives and a null.
    values = [float(rng.choice([rng.randint(0, 5), rng.uniform(-50, 1000)])) for _ in range(n)]
    df = spark.createDataFrame([(v, v * 2) for v in values] + [(None, None)], "x double, y double")
    got = exact_quantiles(df, ["x", "y"], [0.25, 0.75], accuracy=200)
    for col, scale in (("x", 1.0), ("y", 2.0)):
        for p in (0.25, 0.75):
            if n == 0:
                assert got[col][p] is None
            else:
                expected = float(np.quantile(np.array(values) * scale, p))
                assert got[col][p] == pytest.approx(expected, rel=1e-12, abs=1e-12)


def test_approx_quantiles_within_rank_error(spark):
    values = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    row = approx_quantiles(df, ["x"], [0.25, 0.75], accuracy=1000).first()
    for got, p in zip(row["x"], (0.25, 0.75)):
        assert abs(got - p * 9999) <= 10000 / 1000 + 1

