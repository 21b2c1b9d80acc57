"""Quantiles of many groups equal numpy's, group by group."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from buyerlens.operators.group_quantiles import quantiles_by

from .jobs_run import jobs_of


def test_equal_to_numpy_in_every_group(spark):
    rng = np.random.default_rng(5)
    groups = {
        "one": [4.25], "two": [3.0, -1.0], "same": [7.0] * 50, "around zero": [-0.5, 0.0, 0.0, 1e-9, -1e-9, 2.0],
        "small numbers": rng.integers(0, 6, 999).tolist(), "money": np.round(rng.lognormal(3, 2, 5000), 2).tolist(),
        "close together": (1000 + rng.random(3000) / 10).tolist(), "mixed": (rng.normal(size=2000) * 1e6).tolist(), "huge": [1e300, -1e300, 5e-324],
    }
    rows = [(name, float(x), float(x) * 2, p) for name, values in groups.items() for x in values for p in (None,)]
    rows += [("money", None, None, None), ("money", float("nan"), None, None), ("nothing", None, None, None), (None, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "name string, x double, y double, p int").repartition(7)
    settings = spark.createDataFrame([(name, i / 10) for i, name in enumerate(groups)], "name string, own double")
    got = {r["name"]: r for r in quantiles_by(df, ["name"], ["x", "y"], {"low": 0.25, "high": 0.75, "own": F.col("own")}, settings).collect()}
    assert set(got) == set(groups)
    for i, (name, values) in enumerate(groups.items()):
        for column, scale in (("x", 1), ("y", 2)):
            for label, p in (("low", 0.25), ("high", 0.75), ("own", i / 10)):
                assert got[name][f"{column}_{label}"] == pytest.approx(np.quantile(np.array(values, float) * scale, p), rel=1e-12, abs=1e-15)


def test_number_of_jobs_does_not_depend_on_the_groups(spark):
    def run(groups):
        df = spark.range(20_000).select((F.col("id") % groups).alias("g"), F.rand(1).alias("x"))
        return jobs_of(spark, lambda: quantiles_by(df, ["g"], ["x"], {"half": 0.5}).collect())
    assert run(2) == run(300)
