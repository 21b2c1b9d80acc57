"""Whitening against whole-number arithmetic in plain Python."""

import numpy as np
import pytest

from buyerlens.llm import jobs
from buyerlens.llm.whitening import bit_products, whiten


@pytest.mark.parametrize("low,high", [(0, 1), (-600, 600), (10**5, 10**5 + 3), (-(1 << 51), 1 << 51)])
def test_bit_products_equal_python_integers(low, high):
    x = np.random.default_rng(1).integers(low, high + 1, (130, 5))
    sums, products = bit_products(x)
    rows = x.astype(object)
    assert list(sums) == list(rows.sum(0)) and (products == rows.T @ rows).all()


def check(rows, got):
    x = np.array([np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) + 100_000 for _, v in rows])
    ids, n, sums = [i for i, _ in rows], len(x), x.sum(0)
    centred = n * x.astype(object) - sums
    deviation = {i: int(d) for i, d in zip(ids, (centred**2).sum(1))}
    values, axes = np.linalg.eigh((centred.T @ centred / n**3).astype(float))
    white = (centred / n).astype(float) @ axes[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-300))
    for k in sorted({r.component for r in got}):
        own = {r.vec_id: r for r in got if r.component == k}
        assert set(own) == set(ids)
        sign = np.sign(sum(own[i].whitened * white[a, k - 1] for a, i in enumerate(ids)))
        assert np.allclose([sign * own[i].whitened for i in ids], white[:, k - 1], atol=1e-7)
        assert all(own[i].deviation == deviation[i] and own[i].n == n for i in ids)
        assert np.isclose(own[ids[0]].explained, values[::-1][k - 1] / values.sum(), rtol=1e-9)
    assert max(r.identity_error for r in got) < 1e-6


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 12)) * np.arange(1, 13))]
    odd = [(900, None), (901, []), (902, [float("nan")] * 12), (903, [None] * 12), (904, [float("inf")] * 12)]
    vectors = spark.createDataFrame([(*r, 1, 2.0) for r in rows + odd], "vec_id long, embedding array<float>, component int, white double").repartition(5)
    got = whiten(vectors, 8).collect()
    assert len(got) == 8 * 400
    check(rows, got)


def test_vectors_without_variance(spark):
    same = [(i, [0.5, 0.25]) for i in range(5)]
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame(same, schema)).count() == 0
    assert whiten(spark.createDataFrame(same, schema).where("false")).count() == 0
    line = whiten(spark.createDataFrame([(i, [i / 4, 0.5, i / 2]) for i in range(9)], schema)).collect()
    assert {r.component for r in line} == {1} and len(line) == 9


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = [tuple(r) for r in jobs.table(spark, folder, "embeddings").select("vec_id", "embedding").collect()]
    fine = [(i, v) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    check(fine, jobs.whitened_vectors(spark, folder).collect())
