"""Whitening of embeddings, with a covariance that is exact until it is decomposed.

Components become whole numbers. A task cuts those of its rows into bit planes: one bit
of one dimension, for 64 rows in a machine word. The number of rows in which two bits are
both set is a popcount of ANDed planes, and these counts, weighted by the bits' places,
add up to the exact cross-products of two dimensions. Spark sums the products of all
tasks; they are centred as whole numbers of any length and only then turned into doubles,
so that no offset, however large, costs precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.session import stored

SCALE, OFFSET = 1024, 100_000
BLOCK_ROWS = 1 << 13
LARGEST = 1 << 52  # units up to which a double holds every whole number
FLAT = 1e-12  # share of the largest eigenvalue below which a component has no variance to speak of
WHOLE = "decimal(38,0)"


class Whitening(NamedTuple):
    """Unit components (columns) of the covariance by falling eigenvalue, and the exact sums behind it."""

    rows: int
    sums: list[int]
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite and below about 4 * 10**12."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST // SCALE)), F.lit(False))


def whole_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """floor(SCALE * x) + OFFSET of every component; a vector shorter than ``size`` counts as filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    filled = np.zeros((len(vectors), size))
    filled[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(filled * SCALE).astype(np.int64) + OFFSET


def bit_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and cross-products of the columns of x, exact, as arrays of Python integers."""
    low = x.min(0)
    y = x - low
    depth = [max(1, int(top).bit_length()) for top in y.max(0)]
    planes, first = [], np.cumsum([0, *depth[:-1]])
    padded = np.zeros((-(-len(x) // 64) * 64, x.shape[1]), np.int64)
    padded[: len(x)] = y
    for column, bits in zip(padded.T, depth):
        planes += [np.packbits((column >> p & 1).astype(np.uint8)).view(np.uint64) for p in range(bits)]
    planes = np.stack(planes)
    places = np.concatenate([np.arange(bits) for bits in depth])
    fits = 2 * max(depth) + len(x).bit_length() < 62
    weights = (np.int64(1) << places) if fits else np.array([1 << int(p) for p in places], object)
    ones = np.bitwise_count(planes).sum(1, dtype=np.int64)
    sums = np.add.reduceat(ones * weights, first).astype(object)
    products = np.zeros((len(depth), len(depth)), object)
    for i, (start, bits) in enumerate(zip(first, depth)):
        row = 0
        for p in range(bits):  # with dimensions from i on; the others follow by symmetry
            both = np.bitwise_count(planes[start + p] & planes[start:]).sum(1, dtype=np.int64)
            row = row + np.add.reduceat(both * weights[start:], first[i:] - start).astype(object) * (1 << p)
        products[i, i:] = products[i:, i] = row
    low = low.astype(object)
    shifted = products + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)
    return sums + len(x) * low, shifted


def _scatter(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums, products = 0, 0, 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                x = whole_rows(batch.column(0).slice(at, BLOCK_ROWS), size)
                own_sums, own_products = bit_products(x)
                rows, sums, products = rows + len(x), sums + own_sums, products + own_products
        if rows:
            i, j = np.triu_indices(size)
            values = [rows, *sums, *products[i, j]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1, *[-1] * size, *i], pa.int32()), pa.array([-1, *range(size), *j], pa.int32()), pa.array([str(v) for v in values])], ["i", "j", "total"])
    return run


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding") -> Whitening | None:
    """The components of all usable vectors; None without any. What reaches the driver depends on the dimensions alone."""
    rows = vectors.select(F.col(vector_col).alias("v")).where(usable(F.col("v")))
    size = rows.agg(F.max(F.size("v"))).first()[0]
    if size is None:
        return None
    totals = rows.mapInArrow(_scatter(size), "i int, j int, total string").groupBy("i", "j").agg(F.sum(F.col("total").cast(WHOLE)).alias("total"))
    found = {(i, j): int(total) for i, j, total in totals.collect()}
    n, sums = found[-1, -1], [found[-1, j] for j in range(size)]
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = (n * found[i, j] - sums[i] * sums[j]) / (n * n)
    values, components = np.linalg.eigh(covariance)
    values, components = values[::-1], components[:, ::-1]
    trace = sum((n * found[i, i] - sums[i] ** 2) for i in range(size)) / (n * n)
    kept = values > FLAT * max(values[0], 0)
    return Whitening(n, sums, components[:, kept], values[kept], values[kept] / trace if trace else values[kept])


def _project(model: Whitening, count: int):
    """Deviation and whitened components of each vector. x - S/n is split into a whole part and one below 1."""
    n, size = model.rows, len(model.sums)
    whole = np.array([s // n for s in model.sums], np.int64)
    rest = [s % n for s in model.sums]
    fraction = np.array([r / n for r in rest])
    axes = model.components[:, :count] / np.sqrt(model.values[:count])
    constant = sum(r * r for r in rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = whole_rows(batch.column(1), size) - whole
            exact = d if not len(d) or int(np.abs(d).max()) ** 2 * size < 1 << 62 else d.astype(object)
            squares = (exact * exact).sum(1)
            mixed = (d.astype(object) * np.array(rest, object)).sum(1) if n * int(np.abs(d).max(initial=0)) * size >= 1 << 62 else d @ np.array(rest, np.int64)
            deviation = [str(n * n * int(a) - 2 * n * int(b) + constant) for a, b in zip(squares, mixed)]
            white = (d - fraction) @ axes
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.string()), pa.array(list(white), pa.list_(pa.float64()))], ["id", "deviation", "white"])
    return run


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's whitened value on each of the leading components.

    Columns: the id, component (from 1), n (vectors used), deviation (sum over dimensions
    of (n * x - S) ** 2 for sums S, exact), whitened, explained (the component's share of
    all variance) and identity_error: how far the covariance of the returned values is
    from the identity. Vectors that are null, empty, not finite or beyond 4 * 10**12 take
    no part. Repeated rows count as often as they occur. A component without variance cannot
    be whitened and is left out; if all vectors are equal, no row is returned.
    """
    kind = dict(vectors.dtypes)[id_col]
    model = fit_whitening(vectors, vector_col)
    count = 0 if model is None else min(components, len(model.values))
    if not count:
        return vectors.sparkSession.createDataFrame([], f"{id_col} {kind}, component int, n long, deviation {WHOLE}, whitened double, explained double, identity_error double")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(usable(F.col("v")))
    white = stored(rows.mapInArrow(_project(model, count), f"id {kind}, deviation string, white array<double>"), "whitened")
    pairs = [(a, b) for a in range(count) for b in range(a, count)]
    measured = white.agg(*[F.covar_pop(F.col("white")[a], F.col("white")[b]).alias(f"c{a}_{b}") for a, b in pairs]).first()
    error = max(abs(value - (a == b)) for (a, b), value in zip(pairs, measured))
    shares = F.array(*[F.lit(float(share)) for share in model.explained[:count]])
    return (white.select("id", F.posexplode("white").alias("at", "whitened"), "deviation")
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), F.col("deviation").cast(WHOLE).alias("deviation"),
                    "whitened", shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error")))
