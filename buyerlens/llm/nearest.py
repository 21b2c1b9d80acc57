"""Exact top-k search by inner product: a Voronoi join of queries and data.

A few vectors serve as pivots, and every vector belongs to the cell of its nearest
one. From the cells' sizes and radii follow bounds on every score between two cells,
and so which data cells can hold a result for which query cell. Data goes only there,
and each group of queries and data is solved on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.llm.sample import bounded_sample
from buyerlens.session import stored

CELL_QUERIES = 256  # queries a cell should have at least; more cells would copy the data more often
MOST_PIVOTS = 256
PART_QUERIES, PART_ROWS = 4000, 20_000  # at most about so many of each meet in one task


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null for a vector that is null, empty or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series | list, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _cells(pivots: np.ndarray):
    centres = pivots.astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1).to_pylist(), pivots.shape[1]).astype(np.float64)
            far = np.sqrt(np.maximum(0, (x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1)))
            cell = far.argmin(1) if len(x) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cell, pa.int32()), pa.array(far[np.arange(len(x)), cell])], ["id", "vector", "cell", "far"])
    return run


def cells_needed(pivots: np.ndarray, queries: pd.DataFrame, data: pd.DataFrame, k: int) -> dict[int, list[int]]:
    """For each data cell, the query cells for which it can hold one of the k best scores.

    Both tables have cell, members and radius. Scores between cells i and j differ from the
    pivots' own product by at most |p_i| r_j + r_i |p_j| + r_i r_j.
    """
    p = pivots.astype(np.float64)
    norm = np.sqrt((p**2).sum(1))
    j, radius = data["cell"].to_numpy(), data["radius"].to_numpy()
    needed: dict[int, list[int]] = {int(cell): [] for cell in j}
    for i, own in zip(queries["cell"], queries["radius"]):
        middle = p[j] @ p[i]
        slack = (norm[i] * radius + own * norm[j] + own * radius) * (1 + 1e-9) + 1e-6
        order = np.argsort(slack - middle)
        enough = np.searchsorted(np.cumsum(data["members"].to_numpy()[order]), k + 1)  # one may be the query itself
        least = (middle - slack)[order[enough]] if enough < len(order) else -np.inf
        for cell in j[middle + slack >= least]:
            needed[int(cell)].append(int(i))
    return needed


def _solve(size: int, k: int):
    def run(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        data = data.sort_values("id")
        ids, x, found = data["id"].to_numpy(), _matrix(data["vector"], size), []
        own, q = queries["id"].to_numpy(), _matrix(queries["vector"], size)
        exact = not len(x) or not len(q) or float(np.abs(x).max()) * float(np.abs(q).max()) * size < 2**53
        x, q = (x.astype(np.float64), q.astype(np.float64)) if exact else (x, q)
        for begin in range(0, len(q) if len(x) else 0, 200):
            for query, row in zip(own[begin:], q[begin : begin + 200] @ x.T):
                least = np.partition(row, -k - 1)[-k - 1] if len(row) > k else row.min()
                best = np.flatnonzero(row >= least)
                best = best[ids[best] != query]
                best = best[np.argsort(-row[best], kind="stable")][:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": row[best].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return run


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query row the k other rows with the highest inner product of whole numbers.

    Columns: query_id, rank (from 1), vec_id, score. Equal scores go to the smaller id.
    Vectors that are null, empty or not finite take no part; a shorter vector counts as
    filled up with zeros. Ids are expected to be distinct; rows with a null id take no part.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col)).alias("vector"),
                                 is_query.alias("asks")).where("id is not null and vector is not null"), "vectors")
    size, asking = rows.agg(F.max(F.size("vector")), F.count_if("asks")).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if not asking:
        return vectors.sparkSession.createDataFrame([], schema)
    pivots = _matrix(bounded_sample(rows, "id", min(MOST_PIVOTS, max(2, asking // CELL_QUERIES))).select("vector").toPandas()["vector"], size)
    if not len(pivots):
        pivots = np.zeros((1, size), np.int64)
    celled = lambda some: stored(some.select("id", "vector").mapInArrow(_cells(pivots), "id long, vector array<long>, cell int, far double"), "cells")
    # Of equal vectors only the k + 1 smallest ids can be among a query's results.
    copies = Window.partitionBy("vector").orderBy("id")
    data = celled(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1))
    queries = celled(rows.where("asks"))
    of_cells = lambda some: some.groupBy("cell").agg(F.count("*").alias("members"), F.max("far").alias("radius")).toPandas()
    query_cells, data_cells = of_cells(queries), of_cells(data)
    needed = cells_needed(pivots, query_cells, data_cells, k)

    parts = max(1, -(-int(data_cells["members"].sum()) // PART_ROWS))
    asks = {int(c): max(1, -(-int(n) // PART_QUERIES)) for c, n in zip(query_cells["cell"], query_cells["members"])}
    targets = F.create_map(*(F.lit(x) for cell, to in needed.items() for x in (cell, [i * 100_000 + n for i in to for n in range(asks[i])])))
    groups = F.create_map(*(F.lit(x) for pair in asks.items() for x in pair))
    left = queries.select("id", "vector", (F.col("cell") * 100_000 + F.pmod(F.xxhash64("id"), groups[F.col("cell")])).cast("long").alias("group"),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    right = data.select("id", "vector", F.explode(targets[F.col("cell")].cast("array<long>")).alias("group"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))
    found = left.groupBy("group", "part").cogroup(right.groupBy("group", "part")).applyInPandas(_solve(size, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
