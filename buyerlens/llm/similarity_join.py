"""Documents whose sets of word n-grams overlap, found by T-occurrence search.

Two texts are linked when the Jaccard similarity of their sets of distinct
n-grams reaches a threshold. A partner of a set of n elements must then hold at
least T = threshold * n of them. The join uses this twice:

1. Across the corpus, on the elements with the smallest codes of each set (all of
   a small set). A set of which too few occur in any other set has no partner and
   is done. What is left falls into blocks of sets connected by their rarest
   common elements. Where these are large, they are split up further by all elements.
2. Inside a block, by DivideSkip: each set looks up the inverted lists of its
   elements, merges the short lists and counts, and probes the long lists by
   binary search for the few candidates that can still reach T. This gives the exact
   overlap of each.

Equal sets are collapsed before all this, so a text copied a million times costs
one search. A large block is dealt out as pairs of chunks. Sets that match the
block's most copied set are connected through it already, so no pair of chunks
made of these alone is compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.llm.graph import components
from buyerlens.llm.words import mix, split_words, text_blocks
from buyerlens.session import stored

SAMPLE = 64  # elements of a set compared across the corpus; a smaller set is compared whole
CHUNK_SETS = 1500  # sets of a block handled by one task on each side
LARGE_BLOCK = 4 * CHUNK_SETS  # sets from which on a block is split up by all elements
PROBE = 16
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram codes of each text; a text of fewer words is one n-gram."""
    words = split_words(data, offsets)
    codes = words.codes
    grams = np.zeros(max(0, len(codes) - n + 1), np.uint64)
    for k in range(n):
        grams += codes[k : k + len(grams)] * _FACTORS[k]
    grams = mix(grams)
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= n:
            yield np.unique(grams[begin : end - n + 1])
        else:
            short = codes[begin:end]
            yield mix((short * _FACTORS[: len(short)]).sum(keepdims=True) + np.uint64(end - begin)) if len(short) else short


def least_shared(size: int, percent: int) -> int:
    """How many of a set's compared elements a partner shares at least.

    For a set too small to have a partner of over SAMPLE elements this is exact.
    Otherwise one side may be compared by the elements with its smallest codes only.
    They are a random draw, and the other side holds fewer than this of them with a
    probability under 1e-12 (Chernoff bound).
    """
    if 100 * size < percent * (SAMPLE + 1):
        return -(-percent * size // 100)
    p, least = percent / 100, 1
    for t in range(1, SAMPLE):
        q = t / SAMPLE
        if q < p and SAMPLE * (q * math.log(q / p) + (1 - q) * math.log((1 - q) / (1 - p))) > 27.7:
            least = t
    return least


def divide_skip(sets: list[np.ndarray], percent: int, queries: Iterable[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect what the similar pairs among ``sets`` connect, as pairs of positions.

    Only pairs with one side in ``queries`` count. Of the pairs that would tie the same two groups together, one is given.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    owner, elements = owner[order], elements[order]
    group, links = np.arange(len(sets)), []

    def merged(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        lists = [owner[b : b + n] for b, n in zip(begin.tolist(), length.tolist())]
        return np.bincount(np.concatenate(lists), minlength=len(sets)) if lists else np.zeros(len(sets), np.int64)

    for q in range(len(sets)) if queries is None else queries:
        least = -(-percent * int(sizes[q]) // 100)
        begin = np.searchsorted(elements, sets[q], "left")
        length = np.searchsorted(elements, sets[q], "right") - begin
        if np.count_nonzero(length > 1) < least:
            continue
        by_length = np.argsort(length, kind="stable")
        begin, length = begin[by_length], length[by_length]
        n_short = len(length) - min(least - 1, int(least / (0.0085 * math.log2(length[-1] + 1) + 1)))
        shared = merged(begin[:n_short], length[:n_short])
        others = np.flatnonzero((shared >= least - (len(length) - n_short)) & (group != group[q]))
        # A probe costs about as much as reading PROBE entries, so lists not much longer than the candidates are read.
        n_read = max(n_short, int(np.searchsorted(length, PROBE * len(others))))
        shared = shared[others] + merged(begin[n_short:n_read], length[n_short:n_read])[others]
        for b, n in zip(begin[n_read:].tolist(), length[n_read:].tolist()):
            at = np.minimum(np.searchsorted(owner[b : b + n], others), n - 1)
            shared += owner[b + at] == others
        similar = others[100 * shared >= percent * (sizes[q] + sizes[others] - shared)]
        for other in similar[np.unique(group[similar], return_index=True)[1]].tolist():
            links.append((q, other))
            group[group == group[other]] = group[q]
    return links


def _summaries(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, digest, sample = [], [], []
            for _, _, data, offsets in text_blocks(batch.column(1)):
                for grams in ngram_sets(data, offsets, n):
                    size.append(len(grams))
                    digest.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                    sample.append(grams[:SAMPLE].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(digest, pa.binary()), pa.array(sample, pa.list_(pa.int64()))],
                ["id", "size", "digest", "sample"])
    return run


def _block_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.tobytes() for _, _, data, offsets in text_blocks(batch.column("text")) for x in ngram_sets(data, offsets, n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("block"), batch.column("copies"), pa.array(sets, pa.binary())],
                ["id", "block", "copies", "grams"])
    return run


def _solve(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Small blocks come several to a task; a pair of chunks comes as one block with its queries marked."""
        found = []
        for _, block in rows.sort_values(["block", "id"]).groupby("block", sort=False):
            if len(block) > 1:
                ids = block["id"].to_numpy()
                sets = [np.frombuffer(x, np.uint64) for x in block["grams"]]
                found += [(ids[a], ids[b]) for a, b in divide_skip(sets, percent, np.flatnonzero(block["asks"]).tolist())]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(x, np.int64) for x in batch.column("grams").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("block"), pa.array(sets, pa.list_(pa.int64()))], ["id", "block", "elements"])


def _blocks(elements: DataFrame) -> DataFrame:
    """(node, component) of the sets that may have a partner, by ``elements`` (id, least, element).

    A set shares at least ``least`` of its elements with any partner.
    """
    repeated = elements.groupBy("element").agg(F.count("*").alias("lists")).where("lists > 1")
    # Of h elements found elsewhere, a partner misses at most h - least. So it has one of the h - least + 1
    # with the shortest lists, and the long lists of common passages tie no unrelated texts together.
    own = Window.partitionBy("id")
    postings = stored(elements.join(repeated, "element").select(
        "id", "element", (F.count("*").over(own) - F.col("least")).alias("spare"),
        F.row_number().over(own.orderBy("lists", "element")).alias("rank")).where("rank <= spare + 1").select("id", "element"), "postings")
    lowest = postings.groupBy("element").agg(F.min("id").alias("b"))
    return components(postings.join(lowest, "element").select(F.col("id").alias("a"), "b"))


def _split_large(sets: DataFrame, percent: int) -> DataFrame:
    """Split the largest blocks by all elements of their sets, where the bound on shared ones is exact."""
    large = stored(sets.groupBy("block").count().where(F.col("count") > LARGE_BLOCK).select("block"), "large-blocks")
    if large.isEmpty():
        return sets
    crowded = sets.join(large, "block", "left_semi")
    within = crowded.select("id", "block", "grams").mapInArrow(_elements, "id long, block long, elements array<long>").select(
        "id", "block", F.ceil(F.size("elements") * percent / 100).alias("least"), F.explode("elements").alias("element"))
    finer = _blocks(within.select("id", "least", F.xxhash64("block", "element").alias("element")))
    split = crowded.drop("block").join(finer, crowded["id"] == finer["node"]).select("id", F.col("component").alias("block"), "copies", "grams")
    return sets.join(large, "block", "left_anti").unionByName(stored(split, "split-sets"))


def _matches(percent: int):
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(a: bytes, b: bytes) -> bool:
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * shared >= percent * (len(a) + len(b) - shared)
        return pd.Series([one(a, b) for a, b in zip(left, right)], dtype=bool)
    return similar


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links inside the blocks of ``sets`` (id, block, copies, grams)."""
    sizes = sets.groupBy("block").agg(F.count("*").alias("members"), F.max(F.struct("copies", -F.col("id"))).alias("top"))
    total = sizes.agg(F.sum("members")).first()[0] or 0
    buckets = max(1, total // CHUNK_SETS)
    large = sizes.where(F.col("members") > CHUNK_SETS)
    small = sets.join(large, "block", "left_anti").select(
        F.pmod(F.xxhash64("block"), F.lit(buckets)).alias("task"), F.lit(-1).alias("i"), F.lit(-1).alias("j"), "id", "block", "grams", F.lit(True).alias("asks"))
    if not large.take(1):
        tasks, direct = small, None
    else:
        centre = large.join(sets, "block").where(F.col("id") == -F.col("top.col2")).select("block", "members", F.col("id").alias("centre"), F.col("grams").alias("centre_grams"))
        compared = stored(sets.join(centre, "block").select(
            "id", "block", "grams", "centre", _matches(percent)("grams", "centre_grams").alias("settled"),
            F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / CHUNK_SETS)).alias("part")), "compared")
        chunks = compared.groupBy("block", "settled", "part").count().drop("count")
        # Each pair of chunks once, and none of two settled ones. Chunks are few, so this join is small.
        left = chunks.where("not settled").select("block", F.col("part").alias("i"))
        right = chunks.select("block", "settled", F.col("part").alias("j"))
        pairs = left.join(right, "block").where("settled or i <= j").select("block", "i", "j", "settled")
        sides = pairs.select("block", "i", "j", F.col("settled").alias("mixed"), F.explode(F.array(
            F.struct(F.lit(False).alias("settled"), F.col("i").alias("part"), F.lit(True).alias("asks")),
            F.struct(F.col("settled"), F.col("j").alias("part"), F.lit(False).alias("asks")))).alias("side")).select(
            "block", "i", F.when(F.col("mixed"), -F.col("j") - 1).otherwise(F.col("j")).alias("j"), "side.*").groupBy(
            "block", "i", "j", "settled", "part").agg(F.max("asks").alias("asks"))
        dealt = compared.join(sides, ["block", "settled", "part"]).select(
            F.col("block").alias("task"), F.col("i").cast("int"), F.col("j").cast("int"), "id", "block", "grams", "asks")
        tasks = small.union(dealt)
        direct = compared.where("settled and id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    found = tasks.groupBy("task", "i", "j").applyInPandas(_solve(percent), "a long, b long")
    return found if direct is None else found.union(direct)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that links of at least ``percent`` similarity connect.

    Returns one row per document: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest id reachable by links, its own included). A
    document with a null, empty or blank text has size 0 and no links. Other
    columns of ``docs`` are not read. Ids are expected to be distinct integers; a row
    with a null id takes the group of its text but connects nothing.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    summary = stored(source.mapInArrow(_summaries(n), "id long, size long, digest binary, sample array<long>"), "ngrams")
    classes = stored(summary.where("size > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("sample").alias("sample")), "classes")

    bound = F.when(100 * F.col("size") >= percent * (SAMPLE + 1), least_shared(SAMPLE + 1, percent)).otherwise(F.ceil(F.col("size") * percent / 100))
    elements = classes.select("id", bound.alias("least"), F.explode("sample").alias("element"))
    blocks = _blocks(elements)

    members = blocks.join(classes.select("id", "copies"), blocks["node"] == classes["id"]).select("id", F.col("component").alias("block"), "copies")
    sets = stored(source.join(members, "id").mapInArrow(_block_sets(n), "id long, block long, copies long, grams binary"), "sets")
    groups = components(_links(_split_large(sets, percent), percent))

    named = classes.join(groups, classes["id"] == groups["node"], "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return summary.join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
