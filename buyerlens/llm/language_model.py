"""Scores texts with a hashed maximum-entropy model of words.

A word's probability is factored into that of its class given the words before it,
and its own share of the class. Classes follow word endings. The class is a softmax
over hashed features: the word before, the word before that (a skip), and the classes
of the three words before (an n-gram). Every task trains on its own part of the
training texts, and the weights are averaged by tokens. A word's share of its class
comes from counts over all training texts.

Counts of common words go to every task; they are at most COMMON_WORDS, since each
makes up at least that fraction of all tokens. The counts of other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.words import Words, mix, split_words, text_blocks
from buyerlens.session import stored

COMMON_WORDS = 400_000
CLASSES = 32  # the last one is the end of a text
BUCKETS = 1 << 12  # for each of the three features
END = np.uint64(0xE0D0F7E47)  # stands for the end of a text
SLICES = 32  # parts in which weights are averaged


def sequence(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes and classes of all tokens, an end after each text, and each text's offsets."""
    sizes = np.diff(words.first)
    first = words.first + np.arange(len(words.first))
    ends = first[1:] - 1
    codes = np.full(len(words.codes) + len(sizes), END, np.uint64)
    kinds = np.full(len(codes), CLASSES - 1, np.int64)
    inner = np.ones(len(codes), bool)
    inner[ends] = False
    codes[inner] = words.codes
    last = words.data[words.ends - 1].astype(np.uint64)
    ahead = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.uint64)
    kinds[inner] = (mix(last * np.uint64(256) + ahead) % np.uint64(CLASSES - 1)).astype(np.int64)
    return codes, kinds, first


def contexts(codes: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Feature buckets of each token's context; places before a text's start count as its end."""
    step = np.arange(len(codes)) - np.repeat(first[:-1], np.diff(first))
    def back(values: np.ndarray, by: int, empty: int) -> np.ndarray:
        out = np.full(len(values), empty, values.dtype)
        out[by:] = np.where(step[by:] >= by, values[:-by] if by else values, out[by:])
        return out
    past = [back(kinds, by, CLASSES - 1).astype(np.uint64) for by in (1, 2, 3)]
    columns = (back(codes, 1, int(END)), back(codes, 2, int(END)), mix((past[0] * np.uint64(64) + past[1]) * np.uint64(64) + past[2]))
    return np.stack([(c % np.uint64(BUCKETS)).astype(np.int64) + k * BUCKETS for k, c in enumerate(columns)], 1)


def class_log_odds(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural log of the probability of each class after each context."""
    x = weights[features[:, 0]]
    x += weights[features[:, 1]]
    x += weights[features[:, 2]]
    x -= x.max(axis=1, keepdims=True)
    x -= np.log(np.exp(x).sum(axis=1, keepdims=True))
    return x


def target_log_odds(weights: np.ndarray, features: np.ndarray, kinds: np.ndarray, batch: int = 8192) -> np.ndarray:
    """Natural log of the probability of each token's own class, in batches that fit a core's cache."""
    out = np.empty(len(kinds), np.float32)
    for begin in range(0, len(kinds), batch):
        own = kinds[begin : begin + batch]
        out[begin : begin + batch] = class_log_odds(weights, features[begin : begin + batch])[np.arange(len(own)), own]
    return out


def descend(weights: np.ndarray, seen: np.ndarray, features: np.ndarray, kinds: np.ndarray, rate: float = 0.15, batch: int = 8192) -> None:
    """One AdaGrad pass over the tokens, in place."""
    for begin in range(0, len(kinds), batch):
        own, target = features[begin : begin + batch], kinds[begin : begin + batch]
        error = -np.exp(class_log_odds(weights, own))
        error[np.arange(len(target)), target] += 1
        for column in own.T:
            order = np.argsort(column.astype(np.int16), kind="stable")  # buckets of a column differ in the low 15 bits
            bucket = column[order]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            slope = np.add.reduceat(error[order], cuts)
            bucket = bucket[cuts]
            seen[bucket] += slope * slope
            weights[bucket] += rate * slope / np.sqrt(seen[bucket])


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, int, int, Words]]:
    for batch in batches:
        for begin, end, data, offsets in text_blocks(batch.column(column)):
            yield batch, begin, end, split_words(data, offsets)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pd.DataFrame] = []
    def flush() -> pa.RecordBatch:
        total = pd.concat(held).groupby("code", sort=False).agg({"kind": "first", "n": "sum"}).reset_index()
        held.clear()
        return pa.RecordBatch.from_pandas(total, schema=pa.schema([("code", pa.int64()), ("kind", pa.int64()), ("n", pa.int64())]), preserve_index=False)
    for _, _, _, words in _blocks(batches, "text"):
        codes, kinds, _ = sequence(words)
        code, at, n = np.unique(codes, return_index=True, return_counts=True)
        held.append(pd.DataFrame({"code": code.view(np.int64), "kind": kinds[at], "n": n}))
        if len(held) == 8:
            yield flush()
    if held:
        yield flush()


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = np.zeros((3 * BUCKETS, CLASSES), np.float32)
    seen, tokens = np.full(weights.shape, 1.0, np.float32), 0
    for _, _, _, words in _blocks(batches, "text"):
        codes, kinds, first = sequence(words)
        descend(weights, seen, contexts(codes, kinds, first), kinds)
        tokens += len(codes)
    if tokens:
        parts = [part.tobytes() for part in np.split(weights * np.float32(tokens), SLICES)]
        branch = int(np.float32(weights.sum()).view(np.uint32)) % 64  # spreads the tasks over the first sums
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()), pa.array([branch] * SLICES, pa.int32()), pa.array([tokens] * SLICES, pa.int64()), pa.array(parts, pa.binary())],
            ["slice", "branch", "tokens", "weights"])


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(x, np.float32) for x in rows["weights"]], axis=0, dtype=np.float64).astype(np.float32)
    return pd.DataFrame({"slice": rows["slice"].iloc[:1], "branch": rows["branch"].iloc[:1], "tokens": [rows["tokens"].sum()], "weights": [total.tobytes()]})


def _score(weights: np.ndarray, common: np.ndarray, counts: np.ndarray, shares: np.ndarray):
    """``common`` is sorted; ``shares`` has log10 of each class's denominator."""
    logs = np.log10(counts + 0.5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, begin, end, words in _blocks(batches, "text"):
            codes, kinds, first = sequence(words)
            odds = target_log_odds(weights, contexts(codes, kinds, first), kinds) / np.log(10)
            at = np.minimum(np.searchsorted(common, codes), len(common) - 1)
            known = common[at] == codes
            sums = [np.concatenate([[0], np.cumsum(x, dtype=np.float64)])[first] for x in (odds - shares[kinds], np.where(known, logs[at], 0), known & (counts[at] > 0))]
            rare, times = [], []
            for a, b in zip(first[:-1], first[1:]):
                code, n = np.unique(codes[a:b][~known[a:b]], return_counts=True)
                rare.append(code.view(np.int64))
                times.append(n.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(begin, end - begin), pa.array(np.diff(first), pa.int64()), *(pa.array(np.diff(x)) for x in sums),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))],
                ["id", "n_tokens", "model", "logs", "known", "rare", "times"])
    return run


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text of ``docs``, learned from the texts of ``training``.

    Tokens are the words and one end per text. Columns: the id, ``n_tokens``, ``n_known``
    (tokens that occur in the training texts), ``train_tokens``, ``base_score`` (by
    smoothed word counts alone) and ``score`` (by the model). A null text counts as
    empty. Ids are expected to be distinct and not null. Other columns are not read.
    """
    texts = training.select(F.col(text_col).alias("text"))
    counts = stored(texts.mapInArrow(_count, "code long, kind long, n long").groupBy("code").agg(F.first("kind").alias("kind"), F.sum("n").alias("n")), "word-counts")
    by_class = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    tokens, distinct = int(by_class["n"].sum()), int(by_class["v"].sum())
    shares = np.full(CLASSES, np.log10(0.5))
    shares[by_class["kind"].to_numpy(np.int64)] = np.log10(by_class["n"] + 0.5 * (by_class["v"] + 1))
    frequent = counts.where(F.col("n") >= max(2, -(-tokens // COMMON_WORDS)))
    common = frequent.select("code", "n").toPandas()
    order = np.argsort(common["code"].to_numpy(np.int64).view(np.uint64))
    codes, n = common["code"].to_numpy(np.int64).view(np.uint64)[order], common["n"].to_numpy(np.int64)[order]
    if not len(codes):
        codes, n = np.zeros(1, np.uint64), np.zeros(1, np.int64)

    weights = np.zeros((3 * BUCKETS, CLASSES), np.float32)
    form = "slice int, branch int, tokens long, weights binary"
    summed = texts.mapInArrow(_train, form).groupBy("slice", "branch").applyInPandas(_add, form).groupBy("slice").applyInPandas(_add, form).toPandas()
    for place, total, part in zip(summed["slice"], summed["tokens"], summed["weights"]):
        np.split(weights, SLICES)[place][:] = np.frombuffer(part, np.float32).reshape(-1, CLASSES) / total

    kind = dict(docs.dtypes)[id_col]
    scored = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _score(weights, codes, n, shares), f"id {kind}, n_tokens long, model double, logs double, known double, rare array<long>, times array<int>"), "scored")
    rare = scored.select("id", F.explode(F.arrays_zip("rare", "times")).alias("word")).select("id", F.col("word.rare").alias("code"), F.col("word.times").alias("times"))
    looked_up = rare.join(counts.select("code", "n"), "code", "left").groupBy("id").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare", "times").join(looked_up, "id", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known").cast("long") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"), (logs + F.col("model")).alias("score"))
