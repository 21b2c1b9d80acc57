"""Text quality by naive Bayes support vectors.

The presence of n-grams is weighted by how much more often each occurs in good than
in bad texts (the log-count ratio of naive Bayes), and a linear hinge-loss model is
fitted on top by dual coordinate descent. Besides words, the n-grams run over word
shapes (letter case, digits, punctuation, repetition), which also tell noise apart in
words never seen before.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.sample import bounded_sample
from buyerlens.llm.words import mix, split_words, text_blocks

BITS = 18
_KIND = np.full(256, 1 << 9, np.uint16)  # a bit for each kind of byte
for _bit, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256), b".,;:?'-\"()", b"!", b"|", b"#$%&*", b"=<>{}[]_/\\")):
    _KIND[list(_bytes)] = 1 << _bit


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """Distinct numbers in ascending order; for millions of them sorting takes far less time than the hash table of ``np.unique``."""
    numbers = np.sort(numbers)
    return np.concatenate([numbers[:1], numbers[1:][numbers[1:] != numbers[:-1]]])


def _present(doc: np.ndarray, codes: np.ndarray, sizes: np.ndarray, salt: int, shares: bool) -> np.ndarray:
    """Distinct (text, bucket) pairs of an n-gram stream, as one number each.

    With ``shares``, an n-gram counts as another one where it makes up more of the text.
    """
    bucket = mix(codes + np.uint64(salt)) >> np.uint64(64 - BITS)
    pairs = (doc.astype(np.uint64) << np.uint64(BITS)) | bucket
    if not shares:
        return _distinct(pairs)
    pairs, count = np.unique(pairs, return_counts=True)
    doc = pairs >> np.uint64(BITS)
    level = np.minimum(6, np.log2(sizes[doc.astype(np.int64)] / count)).astype(np.uint64)
    return (doc << np.uint64(BITS)) | (mix(pairs % np.uint64(1 << BITS) * np.uint64(8) + level + np.uint64(salt)) >> np.uint64(64 - BITS))


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams present in each text: (buckets, offsets)."""
    words = split_words(data, offsets)
    n, sizes = len(words.codes), np.diff(words.first)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    kinds = np.bitwise_or.reduceat(_KIND[data], words.starts)
    kinds &= np.uint16((1 << 9) - 1)  # white space after the word
    again = np.concatenate([[False], (words.codes[1:] == words.codes[:-1]) & (doc[1:] == doc[:-1])])
    shape = kinds.astype(np.uint64) | (again.astype(np.uint64) << np.uint64(16)) | (data[words.ends - 1].astype(np.uint64) << np.uint64(20))
    shape[(data[words.ends - 1] > 64)] &= np.uint64((1 << 20) - 1)  # a last letter says nothing of the shape
    next_ = np.flatnonzero(doc[1:] == doc[:-1])
    pairs = _distinct(np.concatenate([
        _present(doc, words.codes, sizes, 1, False),
        _present(doc[next_], words.codes[next_] * np.uint64(3) + words.codes[next_ + 1], sizes, 2, False),
        _present(doc, shape, sizes, 3, True),
        _present(doc[next_], (shape[next_] << np.uint64(32)) | shape[next_ + 1], sizes, 4, True)]))
    owner = (pairs >> np.uint64(BITS)).astype(np.int64)
    return (pairs & np.uint64((1 << BITS) - 1)).astype(np.int64), np.searchsorted(owner, np.arange(len(sizes) + 1))


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> Model:
    """Fit to texts given as arrays of feature buckets; ``good`` is 1 or 0 for each."""
    if not len(rows) or good.min() == good.max():
        rate = float(good.mean()) if len(rows) else 0.5
        return Model(np.zeros(1 << BITS, np.float32), 0.0, 0.0, float(np.log((rate + 1e-6) / (1 - rate + 1e-6))))
    held = np.arange(len(rows)) % 5 == 4  # these set the probabilities, not the weights
    if min(good[held].sum(), (1 - good[held]).sum()) < 5:
        held[:] = False
    fitted = np.flatnonzero(~held)
    counts = [np.bincount(np.concatenate([rows[i] for i in fitted if good[i] == label] or [np.zeros(0, np.int64)]), minlength=1 << BITS) + 1.0
              for label in (1, 0)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    weights, bias, alpha = np.zeros(1 << BITS), 0.0, np.zeros(len(rows))
    values = [ratio[row] / max(1.0, np.sqrt((ratio[row] ** 2).sum())) for row in rows]
    norms = np.array([(value**2).sum() + 1 for value in values])
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(fitted):
            sign = 2 * good[i] - 1
            slope = sign * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), cost)
            step, alpha[i] = (new - alpha[i]) * sign, new
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
    margins = np.array([weights[row] @ value + bias for row, value in zip(rows, values)])
    if held.any():
        margins, good = margins[held], good[held]
    a, b = 1.0, 0.0
    for _ in range(50):  # logistic curve through the margins, by Newton steps
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        w = p * (1 - p) + 1e-6
        h = np.array([[(w * margins**2).sum() + 1e-2, (w * margins).sum()], [(w * margins).sum(), w.sum() + 1e-2]])
        da, db = np.linalg.solve(h, [((good - p) * margins).sum() - 1e-2 * a, (good - p).sum()])
        a, b = a + da, b + db
    return Model(np.stack([weights * ratio, ratio**2], 1).astype(np.float32), float(bias), float(a), float(b))


def probabilities(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability that each text is good."""
    buckets, first = text_features(data, offsets)
    margins = np.zeros(len(first) - 1)
    if model.weights.ndim == 2:
        sums = np.diff(np.concatenate([np.zeros((1, 2)), np.cumsum(model.weights[buckets], axis=0, dtype=np.float64)])[first], axis=0)
        margins = sums[:, 0] / np.maximum(1.0, np.sqrt(np.maximum(sums[:, 1], 0))) + model.bias
    return 1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, _, data, offsets in text_blocks(batch.column(0)):
            buckets, first = text_features(data, offsets)
            rows += [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["features", "label"])


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [probabilities(model, data, offsets) for _, _, data, offsets in text_blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in batch.schema.names), pa.array(np.concatenate(found) if found else np.zeros(0))],
                [*batch.schema.names, "score"])
    return run


def fit_quality(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 6000) -> Model:
    """Fit to about ``sample_rows`` rows of ``labelled`` (label 1: good, 0: bad); rows with a null label are left out."""
    rows = bounded_sample(labelled.where(F.col(label_col).isNotNull()), id_col, sample_rows)
    sample = rows.select(F.col(text_col), F.col(label_col).cast("int").alias("label")).mapInArrow(_features, "features binary, label int").toPandas()
    return fit([np.frombuffer(x, np.int32).astype(np.int64) for x in sample["features"]], sample["label"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``score``) for every row, from 0 to 1: how likely the whole text is good. A null text counts as empty."""
    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _score(model), f"id {kind}, text string, score double").drop("text").withColumnRenamed("id", id_col)
