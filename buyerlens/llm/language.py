"""Language of each word and document, by a linear-chain conditional random field.

Every word gets features of its affixes, of inner letter groups and of itself (a
learned lexicon), and the chain's transitions say how rarely the language changes
from one word to the next. Forward-backward turns both into a probability of each
language for each word, so that text which switches between languages is labelled
word by word; a document's language is the one with the highest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.llm import chain
from buyerlens.llm.sample import bounded_sample
from buyerlens.llm.words import Words, mix, split_words, text_blocks

BUCKETS = 1 << 16
UNKNOWN = "und"


def word_features(words: Words) -> np.ndarray:
    """Feature buckets of each word: itself, its first 1-3 and last 2-4 bytes, three inner groups of 3."""
    data = np.concatenate([words.data, np.zeros(4, np.uint8)]).astype(np.uint32)
    starts, last = words.starts, words.ends - 1
    middle = (starts + words.ends) // 2
    out = np.empty((len(starts), 10), np.int32)
    out[:, 0] = (words.codes >> np.uint64(20)).astype(np.uint32) % BUCKETS

    def group(column: int, begin: np.ndarray, size: int) -> None:
        """The bytes from ``begin``, those outside the word as 0."""
        value = np.full(len(starts), column + 1, np.uint64)
        for k in range(size):
            at = begin + k
            value = value * np.uint64(257) + np.where((at >= starts) & (at <= last), data[np.maximum(at, 0)], 0).astype(np.uint64)
        out[:, column] = (mix(value) % np.uint64(BUCKETS)).astype(np.int32)

    for column, (begin, size) in enumerate(
            [(starts, 1), (starts, 2), (starts, 3), (last - 1, 2), (last - 2, 3), (last - 3, 4), (starts + 1, 3), (middle - 1, 3), (last - 4, 3)], 1):
        group(column, begin, size)
    return out


def fit_languages(texts: list[str], labels: list[str], seed: int = 7) -> tuple[list[str], chain.Model]:
    """Learn from texts of one language each.

    Such texts never switch, so the training sequences are spliced: runs of 10 to 60
    words of random texts follow each other, which teaches the transitions.
    """
    names = sorted(set(labels))
    if not names:
        return names, chain.Model(np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0), np.float32))
    features, owners, runs = [], [], []
    at, rng = 0, np.random.default_rng(seed)
    for begin, end, data, offsets in text_blocks(pa.array(texts, pa.large_string())):
        words = split_words(data, offsets)
        features.append(word_features(words))
        for i in range(begin, end):
            first, stop = at + words.first[i - begin], at + words.first[i - begin + 1]
            owners.append(np.full(stop - first, names.index(labels[i]), np.int64))
            while first < stop:
                size = int(rng.integers(10, 61))
                runs.append((first, min(stop, first + size)))
                first += size
        at += len(words.codes)
    features, owners = np.concatenate(features), np.concatenate(owners)
    order = rng.permutation(len(runs))
    groups = [order[i : i + 4] for i in range(0, len(order), 4)]
    rows = [np.concatenate([np.arange(*runs[k]) for k in group]) for group in groups]
    if not rows:
        return names, chain.Model(np.zeros((BUCKETS, len(names)), np.float32), np.zeros((len(names),) * 2, np.float32))
    picked = np.concatenate(rows)
    return names, chain.train(features[picked], owners[picked], np.array([len(x) for x in rows]), len(names), BUCKETS)


def word_languages(model: chain.Model, words: Words) -> np.ndarray:
    """Probability of each language for each word."""
    layout = chain.Layout(np.diff(words.first))
    return chain.posteriors(chain.scores(model, word_features(words)), model.moves, layout)[0]


def _predict(names: list[str], model: chain.Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.binary_length(batch.column(1)).fill_null(0)
            batch = batch.take(pa.compute.sort_indices(lengths))  # texts of like length share a block
            found, share = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            for begin, end, data, offsets in text_blocks(batch.column(1)) if names else ():
                words = split_words(data, offsets)
                if not len(words.codes):
                    continue
                likely = np.concatenate([[np.zeros(len(names))], np.cumsum(word_languages(model, words), axis=0, dtype=np.float64)])
                mean = np.diff(likely[words.first], axis=0) / np.maximum(1, np.diff(words.first))[:, None]
                latin = np.concatenate([[0], np.cumsum((words.data >= 97) & (words.data <= 122))])
                for i in range(end - begin):
                    if latin[offsets[i + 1]] > latin[offsets[i]] or any(map(str.isalpha, batch.column(1)[begin + i].as_py() or "")):
                        found[begin + i] = names[int(mean[i].argmax())]
                        share[begin + i] = min(1.0, mean[i].max())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array(share)], ["id", "lang_pred", "score"])
    return run


def predict_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "lang", sample_rows: int = 2000) -> DataFrame:
    """(id, ``lang_pred``, ``score``) for every row of ``docs``, read whole.

    The model is fitted to about ``sample_rows`` rows of ``labelled`` with a text and a
    label. ``score`` is the mean probability of the predicted language over the words.
    A text that is null, empty or without letters gets ``und`` and 0, and so does every
    text if nothing is labelled. Repeated rows are all kept; other columns are not read.
    """
    usable = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, text_col, label_col)
    sample: pd.DataFrame = bounded_sample(usable, id_col, sample_rows).toPandas()
    names, model = fit_languages(sample[text_col].tolist(), sample[label_col].tolist())
    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _predict(names, model), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
