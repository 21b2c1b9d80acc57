"""Benchmark passages in documents, against comparing every item with every place."""

import numpy as np
import pytest

from buyerlens.llm import decontaminate
from buyerlens.llm.decontaminate import contaminated


def holds(words, item, least=12, share=0.8):
    """Whether some stretch of the item stands in the text: by trying every shift and every stretch."""
    needed = least if len(item) * share > least - 1 else -(-len(item) * share // 1)
    for at in range(-len(item) + 1, len(words)):
        equal = np.array([0 <= at + k < len(words) and words[at + k] == w for k, w in enumerate(item)])
        if len(item) * share <= least - 1:
            if equal.sum() >= needed:
                return True
            continue
        total = np.concatenate([[0], np.cumsum(equal)])
        if total[-1] >= least and any(total[b] - total[a] >= max(least, share * (b - a)) for a in range(len(item)) for b in range(a + least, len(item) + 1)):
            return True
    return False


def made_up(seed):
    """Items of 5 to 60 words, and texts that hold parts of them with more or fewer words replaced."""
    rng = np.random.default_rng(seed)
    items = [[f"i{n}w{k}" for k in range(rng.integers(5, 61))] for n in range(60)]
    texts = []
    for item in items * 5:
        a = int(rng.integers(0, max(1, len(item) - 12)))
        part = item[a : a + int(rng.integers(10, 50))]
        replaced = rng.random(len(part)) < rng.choice([0.05, 0.15, 0.22, 0.3])
        texts.append(["before"] * int(rng.integers(0, 4)) + ["x" if r else w for w, r in zip(part, replaced)] + ["after"])
    return items, texts


@pytest.mark.parametrize("broadcast", [decontaminate.BROADCAST_NUMBERS, -1])
def test_every_passage_is_found_whichever_way_it_is_joined(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_NUMBERS", broadcast)
    items, texts = made_up(8)
    docs = spark.createDataFrame([(i, " ".join(t), "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, item string, whole int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    expected = {(d, d % 60) for d, words in enumerate(texts) if holds(words, items[d % 60])}
    assert 60 < len(expected) < 240  # the made-up texts are on both sides of the rule
    assert got == expected


def test_scattered_common_words_are_no_passage(spark):
    """Long unrelated texts that share common words everywhere and one phrase of nine words."""
    rng = np.random.default_rng(9)
    common, phrase = [f"c{i}" for i in range(150)], " ".join(f"shared{i}" for i in range(9))
    text = lambda: " ".join(rng.choice(common, 300)) + f" {phrase} " + " ".join(rng.choice(common, 300))
    docs = spark.createDataFrame([(i, text()) for i in range(20)], "doc_id long, text string")
    items = spark.createDataFrame([(i, text()) for i in range(20)], "item_id long, text string")
    assert contaminated(docs, items).count() == 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "yes " * 30_000), (2, None), (None, "yes"), (3, ""), (4, "no")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (None, "no"), (3, None), (4, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.position) for r in contaminated(docs, items).collect()] == [(1, 1, 0)]
    assert contaminated(docs, items.where("false")).count() == contaminated(docs.where("false"), items).count() == 0
