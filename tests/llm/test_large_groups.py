"""Large blocks and nodes with very many neighbours give the same groups as a plain search. All rows are made up for the tests."""

import random

import numpy as np
import pytest

from buyerlens.llm import graph, similarity_join
from buyerlens.llm.graph import components
from buyerlens.llm.similarity_join import divide_skip, similar_documents
from buyerlens.session import stored


def groups_of(pairs, nodes):
    group = {n: n for n in nodes}
    for a, b in pairs:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def similar(a, b):
    return 100 * len(a & b) >= 80 * len(a | b)


def test_search_in_a_block_equals_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        sets = [set(rng.sample(range(1, 300), rng.randint(1, 60)))]
        while len(sets) < 40:
            old = rng.choice(sets)
            sets.append({x for x in old if rng.random() > 0.15} | set(rng.sample(range(1, 300), rng.randint(1, 6))) if rng.random() < 0.7
                        else set(rng.sample(range(1, 300), rng.randint(1, 60))))
        pairs = {(a, b) for b in range(40) for a in range(b) if similar(sets[a], sets[b])}
        found = {tuple(sorted(p)) for p in divide_skip([np.array(sorted(s), np.uint64) for s in sets], 80)}
        assert found <= pairs
        assert groups_of(found, range(40)) == groups_of(pairs, range(40))


@pytest.mark.parametrize("split_from", [10**9, 20])
def test_documents_that_share_a_long_passage(spark, monkeypatch, split_from):
    """One passage ties all texts together; near copies hide among them. Both ways to handle the block are tried."""
    monkeypatch.setattr(similarity_join, "CHUNK_SETS", 20)
    monkeypatch.setattr(similarity_join, "LARGE_BLOCK", split_from)
    rng = random.Random(8)
    passage = [f"p{n}" for n in range(60)]
    texts = []
    for n in range(90):
        if n % 3 and texts:
            words = texts[rng.randrange(len(texts))].split()
            words[rng.randrange(len(words))] = f"edit{n}"
        else:
            words = passage + [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(5, 40))]
        texts.append(" ".join(words))
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    expected = groups_of([(a, b) for b in range(90) for a in range(b) if similar(shingles[a], shingles[b])], range(90))
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_components_with_hubs(spark):
    rng = random.Random(4)
    links = [(5000, n) for n in range(1000, 2500)] + [(n, n + 1) for n in range(0, 60)] + [(60, 1700)]
    links += [(rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(250)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == groups_of([x for x in links if x[0] != x[1]], nodes)


def test_a_round_of_components_has_a_small_plan(spark, monkeypatch):
    """Each table that a round stores reads only a few others, however often it needs them."""
    scans = []

    def counted(df, name):
        scans.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        return stored(df, name)

    monkeypatch.setattr(graph, "stored", counted)
    components(spark.createDataFrame([(n, n + 1) for n in range(20)], "a long, b long")).collect()
    assert max(scans) <= 12
