"""Corpus operators on small made-up rows, odd ones included, against brute force."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from buyerlens.llm import chain, jobs
from buyerlens.llm.decontaminate import MASKS, contaminated
from buyerlens.llm.licences import find_licences
from buyerlens.llm.nearest import top_matches
from buyerlens.llm.packing import pack, pack_documents
from buyerlens.llm.personal_data import personal_data, redact
from buyerlens.llm.similarity_join import similar_documents
from buyerlens.llm.token_counts import count_tokens, squeeze_blanks

WORDS = [f"w{i}" for i in range(60)]
SCHEMA = "doc_id long, text string, id string, seed int"  # id and seed clash with names used inside


def frame(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)


def groups(texts):
    """Component of each text by comparing all pairs."""
    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets, root = [grams(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def test_similar_documents_equal_brute_force(spark):
    base = " ".join(WORDS)
    texts = [base, base.upper(), base + " more", " ".join(WORDS[:55]), "short text", "short text", "", None, " \n", " ".join(WORDS[30:] + WORDS[:30]),
             " ".join(["same"] * 5000), " ".join(["same"] * 40), " ".join(WORDS[:30] + ["new"] + WORDS[31:])]
    got = {r.doc_id: r.component_id for r in similar_documents(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == groups(texts)


def test_similar_documents_of_which_only_the_larger_is_sampled(spark):
    rng = np.random.default_rng(3)
    texts = []
    for n in range(150):
        size, partner = rng.integers(60, 65), rng.integers(65, 81)
        words = [f"p{n}w{i}" for i in range(partner + 4)]
        texts += [" ".join(words[: size + 4]), " ".join(words)]
    got = {r.doc_id: r.component_id for r in similar_documents(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == groups(texts)


def test_leaks_survive_substitutions(spark):
    item = " ".join(WORDS[:40])
    changed = " ".join("x" if i % 13 == 5 else w for i, w in enumerate(WORDS[:40]))
    docs = frame(spark, ["before it " + item + " after", "a " + changed, " ".join(WORDS[::-1]), None, "", item + " " + item])
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in contaminated(docs, items).collect()) == [(0, 7), (1, 7), (5, 7)]


def test_masks_meet_every_passage_that_counts():
    """All ways to replace words: as many as the rule allows up to 17 words, a fifth in passages of longer items.

    A passage of 24 words or more has a half of at least twelve of which no more than a fifth are replaced.
    """
    def unmet(words, replaced, item_words):
        masks = [sum(1 << k for k in picked) << at for picked, least, most in MASKS if least <= item_words <= most for at in range(words - picked[-1])]
        changed = (sum(1 << k for k in places) for places in itertools.combinations(range(words), replaced))
        return sum(all(mask & places for mask in masks) for places in changed)
    assert not any(unmet(n, n - min(12, -(-4 * n // 5)), n) for n in range(1, 18))
    assert not any(unmet(n, n // 5, 18) for n in range(12, 24))


def test_leaks_of_short_items(spark):
    items = [" ".join(f"i{n}w{k}" for k in range(n)) + "." for n in range(1, 18)]
    def passage(n, changed):
        return "before " + " ".join("x" if k in changed else f"i{n}w{k}" for k in range(n)) + " after"
    texts = [passage(n, ()) for n in range(1, 18)] + [passage(12, (0,)), passage(12, (11,)), passage(9, (4,)), passage(9, (4, 5)), passage(4, (1,))]
    got = contaminated(frame(spark, texts), spark.createDataFrame(list(enumerate(items, 1)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(n - 1, n) for n in range(1, 18)] + [(17, 12), (18, 12), (19, 9)]


def test_licences(spark):
    docs = frame(spark, ["Released under the MIT License.", "Licensed under CC BY-NC 4.0. cc by", "no licence", None, ""])
    rows = {r.doc_id: r for r in find_licences(docs).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].labels) == (5, 1, 3, "mit")
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].labels) == (2, 2, 7, "cc-by,cc-by-nc-4.0")
    assert all((rows[i].n_base, rows[i].labels, rows[i].score) == (0, "", 0) for i in (2, 3, 4))


def test_licence_notices_of_source_files(spark):
    notice = ("# This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License as published by\n"
              "# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.\n")
    texts = [notice.format(";", "General", ";", "2"), notice.format(":", "General", ",", "3"), notice.format(";", "Library General", ";", "2"),
             notice.format(";", "Lesser General", ";", "2.1"), notice.format(":", "Lesser General", ",", "3"), "Covered by the GNU Lesser General Public License."]
    labels = {r.doc_id: r.labels for r in find_licences(frame(spark, texts)).collect()}
    assert [labels[i] for i in range(len(texts))] == ["gpl,gpl-2.0", "gpl,gpl-3.0", "lgpl,lgpl-2.0", "lgpl,lgpl-2.1", "lgpl,lgpl-3.0", "lgpl"]


def test_personal_data(spark):
    """Addresses and numbers are invented."""
    texts = ["write to a.b@example.org or 10.0.0.300, 10.0.0.3", "call +1 (202) 555-0143 now", "4111 1111 1111 1111", None, "", "1" * 5000]
    rows = {r.doc_id: r for r in personal_data(frame(spark, texts)).collect()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(rows.items())] == [
        (1, 1, 0, 0), (0, 0, 0, 1), (0, 0, 1, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    hidden = {r.doc_id: r.text for r in redact(frame(spark, texts)).collect()}
    assert hidden[1] == "call <phone> now" and hidden[3] is None


def test_nearest_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)))] + [(300 + i, [0.5] * 8) for i in range(40)]
    rows += [(400, None), (401, [float("nan")] * 8), (402, [None] * 8)]
    got = top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    data = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows[:340]}
    expected = {(q, n + 1, i, s) for q in data if q % 50 == 0 for n, (s, i) in enumerate(
        sorted(((int(data[q] @ v), i) for i, v in data.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(r) for r in got.collect()} == expected


def test_posteriors_and_best_labels_equal_enumeration():
    rng = np.random.default_rng(2)
    scores, moves, counts = rng.normal(size=(7, 3)), rng.normal(size=(3, 3)), np.array([3, 0, 4])
    layout = chain.Layout(counts)
    likely, best = chain.posteriors(scores, moves, layout)[0], chain.best_labels(scores, moves, layout)
    for own in (slice(0, 3), slice(3, 7)):
        part = scores[own]
        paths = list(itertools.product(range(3), repeat=len(part)))
        weight = np.array([sum(part[i, k] for i, k in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        share = np.exp(weight) / np.exp(weight).sum()
        expected = [[share[[p[i] == k for p in paths]].sum() for k in range(3)] for i in range(len(part))]
        assert np.allclose(likely[own], expected, atol=1e-5)
        assert tuple(best[own]) == paths[weight.argmax()]


def test_pack_keeps_all_sizes():
    sizes = np.random.default_rng(3).integers(1, 101, 500).tolist()
    bins = pack(sizes, 100)
    assert sorted(itertools.chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 100
    assert len(pack([60, 40, 50, 30, 20], 100)) == 2


def test_tokens_are_counted_once_and_packed_whole(spark, tmp_path):
    texts = ["Hello  world\n again", "hello world again", None, "", "<|endoftext|> x", "word " * 3000]
    docs, path = frame(spark, texts), jobs.tokenizer_path("word_bpe_49k.json")
    from tokenizers import Tokenizer

    expected = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) for t in texts]
    for _ in range(2):
        rows = {r.doc_id: r.n_tokens for r in count_tokens(docs, path, str(tmp_path / "cache"), normalise=squeeze_blanks).collect()}
        assert [rows[i] for i in range(len(texts))] == expected
        assert spark.read.parquet(str(tmp_path / "cache")).count() == 5
    packed = pack_documents(docs, jobs.tokenizer_path("byte_bpe_50k.json")).toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048 and set(packed.doc_id) == set(range(6))


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("false")
    assert similar_documents(none).count() == personal_data(none).count() == find_licences(none).count() == 0


@pytest.mark.parametrize("job,truth,least", [(jobs.document_languages, "lang", 0.97), (jobs.quality_scores, "quality", 0.95)])
def test_held_out_accuracy(spark, data_dir, job, truth, least):
    folder = f"{data_dir}/sf0.01"
    known = jobs.table(spark, folder, "documents" if truth == "lang" else "labels").select("doc_id", truth).where(f"{truth} is not null")
    rows = job(spark, folder).where("held_out").join(known, "doc_id").toPandas()
    assert (rows["lang_pred" if truth == "lang" else "predicted"] == rows[truth]).mean() >= least


def test_context_beats_word_counts_on_held_out_texts(spark, data_dir):
    rows = jobs.text_scores(spark, f"{data_dir}/sf0.01").where("held_out").toPandas()
    assert rows.score.sum() > rows.base_score.sum()
