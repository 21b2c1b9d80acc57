"""Licences: quoted whole, reworded or only hinted at, and the phrases against plain Python."""

import re

import pytest

from buyerlens.llm import jobs
from buyerlens.llm.licence_texts import PARAGRAPHS, STATEMENTS
from buyerlens.llm.licences import PHRASES, RARE_WORDS, TEMPLATES, find_licences


def labels(spark, texts):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, template int").repartition(3)
    found = {r.doc_id: r.labels.split(",") for r in find_licences(rows).collect()}
    return [found[i] for i in range(len(texts))]


def test_the_index_decides_and_the_phrase_confirms(spark):
    quoted = [f"Some words before it. {text}\nAnd more after." for _, _, text in PARAGRAPHS]
    alone = [f"He wrote: {key}, and went home." for _, key, _ in PARAGRAPHS]
    without = [re.sub("[^a-zA-Z0-9]+".join(re.findall("[a-zA-Z0-9]+", key.split(";")[-1])), "something else entirely", text, flags=re.I) for _, key, text in PARAGRAPHS]
    reworded = []
    for _, key, text in PARAGRAPHS:  # every sixth word outside the key phrase replaced, and two put in
        words = text.split()
        changed = [w if k % 6 or w.lower().strip(",.:") in key.lower().replace(";", "").split() or w[:1].isdigit() else "thing" for k, w in enumerate(words)]
        reworded.append(" ".join(changed[:-7] + ["or", "so"] + changed[-7:]))
    for texts, expected in ((quoted, True), (alone, False), (without, False), (reworded, True)):
        for (label, key, _), got in zip(PARAGRAPHS, labels(spark, texts)):
            if label == "apache-2.0" and not expected:
                continue  # its key phrase is a statement of the licence by itself
            assert (label in got) == expected, (label, got)


def test_short_statements(spark):
    for (label, _, _), got in zip(STATEMENTS, labels(spark, [f"// {text}\nimport x" for _, _, text in STATEMENTS])):
        assert label in got
    assert labels(spark, ["SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-3.0-or-later", "the identifier MIT"]) == [["gpl-2.0"], ["gpl-3.0"], [""]]


def test_every_text_counts_for_how_rare_a_word_is(spark):
    """Made-up texts without any licence decide which words of a half-kept one are looked up."""
    _, keys, line = max(TEMPLATES, key=lambda t: len(set(t[2].split())))
    words = line.split()
    single = [w for w in words if words.count(w) == 1 and w not in " ".join(keys).split()]
    kept, moved = single[:RARE_WORDS], single[-RARE_WORDS:]
    assert not set(kept) & set(moved)
    text = " ".join("thing" if w in moved else w for w in words) + "".join(" thing" * 20 + f" {w}" for w in reversed(moved))
    scores = []
    for rare in (kept, moved):
        others = [" thing ".join(sorted(set(words) - set(rare)))] * 20
        rows = spark.createDataFrame(list(enumerate([text, *others])), "doc_id long, text string")
        scores.append({r.doc_id: r.score for r in find_licences(rows).collect()}[0])
    assert scores[0] == 1.0 and scores[1] < 0.6


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_phrases_equal_plain_python(spark, data_dir, table):
    def plain(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        starts = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in starts]
        return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in starts}))

    docs = jobs.table(spark, f"{data_dir}/{table}", "documents")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in jobs.licences(spark, f"{data_dir}/{table}").collect()}
    assert got == {r.doc_id: plain(r.text) for r in docs.collect()}
