"""Corpus operators against slow and plain versions of themselves, on all documents of a small folder."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from buyerlens.llm import jobs
from buyerlens.llm.quality import BITS, fit
from buyerlens.llm.token_counts import count_tokens


def texts_of(spark, folder):
    return {r.doc_id: r.text or "" for r in jobs.table(spark, folder, "documents").collect()}


def test_packed_pieces_hold_every_token_once(spark, data_dir):
    from tokenizers import Tokenizer

    folder = f"{data_dir}/odd"
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json"))
    packed = jobs.packed_sequences(spark, folder).toPandas().sort_values(["doc_id", "piece"])
    texts = texts_of(spark, folder)
    assert set(packed.doc_id) == set(texts)
    for own, pieces in packed.groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[own], add_special_tokens=False).ids + [0], "<u4")
        assert list(pieces.piece) == list(range(len(pieces))) and pieces.length.sum() == len(ids)
        for start, length, crc in zip(pieces.start, pieces.length, pieces.ids_crc32):
            assert zlib.crc32(ids[start : start + length].tobytes()) == crc
        assert len(pieces) == -(-len(ids) // 2048)
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(pieces.length)
        assert list(pieces.offset) == [0, *ends[:-1]] and ends.iloc[-1] <= 2048
    assert packed.sequence_id.nunique() <= math.ceil(packed.length.sum() / 2048) + 1


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_patterns_equal_plain_expressions(spark, data_dir):
    kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15))
    got = {r.doc_id: r for r in jobs.personal_data_spans(spark, f"{data_dir}/odd").collect()}
    for own, text in texts_of(spark, f"{data_dir}/odd").items():
        spans = sorted((m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, pattern, fine) in enumerate(kinds) for m in re.finditer(pattern, text) if fine(m[0]))
        row = got[own]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[1] == k for s in spans) for k in range(4))
        assert row.base_sha256 == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()
        assert {s[2] for s in spans} <= set(row.spans.split(",")) | {""}


def test_scores_by_word_counts_equal_plain_python(spark, data_dir):
    folder = f"{data_dir}/odd"
    tokens = {own: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)), None] for own, text in texts_of(spark, folder).items()}
    counts = Counter(w for own, words in tokens.items() if zlib.crc32(str(own).encode()) % 5 != 1 for w in words)
    total, norm = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for r in jobs.text_scores(spark, folder).collect():
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10(counts[w] + 0.5) - norm for w in words), rel_tol=1e-9)


def test_quality_model_reaches_the_least_hinge_loss():
    """Dual coordinate descent ends where no small step lowers the primal loss, found by a slow search over steps."""
    rng = np.random.default_rng(6)
    good = (np.arange(40) % 2).astype(float)
    rows = [np.unique(np.concatenate([rng.integers(0, 30, 6), rng.integers(30, 40, 3) + 10 * int(g)])) for g in good]
    held = np.arange(40) % 5 == 4
    model = fit(rows, good, epochs=400)
    fitted = [i for i in range(40) if not held[i] or min(good[held].sum(), (1 - good[held]).sum()) < 5]
    counts = [np.bincount(np.concatenate([rows[i] for i in fitted if good[i] == g]), minlength=1 << BITS) + 1.0 for g in (1, 0)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    x = np.zeros((len(fitted), 51))
    for k, i in enumerate(fitted):
        x[k, rows[i]] = ratio[rows[i]] / max(1.0, np.sqrt((ratio[rows[i]] ** 2).sum()))
    x[:, 50] = 1
    sign = 2 * good[fitted] - 1
    loss = lambda w: 0.5 * (w**2).sum() + np.maximum(0, 1 - sign * (x @ w)).sum()
    found = np.append(np.where(ratio[:50] != 0, model.weights[:50, 0] / np.where(ratio[:50] != 0, ratio[:50], 1), 0), model.bias)
    best, w = np.inf, np.zeros(51)
    for step in range(1, 40_000):
        w = w - (w - x.T @ (sign * (sign * (x @ w) < 1))) / (step + 10)
        best = min(best, loss(w))
    assert loss(found) <= best * (1 + 1e-3)


def test_much_copied_texts_are_counted_like_others(spark, tmp_path):
    texts = ["one text that fills most of the table"] * 300 + [f"text {i}" for i in range(50)] + [None, ""]
    docs = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = count_tokens(docs, jobs.tokenizer_path("word_bpe_49k.json"), f"{tmp_path}/cache")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_path("word_bpe_49k.json"))
    expected = Counter((i if i % 9 else None, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
    assert Counter(map(tuple, rows.collect())) == expected
    assert count_tokens(docs.where(F.lit(False)), jobs.tokenizer_path("word_bpe_49k.json"), f"{tmp_path}/cache").count() == 0
