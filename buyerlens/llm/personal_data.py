"""Personal data in texts: fixed patterns, and a conditional random field over word shapes.

The patterns find what has a strict form. The field, trained from the small table of
labelled sentences below, labels words by their shapes and those of their neighbours
and adds what the patterns miss, such as access tokens or phone numbers without a
country code. It is decoded by Viterbi for all texts of a block at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.llm import chain
from buyerlens.llm.words import Words, mix, split_words, text_blocks

KINDS = ("email", "ip", "card", "phone", "secret")  # the last one is found by the model only
BUCKETS = 1 << 14

# Invented sentences with invented data; [kind ...] marks personal data.
EXAMPLES = """
write to [email ana.lopez@example.org] before noon
contact: [email j_smith42@mail.example.com], or come by
und [email info@beispiel.example.de] ist offen
the server at [ip 10.20.30.40] did not answer
login from [ip 192.168.100.7]. then silence
adresse [ip 203.0.113.99] de la machine
paid with [card 4111111111111111] on monday
card [card 4000 1234 5678 9010] was refused
numero [card 5500-0000-0000-0004] del cliente
de los [card 9807123456784490] en la tienda
with the [card 5391847201938475] in hand
und der [card 3718294650192837] dazu
est la [card 2718281828459045] ou non
and [card 8362514097351846] are there
call [phone +1 (202) 555-0143] after six
tel [phone +49 30 1234567] im buro
or ring [phone (202) 555-0178] at night
phone: [phone 202-555-0111] is the desk
appelez le [phone +33 1 23 45 67 89] demain
ring me under [phone 0172 4455667] tonight
meine nummer ist [phone 0151 23456789], ruf an
telefon [phone 040 7654321] oder per post
his phone, [phone 0157 9988776], is on
anruf unter [phone 089 1234567] genuegt
llama al [phone 934 567 890] desde hoy
mi movil es [phone 612 345 678] y nada mas
mon numero est [phone 06 12 34 56 78] ici
tel. [phone 04 91 23 45 67] a marseille
dial [phone 310-555-0142] for the office
the number [phone 646-555-0119] is new
my line is [phone 555-0123-44] at work
token = [secret "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"] in the file
api_key = [secret "ab12cd34ef56ab78cd90ef12ab34cd56ef78ab90"] was found
password: [secret x9Tq27LmPz81RvKd44] for all
secret = [secret "d41d8cd98f00b204e9800998ecf8427e00aa11bb"] here
version 2.0 of the apache license was released in 2004
password: [secret m3Yt58QwKx92LbVc] is on the wall
the password: [secret Hq7Rt4Zn1Wc8] works
secret = [secret Tn46vvKd81sPq2Xw9Bz] for the job
api_key = [secret Qm93xxLd27rTb5Hn] was lost
transfer it to FR76 3000 6000 0112 3456 7890 189 today
iban ES91 2100 0418 4502 0005 1332 of the school
das konto AT61 1904 3002 3457 3201 ist leer
order 2022-07-19-318842 has come
rechnung 4410-2298-11 vom mai
ticket 2021-000456-12 is closed
isbn 0-306-40615-2 can be had
sets of 15-21, 21-12 and 21-18 were played
the reading 003391 552 was taken on day 12
it costs 2 499 euros or 1 150 pounds
released under the mit license, version 3.
licensed under cc by-nc 4.0. all rights reserved
in 1998 about 250 people came, 12 of them twice
the price was 12.50 or 1,200 in all | 30 | 45
see page 114, chapter 3 (and table 7) for more
x = 5 + 3 and y = 12 or z = "word"
The Quick Brown Fox. Jumps over 2 dogs, and 3 cats!
AND THEN!! THEY WENT!! HOME!! AT 9!!
der mensch ist frei, und nicht nur heute
le monde est grand et la vie est belle
la casa de los padres es muy bonita
this&&& is*** noise$$$ and### more%%% of it
the call at 10:30 on 2024-05-17 was short
order 48213 has 3 items and costs 99.95
it was, for the most part, a good day
"""

_EMAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NAME_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each run of letters is looked at once, however long."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _NAME_LETTERS:
            start -= 1
        host = _EMAIL_HOST.match(text, at + 1) if start < at else None
        done = host.end() if host else at + 1
        if host:
            yield start, done
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, in code points; kind is a place in KINDS."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


_SHAPE = np.full(256, 12, np.uint64)  # the kind of each byte
for _code, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256), b"@", b".", b"-", b"+", b"()", b"=", b"\"'", b":/"), 1):
    _SHAPE[list(_bytes)] = _code if _code < 12 else 13


def shape_features(data: np.ndarray, words: Words) -> np.ndarray:
    """Feature buckets of each word: its shape, those of its neighbours, its length, its digits, itself."""
    n = len(words.codes)
    kind = _SHAPE[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[words.starts] = True
    inside = np.cumsum(begins)
    passed = np.zeros(len(data), np.int64)
    passed[words.starts] = np.diff(inside[words.starts], prepend=0)
    order = inside - np.cumsum(passed)  # runs of one kind since the word began
    ink = np.zeros(len(data) + 1, np.int8)
    ink[words.starts] += 1
    ink[words.ends] -= 1
    used = begins & (np.cumsum(ink[:-1]) > 0)
    runs = np.where(used, mix(kind * np.uint64(64) + np.minimum(order, 12).astype(np.uint64)), np.uint64(0))
    shape = np.add.reduceat(runs, words.starts)
    digits = np.add.reduceat((kind == 3).astype(np.int64), words.starts)
    size = words.ends - words.starts
    first = words.first[:-1][np.diff(words.first) > 0]
    before, after = np.concatenate([[np.uint64(1)], shape[:-1]]), np.concatenate([shape[1:], [np.uint64(2)]])
    before[first], after[np.append(first[1:], n) - 1] = 1, 2
    word_before = np.concatenate([[np.uint64(1)], words.codes[:-1]])
    word_before[first] = 1
    amount = np.minimum(digits, 20).astype(np.uint64) * np.uint64(8) + np.minimum(7, size // 6).astype(np.uint64)
    columns = (shape, before * np.uint64(3) + shape, after * np.uint64(5) + shape, amount, words.codes, word_before)
    return np.stack([(mix(c + np.uint64(k << 8)) % np.uint64(BUCKETS)).astype(np.int32) for k, c in enumerate(columns)], 1)


@lru_cache(maxsize=1)
def shape_model() -> chain.Model:
    """The model trained from EXAMPLES; label 0 is no personal data, label k is KINDS[k - 1]."""
    texts, labels = [], []
    for line in EXAMPLES.strip().splitlines():
        kind = 0
        kept = []
        for word in line.split():
            if word.startswith("["):
                kind = KINDS.index(word[1:]) + 1
                continue
            labels.append(kind)
            if "]" in word:
                kind, word = 0, word.replace("]", "")
            kept.append(word)
        texts.append(" ".join(kept))
    (_, _, data, offsets), = text_blocks(pa.array(texts))
    words = split_words(data, offsets)
    return chain.train(shape_features(data, words), np.array(labels), np.diff(words.first), len(KINDS) + 1, BUCKETS, epochs=60, batch_words=60)


_EDGE = " \t\r\n.,;:!?()[]{}<>|&*$#%\"'="
_PLAUSIBLE = {  # digits that a span of the model must have; a secret also needs letters
    "ip": (4, 12), "card": (14, 19), "phone": (9, 15), "secret": (4, 400)}
_CARD_GROUPS = re.compile(r"[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5}")  # as printed on cards


def _model_spans(text: str, found: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of words with one label as spans, trimmed of punctuation; offsets are bytes of the text's UTF-8."""
    raw = text.encode("utf-8", "surrogatepass")
    marked = np.flatnonzero(found)
    for run in np.split(marked, np.flatnonzero((np.diff(marked) > 1) | (np.diff(found[marked]) != 0)) + 1) if len(marked) else ():
        kind = int(found[run[0]]) - 1
        begin = len(raw[: starts[run[0]]].decode("utf-8", "surrogatepass"))
        part = raw[starts[run[0]] : ends[run[-1]]].decode("utf-8", "surrogatepass")
        left = len(part) - len(part.lstrip(_EDGE.replace("(", "") if kind == 3 else _EDGE))
        part = part[left:].rstrip(_EDGE)
        digits = sum(c.isdigit() for c in part)
        low, high = _PLAUSIBLE.get(KINDS[kind], (0, 400))
        if low <= digits <= high and (kind != 0 or "@" in part) and (kind != 2 or _CARD_GROUPS.fullmatch(part)) and (kind != 4 or len(part) >= 16 and any(map(str.isalpha, part))):
            yield begin + left, kind, begin + left + len(part)


def find_spans(texts: pa.Array) -> Iterator[tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]]:
    """For each text the pattern spans, and all spans: those plus what the model adds beside them."""
    model = shape_model()
    for row, end, data, offsets in text_blocks(texts):
        words = split_words(data, offsets)
        labels = np.zeros(0, np.int8)
        if len(words.codes):
            layout = chain.Layout(np.diff(words.first))
            labels = chain.best_labels(chain.scores(model, shape_features(data, words)), model.moves, layout)
        marks = np.concatenate([[0], np.cumsum(labels > 0)])[words.first]
        telling = np.concatenate([[0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))])[offsets]
        for i in range(end - row):
            base, more = [], []
            if telling[i + 1] > telling[i]:  # without a digit or an @ there is no span of any kind
                text = texts[row + i].as_py()
                base = pattern_spans(text)
                if marks[i + 1] > marks[i]:
                    own = slice(words.first[i], words.first[i + 1])
                    more = [x for x in _model_spans(text, labels[own], words.starts[own] - offsets[i], words.ends[own] - offsets[i])
                            if not any(a < x[2] and x[0] < b for a, _, b in base)]
            yield base, sorted(base + more)


def _join(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(find_spans(batch.column(1)))
        counts = [pa.array([sum(x[1] == kind for x in base) for base, _ in found], pa.int64()) for kind in range(4)]
        digests = [hashlib.sha256(_join(base).encode()).hexdigest() for base, _ in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array([_join(spans) for _, spans in found], pa.string())],
            ["id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every row: counts by kind, a digest of the pattern spans, and all ``spans``.

    Spans are ``kind:start:end`` in code points, joined by commas in text order. A null
    or empty text has none. Repeated rows are all kept; other columns are not read.
    """
    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _report, f"id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string").withColumnRenamed("id", id_col)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with each span of personal data replaced by its kind, such as ``<email>``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(text_col)
            texts = []
            for value, (_, spans) in zip(batch.column(place), find_spans(batch.column(place))):
                text, parts, at = value.as_py(), [], 0
                for start, kind, end in spans:
                    if end > at:
                        parts += [text[at : max(at, start)], f"<{KINDS[kind]}>"]
                        at = end
                texts.append("".join([*parts, text[at:]]) if parts else text)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
    return docs.mapInArrow(run, docs.schema)
