"""Secrets in texts: fixed patterns, and strings that look drawn at random.

Keys and tokens are random strings in some encoding; ordinary long strings, such as
identifiers, paths and serial numbers, are made of words and counters. For every long
string the smallest encoding that holds its characters is inferred, and three tests ask
whether its symbols could be drawn evenly from that alphabet: chi-squared over groups of
symbols, the number of runs of one kind of symbol, and the correlation of neighbours.

A short ordinary string often passes by chance. So the joint result is set against that of
ordinary strings of the same encoding and length, and strings count as secrets only where,
among those of similar length in the whole corpus, the expected share of false ones stays
below a limit (Benjamini and Hochberg's procedure, one length band at a time).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import erfc

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.words import text_blocks
from buyerlens.session import stored

KINDS = ("assign", "access", "hex", "random")  # the last one is found by the tests only
ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")

SHORTEST = 20
BANDS = (20, 28, 40, 64)  # least lengths of the bands that are judged on their own
FALSE_SHARE = 0.05
STEPS = 4  # p-values are counted in so many classes per power of ten
DEEPEST = 300 * STEPS

# Alphabets from small to large. Vowels, other frequent letters, other letters, digits and signs stand
# apart, so that words show as uneven use of the groups and as a regular change between neighbours.
VOWELS, FREQUENT, RARE, DIGITS = "aeiou", "tnsrhld", "bcfgjkmpqvwxyz", "0123456789"
ALPHABETS = {
    "hex": ("ae", "bcdf", DIGITS),
    "upper hex": ("AE", "BCDF", DIGITS),
    "base32": ((VOWELS + FREQUENT).upper(), RARE.upper(), "234567"),
    "base36": (VOWELS + FREQUENT, RARE, DIGITS),
    "base62": (VOWELS + VOWELS.upper() + FREQUENT + FREQUENT.upper(), RARE + RARE.upper(), DIGITS),
    "base64": (VOWELS + VOWELS.upper() + FREQUENT + FREQUENT.upper(), RARE + RARE.upper(), DIGITS + "+/-_"),
}
HEX_GROUPS = ("01234", "56789", "abcdefABCDEF")

# Parts that ordinary identifiers, paths and numbers are made of.
COMMON = """user order item page name list data file image index value total date time last first next main view home test base type
group count number string image result default content service manager account session request response customer product report
system version update message settings profile handler controller the and with from that this have which their would""".split()
HEX_PARTS = "dead beef cafe face feed babe fade added decade facade 0000 00000000 ffff 2024 20231105 1999 12 100 255 0001".split()


def _tables() -> tuple[np.ndarray, ...]:
    """Per encoding and byte: membership, group, rank and kind; per encoding: group shares, symbols, share of kind 1."""
    n = len(ALPHABETS)
    member, group, rank, kind = np.zeros(256, np.uint8), np.zeros((n, 256), np.int64), np.zeros((n, 256)), np.zeros((n, 256), np.int64)
    shares, size, odd = np.zeros((n, 3)), np.zeros(n), np.zeros(n)
    for e, groups in enumerate(ALPHABETS.values()):
        symbols = np.frombuffer("".join(groups).encode(), np.uint8)
        member[symbols] |= 1 << e
        rank[e, symbols] = np.arange(len(symbols)) - (len(symbols) - 1) / 2
        for g, part in enumerate(HEX_GROUPS if e < 2 else groups):
            group[e, [ord(c) for c in part]] = g
        shares[e] = np.bincount(group[e, symbols], minlength=3) / len(symbols)
        kind[e] = [chr(b) in DIGITS or e > 3 and chr(b).isupper() for b in range(256)]
        size[e], odd[e] = len(symbols), kind[e, symbols].mean()
    return member, group, rank, kind, shares, size, odd


_MEMBER, _GROUP, _RANK, _KIND, _SHARES, _SIZE, _ODD = _tables()
_CLASS = np.zeros(256, np.uint8)
for _bit, _part in enumerate((range(97, 123), range(65, 91), range(48, 58))):
    _CLASS[list(_part)] = 1 << _bit
_TAIL = np.vectorize(erfc, otypes=[float])


def encodings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest alphabet of each string; -1 for one that holds no two of small letters, capitals and digits."""
    fits = np.bitwise_and.reduceat(_MEMBER[data], starts)
    mixed = np.isin(np.bitwise_or.reduceat(_CLASS[data], starts), (3, 5, 6, 7))
    lowest = np.log2(np.maximum(fits & -fits.astype(np.int16), 1)).astype(np.int64)
    return np.where(mixed & (fits > 0), lowest, -1)


def unevenness(data: np.ndarray, starts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Joint result of the three tests for strings laid end to end: about 2.4 for random ones, more for others."""
    length = np.diff(np.append(starts, len(data)))
    own = np.repeat(code, length)
    group = _GROUP[own, data]
    seen = np.stack([np.add.reduceat((group == g).astype(np.int64), starts) for g in range(3)], 1)
    expected = _SHARES[code] * length[:, None]
    surprise = ((seen - expected) ** 2 / expected).sum(1)  # -2 ln p of a chi-squared test on two degrees of freedom

    within = np.ones(len(data), bool)  # places followed by another symbol of the same string
    within[np.append(starts[1:], len(data)) - 1] = False
    kind = _KIND[own, data]
    changes = np.add.reduceat((kind != np.roll(kind, -1)) & within, starts, dtype=np.int64)
    even = _ODD[code] * (1 - _ODD[code])
    spread = (length - 1) * 2 * even * (1 - 2 * even) + 2 * (length - 2) * (even - 4 * even**2)
    runs = np.abs(changes - (length - 1) * 2 * even) / np.sqrt(spread)

    rank = _RANK[own, data]
    together = np.add.reduceat(rank * np.roll(rank, -1) * within, starts)
    serial = np.abs(together) / ((_SIZE[code] ** 2 - 1) / 12 * np.sqrt(length - 1))
    for z in (runs, serial):
        surprise = surprise - 2 * np.log(np.maximum(_TAIL(z / np.sqrt(2)), 1e-300))
    return np.sqrt(surprise)


def ordinary_string(rng: np.random.Generator, encoding: str, length: int) -> str:
    """A made-up identifier, path or serial number of the given length."""
    out = ""
    while len(out) < length:
        if "hex" in encoding:
            part = str(rng.choice(HEX_PARTS))
        elif rng.random() < 0.25:
            part = str(rng.choice(["1", "2", "01", "24", "100", "2024", "365", "64"]))
        else:
            part = str(rng.choice(COMMON))
            part = part.capitalize() if encoding in ("base62", "base64") and rng.random() < 0.7 else part
        out += part + ("-_/"[rng.integers(3)] if encoding == "base64" and rng.random() < 0.5 else "")
    out = out[:length]
    if encoding in ("upper hex", "base32"):
        out = out.upper()
    return re.sub("[0189]", "2", out) if encoding == "base32" else out


LENGTHS = (20, 24, 32, 48, 80)


@lru_cache(maxsize=1)
def ordinary_results(samples: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Mean and spread of the joint result of ordinary strings, by encoding and the lengths above."""
    rng = np.random.default_rng(7)
    found = np.zeros((2, len(ALPHABETS), len(LENGTHS)))
    for e, name in enumerate(ALPHABETS):
        for at, length in enumerate(LENGTHS):
            data = np.frombuffer("".join(ordinary_string(rng, name, length) for _ in range(samples)).encode(), np.uint8)
            result = unevenness(data, np.arange(samples) * length, np.full(samples, e))
            found[:, e, at] = result.mean(), result.std()
    return found[0], found[1]


def depth_of(data: np.ndarray, starts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """How rarely an ordinary string looks as random, as a class of p-values: p <= 10 ** (-depth / STEPS)."""
    mean, spread = ordinary_results()
    length = np.diff(np.append(starts, len(data)))
    root = np.sqrt(np.minimum(length, LENGTHS[-1]))
    at = [np.array([np.interp(r, np.sqrt(LENGTHS), table[e]) for r, e in zip(root, code)]) for table in (mean, spread)]
    p = _TAIL((at[0] - unevenness(data, starts, code)) / at[1] / np.sqrt(2)) / 2
    return np.minimum(np.floor(-np.log10(np.maximum(p, 1e-300)) * STEPS), DEEPEST).astype(np.int64)


_TOKEN = np.zeros(256, bool)
_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/_-"]] = True


def long_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of at least SHORTEST letters, digits and + / _ - within one text."""
    edges = np.zeros(len(data) + 1, bool)
    ink = _TOKEN[data]
    edges[1:-1] = ink[1:] != ink[:-1]
    edges[offsets] = True
    at = np.flatnonzero(edges)
    start, end = at[:-1], at[1:]
    kept = (end - start >= SHORTEST) & ink[start] if len(start) else np.zeros(0, bool)
    return start[kept], end[kept]


def _block(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[list, list]]:
    """Per text the pattern spans (start, kind, end), and (start, end, band, depth) of other strings; in code points."""
    raw = data.tobytes()
    n = len(offsets) - 1
    base, tested = [[] for _ in range(n)], [[] for _ in range(n)]
    for i in range(n):
        for m in ASSIGN.finditer(raw, int(offsets[i]), int(offsets[i + 1])):
            if m.end(1) - m.start(1) >= 6:
                base[i].append((m.start(), 0, m.end()))
    starts, ends = long_strings(data, offsets)
    texts = np.searchsorted(offsets, starts, "right") - 1
    left = []
    for i, start, end in zip(texts.tolist(), starts.tolist(), ends.tolist()):
        base[i] += [(m.start(), 1, m.end()) for m in ACCESS.finditer(raw, start, end) if m.end() - m.start() >= 20]
        base[i] += [(m.start(), 2, m.end()) for m in HEX.finditer(raw, start, end)]
        if not any(a < end and start < b for a, _, b in base[i]):
            left.append((i, start, end))
    if left:
        joined = np.frombuffer(b"".join(raw[a:b] for _, a, b in left), np.uint8)
        first = np.cumsum([0, *(b - a for _, a, b in left[:-1])])
        code = encodings(joined, first)
        fine = np.flatnonzero(code >= 0)
        if len(fine):
            left = [left[k] for k in fine]
            joined = np.frombuffer(b"".join(raw[a:b] for _, a, b in left), np.uint8)
            lengths = np.array([b - a for _, a, b in left])
            depth = depth_of(joined, np.cumsum(lengths) - lengths, code[fine])
            for (i, a, b), band, deep in zip(left, np.searchsorted(BANDS, lengths, "right"), depth):
                tested[i].append((a, b, int(band), int(deep)))
    if any(base) or any(tested):
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
        for i in range(n):
            zero = points[offsets[i]]
            base[i] = sorted((int(points[a] - zero), kind, int(points[b] - zero)) for a, kind, b in base[i])
            tested[i] = [(int(points[a] - zero), int(points[b] - zero), band, deep) for a, b, band, deep in tested[i]]
    yield from zip(base, tested)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
_TESTED = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("band", pa.int32()), ("depth", pa.int32())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x for _, _, data, offsets in text_blocks(batch.column(1)) for x in _block(data, offsets)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([b for b, _ in found], _SPANS), pa.array([t for _, t in found], _TESTED)], ["id", "base", "tested"])


def accepted_depth(counts: dict[int, int], share: float = FALSE_SHARE) -> int | None:
    """The least depth from which on strings count as secrets; None if at no depth few enough are expected to be false."""
    total, beyond, least = sum(counts.values()), 0, None
    for depth in sorted(counts, reverse=True):
        beyond += counts[depth]
        if 10 ** (-depth / STEPS) * total <= share * beyond:
            least = depth
    return least


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every row: counts of the patterns, a digest of their spans, and all ``spans``.

    Spans are ``kind:start:end`` in code points, joined by commas in text order. The tests
    add strings of the kind ``random`` beside those of the patterns. What they accept
    depends on the whole corpus, through a few counts per length band. A null or empty text
    has no spans. Repeated rows are all kept; other columns are not read.
    """
    kind = dict(docs.dtypes)[id_col]
    found = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan, f"id {kind}, base array<struct<start: long, kind: int, end: long>>, tested array<struct<start: long, end: long, band: int, depth: int>>"), "secrets")
    counts: dict[int, dict[int, int]] = {}
    for band, depth, n in found.select(F.inline("tested")).groupBy("band", "depth").count().collect():
        counts.setdefault(band, {})[depth] = n
    least = [accepted_depth(counts.get(band, {})) for band in range(1, len(BANDS) + 1)]
    limits = F.array(*[F.lit(DEEPEST + 1 if depth is None else depth) for depth in least])
    random = F.transform(F.filter("tested", lambda x: x["depth"] >= limits[x["band"] - 1]),
                         lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), x["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")
    number = lambda k: F.size(F.filter("base", lambda x: x["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select(F.col("id").alias(id_col), number(0), number(1), number(2), F.sha2(text("base"), 256).alias("base_sha256"),
                        text(F.array_sort(F.concat("base", random))).alias("spans"))
