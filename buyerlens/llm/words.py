"""Words of whole texts as numpy arrays, read straight from Arrow's UTF-8 buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. Each word has a 64-bit code
that depends on its bytes alone, so that codes made by different tasks agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 22  # text handled at once; arrays of 8 bytes per text byte stay near 32 MB

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INK = np.ones(256, dtype=bool)
_INK[[9, 10, 11, 12, 13, 32]] = False

_RATIO = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[~_INK] = 0


class Words(NamedTuple):
    """Words of a block of texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes, so that any bits of the result can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the ratio and of its inverse, for positions below n."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + (1 << 17))
        tables = []
        for base in (_RATIO, pow(_RATIO, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column into runs of whole texts of about ``limit`` bytes: (first row, end row, bytes, offsets).

    A null text counts as empty. One text longer than the limit is a run of its own.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, end, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words and their codes of the texts that lie at ``offsets`` in ``data``."""
    data = _LOWER[data]
    ink = _INK[data]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0] = False
    before[1:] = ink
    before[filled] = False
    starts = np.flatnonzero(ink & ~before[:-1])
    before[1:] = ink
    after = before[1:]
    after[:-1] = ink[1:]
    after[-1:] = False
    after[filled[1:] - 1] = False
    ends = np.flatnonzero(ink & ~after) + 1
    if len(starts):
        up, down = _power_tables(len(data))
        codes = mix(np.add.reduceat(_VALUES[data] * up[: len(data)], starts) * down[starts])
    else:
        codes = np.zeros(0, np.uint64)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), codes)
