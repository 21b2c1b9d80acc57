"""Packs tokenized documents into training sequences of a fixed length.

Each document is encoded, closed by an end id and, if longer than a sequence, cut.
The pieces are dealt at random into groups of bounded size, and each group is
packed on its own: best fit, longest first, then a local search that moves and
exchanges pieces between underfull sequences. Every step raises the sum of squared
fills, which empties some sequences to fill others. As each group wastes less than
about one sequence, the whole needs hardly more than the token count implies.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.encode import byte_level_ids
from buyerlens.session import stored

GROUP_PIECES = 4000
PIECES = "id {id}, piece int, start long, length long, ids_crc32 long"


def _cut(tokenizer: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for k, text in enumerate(batch.column(1)):
                ids = np.append(byte_level_ids(tokenizer, text.as_py() or ""), np.uint32(end_id))
                at, size = 0, (len(ids) - 1) % capacity + 1
                for number in range(-(-len(ids) // capacity)):
                    row.append(k)
                    piece.append(number)
                    start.append(at)
                    length.append(size)
                    crc.append(zlib.crc32(ids[at : at + size]))
                    at, size = at + size, capacity
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["id", "piece", "start", "length", "ids_crc32"])
    return run


class Bins:
    """Sequences being filled, found by their free space."""

    def __init__(self, capacity: int):
        self.capacity, self.content, self.free = capacity, [], []
        self.by_free: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.present = 0  # bit f is set while a sequence with f free places exists

    def _refile(self, bin_: int, free: int) -> None:
        old = self.free[bin_]
        self.by_free[old].discard(bin_)
        if not self.by_free[old]:
            self.present &= ~(1 << old)
        self.free[bin_] = free
        self.by_free[free].add(bin_)
        self.present |= 1 << free

    def tightest(self, size: int) -> int | None:
        """The free space of the fullest sequence with room for ``size``."""
        fits = self.present >> size
        return (fits & -fits).bit_length() - 1 + size if fits else None

    def open(self) -> int:
        self.content.append([])
        self.free.append(self.capacity)
        self.by_free[self.capacity].add(len(self.free) - 1)
        self.present |= 1 << self.capacity
        return len(self.free) - 1

    def put(self, bin_: int, size: int) -> None:
        insort(self.content[bin_], size)
        self._refile(bin_, self.free[bin_] - size)

    def take(self, bin_: int, size: int) -> None:
        self.content[bin_].pop(bisect_left(self.content[bin_], size))
        self._refile(bin_, self.free[bin_] + size)


def _partner(bins: Bins, donor: int, size: int) -> tuple[int, list[int]] | None:
    """A fuller sequence that can take ``size`` from the donor for none, one or two smaller pieces of its own."""
    fill = bins.capacity - bins.free[donor]
    best = None
    for receiver, free in enumerate(bins.free):
        if receiver == donor or not 0 < free < bins.capacity or bins.capacity - free < fill:
            continue
        if free >= size:
            return receiver, []
        own, least = bins.content[receiver], size - free  # it must give back at least this and less than size
        k = bisect_left(own, least)
        if k < len(own) and own[k] < size:
            gain = size - own[k]
            if best is None or gain > best[0]:
                best = gain, receiver, [own[k]]
        elif best is None:
            for i in range(bisect_right(own, size - 1)):
                k = bisect_left(own, least - own[i], i + 1)
                if k < len(own) and own[i] + own[k] < size:
                    best = size - own[i] - own[k], receiver, [own[i], own[k]]
                    break
    return best and best[1:]


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Pack sizes of 1 to ``capacity`` into few sequences; returns the sizes in each."""
    bins = Bins(capacity)
    for size in sorted(sizes, reverse=True):
        free = bins.tightest(size)
        bins.put(next(iter(bins.by_free[free])) if free is not None else bins.open(), size)
    least = -(-sum(sizes) // capacity)
    while sum(map(bool, bins.content)) > least:
        donors = sorted((b for b, own in enumerate(bins.content) if own and bins.free[b]), key=lambda b: -bins.free[b])[:8]
        # The emptiest sequences give first; the search ends when none of them can give any piece.
        move = next(((donor, size, found) for donor in donors for size in reversed(bins.content[donor])
                     if (found := _partner(bins, donor, size))), None)
        if move is None:
            break
        donor, size, (receiver, back) = move
        bins.take(donor, size)
        for other in back:
            bins.take(receiver, other)
            bins.put(donor, other)
        bins.put(receiver, size)
    return [own for own in bins.content if own]


def _pack_group(capacity: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(rows["length"].to_numpy(), kind="stable")
        sizes = rows["length"].to_numpy()[order]
        bin_, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        next_of = {int(size): int(np.searchsorted(sizes, size)) for size in np.unique(sizes)}
        for number, own in enumerate(pack(sizes.tolist(), capacity)):
            at = 0
            for size in own:
                row = order[next_of[size]]
                next_of[size] += 1
                bin_[row], offset[row] = number, at
                at += size
        return rows.assign(sequence_id=rows["group"].to_numpy() * (1 << 32) + bin_, offset=offset).drop(columns="group")
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of ``docs`` in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset`` (its place there, without gaps).
    Only documents longer than a sequence are cut, and then all pieces but the first
    are full. A null or empty text is just the end id. Rows with null or repeated ids
    are packed like any other; other columns are not read. ``tokenizer`` is the path
    of a tokenizer file that every executor can read.
    """
    kind = dict(docs.dtypes)[id_col]
    pieces = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _cut(tokenizer, capacity, end_id), PIECES.format(id=kind)), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    group = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups))
    packed = pieces.withColumn("group", group).groupBy("group").applyInPandas(
        _pack_group(capacity), PIECES.format(id=kind) + ", sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
