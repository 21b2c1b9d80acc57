"""Totals by key, kept as what each batch adds to them.

A batch is written as its own totals under its number, and reading sums up all batches. So
a writer needs neither the table nor any state: its cost follows the batch. A batch that is
processed again after a stop takes the place of its first attempt and counts once. Every
``merge_every`` batches those written since are merged into one, so that files stay few;
totals merged earlier are not written again.

Layout under ``root``: ``batches/`` and ``merged/``, each a versioned folder whose log records
the number of the (last) batch. Batch numbers rise, and one writer adds them at a time.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from .versions import VersionedFolder

_MERGES = {"sum": F.sum, "min": F.min, "max": F.max}


class BatchTotals:
    """``schema`` lists the keys and then the totals; ``merge`` says how each total adds up: sum, min or max.

    With ``partition_by``, a key column, the files are laid out by its values, and readers
    that filter on it open only those.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Mapping[str, str],
                 partition_by: str | None = None, merge_every: int = 50):
        self.spark = spark
        self.types = spark.createDataFrame([], schema).schema
        self.keys = [c for c in self.types.names if c not in merge]
        self.merge = dict(merge)
        self.partition_by = partition_by
        self.merge_every = merge_every
        self.batches = VersionedFolder(spark, f"{root.rstrip('/')}/batches")
        self.merged = VersionedFolder(spark, f"{root.rstrip('/')}/merged")

    def last_batch(self) -> int | None:
        """The number of the latest batch that counts."""
        marks = [latest[2] for latest in (self.batches.latest(), self.merged.latest()) if latest]
        return max(marks, default=None)

    def add(self, totals: DataFrame, number: int) -> None:
        """Add the totals of batch ``number``; rows of one key may be spread over several."""
        done = self.merged.latest()
        if done is not None and number <= done[2]:
            return  # replayed, but already merged
        self.batches.commit(lambda path: self._write(self._summed(totals), path), mark=number)
        pending = self._pending()
        if len(pending) >= self.merge_every:
            rows = self._summed(self._scan(self.batches, list(pending.values())))
            self.merged.commit(lambda path: self._write(rows, path), mark=max(pending))

    def read(self) -> DataFrame:
        """The totals over all batches, one row per key."""
        merged = [path for _, path, _ in self.merged.entries()]
        parts = [self._scan(folder, paths) for folder, paths in ((self.merged, merged), (self.batches, list(self._pending().values()))) if paths]
        if not parts:
            return self.spark.createDataFrame([], self.types)
        return self._summed(reduce(DataFrame.unionByName, parts))

    def _pending(self) -> dict[int, str]:
        """Path of each batch since the last merge; of repeated ones the latest attempt."""
        done = self.merged.latest()
        return {mark: path for _, path, mark in self.batches.entries() if done is None or mark > done[2]}

    def _summed(self, rows: DataFrame) -> DataFrame:
        totals = rows.groupBy(*self.keys).agg(*[_MERGES[how](c).alias(c) for c, how in self.merge.items()])
        return totals.select(*[F.col(f.name).cast(f.dataType) for f in self.types.fields])

    def _scan(self, folder: VersionedFolder, paths: list[str]) -> DataFrame:
        """Several versions in one scan; the folder's name of each is not a column of the result."""
        return self.spark.read.schema(self.types).option("basePath", folder.root).parquet(*paths).select(*self.types.names)

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.partition_by is None:
            rows.write.parquet(path)
        else:  # few files per value, and several for a value with very many rows
            rows.hint("rebalance", self.partition_by).write.partitionBy(self.partition_by).parquet(path)
