"""File-based segment store with keyed replace.

Each write produces a new complete Parquet snapshot: the current snapshot
minus every row whose key appears in the batch (a left-anti join, so null
keys never match), plus the batch rows whole. Rows absent from the batch
are never removed, and applying the same batch twice gives the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .versions import VersionConflict, VersionedFolder

STORED_RENAMES = {"recency_days": "recency"}


def to_stored_columns(df: DataFrame) -> DataFrame:
    """Stored names: every name is lower case, and recency_days becomes recency."""
    lowered = [c.lower() for c in df.columns]
    return df.toDF(*[STORED_RENAMES.get(c, c) for c in lowered])


def keyed_replace(target: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row."""
    if target is None:
        return batch
    batch_keys = batch.select(*keys)
    for key in keys:
        batch_keys = batch_keys.where(F.col(key).isNotNull())
    kept = target.join(batch_keys, keys, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


class SegmentStore:
    """A keyed table stored as versioned Parquet snapshots."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str] | tuple[str, ...] = ("profile_id",)):
        self.versions = VersionedFolder(spark, root)
        self.spark = spark
        self.keys = list(keys)

    def read(self) -> DataFrame | None:
        current = self.versions.current()
        return None if current is None else self.spark.read.parquet(current[1])

    def read_version(self, path: str) -> DataFrame:
        """One committed snapshot, by the path the commit log records for it."""
        return self.spark.read.parquet(path)

    def replace_rows(self, batch: DataFrame, attempts: int = 5) -> str:
        """Keyed replace of ``batch`` into a new snapshot, marked current once complete.

        If another writer commits meanwhile, the replace is made again on top of that
        writer's snapshot, so neither loses rows. Raises ``VersionConflict`` if that
        happens ``attempts`` times.
        """
        while True:
            current = self.versions.current()
            seq, target = (0, None) if current is None else (current[0], self.read_version(current[1]))
            merged = keyed_replace(target, batch, self.keys)
            attempts -= 1
            try:
                return self.versions.commit(merged.write.parquet, after=seq)
            except VersionConflict:
                if attempts <= 0:
                    raise

    def overwrite(self, rows: DataFrame) -> str:
        """A new snapshot holding exactly ``rows`` (for seeding or rebuilding a store)."""
        def write(path: str):
            rows.write.parquet(path)
            return None

        return self.versions.commit(write)
