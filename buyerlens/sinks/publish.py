"""Publish a segment batch: keyed replace into the store, then a CSV copy.

The batch is stored once so both sinks see the same rows. An empty batch
writes nothing. Each sink commits a new complete version, so a run stopped
part-way leaves the previous versions readable, and re-running it replaces
the same keys again (the store ends the same) and the CSV whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..session import stored
from .csv import CsvExport
from .store import SegmentStore, to_stored_columns


@dataclass
class PublishResult:
    """What was published: the rows, and the version folder of each sink (None if nothing was written)."""

    written: bool
    store_version: str | None = None
    csv_version: str | None = None
    rows: DataFrame | None = None


def publish(batch: DataFrame, store: SegmentStore, csv: CsvExport | None = None) -> PublishResult:
    rows = stored(batch, "segment-batch")
    if rows.isEmpty():
        return PublishResult(False, rows=rows)
    store_version = store.replace_rows(to_stored_columns(rows))
    csv_version = csv.write(rows) if csv is not None else None
    return PublishResult(True, store_version, csv_version, rows)
