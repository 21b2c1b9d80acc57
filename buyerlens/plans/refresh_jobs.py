"""Ready-made publishing jobs over a folder of tenant tables.

Stores and CSV exports go to fresh folders under the cluster's shared
folder (``spark.checkpoint.dir``); the jobs return what they published or
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..params import sample_params
from ..session import scratch_path
from ..sinks.csv import CsvExport
from ..sinks.store import SegmentStore
from ..sources.tables import load_raw_frames, load_tables
from .customer_360 import OUTPUT_SCHEMA, customer_360
from .feed_quality import feed_quality as check_feeds
from .refresh import segment_refresh as run_refresh


def segment_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scheduled run with the latest settings version; returns the published batch."""
    tables = load_tables(spark, sf_dir)
    store = SegmentStore(spark, scratch_path(spark, "segment-store"))
    csv = CsvExport(spark, scratch_path(spark, "segment-csv"))
    return run_refresh(tables, store, csv, as_of=sample_params().as_of).rows


def segments_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the customer 360 rows as CSV and read them back with their types."""
    rows = customer_360(load_tables(spark, sf_dir), sample_params())
    export = CsvExport(spark, scratch_path(spark, "segment-csv"))
    export.write(rows)
    return export.read(OUTPUT_SCHEMA)


def feed_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Findings per feed and load day; faulty rows go to a fresh quarantine folder."""
    return check_feeds(load_raw_frames(spark, sf_dir), scratch_path(spark, "quarantine"))
