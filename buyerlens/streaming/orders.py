"""Streaming order jobs: land typed orders, and keep per-buyer totals current.

Both read a folder of order files as a file stream (files are taken in
arrival order) and record progress in a checkpoint folder, so a restart
after a stop resumes exactly where the last committed micro-batch ended.
No watermark is set: a late order still updates its buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.rollup import ROLLUP_COLUMNS, order_groups
from ..sinks.order_totals import order_totals
from ..sources.orders import clean_orders, typed_orders_output


def order_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def ingest_orders(spark: SparkSession, source_dir: str, schema, sink_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append every arriving order row, cleaned, to a Parquet order table.

    The file sink's commit log makes each micro-batch land exactly once.
    """
    typed = typed_orders_output(clean_orders(order_stream(spark, source_dir, schema, max_files_per_trigger), "double"))
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)


def landed_orders(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The landed order table (only files committed by the stream are read)."""
    return spark.read.parquet(sink_dir)


def maintain_rollup(spark: SparkSession, source_dir: str, schema, store_root: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    merge_every: int = 50) -> StreamingQuery:
    """Keep first and last order time, order count and exact revenue per buyer.

    Each micro-batch adds the totals of its own orders, so a trigger costs what
    has arrived and nothing is kept in memory between batches.
    """
    totals = order_totals(spark, store_root, merge_every)
    writer = (clean_orders(order_stream(spark, source_dir, schema, max_files_per_trigger)).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: totals.add(order_groups(batch), batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rollup_table(spark: SparkSession, store_root: str) -> DataFrame:
    rows = order_totals(spark, store_root).read().where("profile_id IS NOT NULL")
    return rows.withColumn("total_revenue", F.col("revenue_exact").cast("double")).select(*ROLLUP_COLUMNS)
