"""Token counts of texts, kept in a cache so that each distinct content is encoded once.

The cache is a Parquet table keyed by two digests: of the normalised content and
of the tokenizer file. A later run over the same or overlapping texts joins to the
stored counts and encodes only what is missing. Rows are only ever appended. Should
two runs append the same content, readers take one of the equal counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.llm.encode import PieceEncoder
from buyerlens.session import stored

MOST_COPIED = 10_000  # a text with at least this fraction of all rows counts as much copied, so there are no more of them
CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def squeeze_blanks(text: Column) -> Column:
    """Normalisation for tokenizers to which any run of white space is the same."""
    return F.regexp_replace(text, "[ \\t-\\r]+", " ")


def _count(tokenizer: str, version: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer, len)
        for batch in batches:
            counts = []
            for begin in range(0, batch.num_rows, 1000):
                counts += map(sum, encoder(batch.column(1).slice(begin, 1000).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * batch.num_rows, pa.string()), batch.column(0), pa.array(counts, pa.int64())],
                ["tokenizer", "content", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text",
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` (UTF-8) and ``n_tokens``, without added special tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read,
    ``cache`` the folder of the cache table, made if missing. ``normalise`` must not
    change any count. A null text counts as an empty one: no bytes, no tokens. Rows
    with null or repeated ids are all kept, and other columns are not read.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), normalise(text).alias("content_text"))
    keyed = keyed.withColumn("content", F.unhex(F.sha2("content_text", 256)))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    cached = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    # Copies meet before the shuffle, so a text that fills a third of the table is one row of each task.
    distinct = keyed.groupBy("content").agg(F.first("content_text").alias("content_text"))
    misses = distinct.join(cached(), "content", "left_anti")
    misses.mapInArrow(_count(tokenizer, version), CACHE_SCHEMA).write.mode("append").parquet(cache)

    rows = stored(keyed.drop("content_text"), "text-digests")
    counts = cached().groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    # Rows of much copied texts find their counts without a shuffle. In the join that follows each of
    # them has a key of its own, which no digest equals, so that they spread over all tasks.
    often = rows.groupBy("content").count().where(F.col("count") * MOST_COPIED >= rows.count()).select("content")
    known = counts.join(F.broadcast(often), "content").withColumnRenamed("n_tokens", "known")
    alone = F.encode(F.monotonically_increasing_id().cast("string"), "utf-8")
    rest = rows.join(F.broadcast(known), "content", "left").withColumn("content", F.when(F.col("known").isNull(), F.col("content")).otherwise(alone))
    return rest.join(counts, "content", "left").select(F.col("id").alias(id_col), "n_bytes", F.coalesce("known", "n_tokens").alias("n_tokens"))
