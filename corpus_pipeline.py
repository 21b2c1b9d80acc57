"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept. Between stages the
documents are written to the shared folder, so that a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm import jobs
from buyerlens.llm.decontaminate import contaminated
from buyerlens.llm.packing import pack_documents
from buyerlens.llm.personal_data import redact
from buyerlens.llm.quality import score_quality
from buyerlens.llm.similarity_join import similar_documents
from buyerlens.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    rejected = score_quality(docs, model).where(F.col("score") < jobs.KEEP_SCORE).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    repeated = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    leaks = contaminated(docs, jobs.table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    return pack_documents(docs, jobs.tokenizer_path("byte_bpe_50k.json"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder; returns the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
