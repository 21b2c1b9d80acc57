"""Ready-made corpus jobs: each takes (spark, folder of tables) and returns a DataFrame.

Tokenizer files are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.decontaminate import contaminated
from buyerlens.llm.filter_audit import audit_filters, failed_filters
from buyerlens.llm.language import predict_languages
from buyerlens.llm.language_model import score_texts
from buyerlens.llm.licences import find_licences
from buyerlens.llm.nearest import top_matches
from buyerlens.llm.packing import pack_documents
from buyerlens.llm.personal_data import personal_data
from buyerlens.llm.quality import Model, fit_quality, score_quality
from buyerlens.llm.sample import bounded_sample
from buyerlens.llm.secret_scan import find_secrets
from buyerlens.llm.similarity_join import similar_documents
from buyerlens.llm.token_counts import count_tokens, squeeze_blanks
from buyerlens.llm.whitening import whiten
from buyerlens.session import scratch_path

SEQUENCE_TOKENS = 2048
KEEP_SCORE = 0.3  # a document is rejected only below this chance of being good


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each row: the CRC-32 of its id as text, modulo ``folds``. A null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest is held out."""
    docs = table(spark, folder, "documents")
    found = predict_languages(docs, docs.where(fold("doc_id", 3) != 1))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; the rest is held out."""
    docs = table(spark, folder, "documents")
    known = table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    found = score_quality(docs, quality_model(docs, known))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> Model:
    """A quality model fitted to a sample of the labels; as its size is bounded, it may be broadcast to find the texts."""
    sample = bounded_sample(labels.where("quality is not null").select("doc_id", "quality"), "doc_id", sample_rows)
    return fit_quality(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), sample_rows=2 * sample_rows)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return find_licences(table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from four fifths of them; the rest is held out."""
    docs = table(spark, folder, "documents")
    found = score_texts(docs, docs.where(fold("doc_id", 5) != 1))
    return found.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), *found.columns[1:])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles overlap by 80 % or more."""
    return similar_documents(table(spark, folder, "documents"), n=5, percent=80)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence.

    The cache is a new one on each call; a scheduled run gives ``count_tokens`` a lasting folder.
    """
    counts = count_tokens(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"),
                          scratch_path(spark, "token-cache"), normalise=squeeze_blanks)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into training sequences of at most 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the eight leading components, each scaled to variance 1.

    The exact deviation is null once it no longer fits a 64-bit number, from about a million vectors on.
    """
    rows = whiten(table(spark, folder, "embeddings"), components=8)
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per source, in each of the 120 orders they could run in."""
    return audit_filters(failed_filters(table(spark, folder, "documents")), table(spark, folder, "labels"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random-looking strings in every document."""
    return find_secrets(table(spark, folder, "documents"))
