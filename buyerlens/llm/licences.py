"""Licences named or quoted in texts, by a positional index of rare words.

The index holds every word of the licences' texts with its place. A document looks up the
rarest of these words that it holds, by the number of texts in the whole corpus that hold
them, and those that stand as far from each other as in the
licence vote for it. A licence needs most of the votes of a whole paragraph and, in addition,
its key phrases word for word: the phrases alone are not enough, nor is a text without them. As
both are needed, texts without any key phrase are not looked up. All steps are DataFrame
expressions.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.llm.licence_texts import PARAGRAPHS, STATEMENTS
from buyerlens.session import stored

# Phrases whose every place is counted, and the label that each stands for.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

RARE_WORDS = 16  # so many of the rarest words of a paragraph that a text holds are looked up
DRIFT = 8  # words put in or left out that may shift the words of a paragraph against each other


def _normal(text: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", text.lower()))


TEMPLATES = tuple((label, tuple(map(_normal, keys.split(";"))), _normal(text)) for label, keys, text in PARAGRAPHS + STATEMENTS)


def _places(words: Column, phrase: str) -> Column:
    """Starts of a phrase in an array of words."""
    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: reduce(
        Column.__and__, [F.get(words, i + k) == word for k, word in enumerate(phrase.split(" "))]))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_share: float = 0.6) -> DataFrame:
    """One row per row of ``docs`` with the licences of its whole text.

    Columns: the id, ``n_words``, ``n_base`` (places of PHRASES), ``first_word`` and
    ``last_word`` (their smallest and largest start, or null), ``base_labels``, ``labels``
    (with those of the licences found) and ``score`` (the best licence's share of rare words in
    place, at least 0.5 where a phrase stands). Null and empty texts have no words. Rows with
    equal ids share their template labels; a null id has none. Other columns are not read.
    """
    spark = docs.sparkSession
    # Letters outside ASCII are parts of words; upper-case A-Z are lower-cased after the cut.
    clean = F.concat(F.lit(" "), F.lower(F.trim(F.regexp_replace(
        F.coalesce(F.col(text_col), F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))), F.lit(" "))
    holds = lambda phrase: F.contains("clean", F.lit(f" {phrase} "))
    read = docs.select(F.col(id_col).alias("id"), clean.alias("clean"))
    any_phrase = reduce(Column.__or__, map(holds, PHRASES))
    any_key = reduce(Column.__or__, [holds(key) for key in sorted({keys[0] for _, keys, _ in TEMPLATES})])
    words = F.split(F.trim("clean"), " ")
    known = F.lit(sorted({word for _, _, line in TEMPLATES for word in line.split(" ")}))
    none = F.array().cast("array<int>")
    marks = read.select(
        "id", F.array_intersect(words, known).alias("known"), F.when(F.length("clean") > 2, F.length("clean") - F.length(F.translate("clean", " ", "")) - 1).otherwise(0).cast("long").alias("n_words"),
        # The array of words is bound to a name first; otherwise it would be cut anew for each of its places.
        F.when(any_phrase, F.get(F.transform(F.array(words), lambda own: F.array(*(_places(own, phrase) for phrase in PHRASES))), F.lit(0))).otherwise(F.array(*[none] * len(PHRASES))).alias("places"),
        F.when(any_key, words).alias("words"),
        F.when(any_key, F.array_compact(F.array(*(F.when(reduce(Column.__and__, map(holds, keys)), F.lit(n)) for n, (_, keys, _) in enumerate(TEMPLATES))))).alias("keys"))
    marks = stored(marks, "licence-marks")

    index = spark.createDataFrame([(n, word, at) for n, (_, _, line) in enumerate(TEMPLATES) for at, word in enumerate(line.split(" "))],
                                  "template int, word string, there int")  # a few hundred rows, whatever the corpus
    sizes = index.groupBy("template").agg(F.least(F.lit(RARE_WORDS), F.count_distinct("word")).alias("wanted"))
    held = marks.where("id is not null and keys is not null").select("id", "keys", F.posexplode("words").alias("here", "word"))
    held = stored(held.join(F.broadcast(index), "word").where(F.array_contains("keys", F.col("template"))).drop("keys"), "licence-words")
    # The fewer texts of the whole corpus hold a word, the higher its IDF.
    spread = marks.select(F.explode("known").alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    of_text = held.select("id", "template", "word").distinct().join(F.broadcast(spread), "word")
    rarest = of_text.withColumn("rank", F.row_number().over(Window.partitionBy("id", "template").orderBy("texts", F.desc(F.length("word")), "word"))).where(
        F.col("rank") <= RARE_WORDS).select("id", "template", "word")
    # Shifts count in steps of DRIFT, once as they are and once half a step on, so that close ones share a step.
    shift = F.col("here") - F.col("there")
    steps = F.explode(F.array(F.floor(shift / DRIFT) * 2, F.floor(shift / DRIFT + 0.5) * 2 + 1))
    votes = held.join(rarest, ["id", "template", "word"]).select("id", "template", "word", steps.alias("step")).groupBy("id", "template", "step").agg(
        F.count_distinct("word").alias("votes"))
    shares = votes.join(F.broadcast(sizes), "template").groupBy("id", "template").agg(F.max(F.col("votes") / F.col("wanted")).alias("share"))
    names = F.array(*(F.lit(label) for label, _, _ in TEMPLATES))
    named = shares.where(F.col("share") >= min_share).groupBy("id").agg(
        F.collect_set(F.get(names, F.col("template"))).alias("found"), F.max("share").alias("share"))

    starts = F.flatten("places")
    base = F.array_compact(F.array(*(F.when(F.size(F.get("places", F.lit(n))) > 0, F.lit(label)) for n, label in enumerate(PHRASES.values()))))
    joined = marks.drop("known", "words", "keys").join(named, "id", "left")
    return joined.select(
        F.col("id").alias(id_col), "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.greatest(F.coalesce("share", F.lit(0.0)), F.when(F.size(starts) > 0, 0.5).otherwise(0.0)).alias("score"))
