"""How document filters interact: what each of them removes, in every order they could run in.

A document is described by the set of filters that it fails. Per part of the corpus
there are at most 2**k such sets for k filters, so after one grouping the corpus itself
is no longer needed. The sets of filters already applied form a lattice: an order is a
path through it from the empty to the full set, and each edge applies one filter. All
orders that share an edge remove the same documents there, so counts per edge serve every
order, and the number of paths through an edge weights it in a filter's Shapley share.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.session import stored

BLANKS = r"[\x20\x09-\x0D]+"
COPY = "E"


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Filters that look at one document: under 200 words, repetitive, many capitals, markup signs."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Columns id, part and ``failed`` of every row: the filters A to E that it fails, as bits from A on.

    E fails a text that a row with a smaller id has too, anywhere in the table. A null
    text counts as empty and a null part as an empty string. A row with a null id is no copy.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        text.alias("text"), F.array_remove(F.split(text, BLANKS), "").alias("words"))
    bits = sum(F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures(F.col("text"), F.col("words")).values()))
    facts = stored(split.select("id", "part", bits.cast("int").alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")), "filter-facts")
    # Each text's first row is joined by digest and id, so that copies of one text spread over all tasks.
    first = facts.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("id").isNotNull() & F.col("first").isNull(), 1 << 4).otherwise(0)
    return facts.join(first, ["digest", "id"], "left").select("id", "part", (F.col("failed") + copy).alias("failed"))


def path_counts(k: int) -> tuple[list[int], list[int]]:
    """For each set of k filters, the orders in which it can come about, and those in which the rest can follow."""
    reaching, leaving = [0] * (1 << k), [0] * (1 << k)
    reaching[0] = leaving[-1] = 1
    for state in range(1 << k):
        for f in range(k):
            if not state >> f & 1:
                reaching[state | 1 << f] += reaching[state]
    for state in reversed(range((1 << k) - 1)):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(k) if not state >> f & 1)
    return reaching, leaving


def _report(filters: Sequence[str]) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    k = len(filters)
    reaching, leaving = path_counts(k)

    def run(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        sets = np.zeros((1 << k, 3), np.int64)  # rows, good rows, toxic rows by the set of filters they fail
        sets[counts["failed"]] = counts[["n", "good", "toxic"]]
        states = np.arange(1 << k)
        left = np.stack([sets[states & s == 0].sum(0) for s in states])  # what passes all filters of a set
        removed = {(s, f): left[s] - left[s | 1 << f] for s in range(1 << k) for f in range(k) if not s >> f & 1}
        share = [sum(int(x[0]) * reaching[s] * leaving[s | 1 << f] for (s, g), x in removed.items() if g == f) for f in range(k)]
        rows = []
        for order in itertools.permutations(range(k)):
            state = 0
            for step, f in enumerate(order, 1):
                here = removed[state, f]
                state |= 1 << f
                rows.append((key[0], "".join(filters[g] for g in order), step, left[state][0], here[0],
                             removed[0, f][0] - here[0], sets[1 << f][0], here[1], here[2], share[f]))
        return pd.DataFrame(rows, columns=REPORT_COLUMNS)
    return run


REPORT_COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_filters(failed: DataFrame, labels: DataFrame, filters: Sequence[str] = ("A", "B", "C", "D", COPY)) -> DataFrame:
    """One row per part, order of the filters and step, with the counts of the rows concerned.

    ``failed`` has id, part and failed, as ``failed_filters`` gives them; ``labels`` has
    doc_id, quality and toxic. Of repeated labels any that marks a row as good or toxic
    holds. ``kept`` rows are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter too, but went earlier; ``unique_fails`` fail no
    other filter. ``shapley`` is what the filter removes, summed over all orders. The
    report has k * k! rows a part, so it suits up to about seven filters.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    number = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    counts = failed.join(marks, "id", "left").groupBy("part", "failed").agg(F.count("*").alias("n"), number("good"), number("toxic"))
    return counts.groupBy("part").applyInPandas(
        _report(filters), "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long")
