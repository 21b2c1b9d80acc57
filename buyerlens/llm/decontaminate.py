"""Training documents that hold passages of a benchmark, word substitutions tolerated.

Fixed masks pick some words of a short run and skip the others. The picked words are
hashed in benchmark items and documents alike, and equal hashes are joined: a passage
in which a skipped word was replaced still meets its item. The shorter the item, the
fewer words a mask picks, so that some mask fits between the replaced ones. Around
each hit the two texts are then laid side by side, and a stretch of mostly equal words
is looked for. All of this is DataFrame expressions, evaluated inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.session import stored

ANY = 1 << 30
MASKS = (  # positions compared, and the fewest and most words of the items that the mask serves
    ((0,), 1, 1), ((0, 1), 2, 2), ((0, 1, 2), 3, 3),
    ((0, 1, 2, 3), 4, 11), ((0, 2, 3, 4), 4, 11), ((0, 1, 2, 4), 4, 11), ((0, 1, 3, 4), 4, 17), ((0, 1, 5, 7), 12, 17),
    ((0, 1, 2, 3, 5, 6), 18, ANY), ((0, 1, 4, 6, 7, 8), 18, ANY), ((0, 1, 5, 8, 9, 10), 18, ANY))
BROADCAST_NUMBERS = 1_000_000  # a side of a join that holds more 64-bit numbers, 8 MB, is shuffled


def _codes(text: Column) -> Column:
    """A hash of each word: runs of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(rows: DataFrame, at: str, keep: str, masks: list[int], own_size: bool) -> DataFrame:
    """The hash of the words that each mask picks from each place of ``codes`` on; with ``own_size`` only of masks that serve a text of that size."""
    size = F.size("codes")
    def seed(number: int) -> Column:
        picked, least, most = MASKS[number]
        fits = F.col(at) + picked[-1] < size
        return F.when(fits & size.between(least, most) if own_size else fits, F.xxhash64(F.lit(number), *(F.get("codes", F.col(at) + k) for k in picked)))
    # Places are exploded first: expressions over their rows are compiled, those inside a transform are not.
    places = rows.select(keep, "codes", F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)))).alias(at))
    return places.select(keep, at, (size <= 3).alias("whole"), F.explode(F.array(*map(seed, masks))).alias("seed")).where("seed is not null")


def _dense(equal: Column, min_words: int, min_share: float) -> Column:
    """Whether some stretch has at least ``min_words`` equal words that make up ``min_share`` of it, given their sorted places.

    A longer stretch of this kind always has a half of this kind, so only those of less than twice the words are tried.
    """
    def from_word(first: Column) -> Column:
        spans = ((n, F.get(equal, first + n - 1) - F.get(equal, first) + 1) for n in range(min_words, 2 * min_words))
        return F.coalesce(reduce(Column.__or__, (span <= int(n / min_share + 1e-9) for n, span in spans)), F.lit(False))
    return (F.size(equal) >= min_words) & F.exists(F.sequence(F.lit(0), F.greatest(F.size(equal) - min_words, F.lit(0))), from_word)


def _small(rows: DataFrame, numbers: Column) -> DataFrame:
    """Marked for broadcast if the measured sum of ``numbers``, those that each row holds, is within the bound."""
    return F.broadcast(rows) if (rows.agg(F.sum(numbers)).first()[0] or 0) <= BROADCAST_NUMBERS else rows


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", min_words: int = 12, min_share: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item of which the document holds a passage.

    Columns: the id, the item's id, ``matched_words`` (equal words when the item is laid
    over the document), ``item_words`` and ``position`` (word at which the item would
    begin). A passage is a stretch of the item of which the document has at least
    ``min_share`` of the words, and ``min_words`` at least, at the same distances; an item
    too short for that has to stand there to ``min_share``, and one of up to four words
    whole. With these defaults every such passage is found. Null and empty texts hold
    nothing; documents and items with a null id are left out. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = stored(benchmark.select(F.col(item_col).alias("item"), _codes(F.col(item_text_col)).alias("wanted")).where("item is not null").distinct(), "items")
    sizes = items.agg(*(F.max(F.size("wanted").between(least, most)) for _, least, most in MASKS)).first()
    masks = [number for number, serves in enumerate(sizes) if serves] or [0]
    seeds = stored(_placed(items.withColumnRenamed("wanted", "codes"), "there", "item", masks, own_size=True), "seeds")
    met = _placed(texts.select("id", _codes(F.col("text")).alias("codes")), "here", "id", masks, own_size=False).drop("whole").join(_small(seeds, F.lit(3)), "seed").select(
        "id", "item", "whole", (F.col("here") - F.col("there")).alias("position"))
    # An item that a mask covers whole is there at each hit, so its first place will do.
    met = met.groupBy("id", "item", F.when(~F.col("whole"), F.col("position")).alias("of")).agg(F.min("position").alias("position")).drop("of")
    hits = stored(met.join(_small(items, F.size("wanted") + 1), "item").groupBy("id").agg(F.collect_list(F.struct("item", "position", "wanted")).alias("hits")), "hits")

    def laid(own: Column, hit: Column) -> Column:
        """The item laid over the document: how many of its words are equal."""
        at, wanted = hit["position"], hit["wanted"]
        equal = F.filter(F.sequence(F.lit(0), F.size(wanted) - 1), lambda k: (at + k >= 0) & (F.get(own, at + k) == F.get(wanted, k)))
        return _once(equal, lambda places: F.struct(hit["item"].alias("item"), F.size(places).alias("matched"), F.size(wanted).alias("item_words"), at.alias("position"),
                                                    F.when(F.size(wanted) * min_share <= min_words - 1, F.size(places) >= F.size(wanted) * min_share)
                                                    .otherwise(_dense(places, min_words, min_share)).alias("counts")))

    compared = texts.join(_small(hits, F.aggregate("hits", F.lit(1), lambda n, hit: n + F.size(hit["wanted"]) + 2)), "id").select("id", F.explode(_once(
        F.struct(_codes(F.col("text")).alias("own"), "hits"), lambda row: F.transform(row["hits"], lambda hit: laid(row["own"], hit)))).alias("hit"))
    found = compared.select("id", "hit.*").where("counts")
    return found.groupBy("id", "item").agg(F.max(F.struct("matched", "item_words", "position")).alias("best")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("best.matched").cast("long").alias("matched_words"),
        F.col("best.item_words").cast("long").alias("item_words"), F.col("best.position").cast("long").alias("position"))
