"""Find benchmark passages in training texts, with some words replaced.

Seeds are windows of words of which fixed masks ignore some positions, so a replaced word spoils
few of them. Seeds that open like one of the benchmark's are joined with those; around each hit the
passage is compared word by word. The two masks hit every stretch of 13 words in which any two
were replaced. An item too short for a mask is its own seed: it is found where it stands verbatim.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

#: Positions that count in a window; the others may differ. All masks begin with two neighbours.
MASKS = [(0, 1, 3, 4, 5, 6), (0, 1, 2, 3, 7, 8)]
#: So many words in a row must agree to this percentage; a shorter item counts as a whole.
STRETCH, PERCENT = 13, 80
#: Benchmark seeds are broadcast up to this number (three numbers each), else shuffled.
BROADCAST_SEEDS = 200_000
#: Size of the table that tells which pairs of words may open a seed of the benchmark; the join decides.
FILTER_BITS = 1 << 21


def word_hashes(text: Column) -> Column:
    """Hashes of the words in lower case, without punctuation."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda x: F.xxhash64(x))


def _starts(words: str, masks: list[tuple[int, ...]]) -> Column:
    """Places at which the shortest mask fits; beyond the end, further words count as null."""
    last = F.size(words) - 1 - min(mask[-1] for mask in masks)
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _seeds(words: str, starts: Column, masks: list[tuple[int, ...]]) -> Column:
    """The seeds of a text at ``starts`` as ``(at, seed)``; each mask's last position tells its seeds from others."""
    seed = lambda mask, at: F.xxhash64(F.lit(mask[-1]), *[F.get(F.col(words), at + x) for x in mask])
    return F.flatten(F.transform(starts, lambda at: F.array(*[F.struct(at.alias("at"), seed(mask, at).alias("seed")) for mask in masks])))


def _short_masks(items: DataFrame) -> list[tuple[int, ...]]:
    """For each number of words that is too small for ``MASKS`` and that an item has: all its positions."""
    sizes = items.select(F.size("item_words").alias("size")).where(F.col("size") <= min(mask[-1] for mask in MASKS)).distinct().collect()
    return sorted(tuple(range(x["size"])) for x in sizes)


def _opening(words: str, at: Column, length: int = 2) -> Column:
    """A hash of the two words that every mask begins with, or of the only one of an item."""
    return F.xxhash64(*[F.get(words, at + k) for k in range(length)])


def _item_starts() -> Column:
    """Where an item's seeds begin: at its first word only, if it is too short for ``MASKS``."""
    places = _starts("item_words", MASKS)
    return F.when(F.size(places) > 0, places).otherwise(F.array(F.lit(0)))


def _opens_item(items: DataFrame):
    """A test that every opening in ``items`` passes, and few others: its bit in a table of ``FILTER_BITS``."""
    opening = items.select("item_words", F.explode(_item_starts()).alias("at")).select(_opening("item_words", F.col("at")).alias("hash"))
    place = lambda x: F.pmod(F.shiftright(x, 6), F.lit(FILTER_BITS // 64)).cast("int")
    bit = lambda x: x.bitwiseAND(F.lit(63)).cast("int")
    table = [0] * (FILTER_BITS // 64)
    for row in opening.groupBy(place(F.col("hash")).alias("place")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("hash")))).alias("bits")).collect():
        table[row["place"]] = row["bits"]
    bits = F.from_json(F.lit(json.dumps(table)), "array<bigint>")
    return lambda x: F.getbit(F.get(bits, place(x)), bit(x)) == 1


def _most_agreeing(same: Column, size: Column) -> Column:
    """The most matches in any ``size`` neighbours of a list of 0 and 1, whose last ones are kept as bits."""
    def step(state: Column, x: Column) -> Column:
        last = F.call_function("shiftleft", state["last"], F.lit(1)).bitwiseOR(x.cast("long")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), size) - 1)
        return F.struct(last.alias("last"), F.greatest(state["most"], F.bit_count(last)).alias("most"))

    return F.aggregate(same, F.struct(F.lit(0).cast("long").alias("last"), F.lit(0).alias("most")), step, lambda state: state["most"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, item_col, first_word, words_found, item_words)`` for each benchmark item found in a text.

    An item is found where ``STRETCH`` aligned words agree to ``PERCENT`` percent. ``first_word`` is
    where it would begin in the text and ``words_found`` how many of its words stand in their
    places. Items of up to 6 words are found verbatim only. Texts and items that are null or have no words match nothing.
    Repeated rows of a text or an item give one row; other columns are ignored.
    """
    items = (benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("item_words"))
             .where(F.size("item_words") > 0).distinct().withColumn("number", F.xxhash64("item", "item_words")))
    short = _short_masks(items)
    seeds = _seeds("item_words", _item_starts(), MASKS)
    for mask in short:
        seeds = F.when(F.size("item_words") == len(mask), _seeds("item_words", _item_starts(), [mask])).otherwise(seeds)
    known = items.select("number", F.explode(seeds).alias("of")).select("number", F.col("of.at").alias("item_at"), F.col("of.seed").alias("seed"))
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    opens = _opens_item(items)
    texts = docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words"))
    opened = lambda at: opens(_opening("words", at)) | opens(_opening("words", at, 1)) if (0,) in short else opens(_opening("words", at))
    starts = F.filter(_starts("words", MASKS + short), opened)
    # explode_outer: a plain explode would have the optimizer compute the seeds twice, once to filter.
    hits = (texts.select("id", "words", F.explode_outer(_seeds("words", starts, MASKS + short)).alias("of")).select("id", "words", F.col("of.at").alias("at"), F.col("of.seed").alias("seed"))
            .join(known, "seed").join(items, "number").select("id", "item", "words", "item_words", (F.col("at") - F.col("item_at")).alias("first_word")))
    place = F.sequence(F.lit(0), F.size("item_words") - 1)
    same = F.transform(place, lambda x: F.when((x + F.col("first_word") >= 0) & (F.get("words", F.greatest(x + F.col("first_word"), F.lit(0))) == F.get("item_words", x)), 1).otherwise(0))
    size = F.least("size", F.lit(STRETCH))
    return (hits.select("id", "item", "first_word", F.size("item_words").alias("size"), same.alias("same"))
            .where(100 * _most_agreeing(F.col("same"), size) >= PERCENT * size)
            .select("id", "item", F.struct(F.aggregate("same", F.lit(0), lambda a, b: a + b).alias("words_found"), (-F.col("first_word")).alias("back"), F.col("size").alias("item_words")).alias("best"))
            .groupBy("id", "item").agg(F.max("best").alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.back")).alias("first_word"), "best.words_found", "best.item_words"))


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how much of it."""
    return find_leaks(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
