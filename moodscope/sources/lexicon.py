"""Word lists for segmentation: dictionary, user words and stop lists.

The lists are a fixed dimension (a few thousand entries) that does not grow
with the feeds. The segmenter compiles them into its pattern on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_unicode

DICTIONARY_LISTS = ("main", "extra")
STOP_LIST = "stop"
MERGED_STOP_LISTS = ("stop", "stop_alt")


def load_word_lists(word_lists: DataFrame) -> DataFrame:
    """One row per distinct (list_name, word): trimmed, empty entries dropped, case kept."""
    return (
        word_lists.select("list_name", trim_unicode("word").alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def merge_stop_lists(word_lists: DataFrame, lists=MERGED_STOP_LISTS) -> DataFrame:
    """Distinct words of the stop lists (case-sensitive union)."""
    return (
        load_word_lists(word_lists)
        .where(F.col("list_name").isin(list(lists)))
        .select("word")
        .distinct()
    )


def write_word_file(words: DataFrame, path: str) -> None:
    """Write a one-column word list as a single text file, one word per line."""
    words.select("word").coalesce(1).write.mode("errorifexists").text(path)


@dataclass(frozen=True)
class Lexicon:
    """Lower-cased dictionary words and stop words, ready for the segmenter."""

    words: tuple
    stop_words: tuple


def lexicon_from(word_lists: DataFrame) -> Lexicon:
    """Collect the dictionary and stop list used by segmentation."""
    wanted = list(DICTIONARY_LISTS) + [STOP_LIST]
    clean = load_word_lists(word_lists.where(F.col("list_name").isin(wanted)))
    kind = F.when(F.col("list_name") == STOP_LIST, F.lit("stop")).otherwise(F.lit("word"))
    rows = clean.select(kind.alias("kind"), F.lower("word").alias("word")).distinct().collect()
    words = sorted({w for k, w in rows if k == "word"})
    stops = sorted({w for k, w in rows if k == "stop"})
    return Lexicon(tuple(words), tuple(stops))
