"""Language identification with n-gram filters that answer for all languages at once.

Each language has a Bloom filter of the n-grams typical of it. The filters are bit-sliced: a slot
holds one bit for each language, so a single lookup of an n-gram gives the set of languages that
have it. A text's n-grams are counted by language, the counts are corrected for each filter's
false positives, and the largest decides, if that language knows enough of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import mix
from .tables import read

SIZES = (3, 5)
SLOTS, HASHES = 1 << 20, 3
#: Languages whose bits fit in one table of slots; more languages take further tables.
PLANE = 63
#: About as many labelled rows of each language are learned from.
ROWS_PER_LANGUAGE = 3_000
#: An n-gram is typical of a language if it is in at least two texts of it, and as frequent there as
#: this share of where it is most frequent.
TYPICAL_SHARE = 0.3
UNKNOWN = "und"
#: A language is told only if it knows this share of a text's distinct n-grams, and more of them than
#: its false positives explain by so many standard deviations. Texts of learned languages have shares
#: above 0.45, related languages that were not learned up to 0.27.
LEAST_KNOWN, LEAST_DEVIATIONS = 0.3, 5


@dataclass
class LanguageFilters:
    languages: list[str]
    slots: np.ndarray  # tables of slots, each with a bit for each of its languages
    chance: np.ndarray  # by language: that its filter has an n-gram which was never added


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(x).isalpha() for x in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """Hashes of all n-grams of lower-case letters, with one blank for whatever stands between words."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return np.empty(0, np.uint64)
    codes = np.concatenate(([0], np.where(letters, codes, 0), [0])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    found = []
    for size in SIZES:
        total = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
        for k in range(size):
            total = total * np.uint64(0x100000001B3) + codes[k: k + len(total)]
        found.append(mix(total + np.uint64(size)))
    return np.concatenate(found)


def slots_of(grams: np.ndarray) -> list[np.ndarray]:
    """The slots of each n-gram, one array for each hash function."""
    return [((grams >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(HASHES)]


def _gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        grams = [np.unique(ngrams(x)) for x in batch.column("text").to_pylist()]
        for language in sorted(set(languages)):
            values, counts = np.unique(np.concatenate([g for g, x in zip(grams, languages) if x == language]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts, pa.int64())], ["lang", "gram", "texts"])


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = ROWS_PER_LANGUAGE) -> LanguageFilters:
    """Filters from labelled rows, of which about ``rows`` of each language are used.

    Rows without a language are ignored; without any other, the filters know no language. The sample bounds the
    number of n-grams; what reaches the driver are the filters' slots.
    """
    source = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    sizes = {x["lang"]: x["count"] for x in source.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not languages:
        return LanguageFilters([], np.zeros((0, SLOTS), np.int64), np.zeros(0))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, rows / sizes[name]))])
    drawn = source.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    counted = drawn.mapInArrow(_gram_rows, "lang string, gram long, texts long").groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
    number = F.create_map(*[F.lit(x) for k, name in enumerate(languages) for x in (name, k)])
    rate = F.col("texts") / F.create_map(*[F.lit(x) for name in languages for x in (name, float(min(sizes[name], rows)))])[F.col("lang")]
    planes = -(-len(languages) // PLANE)

    def bits_of(plane: int):
        chosen = F.filter("of", lambda x: (x["texts"] > 1) & (x["rate"] >= TYPICAL_SHARE * F.col("top")) & (F.floor(number[x["lang"]] / PLANE) == plane))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), number[x["lang"]] % PLANE)))

    typical = (counted.withColumn("rate", rate).groupBy("gram")
               .agg(F.max("rate").alias("top"), F.collect_list(F.struct("lang", "rate", "texts")).alias("of"))
               .select("gram", F.posexplode(F.array(*map(bits_of, range(planes)))).alias("plane", "bits"))
               .where("bits != 0"))
    places = F.array(*[F.shiftright("gram", 20 * k).bitwiseAND(F.lit(SLOTS - 1)) for k in range(HASHES)])
    filled = typical.select("plane", F.explode(places).alias("slot"), "bits").groupBy("plane", "slot").agg(F.bit_or("bits").alias("bits")).toPandas()
    slots = np.zeros((planes, SLOTS), np.int64)
    slots[filled["plane"].to_numpy(np.int64), filled["slot"].to_numpy(np.int64)] = filled["bits"]
    load = np.array([((slots[k // PLANE] >> k % PLANE) & 1).mean() for k in range(len(languages))])
    return LanguageFilters(languages, slots, load ** HASHES)


def identify_text(text: str | None, filters: LanguageFilters) -> tuple[str, float]:
    """The language and its share of the corrected counts of all languages; 0 if it knows too little of the text."""
    grams = ngrams(text)
    if not len(grams) or not filters.languages:
        return UNKNOWN, 0.0
    places = slots_of(grams)
    bits = [np.bitwise_and.reduce([plane[x] for x in places]) for plane in filters.slots]
    has = lambda k: bits[k // PLANE] & (1 << k % PLANE)
    counts = np.array([np.count_nonzero(has(k)) for k in range(len(filters.languages))])
    real = np.maximum((counts - len(grams) * filters.chance) / (1 - filters.chance), 0)
    best = int(real.argmax())
    return filters.languages[best], float(real[best] / real.sum()) if _is_known(grams, has(best) != 0, filters.chance[best]) else 0.0


def _is_known(grams: np.ndarray, found: np.ndarray, chance: float) -> bool:
    """Whether a filter that has the ``found`` n-grams knows the text; repeated n-grams count once."""
    marked = np.sort((grams & ~np.uint64(1)) | found)  # the lowest bit tells what was found, so that one sort does
    marked = marked[np.concatenate(([True], marked[1:] != marked[:-1]))]
    distinct = len(marked)
    excess = np.count_nonzero(marked & np.uint64(1)) - distinct * chance
    return excess > 0 and excess >= LEAST_KNOWN * (1 - chance) * distinct and excess >= LEAST_DEVIATIONS * (distinct * chance * (1 - chance)) ** 0.5


def identify(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, lang_pred, score)``, one for each row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, as is every text if no language is known. A text in a language that was not
    learned has score 0 and the language that comes nearest. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify_text(x, shared.value) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id"):
    """A third of all documents that is never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by filters that the documents not held out have taught."""
    docs = read(spark, sf_dir, "documents")
    found = identify(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
