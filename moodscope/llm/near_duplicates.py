"""Near-duplicate documents by one-permutation MinHash, verified on full shingle sets.

1. Every document gets one signature from a single hash of each shingle: the hash range is
   cut into bins and each bin keeps its smallest hash. Empty bins copy a filled bin found
   along a fixed random order of their own (optimal densification), so short texts collide as
   their similarity demands.
2. Documents with equal shingle sets collapse into one representative. Bands of the signature
   put representatives into buckets. Each bucket proposes a star: all members against the one
   that shares most buckets with others, so a group of n near copies costs n pairs, not n^2.
3. Pairs are confirmed on the full sets and joined into components.
4. Links that no star proposed are found exactly: in buckets that still hold several
   components, members of different components that share one of their rarest shingles are
   compared too. Any two sets over the threshold share one (prefix filtering).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import EMPTY, mix, shingle_set
from .tables import materialize, read

#: Counters that order shingles by rarity; at most so many rows reach the driver.
RARITY_COUNTERS = 1 << 18


@lru_cache(maxsize=4)
def _search_orders(bins: int) -> np.ndarray:
    """For each bin, all bins in a random order of its own."""
    order = np.random.Generator(np.random.PCG64(bins)).permuted(np.tile(np.arange(bins, dtype=np.int32), (bins, 1)), axis=1)
    return order


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash in each of ``bins`` equal ranges; empty ranges copy a filled one."""
    place = (((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    out, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    out[place[first]], filled[place[first]] = shingles[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _search_orders(bins)[empty]
        out[empty] = out[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return out


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One bucket key for each band of a signature; bands never share keys but by chance."""
    parts = mix(values.reshape(bands, -1) + np.arange(1, len(values) // bands + 1, dtype=np.uint64))
    return mix(parts.sum(axis=1, dtype=np.uint64) + np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in arrays]))).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else EMPTY
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _sign(width: int, bins: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in _texts(batch):
                found = shingle_set(text, width)
                sizes.append(len(found))
                digests.append(hashlib.md5(found.tobytes(), usedforsecurity=False).digest())
                keys.append(band_keys(signature(found, bins), bands) if len(found) else EMPTY)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(keys)], ["id", "n", "digest", "keys"])

    return run


def _shingle_lists(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists([shingle_set(x, width) for x in _texts(batch)])], ["id", "shingles"])

    return run


def _rarest(counts: np.ndarray, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each of a set's rarest shingles: as many as a similar set can't miss all of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, rows, places = [], [], []
            for row, values in enumerate(batch.column("shingles")):
                found = values.values.to_numpy(zero_copy_only=False).view(np.uint64)
                size = len(found) - -(-percent * len(found) // 100) + 1
                kept = np.lexsort((found, counts[found % np.uint64(len(counts))]))[:size]
                tokens.append(found[kept])
                rows.append(np.full(len(kept), row))
                places.append(np.arange(len(kept)))
            at = pa.array(np.concatenate(rows) if rows else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(tokens or [EMPTY]).view(np.int64)), batch.column("id").take(at), batch.column("n").take(at), batch.column("component").take(at), pa.array(np.concatenate(places) if places else np.empty(0, np.int64), pa.int64())],
                ["token", "id", "n", "component", "place"],
            )

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where((100 + percent) * shared >= percent * (F.size("of_a") + F.size("of_b"))).select(*pairs.columns)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5, bands: int = 40, rows: int = 8) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns ``id_col``, ``n_shingles``, ``component`` (the smallest id reachable over links)
    and ``kept`` (true for one document of each group), a row for each input row. Texts that are
    null or have no word are linked with nothing and kept; so is a row whose id is null, with a
    null component. Ids should be unique: rows that repeat an id are judged each by its text.
    Other columns are ignored, whatever their names. ``bands`` times ``rows`` is the signature's
    size; at the default, two sets of similarity 0.85 share no bucket in 3 of a million cases,
    at 0.8 in 6 of 10,000.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    integer = source.schema["id"].dataType.simpleString()
    signed = materialize(source.mapInArrow(_sign(width, bands * rows, bands), f"id {integer}, n long, digest binary, keys array<long>"), "signatures")

    usable = signed.where("n > 0 AND id IS NOT NULL")
    classes = materialize(usable.groupBy("digest").agg(F.min_by(F.struct("id", "n", "keys"), "id").alias("one")).select("digest", "one.*"), "classes")
    keyed = classes.select("id", "n", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = materialize(keyed.join(shared, "key"), "buckets")

    members = buckets.groupBy("id").agg(F.sum("members").alias("weight"))
    hubs = buckets.join(members, "id").groupBy("key").agg(F.max(F.struct("weight", "id", "n")).alias("hub"))
    near_in_size = "100 * least(n_a, n_b) >= {0} * greatest(n_a, n_b)".format(percent)
    stars = (buckets.join(hubs, "key").where("id != hub.id")
             .select(F.col("id").alias("a"), F.col("hub.id").alias("b"), F.col("n").alias("n_a"), F.col("hub.n").alias("n_b"))
             .where(near_in_size).select("a", "b").distinct())
    candidates = source.join(members.select("id"), "id").select("id", "text")
    sets = materialize(candidates.mapInArrow(_shingle_lists(width), f"id {integer}, shingles array<long>"), "shingle-sets")
    linked = connected_components(_confirmed(stars, sets, percent))

    labelled = buckets.join(linked, buckets.id == linked.node, "left").select("key", "id", "n", F.coalesce("component", "id").alias("component"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    open_sets = materialize(labelled.join(mixed, "key").select("id", "n", "component").distinct().join(sets, "id"), "open-sets")
    more = _missed_links(open_sets, percent, near_in_size, integer)
    joined = connected_components(_confirmed(more, sets, percent).select(F.col("of").alias("a"), F.col("to").alias("b")))

    final = (classes.select("digest", "id").join(linked, F.col("id") == linked.node, "left")
             .select("digest", F.coalesce("component", "id").alias("first"))
             .join(joined, F.col("first") == joined.node, "left").select("digest", F.coalesce("component", "first").alias("component")))
    return (signed.join(final, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component"))
            .select(id_col, "n_shingles", F.when(F.col(id_col).isNotNull(), F.col("component")).alias("component"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component"))))


def _missed_links(open_sets: DataFrame, percent: int, near_in_size: str, integer: str) -> DataFrame:
    """Pairs ``(a, b)`` of sets in different components ``of`` and ``to`` that share a rare shingle."""
    slot = F.pmod(F.col("shingle"), F.lit(RARITY_COUNTERS))
    slots = open_sets.select(F.explode("shingles").alias("shingle")).groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).toPandas()
    counts = np.zeros(RARITY_COUNTERS, np.int64)
    counts[slots["slot"].to_numpy(np.int64)] = slots["n"]
    rare = materialize(open_sets.mapInArrow(_rarest(counts, percent), f"token long, id {integer}, n long, component {integer}, place long"), "rare-shingles")
    top = (rare.groupBy("token", "component").agg(F.count("*").alias("rows"))
           .groupBy("token").agg(F.max_by("component", F.struct("rows", "component")).alias("top"), F.count("*").alias("components")).where("components > 1"))
    left = rare.join(top, "token").where("component != top").select("token", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("of"), F.col("place").alias("place_a"), "top")
    right = rare.select("token", F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("to"), F.col("place").alias("place_b"))
    enough = f"{100 + percent} * least(n_a - place_a, n_b - place_b) >= {percent} * (n_a + n_b)"
    return (left.join(right, (left.token == right.token) & (F.col("of") != F.col("to")) & ((F.col("to") == F.col("top")) | (F.col("a") < F.col("b"))) & F.expr(near_in_size) & F.expr(enough))
            .select("a", "b", "of", "to").distinct())


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: similarity 0.85 on distinct five-word shingles."""
    found = near_duplicates(read(spark, sf_dir, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), "kept")
