"""Texts that share most of their word n-grams, joined with trees of signatures.

Every text is a set of hashed n-grams. Its signature is a bitmap in which each n-gram sets one bit, and
its size. A tree's leaves are sets; a node above holds its sets' bitmaps joined by OR and the range
of their sizes. Two nodes can hold a link only if the bits that both have leave room for an overlap
that their sizes allow. So two trees, or a tree and itself, are walked down together, and pairs
of nodes without that room are left, with all sets below them.

One tree over all texts would have full bitmaps at its top. Instead there is a tree for each rare
n-gram, which holds the sets that have it among their rarest. Two sets over the threshold always
meet in one of them (prefix filtering). Before the walk, each set is held against one well-connected
set of each of its trees. That joins most groups of near copies at the price of a pair for each
member, and what is joined needs no further walk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .bit_table import bit_table, may_hold
from .components import connected_components
from .shingles import EMPTY, shingle_set
from .tables import materialize, read

#: 64-bit words of a bitmap.
BITMAP_WORDS = 16
#: An n-gram's last bits name its counter, which tells common n-grams from rare ones.
COUNTER_BITS = 18
#: So many rows reach the driver at most.
COUNTERS = 1 << COUNTER_BITS
#: Sets of fewer n-grams have so few rare ones that a single one in common counts.
SHORT = 40
#: Bits of a set's path from the top: those that name its node on each level.
LEVELS = (4, 12)


def _sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return [shingle_set(x, width) for x in batch.column("text").cast(pa.binary()).to_pylist()]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, EMPTY]).view(np.int64)))


def _repeats(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often a counter's n-grams recur within a batch of texts; those of one text only are rare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            found, n = np.unique(np.concatenate([*_sets(batch, width), EMPTY]), return_counts=True)
            np.add.at(total, (found[n > 1] % np.uint64(COUNTERS)).astype(np.int64), n[n > 1])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    return run


def _digest(found: np.ndarray) -> bytes:
    return hashlib.md5(found.tobytes(), usedforsecurity=False).digest()


def _digests(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size and digest of each text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch, width)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(x) for x in sets], pa.int64()), pa.array([_digest(x) for x in sets], pa.binary())], ["id", "n", "digest"])

    return run


def _signatures(width: int, percent: int, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size, digest, rarest n-grams, bitmap and path of each text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, rarest, bitmaps, paths = [], [], [], [], []
            for found in _sets(batch, width):
                kept = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                order = np.lexsort((found, common[found % np.uint64(COUNTERS)]))[:kept]
                bits = np.zeros(64 * BITMAP_WORDS, bool)
                bits[(found >> np.uint64(20)) % np.uint64(len(bits))] = True
                sizes.append(len(found))
                digests.append(_digest(found))
                rarest.append(found[order])
                bitmaps.append(np.packbits(bits, bitorder="little").view(np.uint64))
                paths.append(int(found[0] >> np.uint64(1)) if len(found) else 0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(rarest), _lists(bitmaps), pa.array(paths, pa.int64())], ["id", "n", "digest", "rarest", "bitmap", "path"])

    return run


def _table_of(shared: DataFrame) -> np.ndarray:
    """The bit table of n-grams. Rare ones share few counters, so the bits that name a counter would hardly tell them apart and are left out."""
    return bit_table(shared.select(F.shiftrightunsigned("token", COUNTER_BITS).alias("rest")), "rest")


def _planted(shared: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each of a set's rarest n-grams that other sets may have among theirs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest = batch.column("rarest")
            sizes, tokens = np.diff(rarest.offsets.to_numpy()), rarest.flatten().to_numpy()
            rows = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = np.flatnonzero(may_hold(shared, tokens.view(np.uint64) >> np.uint64(COUNTER_BITS)))
            at = pa.array(rows[kept])
            yield pa.RecordBatch.from_arrays([pa.array(tokens[kept]), batch.column("id").take(at), batch.column("n").take(at), pa.array(place[kept], pa.int32())], ["token", "id", "n", "place"])

    return run


def _wanted_texts(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rows whose ``key`` may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted, batch.column("key").to_numpy().view(np.uint64)))).select(["id", "text"])

    return run


def _similar(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs whose texts ``of_a`` and ``of_b`` have sets that reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full_set = lru_cache(maxsize=64)(lambda text: shingle_set(text, width))  # a hub's text comes many times in a row
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = full_set(a.as_buffer().to_pybytes()), full_set(b.as_buffer().to_pybytes())
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append((100 + percent) * shared >= percent * (len(x) + len(y)))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _all(conditions: list[Column]) -> Column:
    return reduce(Column.__and__, conditions)


def _room(a: str, b: str, percent: int) -> Column:
    """Whether two nodes can hold a link: an n-gram of both sets a bit in both, but for those that share a bit in their own set."""
    both = F.aggregate(F.zip_with(f"{a}.bitmap", f"{b}.bitmap", lambda x, y: F.bit_count(x.bitwiseAND(y))), F.lit(0), lambda total, x: total + x)
    most = F.least(both + F.least(f"{a}.hidden", f"{b}.hidden"), f"{a}.largest", f"{b}.largest")
    return (100 * F.least(f"{a}.largest", f"{b}.largest") >= percent * F.greatest(f"{a}.smallest", f"{b}.smallest")) & ((100 + percent) * most >= percent * (F.col(f"{a}.smallest") + F.col(f"{b}.smallest")))


def _apart(a: str, b: str) -> Column:
    """Whether two nodes hold sets that aren't joined yet."""
    return ~((F.col(f"{a}.first") == F.col(f"{a}.last")) & (F.col(f"{a}.last") == F.col(f"{b}.first")) & (F.col(f"{b}.first") == F.col(f"{b}.last")))


def _walk(leaves: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets in one tree that may be linked and aren't joined yet.

    ``leaves`` has a row for each set in each tree: ``token`` names the tree, ``place`` is the
    n-gram's rank among the set's rarest.
    """
    ranges = [F.array(*(F.expr(f"bit_or(bitmap[{k}])") for k in range(BITMAP_WORDS))).alias("bitmap"), F.min("smallest").alias("smallest"), F.max("largest").alias("largest"), F.max("hidden").alias("hidden"), F.min("first").alias("first"), F.max("last").alias("last")]
    names = [f"node{level}" for level in range(len(LEVELS))]
    for name, bits in zip(names, LEVELS):
        leaves = leaves.withColumn(name, F.col("path").bitwiseAND((1 << bits) - 1))
    pairs = None
    for name in names:
        nodes = leaves.groupBy("token", *names[: names.index(name) + 1]).agg(*ranges)
        pairs = _step(pairs, nodes, names[: names.index(name)], name, percent, [])
    enough = (100 + percent) * F.least(F.col("x.smallest") - F.col("x.place"), F.col("y.smallest") - F.col("y.place")) >= percent * (F.col("x.smallest") + F.col("y.smallest"))
    return _step(pairs, leaves, names, "id", percent, [enough, F.col("x.id") != F.col("y.id")]).select(F.col("x_id").alias("a"), F.col("y_id").alias("b")).distinct()


def _step(pairs: DataFrame | None, nodes: DataFrame, above: list[str], name: str, percent: int, more: list[Column]) -> DataFrame:
    """From pairs of nodes to those pairs of their children that leave room for a link."""
    x, y = nodes.alias("x"), nodes.alias("y")
    if pairs is None:
        joined = x.join(y, _all([F.col("x.token") == F.col("y.token"), F.col(f"x.{name}") <= F.col(f"y.{name}"), _room("x", "y", percent), _apart("x", "y"), *more]))
    else:
        left = pairs.alias("p").join(x, _all([F.col("p.token") == F.col("x.token"), *(F.col(f"p.x_{k}") == F.col(f"x.{k}") for k in above)]))
        same = _all([F.col(f"p.x_{k}") == F.col(f"p.y_{k}") for k in above])
        joined = left.join(y, _all([F.col("p.token") == F.col("y.token"), *(F.col(f"p.y_{k}") == F.col(f"y.{k}") for k in above),
                                    ~same | (F.col(f"x.{name}") <= F.col(f"y.{name}")), _room("x", "y", percent), _apart("x", "y"), *more]))
    return materialize(joined.select(F.col("x.token").alias("token"), *(F.col(f"{side}.{k}").alias(f"{side}_{k}") for side in "xy" for k in [*above, name])), "node-pairs")


def ngram_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5) -> DataFrame:
    """Link texts whose sets of ``width``-word n-grams share ``percent`` of their union or more.

    Returns ``(id_col, n_shingles, component)``, a row for each input row; ``component`` is the
    smallest id reachable over links. No link is missed and each is confirmed on full sets.
    Words are runs of characters other than ASCII white space, A-Z count as a-z, and a text with fewer
    than ``width`` words is one n-gram. Null texts and those without a word have no n-gram and are
    linked with nothing. A row with a null id has a null component. Ids should be unique; rows that repeat one
    are judged each by its text. An empty table gives no rows. Other columns are ignored, whatever
    their names.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    slots = source.select("text").mapInArrow(_repeats(width), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    common = np.zeros(COUNTERS, np.int64)
    common[slots["slot"].to_numpy(np.int64)] = slots["n"]
    signed = source.mapInArrow(_signatures(width, percent, common), f"id {kind}, n long, digest binary, rarest array<long>, bitmap array<long>, path long")

    usable = signed.where("n > 0 AND id IS NOT NULL")
    classes = materialize(usable.groupBy("digest").agg(F.min_by(F.struct("id", "n", "rarest", "bitmap", "path"), "id").alias("one")).select("digest", "one.*"), "sets")
    shared = materialize(classes.select(F.explode("rarest").alias("token")).groupBy("token").agg(F.count("*").alias("members")).where("members > 1"), "shared-ngrams")
    planted = classes.select("id", "n", "rarest").mapInArrow(_planted(_table_of(shared)), f"token long, id {kind}, n long, place int")
    trees = materialize(planted.join(shared, "token"), "trees")

    near_in_size = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    weights = trees.groupBy("id").agg(F.sum("members").alias("weight"))
    hubs = trees.join(weights, "id").groupBy("token").agg(F.max(F.struct("weight", "id", "n")).alias("hub"))
    stars = (trees.join(hubs, "token").where("id != hub.id").select(F.col("id").alias("a"), F.col("hub.id").alias("b"), F.col("n").alias("n_a"), F.col("hub.n").alias("n_b")).where(near_in_size)
             .groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("n_a").alias("n_a")).where(f"shared > 1 OR n_a < {SHORT}"))  # one alone is mostly chance
    linked = connected_components(_confirmed(materialize(stars.select("a", "b"), "stars"), source, width, percent))

    joined = trees.join(linked, trees.id == linked.node, "left").select("token", "place", "id", "n", F.coalesce("component", "id").alias("first"))
    open_trees = joined.groupBy("token").agg(F.min("first").alias("low"), F.max("first").alias("high"), F.count("*").alias("members"), F.sum("n").alias("total"), F.min("n").alias("least")).where("low != high")
    partner = F.when(F.col("members") == 2, F.col("total") - F.col("n")).otherwise(F.col("least"))  # the smallest set that it can be linked with here
    joined = joined.join(open_trees, "token").where((100 + percent) * (F.col("n") - F.col("place")) >= percent * (F.col("n") + partner)).select("token", "place", "id", "n", "first")
    filled = F.aggregate("bitmap", F.lit(0), lambda total, x: total + F.bit_count(x))
    bitmaps = classes.select("id", "path", (F.col("n") - filled).alias("hidden"), "bitmap")
    leaves = materialize(joined.join(bitmaps, "id")
                         .withColumns({"last": F.col("first"), "smallest": F.col("n"), "largest": F.col("n")}), "leaves")
    more = _confirmed(_walk(leaves, percent), source, width, percent)
    again = connected_components(more.join(leaves.select(F.col("id").alias("a"), F.col("first").alias("of")).distinct(), "a")
                                 .join(leaves.select(F.col("id").alias("b"), F.col("first").alias("to")).distinct(), "b").select(F.col("of").alias("a"), F.col("to").alias("b")))

    final = (classes.select("digest", "id").join(linked, F.col("id") == linked.node, "left").select("digest", F.coalesce("component", "id").alias("first"))
             .join(again, F.col("first") == again.node, "left").select("digest", F.coalesce("component", "first").alias("component")))
    # Cutting the texts once more takes less room than keeping the signatures of all copies until here.
    return (source.mapInArrow(_digests(width), f"id {kind}, n long, digest binary").join(final, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))).alias("component")))


def _confirmed(pairs: DataFrame, source: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the similarity.

    Texts are moved to their pairs and cut into n-grams there: they take less than half the room of their sets.
    """
    wanted = bit_table(pairs.select(F.explode(F.array(F.xxhash64("a"), F.xxhash64("b"))).alias("key")), "key")
    kind = source.schema["id"].dataType.simpleString()
    texts = materialize(source.select("id", "text", F.xxhash64("id").alias("key")).mapInArrow(_wanted_texts(wanted), f"id {kind}, text string"), "texts-in-pairs").where("text IS NOT NULL")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("of_a")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("of_b")), "b")
    return both.select("a", "b", "of_a", "of_b").mapInArrow(_similar(width, percent), f"a {kind}, b {kind}")


def joined_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, joined where their four-word n-grams overlap by 85 percent."""
    found = ngram_join(read(spark, sf_dir, "documents"), percent=85, width=4)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"))
