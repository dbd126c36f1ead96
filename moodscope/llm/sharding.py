"""Shards of nearly equal size that keep groups of equal texts whole.

Groups stand in a fixed order and a shard is a run of them. The largest shard is as small as any
such cut allows: a binary search finds the smallest capacity at which filling shard after shard
greedily needs no more shards than there are, and the groups are cut there: at that capacity, as
near to equal shares as groups allow.

The order is the texts' hash, so the search needs sums of hash ranges only. It starts with
coarse ranges and splits those in which a cut may fall, until every cut is exact. The driver thus
holds a few thousand sums, however many groups there are.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .tables import materialize, read

#: Bits of a group's place in the order, those of the first ranges, and those added by a split.
ORDER_BITS, FIRST_BITS, MORE_BITS = 62, 12, 10
#: Rows of a shard are numbered in so many parts at once.
PARTS = 256


def greedy_ends(sizes: list[int], whole: list[bool], shards: int, capacity: int) -> list[int]:
    """Where each shard ends if it takes all it can hold; ranges that aren't ``whole`` may be cut anywhere."""
    edges = [0, *accumulate(sizes)]
    ends, at = [], 0
    for _ in range(shards):
        at = min(at + capacity, edges[-1])
        inside = bisect_right(edges, at) - 1
        if inside < len(sizes) and whole[inside]:
            at = max(edges[inside], ends[-1] if ends else 0)
        ends.append(at)
    return ends


def smallest_capacity(sizes: list[int], whole: list[bool], shards: int) -> int:
    """The least capacity at which the greedy ends cover everything."""
    total = sum(sizes)
    low, high = -(-total // shards), total
    while low < high:
        middle = (low + high) // 2
        if greedy_ends(sizes, whole, shards, middle)[-1] == total:
            high = middle
        else:
            low = middle + 1
    return low


def even_ends(sizes: list[int], shards: int, capacity: int) -> list[int]:
    """Ends of shards within ``capacity``, each as near to its equal share as the rest allows."""
    edges = [0, *accumulate(sizes)]
    total, ends = edges[-1], [0]
    last = [total - x for x in greedy_ends(sizes[::-1], [True] * len(sizes), shards, capacity)][-2::-1]  # where the rest still fits
    for number, needed in enumerate(last, 1):
        above = bisect_right(edges, number * total // shards)
        near = [x for x in edges[max(above - 1, 0): above + 1]]
        best = min(near, key=lambda x: abs(x - number * total / shards))
        ends.append(max(needed, ends[-1], min(best, edges[bisect_right(edges, ends[-1] + capacity) - 1])))
    return ends[1:]


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Order values at which the shards after the first begin; ``groups`` has ``place`` and ``size``."""

    def sums(bits: int, inside: DataFrame) -> list[tuple[int, int, int, bool]]:
        shift = ORDER_BITS - bits
        found = inside.groupBy(F.shiftright("place", shift).alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        return [(x["part"] << shift, bits, x["size"], x["n"] == 1 or shift == 0) for x in found]

    ranges = sorted(sums(FIRST_BITS, groups))
    while True:
        sizes, whole = [x[2] for x in ranges], [x[3] for x in ranges]
        every = [True] * len(sizes)
        least, most = smallest_capacity(sizes, whole, shards), smallest_capacity(sizes, every, shards)
        edges = [0, *accumulate(sizes)]
        spans = [] if least == most else list(zip(greedy_ends(sizes, every, shards, least), greedy_ends(sizes, whole, shards, most)))
        spans += [(edges[-1] * k // shards,) * 2 for k in range(1, shards)]
        vague = [k for k in range(len(ranges)) if not whole[k] and any(edges[k] <= b and edges[k + 1] >= a for a, b in spans)]
        if least == most and not vague:
            return [ranges[bisect_right(edges, x) - 1][0] for x in even_ends(sizes, shards, most) if x < edges[-1]]
        by_bits: dict[int, list[int]] = {}
        for k in vague:
            by_bits.setdefault(ranges[k][1], []).append(ranges[k][0])
        ranges = [x for k, x in enumerate(ranges) if k not in set(vague)]
        for bits, starts in by_bits.items():
            shift = ORDER_BITS - bits
            ranges += sums(min(bits + MORE_BITS, ORDER_BITS), groups.where(F.shiftright("place", shift).isin([x >> shift for x in starts])))
        ranges.sort()


def shard_by_size(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, size, text_crc32, shard, slot)``, one for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1; a null text has none and goes with the empty ones.
    Rows of equal text share a shard. A group larger than an equal share of what is left stands
    first in the order and fills a shard alone, so that the others stay equal. ``slot`` numbers a
    shard's rows from 0 without gaps. Repeated ids are numbered each; with fewer groups than
    shards, or no rows, shards stay empty. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                                   F.shiftrightunsigned(F.xxhash64(text), 64 - ORDER_BITS).alias("place")), "shard-rows")
    groups = materialize(rows.groupBy("place").agg(F.sum("size").alias("size")), "shard-groups")
    left = groups.agg(F.sum("size")).first()[0] or 0
    alone: list[int] = []
    for group in groups.orderBy(F.desc("size"), "place").limit(shards).collect():
        if group["size"] * (shards - len(alone)) <= left or len(alone) == shards - 1:
            break
        alone.append(group["place"])
        left -= group["size"]
    cuts = minimax_cuts(groups.where(~F.col("place").isin(alone)), shards - len(alone))
    shard = F.lit(len(alone))
    for cut in cuts:
        shard = shard + (F.col("place") >= cut).cast("int")
    for number, place in enumerate(alone):
        shard = F.when(F.col("place") == place, number).otherwise(shard)

    placed = rows.withColumn("shard", shard.cast("int")).withColumn("part", F.pmod(F.xxhash64("id", "size"), F.lit(PARTS)).cast("int"))
    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
               .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(W.partitionBy("shard", "part").orderBy("place", "id"))
    return (placed.withColumn("within", within).join(F.broadcast(offsets), ["shard", "part"])  # at most shards x PARTS rows
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes; equal texts stay together."""
    found = shard_by_size(read(spark, sf_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
