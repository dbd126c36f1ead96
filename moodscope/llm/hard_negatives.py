"""Hard negatives by exact inner products, scored with tables of subset sums.

A vector's components become integers, and those of the candidates are cut into bit planes. For
eight dimensions of an anchor, a table holds the sum of every subset of them. The eight bits of a
candidate in a plane are a byte, which is the place of their sum in that table. So a plane costs
one lookup for each eight dimensions, and the planes' sums are shifted and added: the full score,
exact, without a multiplication for each component.

Anchors and candidates meet in blocks of bounded size, and every block keeps only what can still be
among an anchor's best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .tables import materialize

#: Anchors and candidates of a block.
ANCHORS, CANDIDATES = 512, 8192
#: Candidates scored at once, so that the running sums stay in the processor's cache.
STRIP = 256


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions, the sum of every subset of an anchor's components: (groups, 256, anchors)."""
    rows, dims = anchors.shape
    padded = np.zeros((rows, -(-dims // 8) * 8), anchors.dtype)
    padded[:, :dims] = anchors
    sums = np.zeros((padded.shape[1] // 8, 256, rows), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit: 2 << bit] = sums[:, : 1 << bit] + padded[:, bit::8].T[:, None]
    return sums


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Non-negative integers as bytes, each with the same bit of eight dimensions: (planes, groups, rows)."""
    planes = int(values.max(initial=0)).bit_length()
    return np.stack([np.packbits((values >> k & 1).astype(np.uint8), axis=1, bitorder="little").T for k in range(planes)]) if planes else np.zeros((0, 0, len(values)), np.uint8)


def scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner product of each candidate (row) with each anchor (column), for integer components."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(candidates), len(anchors)), np.int64)
    largest = max(abs(int(x)) for part in (anchors, candidates) for x in (part.min(), part.max()))
    kind = np.int32 if 4 * anchors.shape[1] * largest * largest < 2**31 else np.int64
    lowest = candidates.min()
    sums, planes = subset_sums(anchors.astype(kind)), bit_planes(candidates - lowest)
    out = np.zeros((len(candidates), len(anchors)), kind)
    for start in range(0, len(out), STRIP):
        part = out[start: start + STRIP]
        for plane in planes[::-1]:
            part += part  # one shift for each plane that is still to come
            for table, places in zip(sums, plane):
                part += table[places[start: start + STRIP]]
    return out + (anchors.sum(axis=1) * lowest).astype(kind)


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    rows = column.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy()) if len(rows) else np.zeros(0, np.int64)
    out = np.zeros((len(rows), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def _block(left: pa.Table, right: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Candidates by id, their scores with all anchors (a row each), and whether the labels are equal."""
    right = right.sort_by([("id", "ascending"), ("row", "ascending")])
    dims = max(np.diff(x.combine_chunks().offsets.to_numpy()).max(initial=0) for x in (left["vector"], right["vector"]))
    found = scores(_matrix(left["vector"], dims), _matrix(right["vector"], dims)).T
    return right, found, left["label"].to_numpy()[:, None] == right["label"].to_numpy()


def _first(found: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` largest allowed scores in each row; of equal ones the first columns."""
    lowest = np.iinfo(found.dtype).min
    left, rows, columns = np.where(allowed, found, lowest), [], []
    for _ in range(min(count, left.shape[1])):
        best = left.argmax(axis=1)
        some = np.flatnonzero(left[np.arange(len(left)), best] > lowest)
        rows.append(some)
        columns.append(best[some])
        left[some, best[some]] = lowest
    return np.concatenate(rows or [np.zeros(0, int)]), np.concatenate(columns or [np.zeros(0, int)])


def hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100, scale: int = 256) -> DataFrame:
    """Rows that score nearly as high as an anchor's own kind: ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product with the
    anchor, exact while it stays below 2^61. Higher scores come first, of equal ones smaller ids. The
    rows for which ``anchor`` holds are the anchors. An anchor's positives are its first other rows of the same
    label; for each, the negatives are the first rows of other labels whose score is between
    ``least_percent`` and ``most_percent`` of the positive's. All rows are scored.

    A row with a null id, label or vector, or with a component that is null or not finite, takes no part.
    Missing components at the end of a shorter vector count as 0. Rows that repeat an id are rows of
    their own. An empty table, or one without anchors, gives no rows; other columns are ignored.
    """
    whole = F.transform(F.col("vector"), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    source = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), anchor.alias("anchor"))
    usable = source.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = materialize(usable.select(F.monotonically_increasing_id().alias("row"), "id", F.xxhash64("label").alias("label"), whole.alias("vector"), F.coalesce("anchor", F.lit(False)).alias("anchor")), "vectors")
    sizes = rows.agg(F.count("*").alias("all"), F.count_if("anchor").alias("anchors")).first()
    groups, chunks = -(-sizes.anchors // ANCHORS) or 1, -(-sizes["all"] // CANDIDATES) or 1
    integer = rows.schema["id"].dataType.simpleString()

    # Every group of anchors meets every chunk of rows once. Numbers, not ids, deal them out evenly.
    number = F.xxhash64("row")
    anchors = rows.where("anchor").withColumn("group", F.pmod(number, F.lit(groups)).cast("int")).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    every = rows.withColumn("chunk", F.pmod(number, F.lit(chunks)).cast("int")).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def near(left: pa.Table, right: pa.Table) -> pa.Table:
        right, found, same = _block(left, right)
        other = left["row"].to_numpy()[:, None] != right["row"].to_numpy()
        at, place = _first(found, same & other, positives)
        return pa.table({"anchor": left["row"].take(at), "positive": right["row"].take(place), "positive_id": right["id"].take(place), "score": found[at, place].astype(np.int64)})

    best = W.partitionBy("anchor").orderBy(F.desc("score"), "positive_id", "positive")
    nearest = (anchors.groupBy("group", "chunk").cogroup(every.groupBy("group", "chunk")).applyInArrow(near, f"anchor long, positive long, positive_id {integer}, score long")
               .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives))
    kin = materialize(nearest.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "positive", "positive_id", "score"))).alias("positives")), "positives")
    asked = anchors.join(kin.withColumnRenamed("anchor", "row"), "row").select("group", "chunk", "row", "id", "label", "vector", F.col("positives.place").alias("places"), F.col("positives.positive_id").alias("positive_ids"), F.col("positives.score").alias("limits"))

    def hard(left: pa.Table, right: pa.Table) -> pa.Table:
        right, found, same = _block(left, right)
        limits = _matrix(left["limits"], positives)
        known = _matrix(left["places"], positives) > 0
        parts = []
        for place in range(positives):
            limit = limits[:, place, None]
            allowed = ~same & known[:, place, None] & (100 * found.astype(np.int64) <= most_percent * limit) & (100 * found.astype(np.int64) >= least_percent * limit)
            at, where = _first(found, allowed, negatives)
            ids = left["positive_ids"].combine_chunks()
            of = ids.flatten().take(pa.array(ids.offsets.to_numpy()[at] - ids.offsets.to_numpy()[0] + place))
            parts.append(pa.table({"anchor": left["row"].take(at), "anchor_id": left["id"].take(at), "place": pa.array(np.full(len(at), place + 1), pa.int32()), "positive_id": of,
                                   "negative": right["row"].take(where), "negative_id": right["id"].take(where), "positive_score": limits[at, place], "negative_score": found[at, where].astype(np.int64)}))
        return pa.concat_tables(parts)

    schema = f"anchor long, anchor_id {integer}, place int, positive_id {integer}, negative long, negative_id {integer}, positive_score long, negative_score long"
    first = W.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id", "negative")
    return (asked.toDF(*asked.columns).groupBy("group", "chunk").cogroup(every.groupBy("group", "chunk")).applyInArrow(hard, schema)
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
