"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows ``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node reachable. Two steps alternate until nothing changes:
    every node's larger neighbours move to its smallest neighbour, then its smaller ones do.
    Each step keeps at most one edge for each edge before it and the number of rounds grows
    with the logarithm of the longest chain, so neither hubs nor chains are a problem. Loops
    and edges with a null end are dropped; an empty edge list gives an empty result.
    """
    pairs = materialize(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct(),
        "components",
    )
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now[0] == 0 or now == state:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        moved = large.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = materialize(moved.union(lowest).distinct(), "components")
