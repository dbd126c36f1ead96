"""A table of fixed size that tells which hashes certainly don't occur in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a table: 2 MB. A full one lets absent hashes pass, so it may only spare work.
BITS = 1 << 24


def bit_table(rows: DataFrame, column: str) -> np.ndarray:
    """A bit for each value of a column of 64-bit hashes; so the driver gets ``BITS`` / 64 rows at most."""
    slot = F.pmod(F.col(column), F.lit(BITS))  # a power of two: the same for signed and unsigned hashes
    masks = rows.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("place")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")).toPandas()
    table = np.zeros(BITS // 64, np.int64)
    table[masks["place"].to_numpy(np.int64)] = masks["bits"]
    return table.view(np.uint8)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned hashes may be among the table's."""
    slots = hashes % np.uint64(BITS)
    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
