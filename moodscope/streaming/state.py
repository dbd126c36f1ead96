"""Keyed state kept as tables, one partition per micro-batch.

Plain Parquet cannot update rows in place, so each micro-batch writes its own
``batch_id=N`` partition, overwriting only that partition. Readers resolve
keys across partitions (latest batch or largest ``seq`` wins). A replayed
batch id recomputes from partitions ``< N`` and rewrites the same partition,
which makes replays and restarts idempotent; nothing is ever written into a
folder that is being read for the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import last_per_key
from ..sources.tables import read_if_present


class BatchTable:
    """A folder of per-batch partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def _read(self) -> DataFrame | None:
        return read_if_present(self.spark, self.path)

    def before(self, batch_id: int) -> DataFrame | None:
        """All rows written by batches earlier than ``batch_id`` (partition-pruned)."""
        df = self._read()
        return None if df is None else df.where(F.col("batch_id") < int(batch_id)).drop("batch_id")

    def upto(self, batch_id: int) -> DataFrame | None:
        df = self._read()
        return None if df is None else df.where(F.col("batch_id") <= int(batch_id)).drop("batch_id")

    def all(self) -> DataFrame | None:
        df = self._read()
        return None if df is None else df.drop("batch_id")

    def latest(self, keys) -> DataFrame | None:
        """Per key, the row of the latest batch."""
        df = self._read()
        if df is None:
            return None
        cols = [c for c in df.columns if c != "batch_id"]
        return last_per_key(df, list(keys), cols, order="batch_id")


def anti_join(batch: DataFrame, seen: DataFrame | None, keys) -> DataFrame:
    return batch if seen is None else batch.join(seen.select(*keys).distinct(), list(keys), "left_anti")


def read_switch(spark: SparkSession, path: str | None, default: bool = True) -> bool:
    """The alert switch: a one-column ``enabled`` table read at every batch; default when absent."""
    if not path:
        return default
    switch = read_if_present(spark, path)
    row = None if switch is None else switch.select("enabled").first()
    return default if row is None or row[0] is None else bool(row[0])


def set_switch(spark: SparkSession, path: str, enabled: bool) -> None:
    spark.createDataFrame([(bool(enabled),)], "enabled boolean").write.mode("overwrite").parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop (restartable from the checkpoint)."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
