"""Tables that micro-batches add to, laid out so that one topic is read without the others.

Every batch writes what it changes as its own part, in a folder for each topic. Each ``FOLD``
batches, the parts since the last fold are merged with it into a new one. So the work of a batch follows the batch, a
reader opens one fold and at most ``FOLD`` parts, and a replayed batch writes the same part again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches between folds.
FOLD = 20


class TopicTable:
    """A table with a ``topic_id`` column below ``path``.

    ``merge`` makes the table's rows of any of its rows: it must give the same result whether
    it is applied at once or to rows that are merged in part. Without it, rows are only added.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame] | None = None, fold: int = FOLD):
        self.spark, self.path, self.schema, self.merge, self.fold = spark, path.rstrip("/"), schema, merge or (lambda rows: rows), fold

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store what batch ``batch_id`` adds, and return it as stored."""
        self._store(rows, f"kind=part/batch={batch_id}")
        if batch_id and batch_id % self.fold == 0:
            self._store(self.read(upto=batch_id), f"kind=fold/batch={batch_id}")
        return self._load([f"kind=part/batch={batch_id}"])

    def read(self, topic: int | None = None, upto: int | None = None) -> DataFrame:
        """All rows, or those of one topic: Spark then opens that topic's folders only.

        With ``upto``, the table as it was after that batch, made without its fold.
        """
        folds = [k for k in self._complete("fold") if upto is None or k < upto]
        start = max(folds, default=-1)
        parts = [f"kind=part/batch={k}" for k in self._complete("part") if k > start and (upto is None or k <= upto)]
        rows = self._load([f"kind=fold/batch={start}"] * (start >= 0) + parts)
        return self.merge(rows if topic is None else rows.where(F.col("topic_id") == topic))

    def _store(self, rows: DataFrame, name: str) -> None:
        rows.repartition("topic_id").write.mode("overwrite").partitionBy("topic_id").parquet(f"{self.path}/{name}")

    def _load(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*(f"{self.path}/{name}" for name in names)).select(*(x.split()[0] for x in self.schema.split(", ")))

    def _complete(self, kind: str) -> list[int]:
        """Numbers of the parts or folds that were written to their end."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        found = hadoop(f"{self.path}/kind={kind}/batch=*/_SUCCESS")
        files = found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
        return sorted(int(x.getPath().getParent().getName().partition("=")[2]) for x in files or [])
