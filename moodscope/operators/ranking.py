"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir


def spread_ranks(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank``, their place in their ``group`` by ``order``, from 1.

    Rows are dealt to parts by ranges of group and order, so that several tasks share a large group.
    A row's rank is its place in its part plus the group's rows in earlier parts. The parts are
    written first, as a repeated task could deal rows differently.
    """
    path = run_dir(rows.sparkSession, "ranks")
    dealt = rows.repartitionByRange(F.col(group), *order).withColumn("_part", F.spark_partition_id())
    dealt.write.parquet(path)
    stored = rows.sparkSession.read.schema(dealt.schema).parquet(path)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy(group, "_part").agg(F.count("*").alias("_n")).select(group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return stored.withColumn("_place", place).join(sizes, [group, "_part"]).withColumn("rank", (F.col("_before") + F.col("_place")).cast("int")).drop("_part", "_place", "_before")
