"""Input tables and written intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir
from ..sources.tables import table_path


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the folder ``base``, with the columns that the file has."""
    return spark.read.parquet(table_path(base, name))


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread of shared files, never a rerun of
    all steps before.
    """
    path = run_dir(df.sparkSession, f"llm-{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
