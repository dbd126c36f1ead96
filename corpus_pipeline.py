"""Prepare the ``documents`` table for training: five stages, each on what the one before kept.

Every stage is a function of the session, its input documents and the folder of tables. All but
the last return documents; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm import bpe, decontamination, language_id, near_duplicates, secret_scan
from moodscope.llm.tables import materialize, read


#: Number of a row within a stage. Ids can't tell rows apart: they may be missing, repeated or shared by different texts.
ROW = "row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, a hash of its file and its place there.

    Every read gives a row the same number, so no numbered copy is needed. Rows that come from no file are written to one first.
    """
    try:
        return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(ROW))
    except AnalysisException:
        return _numbered(materialize(docs, "pipeline-rows"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Numbered ``docs`` but for the rows in ``rejected``, without the numbers.

    The few rejected numbers are written first: Spark then knows their size, and broadcasts them instead of moving all texts.
    """
    return docs.join(materialize(rejected.select(ROW).distinct(), "pipeline-rejected"), ROW, "left_anti").drop(ROW)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: no text, no letters, or a language that was not learned.

    If no document is labelled, there is nothing to judge by, and all stay.
    """
    filters = language_id.learn(docs.where(~language_id.held_out()))
    if not filters.languages:
        return docs
    docs = _numbered(docs)
    return _without(docs, language_id.identify(docs, filters, id_col=ROW).where("score = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: of those with the smallest id, the first."""
    docs = _numbered(docs)
    groups = near_duplicates.near_duplicates(docs, id_col=ROW).join(docs.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = groups.groupBy("component").agg(first.alias("first")).select(f"first.{ROW}")
    return _without(docs, groups.join(kept, ROW, "left_anti"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    docs = _numbered(docs)
    return _without(docs, decontamination.find_leaks(docs, read(spark, sf_dir, "benchmark"), id_col=ROW))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of each secret; every document stays, and ``n_chars`` follows the new text."""
    found = secret_scan.find_secrets(docs, secret_scan.learn_ratios(secret_scan.labelled_samples(docs)), out="secrets_found")
    clean = secret_scan.redact(found, secrets="secrets_found")
    length = F.when(F.size("secrets_found") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode_texts(docs, bpe.word_vocabulary())


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
