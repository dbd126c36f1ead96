"""Shared steps of the batch jobs: input tables, lexicon, training rows and model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dedup, model, text
from ..session import apply_defaults, run_dir
from ..sources import corpus, lexicon
from ..sources.tables import read_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, base, name)


def lexicon_of(spark: SparkSession, base: str) -> lexicon.Lexicon:
    return lexicon.lexicon_from(table(spark, base, "word_lists"))


def parsed_corpus(spark: SparkSession, base: str) -> DataFrame:
    """The labelled corpus, dealt out to all cores: Spark would merge partitions whose number isn't named."""
    cores = spark.sparkContext.defaultParallelism
    return corpus.parse_labeled_corpus(table(spark, base, "corpus_lines").repartition(cores, "line_no"))


def filtered_corpus(spark: SparkSession, base: str) -> DataFrame:
    return text.filter_corpus(text.clean_corpus(parsed_corpus(spark, base)))


def training_rows(spark: SparkSession, base: str, lex: lexicon.Lexicon | None = None) -> DataFrame:
    """Cleaned, filtered, segmented corpus rows with at least two tokens."""
    lex = lex or lexicon_of(spark, base)
    return text.training_rows(filtered_corpus(spark, base), lex)


def fit_corpus_model(spark: SparkSession, base: str, lex: lexicon.Lexicon | None = None, rows: DataFrame | None = None) -> PipelineModel:
    """The polarity model fitted on every training row of the corpus; ``rows`` are these if a job holds them already."""
    if rows is None:
        return model.fit_polarity_model(training_rows(spark, base, lex))
    return model.fit_polarity_model(rows, keep=False)


def comments(spark: SparkSession, base: str, columns=None) -> DataFrame:
    """First record of every comment per topic, carrying only ``columns``.

    Catalyst cannot prune fields inside the ``min_by`` struct, so callers name
    the columns they need and the dedup shuffle moves nothing more.
    """
    feed = table(spark, base, "comment_feed")
    if columns is None:
        return dedup.dedup_comments(feed)
    cols = list(dict.fromkeys(dedup.COMMENT_KEY + ["seq"] + list(columns)))
    return dedup.first_per_key(feed, dedup.COMMENT_KEY, cols)


def scored_comments(spark: SparkSession, base: str, lex: lexicon.Lexicon | None = None,
                    fitted: PipelineModel | None = None) -> DataFrame:
    """Deduplicated comments with tokens and polarity scores."""
    lex = lex or lexicon_of(spark, base)
    fitted = fitted or fit_corpus_model(spark, base, lex)
    toks = comments(spark, base, ["created_at", "text"]).withColumn("tokens", text.content_tokens("text", lex))
    return model.score(toks, fitted)


def users(spark: SparkSession, base: str) -> DataFrame:
    return dedup.upsert_users(table(spark, base, "profile_feed"))


def posts(spark: SparkSession, base: str) -> DataFrame:
    return dedup.upsert_articles(table(spark, base, "post_feed"))


def write_table(df: DataFrame, path: str, sort_by=None) -> DataFrame:
    """Write ``df`` as Parquet at a new path and return it read back (lineage cut)."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def out_dir(spark: SparkSession, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else run_dir(spark, job)


def ordered(df: DataFrame, *cols) -> DataFrame:
    return df.orderBy(*[F.col(c) for c in cols])
