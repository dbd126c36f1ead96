"""Polarity jobs: scoring, hourly counts, trends and the scored archive.

Each job takes a Spark session and the folder holding the input tables.
Jobs with a stored result also take ``out`` (a new folder); by default they
write below the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import status_url
from ..operators import dedup, metrics, model, text
from . import common


def score_comments(spark: SparkSession, base: str) -> DataFrame:
    """Every deduplicated comment scored by the corpus model."""
    return common.scored_comments(spark, base).select(
        "topic_id", "comment_id", "p1", "margin", "prediction", "polarity")


def polarity_counts(spark: SparkSession, base: str) -> DataFrame:
    return metrics.polarity_counts(common.scored_comments(spark, base))


def hourly_polarity(spark: SparkSession, base: str) -> DataFrame:
    """Negative, positive and neutral comments per topic and hour (the flagship result)."""
    return metrics.hourly_polarity(common.scored_comments(spark, base))


def recent_trend(spark: SparkSession, base: str) -> DataFrame:
    return metrics.recent_trend(hourly_polarity(spark, base))


def trend_long(spark: SparkSession, base: str) -> DataFrame:
    return metrics.trend_long(recent_trend(spark, base))


def chart_series(spark: SparkSession, base: str) -> DataFrame:
    return metrics.chart_series(recent_trend(spark, base))


def write_hourly_capped(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store only each topic's latest 100 non-empty hours."""
    path = common.out_dir(spark, "hourly_capped", out)
    capped = metrics.capped_hourly(hourly_polarity(spark, base))
    return common.write_table(capped.repartition("topic_id"), path, sort_by=["topic_id", "hour"])


def scored_archive(spark: SparkSession, base: str, lex=None, fitted=None) -> DataFrame:
    """Latest record of every comment with tokens, permalink and scores."""
    lex = lex or common.lexicon_of(spark, base)
    fitted = fitted or common.fit_corpus_model(spark, base, lex)
    latest = dedup.latest_comments(common.table(spark, base, "comment_feed"))
    scored = model.score(latest.withColumn("tokens", text.content_tokens("text", lex)), fitted)
    return scored.select(
        "topic_id", "comment_id", "seq", "article_id", status_url("article_id").alias("article_url"),
        "created_at", "user_id", "user_name", "total_number", "like_count", "tokens",
        "prediction", "margin", "polarity")


def archived_tokens(spark: SparkSession, base: str, lex) -> DataFrame:
    """Tokens of every comment's latest record, all that a model needs to judge the archive."""
    latest = dedup.last_per_key(common.table(spark, base, "comment_feed"), dedup.COMMENT_KEY, [*dedup.COMMENT_KEY, "text"])
    return latest.select(*dedup.COMMENT_KEY, text.content_tokens("text", lex).alias("tokens"))


def upsert_scored(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the scored archive keyed by topic and comment."""
    path = common.out_dir(spark, "scored_archive", out)
    archive = scored_archive(spark, base)
    return common.write_table(archive.repartition("topic_id", "comment_id"), path,
                              sort_by=["topic_id", "comment_id"])


def segmented_text(spark: SparkSession, base: str) -> DataFrame:
    """Archived tokens as one space-separated string."""
    return scored_archive(spark, base).select(
        "topic_id", "comment_id", F.array_join("tokens", " ").alias("segmented"))


def words_by_polarity(spark: SparkSession, base: str) -> DataFrame:
    """What a topic is criticised and praised for: its words by the polarity of their comments.

    The words are those of the word cloud, from the raw text; the polarity comes from cleaned text.
    """
    lex = common.lexicon_of(spark, base)
    scored = common.scored_comments(spark, base, lex)
    return metrics.words_by_polarity(scored.withColumn("tokens", text.cloud_tokens("text", lex)))


def topic_activity_by_article(spark: SparkSession, base: str) -> DataFrame:
    """Comments of each post by topic and hour, and its part of the topic's negative ones in that hour."""
    lex = common.lexicon_of(spark, base)
    rows = common.comments(spark, base, ["created_at", "text", "article_id"]).where("created_at IS NOT NULL")
    scored = model.score(rows.withColumn("tokens", text.content_tokens("text", lex)), common.fit_corpus_model(spark, base, lex))
    counts = (scored.groupBy("topic_id", "article_id", F.date_trunc("hour", "created_at").alias("hour"))
              .agg(F.count("*").alias("comments"), F.count_if(F.col("polarity") == 0).alias("negative")))
    total = F.sum("negative").over(Window.partitionBy("topic_id", "hour"))
    return counts.withColumn("negative_part", F.try_divide("negative", total))
