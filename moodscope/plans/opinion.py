"""Jobs that explain a topic's discussion, and publish what its page shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics, model, opinion, text
from ..session import run_dir
from . import audience, common, polarity


def opinion_leaders(spark: SparkSession, base: str) -> DataFrame:
    """The voices that each topic's discussion turns around, by who replies to whom."""
    return opinion.opinion_leaders(opinion.replies(common.comments(spark, base, ["user_name", "text"])))


def suggest_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The words that set each topic's comments apart, as search keywords; ``registered`` ones are in use already."""
    counts = common.write_table(audience.word_counts(spark, base), run_dir(spark, "suggest_keywords"))
    used = audience.list_topics(spark, base).select("topic_id", F.explode("keywords").alias("word")).select("topic_id", F.lower("word").alias("word"), F.lit(True).alias("used")).distinct()
    return opinion.marking_words(counts).join(used, ["topic_id", "word"], "left").select("topic_id", "rank", "word", "n", "score", F.coalesce("used", F.lit(False)).alias("registered"))


def opinion_turns(spark: SparkSession, base: str) -> DataFrame:
    """The day on which opinion on each topic turned, with the share of negative comments before and after."""
    return opinion.opinion_turns(polarity.hourly_polarity(spark, base))


def publish_topic_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store all that a topic's page charts, one row for each value, in a folder for each topic.

    ``topic_page`` reads one topic from there. Comments are deduplicated and segmented once for all charts.
    """
    path = common.out_dir(spark, "topic_pages", out)
    lex = common.lexicon_of(spark, base)
    rows = common.comments(spark, base, ["created_at", "user_id", "text"]).withColumn("tokens", text.content_tokens("text", lex))
    scored = model.score(rows, common.fit_corpus_model(spark, base, lex)).withColumn("tokens", text.cloud_tokens("text", lex))
    comments = common.write_table(scored.select("topic_id", "comment_id", "user_id", "created_at", "polarity", "tokens"), run_dir(spark, "page_comments"))
    users = common.users(spark, base)

    value = lambda panel, item, label, n: (F.lit(panel).alias("panel"), item.cast("string").alias("item"), label.cast("string").alias("label"), F.col(n).cast("long").alias("value"))
    hour = F.date_format("hour", "yyyy-MM-dd HH")
    trend = metrics.recent_trend(metrics.hourly_polarity(comments))
    series = F.explode(F.array(*[F.struct(*value(x, hour, hour, x)) for x in ("negative", "positive", "neutral")])).alias("of")
    genders = metrics.gender_counts(metrics.with_gender(comments.select("topic_id", "comment_id", "user_id"), users))
    pages = (trend.select("topic_id", series).select("topic_id", "of.*")
             .union(genders.select("topic_id", *value("gender", F.col("gender"), F.col("gender"), "n")))
             .union(metrics.word_counts(comments).select("topic_id", *value("words", F.col("word"), F.col("word"), "n")))
             .union(metrics.top_followers(users).select("topic_id", *value("followers", F.col("user_id"), F.col("screen_name"), "followers_count"))))
    pages.repartition("topic_id", "panel").write.partitionBy("topic_id").parquet(path)
    return _pages(spark, path)


def _pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("topic_id long, panel string, item string, label string, value long").parquet(path).select("topic_id", "panel", "item", "label", "value")


def topic_page(spark: SparkSession, path: str, topic_id: int) -> DataFrame:
    """The values of one topic's page, read from that topic's folder only."""
    return _pages(spark, path).where(F.col("topic_id") == topic_id)
