"""Audience and content jobs: word clouds, gender mix, follower rankings, topic summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_unicode
from ..operators import dedup, metrics, text
from . import common


def list_topics(spark: SparkSession, base: str) -> DataFrame:
    """Registered topics with trimmed names and their keyword lists."""
    topics = common.table(spark, base, "topics")
    keywords = F.filter(F.split(F.coalesce(F.col("words"), F.lit("")), r"(?U)\s+"), lambda w: w != "")
    return topics.select("topic_id", trim_unicode("name").alias("name"), keywords.alias("keywords"), "created_on")


def dedup_comments(spark: SparkSession, base: str) -> DataFrame:
    return dedup.dedup_comments(common.table(spark, base, "comment_feed"))


def dedup_users(spark: SparkSession, base: str) -> DataFrame:
    return dedup.dedup_users(common.table(spark, base, "profile_feed"))


def dedup_articles(spark: SparkSession, base: str) -> DataFrame:
    return dedup.dedup_articles(common.table(spark, base, "post_feed"))


def upsert_users(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the latest profile per topic and user, keyed by topic and user."""
    path = common.out_dir(spark, "users", out)
    latest = common.users(spark, base)
    return common.write_table(latest.repartition("topic_id", "user_id"), path, sort_by=["topic_id", "user_id"])


def upsert_articles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the latest record per topic and post, keyed by topic and post."""
    path = common.out_dir(spark, "posts", out)
    latest = common.posts(spark, base)
    return common.write_table(latest.repartition("topic_id", "article_id"), path,
                              sort_by=["topic_id", "article_id"])


def new_records(spark: SparkSession, base: str, cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    """Comments first accepted by the load at or after ``cutoff`` (UTC)."""
    feed = common.table(spark, base, "comment_feed")
    boundary = F.to_timestamp(F.lit(cutoff))
    earlier = feed.where(F.col("ingested_at") < boundary)
    batch = feed.where(F.col("ingested_at") >= boundary)
    return dedup.new_records(batch, earlier, dedup.COMMENT_KEY, dedup.COMMENT_COLUMNS)


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    lex = common.lexicon_of(spark, base)
    toks = common.comments(spark, base, ["text"]).select("topic_id", text.cloud_tokens("text", lex).alias("tokens"))
    return metrics.word_counts(toks)


def with_gender(spark: SparkSession, base: str) -> DataFrame:
    return metrics.with_gender(common.comments(spark, base, ["user_id"]), common.users(spark, base))


def gender_counts(spark: SparkSession, base: str) -> DataFrame:
    return metrics.gender_counts(with_gender(spark, base))


def gender_share(spark: SparkSession, base: str) -> DataFrame:
    return metrics.gender_share(gender_counts(spark, base))


def top_followers(spark: SparkSession, base: str) -> DataFrame:
    return metrics.top_followers(common.users(spark, base))


def follower_chart(spark: SparkSession, base: str) -> DataFrame:
    return metrics.follower_chart(top_followers(spark, base))


def topic_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """One row per topic: volume, audience mix, recent polarity, last hour, top word and account."""
    lex = common.lexicon_of(spark, base)
    fitted = common.fit_corpus_model(spark, base, lex)
    hourly = metrics.hourly_polarity(common.scored_comments(spark, base, lex, fitted))
    trend = metrics.recent_trend(hourly)
    comments = common.comments(spark, base, ["user_id"])
    genders = metrics.gender_counts(metrics.with_gender(comments, common.users(spark, base)))
    toks = common.comments(spark, base, ["text"]).select("topic_id", text.cloud_tokens("text", lex).alias("tokens"))
    words = metrics.word_counts(toks)
    ranking = metrics.top_followers(common.users(spark, base))
    return metrics.topic_dashboard(list_topics(spark, base), comments, genders, trend, hourly, words, ranking)


def post_growth(spark: SparkSession, base: str) -> DataFrame:
    """Likes, comments and reposts that each post gained from one crawl to the next."""
    return metrics.post_growth(common.table(spark, base, "post_feed"))


def user_cross_topic_reach(spark: SparkSession, base: str) -> DataFrame:
    """Comment counts by topic of every user who commented in two topics or more.

    Such accounts carry opinion from one topic to another. A comment counts once per topic,
    whatever was crawled again later.
    """
    counts = (common.comments(spark, base, ["user_id"]).where("user_id IS NOT NULL")
              .groupBy("user_id", "topic_id").agg(F.count("*").alias("comments")))
    reach = counts.groupBy("user_id").agg(F.count("*").alias("topics")).where("topics > 1")
    return counts.join(reach, "user_id").select("user_id", "topic_id", "comments", "topics")


# Reference SQL (DuckDB, over the input tables as views) for queries plain SQL can state exactly.

POST_GROWTH_SQL = """
WITH records AS (
  SELECT DISTINCT topic_id, article_id, seq, ingested_at, attitudes_count, comments_count, reposts_count FROM post_feed)
SELECT topic_id, article_id, seq, (epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER crawls)) / 3.6e9 AS hours,
       attitudes_count - lag(attitudes_count) OVER crawls AS likes_gain,
       comments_count - lag(comments_count) OVER crawls AS comments_gain,
       reposts_count - lag(reposts_count) OVER crawls AS reposts_gain
FROM records
WINDOW crawls AS (PARTITION BY topic_id, article_id ORDER BY seq)
QUALIFY lag(seq) OVER crawls IS NOT NULL
"""

DEDUP_COMMENTS_SQL = """
SELECT topic_id, comment_id, seq, article_id, created_at, user_id, user_name, total_number, like_count, text
FROM comment_feed
QUALIFY row_number() OVER (PARTITION BY topic_id, comment_id ORDER BY seq) = 1
"""

DEDUP_USERS_SQL = """
SELECT topic_id, user_id, seq, screen_name, description, follow_count, followers_count, gender
FROM profile_feed
QUALIFY row_number() OVER (PARTITION BY topic_id, user_id ORDER BY seq) = 1
"""

DEDUP_ARTICLES_SQL = """
SELECT topic_id, article_id, seq, user_id, attitudes_count, article_created_at, comments_count,
       reposts_count, text, page_url, followers_count
FROM post_feed
QUALIFY row_number() OVER (PARTITION BY topic_id, article_id ORDER BY seq) = 1
"""

UPSERT_USERS_SQL = """
SELECT topic_id, user_id, seq, screen_name, description, follow_count, followers_count, gender
FROM profile_feed
QUALIFY row_number() OVER (PARTITION BY topic_id, user_id ORDER BY seq DESC) = 1
"""

UPSERT_ARTICLES_SQL = """
SELECT topic_id, article_id, seq, user_id, attitudes_count, article_created_at, comments_count,
       reposts_count, text, page_url, followers_count
FROM post_feed
QUALIFY row_number() OVER (PARTITION BY topic_id, article_id ORDER BY seq DESC) = 1
"""

NEW_RECORDS_SQL = """
WITH earlier AS (
  SELECT DISTINCT topic_id, comment_id FROM comment_feed
  WHERE ingested_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'),
later AS (
  SELECT * FROM comment_feed WHERE ingested_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00')
SELECT topic_id, comment_id, seq, article_id, created_at, user_id, user_name, total_number, like_count, text
FROM later ANTI JOIN earlier USING (topic_id, comment_id)
QUALIFY row_number() OVER (PARTITION BY topic_id, comment_id ORDER BY seq) = 1
"""

_LATEST_USERS = """
  SELECT topic_id, user_id, screen_name, followers_count, gender FROM profile_feed
  QUALIFY row_number() OVER (PARTITION BY topic_id, user_id ORDER BY seq DESC) = 1"""

_FIRST_COMMENTS = """
  SELECT topic_id, comment_id, user_id FROM comment_feed
  QUALIFY row_number() OVER (PARTITION BY topic_id, comment_id ORDER BY seq) = 1"""

WITH_GENDER_SQL = f"""
WITH users AS ({_LATEST_USERS}), comments AS ({_FIRST_COMMENTS})
SELECT c.topic_id, c.comment_id, c.user_id, u.gender AS gender_code,
       CASE WHEN u.gender = 'm' THEN 'male' WHEN u.gender = 'f' THEN 'female' ELSE 'other' END AS gender
FROM comments c LEFT JOIN users u ON u.topic_id = c.topic_id AND u.user_id = c.user_id
"""

GENDER_COUNTS_SQL = f"""
WITH g AS ({WITH_GENDER_SQL})
SELECT topic_id, gender, count(*)::BIGINT AS n FROM g GROUP BY ALL
"""

GENDER_SHARE_SQL = f"""
WITH c AS ({GENDER_COUNTS_SQL})
SELECT topic_id, gender, n, 100.0 * n / sum(n) OVER (PARTITION BY topic_id) AS share FROM c
"""

TOP_FOLLOWERS_SQL = f"""
WITH users AS ({_LATEST_USERS}),
ranked AS (
  SELECT topic_id, row_number() OVER (PARTITION BY topic_id ORDER BY followers_count DESC, user_id)::INTEGER AS rank,
         user_id, screen_name, followers_count
  FROM users WHERE followers_count IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 10
"""

FOLLOWER_CHART_SQL = f"""
WITH r AS ({TOP_FOLLOWERS_SQL})
SELECT topic_id, list(screen_name ORDER BY rank) AS x, list(followers_count ORDER BY rank) AS y
FROM r GROUP BY topic_id
"""

LIST_TOPICS_SQL = r"""
SELECT topic_id,
       regexp_replace(name, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS name,
       list_filter(regexp_split_to_array(coalesce(words, ''), '[\s\x{3000}\x{00A0}]+'), lambda x: x <> '') AS keywords,
       created_on
FROM topics
"""
