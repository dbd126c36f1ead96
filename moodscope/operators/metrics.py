"""Dashboard metrics: hourly polarity, trends, word clouds, audience mix, rankings.

Aggregations are hash aggregates with map-side partial aggregation, so a hot
topic costs one partial row per map partition. Per-topic top-k uses
``row_number`` with a constant limit, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle: each partition ships at most k rows
per topic, however large the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import computed_once, gender_label, hour_label, hour_of

TREND_HOURS = 12
TOP_FOLLOWERS = 10
STORED_HOURS = 100


def polarity_counts(scored: DataFrame) -> DataFrame:
    """Comments per (topic, event hour, polarity); comments without a time are left out."""
    return (
        scored.where(F.col("created_at").isNotNull())
        .groupBy("topic_id", hour_of("created_at").alias("hour"), F.col("polarity").cast("int").alias("polarity"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def hourly_polarity(scored: DataFrame) -> DataFrame:
    """One row per non-empty (topic, hour) with negative / positive / neutral counts."""
    return (
        scored.where(F.col("created_at").isNotNull())
        .groupBy("topic_id", hour_of("created_at").alias("hour"))
        .agg(F.count_if(F.col("polarity") == 0).alias("negative"),
             F.count_if(F.col("polarity") == 1).alias("positive"),
             F.count_if(F.col("polarity") == 2).alias("neutral"))
    )


def hourly_from_counts(counts: DataFrame) -> DataFrame:
    """Pivot (topic, hour, polarity, n) rows into one row per topic-hour; missing classes are 0."""
    return counts.groupBy("topic_id", "hour").agg(
        F.sum(F.when(F.col("polarity") == 0, F.col("n")).otherwise(0)).cast("long").alias("negative"),
        F.sum(F.when(F.col("polarity") == 1, F.col("n")).otherwise(0)).cast("long").alias("positive"),
        F.sum(F.when(F.col("polarity") == 2, F.col("n")).otherwise(0)).cast("long").alias("neutral"),
    )


def latest_hours(hourly: DataFrame, n: int) -> DataFrame:
    """Each topic's ``n`` latest non-empty hours, with ``position`` 1 = oldest."""
    newest_first = Window.partitionBy("topic_id").orderBy(F.desc("hour"))
    kept = hourly.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= n)
    oldest_first = Window.partitionBy("topic_id").orderBy("hour")
    return kept.drop("_rn").withColumn("position", F.row_number().over(oldest_first))


def recent_trend(hourly: DataFrame, n: int = TREND_HOURS, scale: int = 1) -> DataFrame:
    """The latest ``n`` non-empty hours per topic, oldest first; gaps are not filled."""
    trend = latest_hours(hourly, n)
    return trend.select(
        "topic_id", "hour", F.col("position").cast("int"),
        *[(F.col(c) * scale).cast("long").alias(c) for c in ("negative", "positive", "neutral")],
    )


def capped_hourly(hourly: DataFrame, keep: int = STORED_HOURS) -> DataFrame:
    """Only each topic's latest ``keep`` non-empty hours."""
    return latest_hours(hourly, keep).select("topic_id", "hour", "negative", "positive", "neutral")


def trend_long(trend: DataFrame) -> DataFrame:
    """Three rows per trend row: series '1' negative, '2' positive, '3' neutral."""
    wide = trend.select("topic_id", hour_label("hour").alias("x"),
                        F.col("negative").alias("1"), F.col("positive").alias("2"), F.col("neutral").alias("3"))
    return wide.unpivot(["topic_id", "x"], ["1", "2", "3"], "s", "y").select(
        "topic_id", "x", "s", F.col("y").cast("long"))


def chart_series(trend: DataFrame) -> DataFrame:
    """Per topic, parallel arrays of hour labels and the three counts, in hour order.

    Each topic holds at most the trend length, so the per-topic list is bounded.
    """
    points = F.sort_array(F.collect_list(F.struct("hour", "negative", "positive", "neutral")))
    grouped = trend.groupBy("topic_id").agg(points.alias("p"))
    return grouped.select(
        "topic_id",
        F.transform("p", lambda e: F.date_format(e["hour"], "yyyy-MM-dd HH")).alias("x"),
        F.transform("p", lambda e: e["negative"]).alias("y1"),
        F.transform("p", lambda e: e["positive"]).alias("y2"),
        F.transform("p", lambda e: e["neutral"]).alias("y3"),
    )


def series_rows(chart: DataFrame) -> DataFrame:
    """Inverse of ``chart_series``: back to one row per point."""
    return chart.select("topic_id", F.inline(F.arrays_zip("x", "y1", "y2", "y3")))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each word per topic; repeats count; no cut-off."""
    return (
        tokens.select("topic_id", computed_once("tokens").alias("tokens"))
        .select("topic_id", F.explode("tokens").alias("word"))
        .groupBy("topic_id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def words_by_polarity(scored: DataFrame) -> DataFrame:
    """Occurrences of each word per topic in negative, positive and neutral comments; repeats count."""
    return (
        scored.select("topic_id", "polarity", computed_once("tokens").alias("tokens"))
        .select("topic_id", "polarity", F.explode("tokens").alias("word"))
        .groupBy("topic_id", "word")
        .agg(F.count_if(F.col("polarity") == 0).alias("negative"),
             F.count_if(F.col("polarity") == 1).alias("positive"),
             F.count_if(F.col("polarity") == 2).alias("neutral"))
    )


def post_growth(posts: DataFrame) -> DataFrame:
    """What each record of a post gained over the record before it.

    Copies of a record follow it in ``seq`` order, so one window both drops them
    and finds the record before.
    """
    counts = {"likes_gain": "attitudes_count", "comments_gain": "comments_count", "reposts_gain": "reposts_count"}
    order = Window.partitionBy("topic_id", "article_id").orderBy("seq")
    before = F.lag(F.struct("seq", "ingested_at", *counts.values())).over(order)
    micros = F.unix_micros("ingested_at") - F.unix_micros("before.ingested_at")
    return (
        posts.select("topic_id", "article_id", "seq", "ingested_at", *counts.values(), before.alias("before"))
        .where("seq > before.seq")
        .select("topic_id", "article_id", "seq", (micros / 3.6e9).alias("hours"),
                *[(F.col(c) - F.col(f"before.{c}")).alias(gain) for gain, c in counts.items()])
    )


def with_gender(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Each comment with its commenter's gender in the same topic; comments without a profile stay."""
    profiles = users.select("topic_id", "user_id", F.col("gender").alias("gender_code"))
    return (
        comments.select("topic_id", "comment_id", "user_id")
        .join(profiles, ["topic_id", "user_id"], "left")
        .select("topic_id", "comment_id", "user_id", "gender_code", gender_label("gender_code").alias("gender"))
    )


def gender_counts(enriched: DataFrame) -> DataFrame:
    """Comments (not people) per topic and gender label."""
    return enriched.groupBy("topic_id", "gender").agg(F.count(F.lit(1)).alias("n"))


def gender_share(counts: DataFrame) -> DataFrame:
    """Each gender's percentage of its topic (at most three rows per topic)."""
    totals = counts.groupBy("topic_id").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "topic_id").select(
        "topic_id", "gender", "n", (F.lit(100.0) * F.col("n") / F.col("_total")).alias("share"))


def top_followers(users: DataFrame, k: int = TOP_FOLLOWERS) -> DataFrame:
    """The ``k`` most-followed users per topic; ties by lower user id."""
    order = Window.partitionBy("topic_id").orderBy(F.desc("followers_count"), F.asc("user_id"))
    ranked = (
        users.where(F.col("followers_count").isNotNull())
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
    )
    return ranked.select("topic_id", F.col("rank").cast("int"), "user_id", "screen_name", "followers_count")


def follower_chart(ranking: DataFrame) -> DataFrame:
    """Per topic, names and follower counts in rank order (bounded by k)."""
    points = F.sort_array(F.collect_list(F.struct("rank", "screen_name", "followers_count")))
    grouped = ranking.groupBy("topic_id").agg(points.alias("p"))
    return grouped.select(
        "topic_id",
        F.transform("p", lambda e: e["screen_name"]).alias("x"),
        F.transform("p", lambda e: e["followers_count"]).alias("y"),
    )


def top_word(counts: DataFrame) -> DataFrame:
    """Per topic, the word with the largest count; ties go to the smallest word."""
    # Smallest (-n, word) is the largest count, then the smallest word; one partial aggregate.
    return counts.groupBy("topic_id").agg(
        F.min_by(F.col("word"), F.struct(F.negative(F.col("n")), F.col("word"))).alias("top_word"))


def topic_dashboard(topics: DataFrame, comments: DataFrame, genders: DataFrame, trend: DataFrame,
                    hourly: DataFrame, words: DataFrame, ranking: DataFrame) -> DataFrame:
    """One summary row per registered topic; topics without data show zeros and nulls.

    Every input is first reduced to one row per topic, so the final joins are
    between topic-sized tables.
    """
    volume = comments.groupBy("topic_id").agg(F.count(F.lit(1)).alias("comments"))
    mix = genders.groupBy("topic_id").agg(
        *[F.sum(F.when(F.col("gender") == g, F.col("n")).otherwise(0)).alias(g) for g in ("male", "female", "other")])
    recent = trend.groupBy("topic_id").agg(*[F.sum(c).alias(c) for c in ("negative", "positive", "neutral")])
    last = hourly.groupBy("topic_id").agg(F.max("hour").alias("last_hour"))
    best_word = top_word(words)
    top_user = ranking.where(F.col("rank") == 1).select("topic_id", F.col("user_id").alias("top_user_id"))
    out = topics.select("topic_id", "name")
    for part in (volume, mix, recent, last, best_word, top_user):
        out = out.join(part, "topic_id", "left")
    zeros = ["comments", "male", "female", "other", "negative", "positive", "neutral"]
    return out.select(
        "topic_id", "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zeros],
        "last_hour", "top_word", "top_user_id",
    )
