"""What a discussion turns on: its leading voices, the words that mark it, and the day opinion changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir

#: Part of a name's score that it hands on to those it replies to.
DAMPING = 0.85
#: Scores are complete once no name gains more than this part of its own score in a step.
PRECISION = 1e-5
KEYWORDS = 10
TIE = 1e-9


def replies(comments: DataFrame) -> DataFrame:
    """Rows ``(topic_id, sender, name, replies)``: how often one name replied to another.

    A reply opens with the name that it answers. Comments without an author, and replies to oneself, don't count.
    """
    to = F.regexp_extract("text", r"^回复@([^:]+):", 1)
    return (comments.select("topic_id", F.col("user_name").alias("sender"), to.alias("name")).where("name != '' AND sender != name")
            .groupBy("topic_id", "sender", "name").agg(F.count("*").alias("replies")))


def opinion_leaders(links: DataFrame) -> DataFrame:
    """Rows ``(topic_id, name, replies, repliers, score)`` from the links that ``replies`` gives.

    A name scores high if names that score high reply to it; a topic's scores add up to 1. Every
    name starts with the same score and hands part of it on, step by step. Each step works only on names that still
    gain something, and is written, so that a lost executor never costs the steps before. Names that reply to none hand
    nothing on: scaling to a sum of 1 has the same effect as dealing their part to all.
    """
    spark, path = links.sparkSession, run_dir(links.sparkSession, "opinion_leaders")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    links = stored(links, "links")
    sent = links.groupBy("topic_id", "sender").agg(F.sum("replies").alias("sent"))
    shares = stored(links.join(sent, ["topic_id", "sender"]).select("topic_id", "sender", "name", (DAMPING * F.col("replies") / F.col("sent")).alias("share")), "shares")
    gains = [stored(shares.groupBy("topic_id", "name").agg(F.sum("share").alias("gain")), "gains/step=1")]
    while (gains[-1].agg(F.max("gain")).first()[0] or 0) > PRECISION:
        before = gains[-1].select("topic_id", F.col("name").alias("sender"), "gain")
        step = shares.join(before, ["topic_id", "sender"]).groupBy("topic_id", "name").agg(F.sum(F.col("share") * F.col("gain")).alias("gain"))
        gains.append(stored(step, f"gains/step={len(gains) + 1}"))
    gained = spark.read.schema(gains[0].schema).parquet(f"{path}/gains").groupBy("topic_id", "name").agg(F.sum("gain").alias("gain"))
    got = links.groupBy("topic_id", "name").agg(F.sum("replies").alias("replies"), F.count("*").alias("repliers"))
    names = links.select("topic_id", F.col("sender").alias("name")).union(links.select("topic_id", "name")).distinct()
    rows = names.join(got, ["topic_id", "name"], "left").join(gained, ["topic_id", "name"], "left").fillna(0, ["replies", "repliers", "gain"])
    total = rows.groupBy("topic_id").agg(F.sum(1 + F.col("gain")).alias("total"))
    return rows.join(total, "topic_id").select("topic_id", "name", "replies", "repliers", ((1 + F.col("gain")) / F.col("total")).alias("score"))


def marking_words(counts: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words of each topic that are most clearly more frequent there than elsewhere.

    ``counts`` has ``(topic_id, word, n)``. The score is the log-likelihood ratio of a word's
    frequency inside and outside the topic; ties go to the smaller word. A single topic has none.
    """
    topics = counts.groupBy("topic_id").agg(F.sum("n").alias("in_topic"))
    everywhere = counts.groupBy("word").agg(F.sum("n").alias("of_word"))
    whole = topics.agg(F.sum("in_topic").alias("whole"))
    n, topic, word, total = (F.col(x) for x in ("n", "in_topic", "of_word", "whole"))
    exact = lambda x: x.cast("decimal(19,0)")  # products of two counts may pass 64 bits
    rows = counts.join(topics, "topic_id").join(everywhere, "word").withColumn("whole", whole.scalar()).where(exact(n) * exact(total) > exact(word) * exact(topic))
    ratio = lambda part, size: part * F.log(part.cast("double") * total / (size.cast("double") * word))
    scored = rows.withColumn("score", 2 * (ratio(n, topic) + F.when(word > n, ratio(word - n, total - topic)).otherwise(0.0)))
    order = Window.partitionBy("topic_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("topic_id", "rank", "word", "n", "score")


def _likelihood(part: Column, whole: Column) -> Column:
    """Log-likelihood of ``part`` negative comments among ``whole``, at their own rate."""
    term = lambda x: F.when(x > 0, x * F.log(x / whole)).otherwise(0.0)
    return term(part) + term(whole - part)


def opinion_turns(hourly: DataFrame) -> DataFrame:
    """The day that best splits each topic's days into a more and a less negative period.

    ``hourly`` has counts by topic and hour. Days without comments are skipped, and topics with
    a single day left out; of equally good days, the first one wins.
    """
    days = hourly.groupBy("topic_id", F.to_date("hour").alias("day")).agg(
        F.sum("negative").alias("negative"), F.sum(F.col("negative") + F.col("positive") + F.col("neutral")).alias("comments"))
    topic = Window.partitionBy("topic_id")
    earlier = topic.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select("topic_id", "day", *[F.sum(x).over(w).alias(f"{x}_{name}") for x in ("negative", "comments") for name, w in (("before", earlier), ("all", topic))])
    split = sums.where("comments_before IS NOT NULL").withColumns({f"{x}_after": F.col(f"{x}_all") - F.col(f"{x}_before") for x in ("negative", "comments")})
    of = lambda period: _likelihood(F.col(f"negative_{period}"), F.col(f"comments_{period}"))
    gains = split.withColumn("gain", of("before") + of("after") - of("all")).withColumn("best", F.max("gain").over(topic)).where(F.col("gain") >= F.col("best") - TIE)
    share = lambda period: (F.col(f"negative_{period}") / F.col(f"comments_{period}")).alias(f"share_{period}")
    first = gains.groupBy("topic_id").agg(F.min(F.struct("day", share("before"), share("after"), F.when(F.col("gain") >= TIE, F.col("gain")).otherwise(0.0).alias("gain"))).alias("first"))
    return first.select("topic_id", "first.*")
