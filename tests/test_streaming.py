"""Stream equals batch: replaying a feed in several micro-batches, and again after a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from moodscope.operators import dedup, metrics, model, text
from moodscope.plans import common
from moodscope.streaming import jobs


def _stage(spark, base, table, dest, parts=3):
    """Write the feed as ``parts`` files of consecutive seq ranges with increasing modification times."""
    df = common.table(spark, base, table)
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo + parts) // parts
    for i in range(parts):
        df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)) \
            .coalesce(1).write.mode("append").parquet(dest)
        for name in os.listdir(dest):
            full = os.path.join(dest, name)
            if name.endswith(".parquet") and os.path.getmtime(full) > 1_500_000_000:
                os.utime(full, (1_000_000_000 + i, 1_000_000_000 + i))
    return dest


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def corpus_model(spark, sf0001):
    lex = common.lexicon_of(spark, sf0001)
    return lex, common.fit_corpus_model(spark, sf0001, lex)


def test_stream_dedup_equals_batch_and_survives_restart(spark, sf0001, scratch):
    feed = _stage(spark, sf0001, "comment_feed", f"{scratch}/feed")
    out = jobs.stream_dedup_comments(spark, feed, f"{scratch}/state")
    batch = dedup.dedup_comments(common.table(spark, sf0001, "comment_feed"))
    assert _same(out, batch)
    again = jobs.stream_dedup_comments(spark, feed, f"{scratch}/state")
    assert again.count() == batch.count()


def test_hourly_stream_equals_batch(spark, sf0001, scratch, corpus_model):
    lex, fitted = corpus_model
    feed = _stage(spark, sf0001, "comment_feed", f"{scratch}/feed")
    streamed = jobs.hourly_polarity_stream(spark, feed, lex, fitted, f"{scratch}/state")
    scored = model.score(
        dedup.dedup_comments(common.table(spark, sf0001, "comment_feed"))
        .withColumn("tokens", text.content_tokens("text", lex)), fitted)
    assert _same(streamed, metrics.hourly_polarity(scored))


def test_word_cloud_stream_equals_batch(spark, sf0001, scratch, corpus_model):
    lex, _ = corpus_model
    feed = _stage(spark, sf0001, "comment_feed", f"{scratch}/feed")
    streamed = jobs.word_cloud_stream(spark, feed, lex, f"{scratch}/state")
    comments = dedup.dedup_comments(common.table(spark, sf0001, "comment_feed"))
    batch = metrics.word_counts(comments.select("topic_id", text.cloud_tokens("text", lex).alias("tokens")))
    assert _same(streamed, batch)


def test_profile_and_post_streams_equal_upserts(spark, sf0001, scratch, corpus_model):
    lex, _ = corpus_model
    profiles = _stage(spark, sf0001, "profile_feed", f"{scratch}/profiles")
    users = jobs.user_profile_stream(spark, profiles, f"{scratch}/users", f"{scratch}/ustate")
    assert _same(users, dedup.upsert_users(common.table(spark, sf0001, "profile_feed")))
    ranking = jobs.current_ranking(spark, f"{scratch}/ustate")
    assert _same(ranking, metrics.top_followers(dedup.upsert_users(common.table(spark, sf0001, "profile_feed"))))
    posts = _stage(spark, sf0001, "post_feed", f"{scratch}/posts")
    table = jobs.article_index_stream(spark, posts, lex, f"{scratch}/pstate")
    assert _same(table, dedup.upsert_articles(common.table(spark, sf0001, "post_feed")))
