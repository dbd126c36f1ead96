"""The live monitor against plain calculations over the same messages. All messages are made up for these tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from moodscope.plans import common
from moodscope.streaming.monitor import Monitor
from moodscope.streaming.topic_tables import TopicTable

WIRE = "msg_seq long, stream string, msg_key string, value string, published_at timestamp"


def comment(seq, topic, ident, text, **more):
    return seq, "comment", "0", json.dumps({"t_id": topic, "comment_id": ident, "text": text, "created_at": "2026-03-01 10:00:00", "user_id": 5} | more), None


def user(seq, topic, ident, followers, gender="f"):
    return seq, "user", "0", json.dumps({"t_id": topic, "id": ident, "followers_count": followers, "gender": gender}), None


def post(seq, topic, ident, text):
    return seq, "article", "0", json.dumps({"t_id": topic, "id": ident, "text": text}), None


BATCHES = [
    [comment(1, 7, "a", "first"), comment(2, 7, "a", "later"), comment(3, 7, "b", "x", created_at=None), comment(4, 8, "a", "y"), (5, "comment", "0", "[]", None), user(6, 7, 5, 10), user(7, 7, 6, 90)],
    [comment(1, 7, "a", "first"), comment(8, 7, "a", "again"), comment(9, 7, "c", "z", user_id=99), (5, "comment", "0", "[]", None), (10, "user", "0", '{"t_id": 7', None), user(11, 7, 6, 10, "m"), user(12, 9, 1, None), post(13, 7, "p", "old words"), post(14, 7, "p", "新的 words")],
    [post(13, 7, "p", "old words"), user(7, 7, 6, 90), comment(2, 7, "a", "later")],
]


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    lex = common.lexicon_of(spark, sf0001)
    return lex, common.fit_corpus_model(spark, sf0001, lex)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_figures_after_batches_replays_and_restarts(spark, scratch, trained):
    seen = None
    for batch in BATCHES:
        spark.createDataFrame(batch, WIRE).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        monitor = Monitor(spark, f"{scratch}/feed", f"{scratch}/state", *trained, "t_id")  # a new one each time goes on from the checkpoints
        monitor.catch_up()
        seen, before = {r.topic_id: r for r in monitor.figures().collect()}, seen
    assert seen == before  # the last batch only repeats messages
    assert {k: (r.comments, r.users, r.posts, r.top_user_id) for k, r in seen.items()} == {7: (3, 2, 1, 5), 8: (1, 0, 0, None), 9: (0, 1, 0, None)}
    assert all(r.negative + r.positive + r.neutral == r.comments for r in seen.values())
    assert rows(monitor.archive.read(7).select("comment_id", "msg_seq", "text")) == [("a", 1, "first"), ("b", 3, "x"), ("c", 9, "z")]
    assert monitor.hourly_polarity(7).select(F.expr("sum(negative + positive + neutral)")).first()[0] == 2  # one has no time
    assert rows(monitor.gender_counts(7)) == [(7, "female", 2), (7, "other", 1)]
    assert [(r.msg_seq, r.stream) for r in monitor.rejected().orderBy("msg_seq").collect()] == [(5, "comment"), (10, "user")]
    assert {r.msg_seq for r in monitor.terms.read(7).collect()} == {14}


def test_one_topic_is_read_without_the_others(spark, scratch):
    table = TopicTable(spark, f"{scratch}/t", "topic_id long, n long", lambda x: x.groupBy("topic_id").agg(F.sum("n").alias("n")), fold=2)
    for batch in range(5):
        table.write(spark.createDataFrame([(1, batch), (2, 1)], "topic_id long, n long"), batch)
    table.write(spark.createDataFrame([(1, 4), (2, 1)], "topic_id long, n long"), 4)  # replayed
    assert rows(table.read()) == [(1, 10), (2, 5)] and rows(table.read(1)) == [(1, 10)]
    assert rows(table.read(upto=3)) == [(1, 6), (2, 4)]
    assert len(table.read().inputFiles()) == 2  # the last fold alone
    assert "PartitionFilters: [isnotnull(topic_id" in table.read(1)._jdf.queryExecution().toString()
