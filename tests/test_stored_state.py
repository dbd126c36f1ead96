"""Stored tables: absent ones count as empty, broken ones stop the job, replays change nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from moodscope.operators import alerts
from moodscope.plans import ingest
from moodscope.plans.alerts import write_outbox
from moodscope.sources.lexicon import Lexicon
from moodscope.sources.tables import read_if_present, schema_of
from moodscope.streaming import jobs


def _rows(spark, kind, *rows):
    """Rows made up for the test; fields that a row leaves out are null."""
    schema = schema_of(kind)
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def test_absent_table_is_empty_and_broken_one_stops_the_job(spark, scratch):
    assert read_if_present(spark, f"{scratch}/nothing") is None
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "w") as file:
        file.write("made up for the test: this is no Parquet file")
    with pytest.raises(Exception):
        read_if_present(spark, f"{scratch}/broken")
    messages = spark.createDataFrame([], "kind string, topic_id long, alert_key string, message string")
    with pytest.raises(Exception):
        write_outbox(spark, messages, f"{scratch}/broken")


def test_alert_uses_the_stored_topic_name(spark):
    hot = spark.createDataFrame([(1, dt.datetime(2026, 3, 1, 5), 3, 1, 0), (9, dt.datetime(2026, 3, 1, 5), 3, 1, 0)],
                                "topic_id long, hour timestamp, negative long, positive long, neutral long")
    topics = _rows(spark, "topics", {"topic_id": 1, "name": " padded ", "words": "a"})
    found = {r.topic_id: r for r in alerts.negative_messages(alerts.negative_alerts(hot, 0.3), topics).collect()}
    assert found[1].name == " padded " and " padded " in found[1].message
    assert found[9].name == ""


def test_post_delivered_again_is_indexed_once(spark, scratch):
    post = {"seq": 1, "topic_id": 1, "article_id": "10", "text": "alpha beta alpha"}
    for _ in range(2):
        _rows(spark, "post_feed", post).write.mode("append").parquet(f"{scratch}/feed")
        jobs.article_index_stream(spark, f"{scratch}/feed", Lexicon((), ()), f"{scratch}/state", files_per_batch=None)
    postings, lengths = jobs.current_index(spark, f"{scratch}/state")
    assert postings.count() == 2 and lengths.count() == 1


def test_gender_labels_survive_a_profile_change_and_a_replay(spark, scratch):
    users, feed, state = f"{scratch}/users", f"{scratch}/feed", f"{scratch}/state"
    profile = lambda seq, gender: _rows(spark, "profile_feed", {"seq": seq, "topic_id": 1, "user_id": 5, "gender": gender})
    profile(1, "m").write.parquet(f"{users}/batch_id=0")
    _rows(spark, "comment_feed", {"seq": 1, "topic_id": 1, "comment_id": "c", "user_id": 5}).write.parquet(feed)
    first = [tuple(r) for r in jobs.gender_mix_stream(spark, feed, users, state).collect()]
    profile(2, "f").write.parquet(f"{users}/batch_id=1")
    # A replay: the stream has lost its own progress, but not the job's state.
    os.rename(f"{state}/checkpoint", f"{scratch}/old-checkpoint")
    assert [tuple(r) for r in jobs.gender_mix_stream(spark, feed, users, state).collect()] == first


def test_pending_requests_are_registered_once(spark, sf0001, tmp_path):
    request_map = str(tmp_path / "requests")
    rows = lambda frame: sorted(tuple(r) for r in frame.select("url", "topic_id", "kind").collect())
    pending = rows(ingest.pending_requests(spark, sf0001, request_map))
    assert pending and rows(spark.read.parquet(request_map)) == pending
    assert rows(ingest.pending_requests(spark, sf0001, request_map)) == pending
    assert rows(spark.read.parquet(request_map)) == pending
