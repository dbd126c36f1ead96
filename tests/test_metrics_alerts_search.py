"""Dashboards, alerts, search and wire decoding on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodscope.operators import alerts, dedup, metrics, search
from moodscope.sources.lexicon import Lexicon


def test_dedup_first_and_last_and_idempotent(spark):
    rows = spark.createDataFrame(
        [(1, 1, 7, "a", 10), (2, 1, 7, "a", 20), (2, 1, 7, "a", 20), (3, 2, 7, "a", 5)],
        "seq long, topic_id long, user_id long, screen_name string, followers_count long")
    cols = ["topic_id", "user_id", "seq", "screen_name", "followers_count"]
    first = dedup.first_per_key(rows, dedup.USER_KEY, cols)
    last = dedup.last_per_key(rows, dedup.USER_KEY, cols)
    assert sorted((r.topic_id, r.followers_count) for r in first.collect()) == [(1, 10), (2, 5)]
    assert sorted((r.topic_id, r.followers_count) for r in last.collect()) == [(1, 20), (2, 5)]
    again = dedup.first_per_key(first, dedup.USER_KEY, cols)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_gender_counts_comments_not_people(spark):
    comments = spark.createDataFrame(
        [(1, "c1", 7), (1, "c2", 7), (1, "c3", 7), (1, "c4", 8), (1, "c5", 9), (1, "c6", None)],
        "topic_id long, comment_id string, user_id long")
    users = spark.createDataFrame([(1, 7, "m"), (1, 8, "n"), (2, 9, "f")],
                                  "topic_id long, user_id long, gender string")
    counts = {r.gender: r.n for r in metrics.gender_counts(metrics.with_gender(comments, users)).collect()}
    assert counts == {"male": 3, "other": 3}
    share = {r.gender: r.share for r in metrics.gender_share(
        metrics.gender_counts(metrics.with_gender(comments, users))).collect()}
    assert share["male"] + share["other"] == pytest.approx(100.0)


def test_top_followers_ties_by_lower_id(spark):
    users = spark.createDataFrame([(1, i, f"u{i}", 100 - i) for i in range(1, 10)] + [(1, 20, "x", 5), (1, 11, "y", 5)],
                                  "topic_id long, user_id long, screen_name string, followers_count long")
    ranked = metrics.top_followers(users).orderBy("rank").collect()
    assert len(ranked) == 10
    assert ranked[-1].user_id == 11
    chart = metrics.follower_chart(metrics.top_followers(users)).first()
    assert chart.y == sorted(chart.y, reverse=True) and len(chart.x) == 10


def test_recent_trend_latest_twelve_without_filler(spark):
    base = dt.datetime(2026, 3, 1)
    hours = [base + dt.timedelta(hours=3 * i) for i in range(14)]
    hourly = spark.createDataFrame([(1, h, 1, 0, 0) for h in hours],
                                   "topic_id long, hour timestamp, negative long, positive long, neutral long")
    trend = metrics.recent_trend(hourly).orderBy("position").collect()
    assert [r.hour for r in trend] == hours[2:]
    assert [r.position for r in trend] == list(range(1, 13))
    chart = metrics.chart_series(metrics.recent_trend(hourly)).first()
    assert len(chart.x) == len(chart.y1) == 12 and chart.x[0] == hours[2].strftime("%Y-%m-%d %H")
    long_rows = metrics.trend_long(metrics.recent_trend(hourly)).collect()
    assert len(long_rows) == 36 and {r.s for r in long_rows} == {"1", "2", "3"}


def test_word_counts_repeats_and_stop_words(spark):
    from moodscope.operators.text import without_stopwords

    toks = spark.createDataFrame([(1, ["bus", "bus", "the"])], "topic_id long, tokens array<string>")
    toks = toks.select("topic_id", without_stopwords("tokens", ["the"]).alias("tokens"))
    assert [(r.word, r.n) for r in metrics.word_counts(toks).collect()] == [("bus", 2)]


def test_negative_alert_threshold_boundaries(spark):
    hourly = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 1, h), n, p, u) for h, (n, p, u) in enumerate([(2, 7, 1), (3, 6, 1), (4, 0, 0)])],
        "topic_id long, hour timestamp, negative long, positive long, neutral long")
    at_30 = sorted(r.negative for r in alerts.negative_alerts(hourly).collect())
    at_100 = sorted(r.negative for r in alerts.negative_alerts(hourly, 1.0).collect())
    assert at_30 == [3, 4] and at_100 == [4]


def test_influencer_boundary_and_message(spark):
    posts = spark.createDataFrame([(1, "p1", 5, 1_000_000), (1, "p2", 6, 1_000_001), (1, "p3", 7, None)],
                                  "topic_id long, article_id string, user_id long, followers_count long")
    hits = alerts.influencer_alerts(posts)
    assert [r.article_id for r in hits.collect()] == ["p2"]
    msg = alerts.influencer_messages(hits).first().message
    assert msg.endswith('<a href="https://m.example.com/status/p2" target="_blank">https://m.example.com/status/p2</a></strong>')


def test_outbox_writes_each_key_once(spark):
    msgs = spark.createDataFrame([("negative", 1, "2026-03-01 00", "m")],
                                 "kind string, topic_id long, alert_key string, message string")
    assert alerts.unsent(msgs, msgs).count() == 0
    assert alerts.unsent(msgs.unionByName(msgs), None).count() == 1


LEX = Lexicon(words=(), stop_words=())


def test_bm25_example_and_highlight(spark):
    posts = spark.createDataFrame(
        [(1, "a1", "bus driver late"), (1, "a2", "driver driver praised by city"), (1, "a3", "city bus"),
         (1, "a4", "rain today")], "topic_id long, article_id string, text string")
    for c, t in [("user_id", "long"), ("attitudes_count", "long"), ("comments_count", "long"),
                 ("reposts_count", "long"), ("article_created_at", "string"), ("page_url", "string")]:
        posts = posts.withColumn(c, F.lit(None).cast(t))
    terms = search.post_terms(posts, LEX)
    index, lengths = search.postings(terms), search.doc_lengths(terms)
    requests = spark.createDataFrame([(1, 1, "Driver", 0, 10), (2, 1, "driver bus", 0, 10), (3, 1, "  ", 0, 10),
                                      (4, 1, "driver bus", 10, 10)],
                                     "request_id long, topic_id long, query string, offset_rows int, limit_rows int")
    rterms = search.request_terms(requests, LEX)
    ranked = search.search_rank(search.bm25_scores(rterms, index, lengths))
    got = {(r.request_id, r.article_id): (r.score, r.rank) for r in ranked.collect()}
    assert got[(1, "a1")] == (pytest.approx(0.693147), 2)
    assert got[(1, "a2")] == (pytest.approx(0.802591), 1)
    assert got[(2, "a1")][0] == pytest.approx(1.386294)
    assert got[(2, "a2")][1] == 2 and got[(2, "a3")][1] == 3
    totals = {r.request_id: r.total for r in search.search_count(requests, search.search_match(rterms, index)).collect()}
    assert totals == {1: 2, 2: 3, 3: 0, 4: 3}
    page = search.search_page(ranked, requests, posts)
    assert page.where(F.col("request_id") == 4).count() == 0
    frag = {(r.request_id, r.article_id): r.fragment for r in search.highlight(page, rterms).collect()}
    assert frag[(1, "a1")] == "bus <mark>driver</mark> late"


def test_hits_of_a_frequent_term_are_found_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(search, "TASK_HITS", 100)
    terms = spark.range(40).select(F.col("id").alias("request_id"), F.lit(1).cast("long").alias("topic_id"), F.lit("bus").alias("term"))
    index = spark.range(50).select(F.lit(1).cast("long").alias("topic_id"), F.col("id").cast("string").alias("article_id"), F.lit("bus").alias("term"), F.lit(1).cast("long").alias("tf"))
    found = search._hits(terms, index, "tf").groupBy(F.spark_partition_id()).count().collect()
    assert sum(x["count"] for x in found) == 2000 and max(x["count"] for x in found) <= 1000
    assert search.search_match(terms, index).count() == 2000


def test_requests_for_the_same_terms_are_served_as_one(spark):
    requests = spark.createDataFrame([(3, 1, "driver bus"), (4, 1, "Bus driver bus"), (5, 2, "bus driver"), (6, 1, "bus"), (7, 1, " ")], "request_id long, topic_id long, query string")
    searches = search.same_searches(search.request_terms(requests, LEX))
    assert {(x.request_id, x.search_id) for x in searches.collect()} == {(3, 3), (4, 3), (5, 5), (6, 6)}
    found = spark.createDataFrame([(3, "a1"), (6, "a2")], "request_id long, article_id string")
    assert {tuple(x) for x in search.for_each_request(found, searches).collect()} == {(3, "a1"), (4, "a1"), (6, "a2")}


def test_fragment_merges_touching_spans_and_bounds_length():
    from moodscope.functions.highlight import fragment

    assert fragment("公交车站", ["公交", "交车"]) == "<mark>公交车</mark>站"
    long = "x" * 300 + "driver" + "y" * 300
    out = fragment(long, ["driver"])
    assert "<mark>driver</mark>" in out and len(out.replace("<mark>", "").replace("</mark>", "")) == 100
    assert out.replace("<mark>", "").replace("</mark>", "") in long
