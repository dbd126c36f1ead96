"""Leading voices, marking words, turning points and ranks against plain calculations. All comments are made up."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from moodscope.operators import opinion, ranking
from moodscope.plans import audience, opinion as jobs, polarity


def test_leaders_equal_plain_iteration(spark):
    rng = random.Random(4)
    said = [(1, f"u{rng.randrange(9)}", f"回复@u{min(rng.randrange(12), rng.randrange(12))}:ok: yes") for _ in range(80)]
    odd = [(1, None, "回复@u1:x"), (1, "u1", "回复@u1:x"), (1, "u2", "回复@:x"), (1, "u3", "see 回复@u1:x"), (1, "u4", None), (2, "a", "回复@b:x")]
    comments = spark.createDataFrame(said + odd, "topic_id long, user_name string, text string")
    found = {(r.topic_id, r.name): r for r in opinion.opinion_leaders(opinion.replies(comments)).collect()}
    links = Counter((u, text[3:text.index(":")]) for _, u, text in said if u != text[3:text.index(":")])
    names = sorted({x for pair in links for x in pair})
    sent = Counter()
    for (u, _), n in links.items():
        sent[u] += n
    score = dict.fromkeys(names, 1 / len(names))
    for _ in range(200):
        idle = sum(score[x] for x in names if not sent[x])
        score = {v: (0.15 + 0.85 * idle) / len(names) + 0.85 * sum(score[u] * n / sent[u] for (u, to), n in links.items() if to == v) for v in names}
    assert {name for topic, name in found if topic == 1} == set(names)
    for name in names:
        row = found[1, name]
        assert row.score == pytest.approx(score[name], rel=1e-3)
        assert (row.replies, row.repliers) == (sum(n for (_, to), n in links.items() if to == name), sum(to == name for _, to in links))
    assert found[2, "b"].score == pytest.approx(1.85 / 2.85) and found[2, "a"].replies == 0
    assert opinion.opinion_leaders(opinion.replies(comments.where("false"))).collect() == []


def test_marking_words(spark):
    counts = {(1, "tea"): 30, (1, "cup"): 5, (1, "the"): 50, (2, "the"): 60, (2, "car"): 20, (2, "cup"): 5, (2, "bus"): 20}
    frame = spark.createDataFrame([(*k, n) for k, n in counts.items()], "topic_id long, word string, n long")
    found = [(r.topic_id, r["rank"], r.word) for r in opinion.marking_words(frame, 2).orderBy("topic_id", "rank").collect()]
    assert found == [(1, 1, "tea"), (1, 2, "cup"), (2, 1, "bus"), (2, 2, "car")]
    tea = opinion.marking_words(frame).where("word = 'tea'").first().score
    assert tea == pytest.approx(2 * 30 * math.log(190 / 85))
    assert opinion.marking_words(frame.where("topic_id = 1")).count() == 0


def test_turning_points(spark):
    start = datetime(2026, 1, 1, 5)
    days = [(1, 2, 8), (1, 3, 9), (1, 9, 1), (1, 8, 2), (2, 1, 1), (3, 1, 1), (3, 2, 2)]
    rows = [(topic, start + timedelta(days=2 * k), bad, good, 0) for k, (topic, bad, good) in enumerate(days)]
    found = {r.topic_id: r for r in opinion.opinion_turns(spark.createDataFrame(rows, "topic_id long, hour timestamp, negative long, positive long, neutral long")).collect()}
    assert set(found) == {1, 3} and found[1].day == date(2026, 1, 5)
    assert (found[1].share_before, found[1].share_after) == (5 / 22, 17 / 20)
    assert found[3].gain == 0 and found[3].share_after == 0.5


def test_ranks_over_several_parts(spark):
    rng = random.Random(2)
    rows = [(k % 7 // 6, rng.randrange(50), k) for k in range(3000)]
    before = {x: spark.conf.get(x) for x in ("spark.sql.adaptive.coalescePartitions.enabled",)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = ranking.spread_ranks(spark.createDataFrame(rows, "request long, score long, id long"), "request", [F.desc("score"), F.asc("id")]).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for request in (0, 1):
        ranked = [(r.score, r.id) for r in sorted(found, key=lambda r: r["rank"]) if r.request == request]
        assert ranked == sorted(((s, k) for q, s, k in rows if q == request), key=lambda x: (-x[0], x[1]))


def test_pages_of_topics(spark, sf0001, scratch):
    pages = jobs.publish_topic_pages(spark, sf0001, out=f"{scratch}/pages")
    values = {(r.topic_id, r.panel, r.item): r.value for r in pages.collect()}
    assert len(values) == pages.count()
    for r in polarity.recent_trend(spark, sf0001).collect():
        assert [values[r.topic_id, x, r.hour.strftime("%Y-%m-%d %H")] for x in ("negative", "positive", "neutral")] == [r.negative, r.positive, r.neutral]
    words = {(r.topic_id, "words", r.word): r.n for r in audience.word_counts(spark, sf0001).collect()}
    assert words == {k: v for k, v in values.items() if k[1] == "words"}
    topic = next(iter(values))[0]
    page = jobs.topic_page(spark, f"{scratch}/pages", topic)
    assert {(r.panel, r.item) for r in page.collect()} == {k[1:] for k in values if k[0] == topic}
    assert "PartitionFilters: [isnotnull(topic_id" in page._jdf.queryExecution().toString()
