"""Activity by post and by user, checked against the totals they are parts of."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

from pyspark.sql import functions as F

from moodscope.operators.alerts import alert_digest
from moodscope.plans import alerts, audience, common, polarity


def test_users_in_several_topics(spark, sf0001):
    found = [tuple(r) for r in audience.user_cross_topic_reach(spark, sf0001).collect()]
    count: dict = {}
    for row in common.comments(spark, sf0001, ["user_id"]).where("user_id IS NOT NULL").collect():
        topics = count.setdefault(row.user_id, {})
        topics[row.topic_id] = topics.get(row.topic_id, 0) + 1
    assert sorted(found) == sorted((user, topic, n, len(topics)) for user, topics in count.items() if len(topics) > 1 for topic, n in topics.items())


def test_posts_add_up_to_the_hour(spark, sf0001):
    posts = polarity.topic_activity_by_article(spark, sf0001)
    sums = posts.groupBy("topic_id", "hour").agg(F.sum("comments").alias("comments"), F.sum("negative").alias("negative"), F.sum("negative_part").alias("part")).collect()
    hours = {(r.topic_id, r.hour): r for r in polarity.hourly_polarity(spark, sf0001).where("hour IS NOT NULL").collect()}
    assert len(sums) == len(hours)
    for row in sums:
        hour = hours[row.topic_id, row.hour]
        assert (row.comments, row.negative) == (hour.negative + hour.positive + hour.neutral, hour.negative)
        assert row.part is None if hour.negative == 0 else abs(row.part - 1) < 1e-9


def test_words_by_polarity_add_up_to_the_word_counts(spark, sf0001):
    found = {(r.topic_id, r.word): r.negative + r.positive + r.neutral for r in polarity.words_by_polarity(spark, sf0001).collect()}
    assert found == {(r.topic_id, r.word): r.n for r in audience.word_counts(spark, sf0001).collect()}


def test_digest_dates_each_kind_of_alert(spark):
    outbox = spark.createDataFrame(
        [("negative", 1, "2026-03-01 23", ""), ("negative", 1, "2026-03-01 05", ""), ("influencer", 1, "77", ""), ("influencer", 2, "77", "")],
        "kind string, topic_id long, alert_key string, message string")
    posts = spark.createDataFrame([(1, "77", datetime(2026, 3, 1, 12)), (2, "77", datetime(2026, 3, 4, 1)), (1, "78", datetime(2026, 3, 5))],
                                  "topic_id long, article_id string, ingested_at timestamp")
    topics = spark.createDataFrame([(1, " harbour ")], "topic_id long, name string")
    rows = sorted(tuple(r) for r in alert_digest(outbox, posts, topics).collect())
    assert rows == [(1, date(2026, 3, 1), " harbour ", 2, 1), (2, date(2026, 3, 4), "", 0, 1)]


def test_digest_covers_every_alert(spark, sf0001):
    kinds = Counter(r.kind for r in alerts.alert_message(spark, sf0001).collect())
    rows = alerts.alert_digest(spark, sf0001).collect()
    assert sum(r.negative_alerts for r in rows) == kinds["negative"] > 0
    assert sum(r.account_alerts for r in rows) == kinds["influencer"] > 0
    assert all(r.day is not None for r in rows)
    assert alerts.alert_digest(spark, sf0001, enabled=False).count() == 0
