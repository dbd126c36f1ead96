"""Queries with an exact SQL statement agree with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from moodscope.plans import alerts, audience, ingest, training

TABLES = ["comment_feed", "profile_feed", "post_feed", "topics", "api_responses", "url_topics",
          "corpus_lines", "word_lists"]

CASES = [
    ("dedup_comments", audience.dedup_comments, audience.DEDUP_COMMENTS_SQL),
    ("dedup_users", audience.dedup_users, audience.DEDUP_USERS_SQL),
    ("dedup_articles", audience.dedup_articles, audience.DEDUP_ARTICLES_SQL),
    ("upsert_users", audience.upsert_users, audience.UPSERT_USERS_SQL),
    ("upsert_articles", audience.upsert_articles, audience.UPSERT_ARTICLES_SQL),
    ("new_records", audience.new_records, audience.NEW_RECORDS_SQL),
    ("with_gender", audience.with_gender, audience.WITH_GENDER_SQL),
    ("gender_counts", audience.gender_counts, audience.GENDER_COUNTS_SQL),
    ("gender_share", audience.gender_share, audience.GENDER_SHARE_SQL),
    ("top_followers", audience.top_followers, audience.TOP_FOLLOWERS_SQL),
    ("follower_chart", audience.follower_chart, audience.FOLLOWER_CHART_SQL),
    ("post_growth", audience.post_growth, audience.POST_GROWTH_SQL),
    ("list_topics", audience.list_topics, audience.LIST_TOPICS_SQL),
    ("influencer_alerts", alerts.influencer_alerts, alerts.INFLUENCER_ALERTS_SQL),
    ("attribute_responses", ingest.attribute_responses, ingest.ATTRIBUTE_RESPONSES_SQL),
    ("load_word_lists", training.load_word_lists, training.LOAD_WORD_LISTS_SQL),
    ("merge_stop_lists", training.merge_stop_lists, training.MERGE_STOP_LISTS_SQL),
    ("parse_labeled_corpus", training.parse_labeled_corpus, training.PARSE_LABELED_CORPUS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, duck, name, job, sql):
    got = job(spark, sf001)
    ours = _rows(got.collect())
    theirs = _rows(duck.sql(sql).fetchall())
    assert len(ours) == len(theirs), name
    assert ours == theirs, name
