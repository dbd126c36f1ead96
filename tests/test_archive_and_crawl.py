"""Stored history: backfill, rescoring and crawl rounds by the rules that they keep. Messages and pages are made up for these tests."""

from __future__ import annotations

import json
from datetime import datetime

import duckdb
from pyspark.sql import functions as F

from moodscope.operators import keywords
from moodscope.plans import archive, common, ingest, polarity
from moodscope.sources import tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_keywords_are_found_inside_words_and_in_either_case(spark):
    texts = spark.createDataFrame([(1, "深圳地铁 iPhone新品"), (2, "PHONE"), (3, None), (4, ""), (5, "a"), (6, "x圳x")], "id long, text string")
    words = spark.createDataFrame([("phone",), ("圳",), ("地铁 i",), ("A",), ("",), ("phones",), ("phone",)], "keyword string")
    assert rows(keywords.mentions(texts, words, "id")) == [(1, "phone"), (1, "地铁 i"), (1, "圳"), (2, "phone"), (5, "A"), (6, "圳")]


def test_backfill_equals_substring_search_and_files_nothing_twice(spark, sf0001, scratch):
    found = rows(archive.topic_backfill(spark, sf0001, f"{scratch}/filed"))
    with duckdb.connect() as db:
        for name in ("topics", "post_feed", "comment_feed"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf0001}/{name}.parquet'")
        assert found and found == sorted(db.execute(archive.TOPIC_BACKFILL_SQL).fetchall(), key=str)
    filed = [spark.read.parquet(f"{scratch}/filed/{x}").count() for x in ("posts", "comments")]
    assert filed == [len(found), sum(x[2] for x in found)]
    assert rows(archive.topic_backfill(spark, sf0001, f"{scratch}/filed")) == found
    assert [spark.read.parquet(f"{scratch}/filed/{x}").count() for x in ("posts", "comments")] == filed


def test_backfill_files_whole_comments_and_counts_what_it_filed(spark, scratch):
    posted = datetime(2026, 3, 7, 9, 15)
    # Sequence, topic, post, comment and text: one that came twice, one that both topics have, one without an id, one of a post that nobody looks for.
    told = [(1, 1, "p", "a", "first"), (2, 1, "p", "a", "second"), (3, 1, "p", "b", "x"), (4, 2, "p", "b", "x"), (5, 1, "p", None, "y"), (5, 1, "p", None, "y"), (6, 1, "q", "c", "z"), (7, 3, "r", "a", None)]
    made = {"topics": [(1, "one", "other", None), (2, "two", "metro  METRO", None), (3, "three", None, None)],
            "post_feed": [(seq, 1, post, 7, 0, "", 0, 0, text, "", 0, posted) for seq, post, text in [(1, "p", "old"), (2, "p", "a Metro line"), (3, "q", None), (4, "r", "metro")]],
            "comment_feed": [(seq, topic, comment, post, posted, 7, "n", 0, 0, text, posted) for seq, topic, post, comment, text in told]}
    for name, values in made.items():
        spark.createDataFrame(values, tables.schema_of(name)).write.parquet(f"{scratch}/{name}.parquet")
    found = archive.topic_backfill(spark, scratch, f"{scratch}/filed")
    assert rows(found) == [(2, "p", 2), (2, "r", 1)]
    filed = spark.read.parquet(f"{scratch}/filed/comments").select("topic_id", "article_id", "comment_id", "seq", "text")
    assert rows(filed) == [(2, "p", "a", 1, "first"), (2, "p", None, 5, "y"), (2, "r", "a", 7, None)]
    assert not [x for x in found.inputFiles() if "comment_feed" in x]


def test_rescoring_keeps_every_comment_and_switches_all_tables_at_once(spark, sf0001, scratch):
    first = rows(archive.rescore_archive(spark, sf0001, scratch))
    before = polarity.scored_archive(spark, sf0001).groupBy("topic_id", "polarity").count()
    totals = {}
    for topic, old, _, n in first:
        totals[topic, old] = totals.get((topic, old), 0) + n
    assert totals == {(r.topic_id, r.polarity): r["count"] for r in before.collect()}
    assert rows(archive.rescore_archive(spark, sf0001, scratch)) == first
    store = archive.Snapshots(spark, scratch)
    dated = store.read("archive").where("created_at IS NOT NULL").count()
    assert store.read("hourly").select(F.expr("sum(negative + positive + neutral)")).first()[0] == dated


def test_rescoring_prepares_the_training_rows_once(spark, scratch, monkeypatch):
    lines = ["1\t好看 喜欢", "1\t喜欢 好看 好看", "0\t难看 讨厌", "0\t讨厌 难看 难看", "0\t讨厌 难看 难看", "no label", "1\t好"]
    posted = datetime(2026, 3, 7, 9, 15)
    # Sequence, topic, comment, time and text: a comment in two topics, one that came twice with another text, a null text and a null time.
    told = [(1, 1, "a", posted, "好看好看"), (2, 2, "a", posted, "好看好看"), (3, 1, "b", posted, "好看"), (4, 1, "b", posted, "难看"), (5, 1, "c", posted, None), (6, 2, "d", None, "讨厌")]
    made = {"word_lists": [("main", x) for x in ("好看", "喜欢", "难看", "讨厌")], "corpus_lines": [*enumerate(lines)],
            "comment_feed": [(seq, topic, comment, "p", at, 7, "n", 0, 0, said, posted) for seq, topic, comment, at, said in told]}
    for name, values in made.items():
        spark.createDataFrame(values, tables.schema_of(name)).write.parquet(f"{scratch}/{name}.parquet")
    prepared, plain = spark.sparkContext.accumulator(0), common.training_rows

    def counted(*args):
        def count(batches):
            for batch in batches:
                prepared.add(batch.num_rows)
                yield batch

        return (found := plain(*args)).mapInArrow(count, found.schema)

    monkeypatch.setattr(common, "training_rows", counted)
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    found = rows(archive.rescore_archive(spark, scratch, f"{scratch}/versions"))
    assert found == [(1, 0, 0, 1), (1, 1, 1, 1), (1, 2, 2, 1), (2, 1, 1, 1), (2, 2, 0, 1)]
    assert prepared.value == 5
    assert rows(archive.rescore_archive(spark, scratch, f"{scratch}/versions")) == found
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept


def test_a_second_crawl_round_adds_nothing(spark, sf0001, scratch):
    fetches, registered = common.table(spark, sf0001, "api_responses"), common.table(spark, sf0001, "url_topics")
    known = registered.join(fetches.select("url"), "url", "left_semi")  # so that requests still to fetch are missing from the map
    for name, table in {"topics": common.table(spark, sf0001, "topics"), "api_responses": fetches, "url_topics": known}.items():
        table.write.parquet(f"{scratch}/first/{name}.parquet")
        if name != "url_topics":
            table.write.parquet(f"{scratch}/next/{name}.parquet")
    first = rows(ingest.crawl_round(spark, f"{scratch}/first", f"{scratch}/next"))
    assert {x[:3] for x in first if not x[3]} == {tuple(x) for x in known.select("url", "topic_id", "kind").collect()}
    assert any(x[3] for x in first) and all(x[4] for x in first if x[3])
    second = rows(ingest.crawl_round(spark, f"{scratch}/next", f"{scratch}/last"))
    assert not any(x[3] for x in second) and [(*x[:3], x[4]) for x in second] == [(*x[:3], x[4]) for x in first]
    flags = lambda rows: rows.where("refetch").select("url", "topic_id", "set_at").distinct().count()
    assert flags(known) == flags(spark.read.parquet(f"{scratch}/last/url_topics.parquet")) > 0


def test_missed_comments_are_recovered_once(spark, sf0001, scratch):
    first = {(r.topic_id, r.hour): r for r in archive.recover_missed_comments(spark, sf0001, out=f"{scratch}/recovery").collect()}
    delivered = {(r.topic_id, r.hour): r.negative + r.positive + r.neutral for r in polarity.hourly_polarity(spark, sf0001).collect()}
    assert set(delivered) <= set(first) and sum(r.recovered for r in first.values()) > 0
    for key, r in first.items():
        assert r.negative + r.positive + r.neutral - r.recovered == delivered.get(key, 0)
    stored = lambda: [spark.read.parquet(f"{scratch}/recovery/{x}").count() for x in ("comments", "rejects")]
    before = stored()
    again = archive.recover_missed_comments(spark, sf0001, out=f"{scratch}/recovery").collect()
    assert {(r.topic_id, r.hour): r for r in again} == first
    assert stored() == before
