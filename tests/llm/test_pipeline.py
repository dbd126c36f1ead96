"""Stages of the corpus pipeline on repeated, shared and missing ids. All texts are made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from moodscope.llm.tables import read

A, B, C = (" ".join(random.Random(seed).choices([f"w{k}" for k in range(500)], k=60)) for seed in range(3))


def documents(spark, rows):
    return spark.createDataFrame([(k, text, "en", "s", len(text)) for k, text in rows], "doc_id long, text string, lang string, source string, n_chars long")


def left(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_row_of_each_group_of_copies_stays(spark, scratch):
    docs = documents(spark, [(5, A), (3, A), (3, A), (None, A), (7, B), (6, B), (7, C)])
    found = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert left(found) == [(3, A), (6, B), (7, C)] and found.columns == docs.columns


def test_a_leak_drops_its_own_row_only(spark, scratch):
    spark.createDataFrame([(1, B)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(7, B), (7, C), (None, B), (8, A)])
    assert left(corpus_pipeline.drop_leaks(spark, docs, scratch)) == [(7, C), (8, A)]


def test_every_stage_takes_an_empty_table(spark, sf001, scratch):
    spark.createDataFrame([(1, B)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(1, A)]).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).collect() == []


def test_unlabelled_documents_stay(spark, scratch):
    docs = documents(spark, [(1, A), (2, "")]).withColumn("lang", F.lit(None).cast("string"))
    assert left(corpus_pipeline.keep_identified(spark, docs, scratch)) == [(1, A), (2, "")]


def test_stages_read_files_without_a_copy(spark, scratch):
    documents(spark, [(5, A), (3, A), (3, A), (7, C)]).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    docs = read(spark, scratch, "documents")
    numbers = lambda: sorted(r[0] for r in corpus_pipeline._numbered(docs).select(corpus_pipeline.ROW).collect())
    assert len(set(numbers())) == 4 and numbers() == numbers()
    assert left(corpus_pipeline.drop_near_duplicates(spark, docs, scratch)) == [(3, A), (7, C)]


def test_an_unknown_language_drops_its_own_row_only(spark, sf001):
    docs = read(spark, sf001, "documents").where("text IS NOT NULL AND doc_id IS NOT NULL")
    rng = random.Random(1)
    foreign = " ".join("".join(chr(0x430 + rng.randrange(32)) for _ in range(7)) for _ in range(2_000))
    more = documents(spark, [(docs.first().doc_id, foreign)]).select(*docs.columns)
    assert left(corpus_pipeline.keep_identified(spark, docs.unionByName(more), sf001)) == left(docs)
