"""Phrases, hard negatives and n-gram joins against plain calculations. All rows are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodscope.llm import collocations, hard_negatives, signature_trees
from moodscope.session import shared_dir

TEXTS = "doc_id long, text string, lang string, n long, phrase string, id string, component string"


def documents(spark, rows):
    """Documents with columns whose names clash with those that operators use inside."""
    return spark.createDataFrame([(k, text, lang, 7, "x", "y", "z") for k, (text, lang) in enumerate(rows)], TEXTS)


def by_sql(docs, query):
    rows = docs.select("doc_id", "text", "lang").toPandas()  # the name that the query reads is registered below
    with duckdb.connect() as db:
        db.register("documents", rows)
        return sorted(db.execute(query).fetchall())


def test_phrases_equal_counts_of_every_length(spark):
    rng = random.Random(3)
    words = ["the", "The", "of", "sea", "ÉTÉ", "a\tb", "x, y", "end.", "new\nline", "\x0b", "深圳"]
    rows = [(" ".join(rng.choices(words, [9, 5, 7, 3, 2, 1, 1, 2, 1, 1, 2], k=rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(400)]
    rows += [(None, "en"), ("", None), (" ,;. ", "fr"), ("one word repeats " * 8_000, "en")] + [("a licence line that all files carry", "de")] * 40
    docs = documents(spark, rows)
    found = sorted(map(tuple, collocations.collocations(docs).collect()))
    assert len(found) > 50 and found == by_sql(docs, collocations.DOCUMENT_COLLOCATIONS_SQL)


def test_phrases_of_a_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert sorted(map(tuple, collocations.document_collocations(spark, sf001).collect())) == by_sql(docs, collocations.DOCUMENT_COLLOCATIONS_SQL)


def test_no_rows_give_no_rows(spark):
    none = documents(spark, [("x", "en")]).where("false")
    assert collocations.collocations(none).collect() == []
    assert signature_trees.ngram_join(none).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(vectors, F.lit(True)).collect() == []


@pytest.mark.parametrize("dims, largest", [(1, 3), (13, 200), (64, 256), (16, 2**24)])
def test_looked_up_scores_are_inner_products(dims, largest):
    rng = np.random.default_rng(dims)
    anchors, rows = (rng.integers(-largest, largest, (n, dims)) for n in (7, 600))
    assert (hard_negatives.scores(anchors, rows) == rows @ anchors.T).all()


def test_hard_negatives_equal_a_full_search(spark):
    rng = random.Random(5)
    rows = [(k, [rng.randrange(-40, 90) / 100 for _ in range(11)], k % 4) for k in range(300)]
    rows += [(300 + k, rows[k][1], rows[k][2]) for k in range(60)]  # ties in every score
    rows += [(400, None, 1), (None, rows[0][1], 1), (420, rows[0][1], None), (440, [math.nan] * 11, 1), (460, [math.inf] * 11, 1), (480, [None] * 11, 1), (500, [0.5] * 3, 2), (520, [], 2)]
    docs = spark.createDataFrame([(*x, "clash", 1) for x in rows], "vec_id long, embedding array<double>, label int, row string, score int")
    found = sorted(map(tuple, hard_negatives.hard_negatives(docs, F.col("vec_id") % 20 == 0).collect()))

    usable = {k: ([math.floor(256 * x) for x in v] + [0] * (11 - len(v)), label) for k, v, label in rows if None not in (k, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for a, (v, label) in usable.items():
        if a % 20 == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), k) for k, (w, _) in usable.items())
            for p, positive in [(-s, k) for s, k in scored if usable[k][1] == label and k != a][:5]:
                near = [(k, -s) for s, k in scored if usable[k][1] != label and 80 * p <= -100 * s <= 100 * p][:5]
                want += [(a, positive, place, k, p, s) for place, (k, s) in enumerate(near, 1)]
    assert len(found) > 100 and found == sorted(want)


def test_rows_that_repeat_an_id_count_each(spark):
    rows = spark.createDataFrame([(1, [1.0], 0), (1, [1.0], 0), (2, [0.9], 1)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, hard_negatives.hard_negatives(rows, F.col("vec_id") == 1).collect())) == [(1, 1, 1, 2, 65536, 58880)] * 2


def linked(texts, percent, width):
    """The smallest position that links lead to, and the set's size, for each text."""
    sets, holders = [], defaultdict(list)
    smallest = list(range(len(texts)))

    def root(k):
        while smallest[k] != k:
            k = smallest[k]
        return k

    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        grams = {tuple(words[s: s + width]) for s in range(max(len(words) - width + 1, 1))} if words else set()
        shared = defaultdict(int)
        for gram in grams:
            for other in holders[gram]:
                shared[other] += 1
            holders[gram].append(k)
        sets.append(grams)
        for other, n in shared.items():
            if 100 * n >= percent * len(grams | sets[other]):
                low, high = sorted((root(k), root(other)))
                smallest[high] = low
    return [(k, len(grams), root(k)) for k, grams in enumerate(sets)]


@pytest.mark.parametrize("percent, width", [(85, 4), (80, 5), (60, 2)])
def test_ngram_join_equals_brute_force(spark, percent, width):
    rng = random.Random(percent)
    texts = [None, "", " \n\t", "a", "a", "A b", "x" * 50_000, "same words here", "same words here", " ".join(f"v{k % 977}" for k in range(20_000))]
    for group in range(4):
        chain = [f"w{rng.randrange(4000)}" for _ in range(150)]
        for k in range(40):  # each a little further from the first: linked to its neighbours alone
            chain[rng.randrange(150)] = f"n{group}-{k}"
            texts.append(" ".join(chain))
    rng.shuffle(texts)
    found = signature_trees.ngram_join(documents(spark, [(x, "en") for x in texts]), percent=percent, width=width)
    assert sorted(map(tuple, found.collect())) == linked(texts, percent, width)


def test_ngram_join_writes_little_beside_its_texts(spark):
    """Pairs are compared by their texts; sets of hashes would take more room than these."""
    rng = random.Random(4)
    texts = []
    for _ in range(60):
        words = [f"{rng.randrange(1000)}" for _ in range(4000)]
        texts += [" ".join(words), " ".join([*words[:-1], "end"])]
    folder = Path(shared_dir(spark).removeprefix("file:"))
    written = lambda: sum(x.stat().st_size for x in folder.rglob("*.parquet") if x.is_file())
    before = written()
    found = signature_trees.ngram_join(documents(spark, [(x, "en") for x in texts]), percent=95).collect()
    assert [x.component for x in sorted(found)] == [k - k % 2 for k in range(120)]
    assert written() - before < 1.5 * sum(map(len, texts))


def test_walk_finds_links_without_stars(spark):
    """Trees alone, each set still apart: every linked pair that shares a rare n-gram comes back."""
    rng = random.Random(2)
    base = [rng.getrandbits(62) for _ in range(120)]
    sets = [{*base[: 120 - k], *(rng.getrandbits(62) for _ in range(k))} for k in range(0, 60, 3)]
    rows = []
    for k, grams in enumerate(sets):
        bits = {(x >> 20) % 1024 for x in grams}
        words = [int(sum(1 << (b % 64) for b in bits if b // 64 == w)) for w in range(signature_trees.BITMAP_WORDS)]
        rows.append((1, 0, k, k, k, len(grams), len(grams), len(grams) - len(bits), min(grams), [x - 2**64 if x >= 2**63 else x for x in words]))
    columns = "token long, place long, id long, first long, last long, smallest long, largest long, hidden long, path long, bitmap array<long>"
    found = {frozenset((r.a, r.b)) for r in signature_trees._walk(spark.createDataFrame(rows, columns), 80).collect()}
    wanted = {frozenset((a, b)) for a, x in enumerate(sets) for b, y in enumerate(sets) if a < b and 100 * len(x & y) >= 80 * len(x | y)}
    every = len(sets) * (len(sets) - 1) // 2
    assert wanted and wanted <= found and len(found) < every


def test_rare_ngrams_of_one_counter_are_told_apart(spark):
    counter, shared = 5, range(0, 400, 2)
    token = lambda k: (k * 0x9E3779B97F4A7C15 % 2**45 << signature_trees.COUNTER_BITS) + counter
    table = signature_trees._table_of(spark.createDataFrame([(token(k),) for k in shared], "token long"))
    texts = pa.RecordBatch.from_pydict({"id": ["a"], "n": [400], "rarest": [[token(k) for k in range(400)]]})
    (planted,) = signature_trees._planted(table)(iter([texts]))
    assert set(map(token, shared)) <= set(planted.column("token").to_pylist()) and planted.num_rows < 210
