"""Classifier: hashing, closed-form probabilities, per-feature report and accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from moodscope.operators import model
from moodscope.plans import common, training


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def test_hashed_features_are_standard_murmur3(spark):
    tokens = ["a", "bb", "ccc", "dddd", "中文", "好", "wifi", "公交车司机"]
    rows = spark.createDataFrame([(1, tokens)], "line_no long, tokens array<string>")
    got = {r["feature"]: r["tf"] for r in model.hashed_term_frequencies(rows).collect()}
    expected = {}
    for t in tokens:
        f = murmur3_32(t.encode("utf-8")) % model.NUM_FEATURES
        expected[f] = expected.get(f, 0.0) + 1.0
    assert got == expected


@pytest.fixture(scope="module")
def small_model(spark):
    rows = spark.createDataFrame(
        [(1, 1.0, ["good", "great"]), (2, 1.0, ["good", "fine"]), (3, 0.0, ["bad", "awful"]),
         (4, 0.0, ["bad", "fine"])],
        "line_no long, label double, tokens array<string>")
    return rows, model.fit_polarity_model(rows)


@pytest.mark.parametrize("tokens,p1,margin,prediction,polarity", [
    (["good", "great"], 0.722225, 0.444450, 1, 1),
    (["bad", "awful"], 0.277775, 0.444450, 0, 0),
    (["bad", "bad"], 0.327579, 0.344842, 0, 0),
    (["good"], 0.588938, 0.177876, 1, 2),
    (["fine"], 0.5, 0.0, 0, 2),
    ([], 0.5, 0.0, 0, 2),
])
def test_small_classifier_closed_form(spark, small_model, tokens, p1, margin, prediction, polarity):
    _, fitted = small_model
    df = spark.createDataFrame([(tokens,)], "tokens array<string>")
    r = model.score(df, fitted).first()
    assert r["p1"] == pytest.approx(p1, abs=1e-6)
    assert r["margin"] == pytest.approx(margin, abs=1e-6)
    assert (r["prediction"], r["polarity"]) == (prediction, polarity)


def test_report_matches_fitted_model(spark, small_model):
    rows, fitted = small_model
    tf = model.hashed_term_frequencies(rows)
    weights = model.tf_idf_weights(tf, rows.count())
    report = model.naive_bayes_report(weights, rows.select("line_no", "label"), {0: 2, 1: 2})
    theta = fitted.stages[2].theta.toArray()
    for r in report.collect():
        assert r["log_theta_0"] == pytest.approx(theta[0][r["feature"]], rel=1e-9)
        assert r["log_theta_1"] == pytest.approx(theta[1][r["feature"]], rel=1e-9)
        assert r["log_prior_0"] == pytest.approx(math.log(3 / 6))
    good = [r for r in report.collect() if r["df"] == 2]
    assert all(r["idf"] == pytest.approx(math.log(5 / 3)) for r in good)


def test_neutral_band_and_pseudo_margin_boundaries(spark):
    scored = spark.createDataFrame(
        [(1, "a", 0.29, 1, []), (1, "b", 0.30, 1, []), (1, "c", 0.31, 0, [])],
        "topic_id long, comment_id string, margin double, prediction int, tokens array<string>")
    band = scored.select("comment_id", F.when(F.col("margin") < model.NEUTRAL_BAND, 2)
                         .otherwise(F.col("prediction")).alias("polarity")).collect()
    assert {r["comment_id"]: r["polarity"] for r in band} == {"a": 2, "b": 1, "c": 0}
    pseudo = model.pseudo_labels(scored).collect()
    assert [(r["comment_id"], r["label"]) for r in pseudo] == [("c", 0.0)]


def test_publish_gate_is_strict():
    assert not model.should_publish(0.80)
    assert model.should_publish(0.81)
    assert not model.should_publish(None)


def test_split_is_repeatable_and_near_twenty_percent(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "line_no")
    a = ids.select("line_no", model.split_side().alias("s"))
    b = ids.repartition(7).select("line_no", model.split_side().alias("s"))
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("s") == "test").count() / 20000
    assert abs(share - 0.2) < 0.015


def test_model_store_publishes_only_when_asked(spark, small_model, scratch):
    _, fitted = small_model
    store = model.ModelStore(spark, scratch + "/models")
    assert store.current_version() is None
    v1 = store.save(fitted, 0.9, 0.5)
    store.publish(v1)
    v2 = store.save(fitted, 0.7, 0.5)
    assert store.current_version() == v1
    assert v2 != v1
    assert store.load().stages[2].theta.toArray().shape == (2, model.NUM_FEATURES)


def test_filters_on_scores_do_not_score_again(spark, small_model):
    texts = spark.createDataFrame([("good good",), ("bad",)], "text string").repartition(1)
    confident = model.score(texts.withColumn("tokens", F.split("text", " ")), small_model[1]).where("margin > 0.1")
    assert confident._jdf.queryExecution().optimizedPlan().toString().count("split(text") == 1


def test_rounds_share_one_segmented_archive(spark, sf0001, scratch):
    rounds = training.self_training_rounds(spark, sf0001, rounds=2, out=f"{scratch}/rounds").collect()
    comments = common.table(spark, sf0001, "comment_feed").select("topic_id", "comment_id").distinct().count()
    assert [x["round"] for x in rounds] == [1, 2]
    assert spark.read.parquet(f"{scratch}/rounds/archive").count() == comments
