"""Cleaning, markup, time parsing and segmentation on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from moodscope.functions.segment import fine_tokens, longest_match_pattern, tokenize_col
from moodscope.functions.text import clean_cjk, meaningful_length, normalize_site_time, strip_markup
from moodscope.operators.text import clean_corpus, filter_corpus, training_rows, without_stopwords
from moodscope.sources.lexicon import Lexicon


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


def test_clean_cjk_rules(spark):
    assert _one(spark, "#天气# 今天 nice，真好！http://x.example 后文", clean_cjk) == "天气今天 真好 "
    assert _one(spark, "【通知】明天放假", clean_cjk) == " 通知 明天放假"
    assert _one(spark, "转发 微博", clean_cjk) == "转发微博"
    assert _one(spark, "all English 123", clean_cjk) == ""
    # U+3000 is not ASCII white space and stays; U+FFFD and apostrophes go.
    assert _one(spark, "好　'坏�", clean_cjk) == "好　坏"


def test_meaningful_length(spark):
    assert _one(spark, "好 ", meaningful_length) == 1
    assert _one(spark, " 好吗\t", meaningful_length) == 2


def test_strip_markup_keeps_entities_and_comparisons(spark):
    raw = '<a href="x">@u</a> 好<br/>&amp; <中文> 1<2 and 3>2'
    assert _one(spark, raw, strip_markup) == "@u 好&amp;  12"


def test_normalize_site_time_drops_offset(spark):
    assert _one(spark, "Sat Jul 20 07:15:09 +0800 2019", normalize_site_time) == dt.datetime(2019, 7, 20, 7, 15, 9)
    assert _one(spark, "刚刚", normalize_site_time) is None
    assert _one(spark, None, normalize_site_time) is None


LEX = ["公交", "公交车", "司机", "Wifi手机", " 车站 "]


def test_longest_match(spark):
    got = _one(spark, "公交车司机 Hello_World 42x 公交司机好", lambda c: tokenize_col(c, LEX))
    assert got == ["公交车", "司机", "hello", "world", "42x", "公交", "司机", "好"]


def test_longest_match_null_and_empty(spark):
    assert _one(spark, None, lambda c: tokenize_col(c, LEX)) == []
    assert _one(spark, "", lambda c: tokenize_col(c, LEX)) == []
    assert _one(spark, "!!", lambda c: tokenize_col(c, LEX)) == []


def test_longest_match_falls_back_when_longer_prefix_fails(spark):
    # '公交车' needs '车' after '公交'; '公交站' must still yield '公交'.
    assert _one(spark, "公交站车站", lambda c: tokenize_col(c, LEX)) == ["公交", "站", "车站"]


def test_pattern_ignores_non_han_entries():
    pattern = longest_match_pattern(["wifi", "ok", "司机"])
    assert pattern.startswith("(?=[司])(?:司(?:机))|")
    assert "wifi" not in pattern and "ok" not in pattern


def test_fine_tokens_emit_overlaps_and_uncovered_chars():
    lex = frozenset(["公交", "公交车", "司机", "车司"])
    assert fine_tokens("公交车司机x 好", lex, 3) == ["公交", "公交车", "车司", "司机", "x", "好"]
    assert fine_tokens("", lex, 3) == []
    assert fine_tokens(None, lex, 3) == []


def test_stopwords_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["bus", "the", "bus", "a"],)], "t array<string>")
    assert df.select(without_stopwords("t", ["the", "a"]).alias("r")).first()["r"] == ["bus", "bus"]


def test_large_dictionary_is_searched_by_ranges(spark):
    """No choice has many branches, as each would be tried for every character of every text."""
    firsts = [chr(0x4E00 + 7 * k) for k in range(2000)]
    words = [x + "车" for x in firsts] + [x + "车站" for x in firsts[::2]] + ["\U00020000车"]
    assert not re.search(r"(?:[一-鿿](?:\(\?:[^()]*\)\??)?\|){4}", longest_match_pattern(words))
    text = f"{firsts[0]}车站{firsts[1]}车站{firsts[-1]}车{firsts[999]}好\U00020000车"
    got = _one(spark, text, lambda c: tokenize_col(c, words))
    assert got == [firsts[0] + "车站", firsts[1] + "车", "站", firsts[-1] + "车", firsts[999], "好", "\U00020000车"]


def test_filters_on_tokens_do_not_segment_again(spark):
    lines = spark.createDataFrame([(1, 1.0, "公交车司机真好"), (2, 0.0, "好")], "line_no long, label double, text string")
    rows = training_rows(filter_corpus(clean_corpus(lines)), Lexicon(tuple(LEX), ("真",)))
    assert [x["tokens"] for x in rows.collect()] == [["公交车", "司机", "好"]]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
