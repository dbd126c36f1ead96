"""Text preparation shared by training, scoring, word clouds and search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.segment import fine_tokenize_col, tokenize_col
from ..functions.text import REPOST_MARKER, clean_cjk, computed_once, meaningful_length
from ..sources.lexicon import Lexicon


def without_stopwords(tokens, stop_words) -> Column:
    """Drop tokens equal to a (lower-cased) stop word; order and repeats stay."""
    col = F.col(tokens) if isinstance(tokens, str) else tokens
    stops = sorted(set(stop_words))
    if not stops:
        return col
    return F.filter(col, lambda t: ~t.isin(stops))


def tokenize(df: DataFrame, lexicon: Lexicon, text: str = "text", out: str = "tokens") -> DataFrame:
    """Longest-match segmentation of ``text`` into ``out``."""
    return df.withColumn(out, tokenize_col(text, lexicon.words))


def remove_stopwords(df: DataFrame, lexicon: Lexicon, tokens: str = "tokens") -> DataFrame:
    return df.withColumn(tokens, without_stopwords(tokens, lexicon.stop_words))


def content_tokens(text, lexicon: Lexicon) -> Column:
    """Tokens a model sees: cleaned text (null as empty), segmented, stop words removed."""
    col = F.col(text) if isinstance(text, str) else text
    cleaned = clean_cjk(F.coalesce(col, F.lit("")))
    return without_stopwords(tokenize_col(cleaned, lexicon.words), lexicon.stop_words)


def cloud_tokens(text, lexicon: Lexicon) -> Column:
    """Tokens a word cloud counts: raw text segmented, stop words removed, no cleaning."""
    return without_stopwords(tokenize_col(text, lexicon.words), lexicon.stop_words)


def index_tokens(text, lexicon: Lexicon) -> Column:
    """Tokens a post index or search query uses: fine-grained, stop words removed."""
    return without_stopwords(fine_tokenize_col(text, lexicon.words), lexicon.stop_words)


def clean_corpus(parsed: DataFrame) -> DataFrame:
    return parsed.select("line_no", "label", computed_once(clean_cjk("text")).alias("text"))


def filter_corpus(cleaned: DataFrame) -> DataFrame:
    """Drop reposts and texts of at most one meaningful character."""
    return cleaned.where(~F.col("text").contains(REPOST_MARKER) & (meaningful_length("text") > 1))


def training_rows(filtered: DataFrame, lexicon: Lexicon, min_tokens: int = 2) -> DataFrame:
    """Segmented, stop-word-free corpus rows with at least ``min_tokens`` tokens."""
    tokens = without_stopwords(tokenize_col("text", lexicon.words), lexicon.stop_words)
    return (
        filtered.select("line_no", "label", computed_once(tokens).alias("tokens"))
        .where(F.size("tokens") >= min_tokens)
    )
