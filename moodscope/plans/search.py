"""Search jobs over the current post table and a table of search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.segment import fine_tokenize_col
from ..operators import dedup, search
from ..session import write_new
from . import common


class SearchInputs:
    """Posts, index tables and searches built once per job.

    Tokens and searches are stored, as several steps read them and segmentation is costly.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.lex = common.lexicon_of(spark, base)
        self.posts = common.posts(spark, base)
        texts = dedup.last_per_key(common.table(spark, base, "post_feed"), dedup.POST_KEY, [*dedup.POST_KEY, "text"])
        terms = write_new(search.post_terms(texts, self.lex), "post_terms")
        self.index = search.postings(terms)
        self.lengths = search.doc_lengths(terms)

    def ask(self, spark: SparkSession, base: str) -> SearchInputs:
        """Read the requests, too."""
        self.requests = common.table(spark, base, "search_requests")
        self.searches = write_new(search.same_searches(search.request_terms(self.requests, self.lex)), "searches")
        self.terms = search.search_terms(self.searches)
        return self

    def page(self) -> DataFrame:
        return self.page_of(self.index, self.lengths, self.posts)

    def page_of(self, index: DataFrame, lengths: DataFrame, posts: DataFrame) -> DataFrame:
        ranked = search.page_rank(search.bm25_scores(self.terms, index, lengths), self.requests)
        return search.search_page(search.for_each_request(ranked, self.searches), self.requests, posts)

    def highlighted(self, page: DataFrame) -> DataFrame:
        return search.highlight(page, self.searches.select("request_id", F.explode("terms").alias("term")))

    def totals(self, index: DataFrame) -> DataFrame:
        """Matching posts of every request."""
        found = search.search_count(self.terms.select("request_id").distinct(), search.search_match(self.terms, index))
        return self.requests.select("request_id").join(search.for_each_request(found, self.searches), "request_id", "left").select(
            "request_id", F.coalesce("total", F.lit(0)).cast("long").alias("total"))


def tokenize_fine(spark: SparkSession, base: str) -> DataFrame:
    """Fine-grained tokens of every current post."""
    lex = common.lexicon_of(spark, base)
    return common.posts(spark, base).select("topic_id", "article_id",
                                            fine_tokenize_col(F.col("text"), lex.words).alias("tokens"))


def build_postings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write postings (sorted by term) and document lengths; return the postings."""
    path = common.out_dir(spark, "post_index", out)
    s = SearchInputs(spark, base)
    lengths = s.lengths
    common.write_table(lengths, f"{path}/doc_lengths")
    return common.write_table(s.index.repartitionByRange("term"), f"{path}/postings", sort_by=["term"])


def search_match(spark: SparkSession, base: str) -> DataFrame:
    s = SearchInputs(spark, base).ask(spark, base)
    return search.for_each_request(search.search_match(s.terms, s.index), s.searches)


def search_count(spark: SparkSession, base: str) -> DataFrame:
    s = SearchInputs(spark, base).ask(spark, base)
    return s.totals(s.index)


def search_rank(spark: SparkSession, base: str) -> DataFrame:
    s = SearchInputs(spark, base).ask(spark, base)
    return search.for_each_request(search.search_rank(search.bm25_scores(s.terms, s.index, s.lengths)), s.searches)


def search_by_likes(spark: SparkSession, base: str) -> DataFrame:
    s = SearchInputs(spark, base).ask(spark, base)
    return search.for_each_request(search.search_by_likes(s.terms, s.index, s.posts), s.searches)


def search_page(spark: SparkSession, base: str) -> DataFrame:
    return SearchInputs(spark, base).ask(spark, base).page()


def highlight_hits(spark: SparkSession, base: str) -> DataFrame:
    s = SearchInputs(spark, base).ask(spark, base)
    return s.highlighted(s.page())


def search_requests_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Serve every request from stored index tables: total, page ids and highlighted fragments."""
    path = common.out_dir(spark, "search_batch", out)
    s = SearchInputs(spark, base).ask(spark, base)
    index = common.write_table(s.index.repartitionByRange("term"), f"{path}/index/postings", sort_by=["term"])
    lengths = common.write_table(s.lengths, f"{path}/index/doc_lengths")
    posts = common.write_table(s.posts, f"{path}/index/posts")
    frags = s.highlighted(s.page_of(index, lengths, posts))
    hits = frags.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "article_id", "fragment"))).alias("hits"))
    result = s.totals(index).join(hits, "request_id", "left").select(
        "request_id", "total",
        F.coalesce(F.transform("hits", lambda h: h["article_id"]), F.array().cast("array<string>")).alias("article_ids"),
        F.coalesce(F.transform("hits", lambda h: h["fragment"]), F.array().cast("array<string>")).alias("fragments"),
    )
    stored = common.write_table(result, f"{path}/results")
    return stored.select("request_id", "total", "article_ids")

