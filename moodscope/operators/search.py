"""Post search: a term index as tables, BM25 ranking, paging and highlighting.

The index is two tables over the current post table: postings
``(topic_id, article_id, term, tf)`` stored sorted by term, and document
lengths ``(topic_id, article_id, dl)``. A table of search requests is served
in one pass: request terms join postings on (topic, term); collection
statistics (N, average length) are scalar subqueries, and document
frequencies are an aggregate of the postings.

Hits are far more than posts and requests. So requests for the same terms, such as those
for several pages of one search, are served as one, and all that a post or a term brings
along is joined to the postings before these meet the requests.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.highlight import highlight_col
from ..session import write_new
from ..sources.lexicon import Lexicon
from .ranking import spread_ranks
from .text import index_tokens

K1 = 1.2
B = 0.75
#: Hits that one task finds, about.
TASK_HITS = 1_000_000


def post_terms(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each post's index tokens (fine-grained, stop words removed)."""
    return posts.select("topic_id", "article_id", index_tokens(F.col("text"), lexicon).alias("tokens"))


def postings(terms: DataFrame) -> DataFrame:
    """Term occurrence counts per post; posts without tokens have no postings."""
    return (
        terms.select("topic_id", "article_id", F.explode("tokens").alias("term"))
        .groupBy("topic_id", "article_id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def doc_lengths(terms: DataFrame) -> DataFrame:
    """Token count of every post (0 when it has none)."""
    return terms.select("topic_id", "article_id", F.size(F.coalesce("tokens", F.array())).cast("long").alias("dl"))


def request_terms(requests: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Distinct query terms per request; an empty or all-stop-word query has none."""
    toks = index_tokens(F.col("query"), lexicon)
    return requests.select("request_id", "topic_id", F.explode(F.array_distinct(toks)).alias("term"))


def same_searches(terms: DataFrame) -> DataFrame:
    """``(request_id, search_id, topic_id, terms)``: requests for the same terms in a topic share the smallest id among them."""
    asked = terms.groupBy("request_id", "topic_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    return asked.select("request_id", F.min("request_id").over(Window.partitionBy("topic_id", "terms")).alias("search_id"), "topic_id", "terms")


def search_terms(searches: DataFrame) -> DataFrame:
    """Request terms of one request for each search."""
    return searches.where("request_id = search_id").select("request_id", "topic_id", F.explode("terms").alias("term"))


def for_each_request(found: DataFrame, searches: DataFrame) -> DataFrame:
    """What was found for each search, for all requests that share it."""
    asked = searches.select("request_id", "search_id")
    return found.withColumnRenamed("request_id", "search_id").join(asked, "search_id").select(found.columns)


def _hits(terms: DataFrame, index: DataFrame, *columns: Column | str) -> DataFrame:
    """Request terms with their postings; ``columns`` of these and ``df``, the term's posts in all topics.

    A frequent term that many requests ask for has more hits than a task can hold, though few postings. So
    the hits are counted first, and such a term's postings are dealt to several tasks.
    """
    posts = index.groupBy("topic_id", "term").agg(F.count("*").alias("posts"))
    asked = terms.groupBy("topic_id", "term").agg(F.count("*").alias("asked"))
    df = posts.groupBy("term").agg(F.sum("posts").alias("df"))
    counted = asked.join(posts, ["topic_id", "term"]).join(df, "term").withColumn("hits", F.col("asked") * F.col("posts"))
    parts = F.ceil(F.col("hits") / TASK_HITS).cast("int").alias("parts")
    wanted = write_new(counted.select("topic_id", "term", "df", "hits", parts), "wanted_terms")
    tasks = max(terms.sparkSession.sparkContext.defaultParallelism, math.ceil((wanted.agg(F.sum("hits")).first()[0] or 0) / TASK_HITS))
    keys = ["topic_id", "term", "part"]
    spread = terms.join(wanted.select("topic_id", "term", "parts"), ["topic_id", "term"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = index.join(wanted, ["topic_id", "term"]).select("topic_id", "term", F.pmod(F.xxhash64("article_id"), "parts").cast("int").alias("part"), "article_id", *columns)
    return spread.select("request_id", *keys).repartition(tasks, *keys).join(found.repartition(tasks, *keys), keys)


def search_match(terms: DataFrame, index: DataFrame, *more: str) -> DataFrame:
    """Posts of the request's topic with a posting for any of its terms; ``more`` names columns of a post that ``index`` has."""
    return _hits(terms, index, *more).select("request_id", "topic_id", "article_id", *more).distinct()


def search_count(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Matching posts per request, 0 when none; paging does not matter."""
    totals = matches.groupBy("request_id").agg(F.count_distinct("article_id").alias("total"))
    return requests.select("request_id").join(totals, "request_id", "left").select(
        "request_id", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"))


def bm25_scores(terms: DataFrame, index: DataFrame, lengths: DataFrame) -> DataFrame:
    """BM25 score of every (request, matching post), summed over the request's distinct terms."""
    n_docs = lengths.agg(F.count(F.lit(1)).cast("double")).scalar()
    avgdl = lengths.agg(F.avg("dl")).scalar()
    tf = F.col("tf").cast("double")
    idf = F.log(1.0 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = tf + K1 * (1.0 - B + B * F.col("dl") / avgdl)
    hits = _hits(terms, index.join(lengths, ["topic_id", "article_id"]), (idf * tf * (K1 + 1.0) / norm).alias("weight"))
    return hits.groupBy("request_id", "article_id").agg(F.sum("weight").alias("score"))


def search_rank(scores: DataFrame) -> DataFrame:
    """Rank per request by score rounded to 6 places, descending, then post id."""
    rounded = scores.withColumn("score", F.round("score", 6))
    return spread_ranks(rounded, "request_id", [F.desc("score"), F.asc("article_id")]).select("request_id", "article_id", "score", "rank")


def page_rank(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Ranks up to the deepest requested page only.

    The bound is one scalar of the request table; with it Spark plans a partial
    ``WindowGroupLimit`` before the shuffle, so a request matching a large share
    of the posts does not move all its matches into one task.
    """
    deepest = requests.agg(F.max(F.col("offset_rows") + F.col("limit_rows"))).first()[0] or 0
    rounded = scores.withColumn("score", F.round("score", 6))
    order = Window.partitionBy("request_id").orderBy(F.desc("score"), F.asc("article_id"))
    ranked = rounded.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= int(deepest)).select("request_id", "article_id", "score", "rank")


def search_by_likes(terms: DataFrame, index: DataFrame, posts: DataFrame) -> DataFrame:
    """Matches ordered by likes (nulls last), then post id."""
    likes = posts.select("topic_id", "article_id", "attitudes_count")
    liked = search_match(terms, index.join(likes, ["topic_id", "article_id"], "left"), "attitudes_count")
    return spread_ranks(liked, "request_id", [F.desc_nulls_last("attitudes_count"), F.asc("article_id")]).select(
        "request_id", "article_id", "attitudes_count", "rank")


PAGE_FIELDS = ["user_id", "attitudes_count", "comments_count", "reposts_count", "article_created_at",
               "page_url", "text"]


def search_page(ranked: DataFrame, requests: DataFrame, posts: DataFrame) -> DataFrame:
    """The requested slice ``offset < rank <= offset + limit`` with post fields."""
    window = requests.select("request_id", "topic_id", "offset_rows", "limit_rows")
    page = ranked.join(window, "request_id").where(
        (F.col("rank") > F.col("offset_rows")) & (F.col("rank") <= F.col("offset_rows") + F.col("limit_rows")))
    return page.join(posts.select("topic_id", "article_id", *PAGE_FIELDS), ["topic_id", "article_id"], "left").select(
        "request_id", "rank", "article_id", "score", *PAGE_FIELDS)


def highlight(page: DataFrame, terms: DataFrame) -> DataFrame:
    """Replace each page row's text with its highlighted fragment (page rows only)."""
    per_request = terms.groupBy("request_id").agg(F.collect_set("term").alias("terms"))
    return page.join(per_request, "request_id", "left").select(
        "request_id", "rank", "article_id", highlight_col(F.col("text"), F.col("terms")).alias("fragment"))
