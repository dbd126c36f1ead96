"""Ingest jobs: archived fetches and wire messages into deduplicated records.

Attribution, flattening, first-seen selection and the crawl frontier are joins
and aggregates over the fetch archive; nothing is parsed outside the JVM.
Jobs that store results append only keys not stored before, so a rerun after
a stop resumes without emitting accepted records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import detail_url, json_long, normalize_site_time, strip_markup
from ..operators import dedup
from ..sources import responses as rs
from ..sources import wire
from ..sources.tables import read_if_present
from . import common

POST_RECORD = ["topic_id", "article_id", "user_id", "attitudes_count", "article_created_at", "comments_count",
               "reposts_count", "text", "page_url", "followers_count"]
COMMENT_RECORD = ["topic_id", "comment_id", "article_id", "created_at", "user_id", "user_name", "total_number",
                  "like_count", "text"]
PROFILE_RECORD = ["topic_id", "user_id", "screen_name", "description", "follow_count", "followers_count", "gender"]


def _fetches(spark, base):
    return common.table(spark, base, "api_responses")


def _registrations(spark, base):
    return common.table(spark, base, "url_topics")


def attribute_responses(spark: SparkSession, base: str) -> DataFrame:
    """Each fetch with each topic its URL was registered for; unregistered fetches get a null topic."""
    return rs.attribute(_fetches(spark, base), _registrations(spark, base)).select("fetch_id", "url", "topic_id")


def flatten_articles(spark: SparkSession, base: str) -> DataFrame:
    return rs.flatten_articles(_fetches(spark, base))


def flatten_comments(spark: SparkSession, base: str) -> DataFrame:
    return rs.flatten_comments(_fetches(spark, base))


def extract_users(spark: SparkSession, base: str) -> DataFrame:
    return rs.extract_users(_fetches(spark, base))


def normalize_time(spark: SparkSession, base: str) -> DataFrame:
    return rs.normalize_time(_fetches(spark, base))


def _attributed(parsed: DataFrame, url_topics: DataFrame) -> DataFrame:
    registered = url_topics.select("url", "topic_id").distinct()
    return parsed.join(registered, "url", "left")


def _rejects(attributed: DataFrame) -> DataFrame:
    reason = F.when(F.col("topic_id").isNull(), F.lit("url not registered")).otherwise(rs.body_reject_reason())
    return (attributed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("fetch_id", "url", "reason").dropDuplicates(["fetch_id"]))


def search_candidates(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(post candidates per topic with their fetch order, rejected fetches)."""
    attributed = _attributed(rs.search_fetches(_fetches(spark, base)), _registrations(spark, base))
    good = attributed.where(F.col("topic_id").isNotNull() & rs.usable(attributed))
    cards = rs.post_cards(good.select("fetch_id", "url", "fetched_at", "is_object", "j").dropDuplicates(["fetch_id"]))
    cards = cards.join(good.select("fetch_id", "topic_id"), "fetch_id")
    m = "m"
    candidates = cards.select(
        "topic_id", F.col(f"{m}.id").alias("article_id"), F.col(f"{m}.mid").alias("mid"),
        json_long(f"{m}.user.id").alias("user_id"),
        json_long(f"{m}.attitudes_count").alias("attitudes_count"),
        F.col(f"{m}.created_at").alias("article_created_at"),
        json_long(f"{m}.comments_count").alias("comments_count"),
        json_long(f"{m}.reposts_count").alias("reposts_count"),
        strip_markup(F.col(f"{m}.text")).alias("text"),
        detail_url(F.col(f"{m}.id")).alias("page_url"),
        json_long(f"{m}.user.followers_count").alias("followers_count"),
        F.struct(*rs.user_fields(f"{m}.user")).alias("author"),
        F.struct("fetched_at", "fetch_id", "card_index").alias("_order"),
    ).where(F.col("article_id").isNotNull())
    return candidates, _rejects(attributed)


def _first_candidate(candidates: DataFrame, keys, columns) -> DataFrame:
    rest = [c for c in columns if c not in keys]
    picked = candidates.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col("_order")).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def search_posts(spark: SparkSession, base: str) -> DataFrame:
    """One post per (topic, post): the earliest fetch's card, with ``mid`` and its author."""
    candidates, _ = search_candidates(spark, base)
    return _first_candidate(candidates, ["topic_id", "article_id"], POST_RECORD + ["mid", "author"])


def comment_candidates(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(comment candidates, next-page requests, rejected fetches)."""
    attributed = _attributed(rs.comment_fetches(_fetches(spark, base)), _registrations(spark, base))
    good = attributed.where(F.col("topic_id").isNotNull() & rs.usable(attributed))
    pages = good.select("fetch_id", "url", "fetched_at", "is_object", "j").dropDuplicates(["fetch_id"])
    items = rs.comment_items(pages).join(good.select("fetch_id", "topic_id"), "fetch_id")
    candidates = items.select(
        "topic_id", F.col("item.id").alias("comment_id"),
        F.try_parse_url(F.col("url"), F.lit("QUERY"), F.lit("id")).alias("article_id"),
        normalize_site_time(F.col("item.created_at")).alias("created_at"),
        json_long("item.user.id").alias("user_id"),
        F.col("item.user.screen_name").alias("user_name"),
        json_long("item.total_number").alias("total_number"),
        json_long("item.like_count").alias("like_count"),
        strip_markup(F.col("item.text")).alias("text"),
        F.struct(*rs.user_fields("item.user")).alias("author"),
        F.struct("fetched_at", "fetch_id", "item_index").alias("_order"),
    ).where(F.col("comment_id").isNotNull())
    cursor = F.col("j.data.max_id")
    more = good.where(cursor.isNotNull() & (cursor != "0") & (cursor != ""))
    next_pages = more.select(
        rs.next_page_url(F.col("url"), cursor, F.coalesce(F.col("j.data.max_id_type"), F.lit("0"))).alias("url"),
        "topic_id", F.lit("comment").alias("kind"))
    return candidates, next_pages, _rejects(attributed)


def comment_records(spark: SparkSession, base: str) -> DataFrame:
    candidates, _, _ = comment_candidates(spark, base)
    return _first_candidate(candidates, ["topic_id", "comment_id"], COMMENT_RECORD + ["author"])


def _profiles_from(records: DataFrame) -> DataFrame:
    """First-seen profiles per (topic, user) from the chosen records' authors."""
    authors = records.select("topic_id", "author.*", F.col("_seen")).where(F.col("user_id").isNotNull())
    rest = [c for c in PROFILE_RECORD if c not in ("topic_id", "user_id")]
    picked = authors.groupBy("topic_id", "user_id").agg(F.min_by(F.struct(*rest), F.col("_seen")).alias("_r"))
    return picked.select("topic_id", "user_id", *[F.col(f"_r.{c}").alias(c) for c in rest])


def _append_new(spark: SparkSession, rows: DataFrame, path: str, keys) -> DataFrame:
    """Append rows whose key is not stored at ``path`` yet; return the stored table."""
    stored = read_if_present(spark, path)
    if stored is not None:
        rows = rows.join(stored.select(*keys), list(keys), "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def ingest_search_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Posts, author profiles, comment-page requests and rejects from archived search pages."""
    path = common.out_dir(spark, "ingest_search", out)
    candidates, rejects = search_candidates(spark, base)
    chosen = _first_candidate(candidates, ["topic_id", "article_id"],
                              POST_RECORD + ["mid", "author", "_order"]).persist()
    posts = _append_new(spark, chosen.select(*POST_RECORD, "mid"), f"{path}/posts", ["topic_id", "article_id"])
    _append_new(spark, _profiles_from(candidates.withColumn("_seen", F.col("_order"))), f"{path}/profiles",
                ["topic_id", "user_id"])
    requests = chosen.select(rs.comment_url(F.col("article_id"), F.col("mid")).alias("url"), "topic_id",
                             F.lit("comment").alias("kind"))
    _append_new(spark, requests, f"{path}/requests", ["url", "topic_id"])
    _append_new(spark, rejects, f"{path}/rejects", ["fetch_id"])
    chosen.unpersist()
    return posts.select(*POST_RECORD)


def ingest_comment_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Comments, commenter profiles, next-page requests and rejects from archived comment pages."""
    path = common.out_dir(spark, "ingest_comments", out)
    candidates, next_pages, rejects = comment_candidates(spark, base)
    chosen = _first_candidate(candidates, ["topic_id", "comment_id"], COMMENT_RECORD + ["author", "_order"]).persist()
    stored = _append_new(spark, chosen.select(*COMMENT_RECORD), f"{path}/comments", ["topic_id", "comment_id"])
    _append_new(spark, _profiles_from(candidates.withColumn("_seen", F.col("_order"))), f"{path}/profiles",
                ["topic_id", "user_id"])
    _append_new(spark, next_pages.distinct(), f"{path}/requests", ["url", "topic_id"])
    _append_new(spark, rejects, f"{path}/rejects", ["fetch_id"])
    chosen.unpersist()
    return stored.select(*COMMENT_RECORD)


def request_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Every derived crawl request: search pages per topic, comment pages per post, next pages."""
    search = rs.search_urls(common.table(spark, base, "topics"))
    posts = search_posts(spark, base)
    comments = posts.select(rs.comment_url(F.col("article_id"), F.col("mid")).alias("url"), "topic_id",
                            F.lit("comment").alias("kind"))
    _, next_pages, _ = comment_candidates(spark, base)
    return search.unionByName(comments).unionByName(next_pages).distinct()


def unfetched_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests never fetched, plus registered ones flagged for refetch."""
    registered = _registrations(spark, base)
    candidates = request_frontier(spark, base).unionByName(
        registered.select("url", "topic_id", "kind")).distinct()
    fetched = _fetches(spark, base).select("url").distinct()
    never = candidates.join(fetched, "url", "left_anti")
    flagged = registered.where(F.col("refetch")).select("url", "topic_id").distinct()
    refetch = candidates.join(flagged, ["url", "topic_id"], "left_semi")
    return never.unionByName(refetch).distinct()


def pending_requests(spark: SparkSession, base: str, request_map: str | None = None) -> DataFrame:
    """List the requests still to fetch, and register them with their topic in the request map.

    A request that the map already holds is listed but not registered again.
    """
    pending = common.write_table(unfetched_requests(spark, base), common.out_dir(spark, "pending_requests", None))
    entries = pending.withColumns({"set_at": F.current_timestamp(), "refetch": F.lit(False)})
    _append_new(spark, entries, common.out_dir(spark, "request_map", request_map), ["url", "topic_id", "kind"])
    return pending


def crawl_round(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One round of the crawl: the request map after it, with what was ``added`` and what is ``pending``.

    Requests still to fetch join the map, whose earlier rows and refetch flags stay. They only
    come from fetches, topics and the map, and an added request was never fetched. So a second round over the same fetches adds nothing.
    Writes the new map to ``<out>/url_topics.parquet``, from where the next round can read it, and the pending requests to ``<out>/queue``.
    """
    path = common.out_dir(spark, "crawl_round", out)
    keys = ["url", "topic_id", "kind"]
    before = _registrations(spark, base)
    pending = common.write_table(unfetched_requests(spark, base), f"{path}/queue")
    added = pending.join(before.select(*keys), keys, "left_anti").withColumns({"set_at": F.current_timestamp(), "refetch": F.lit(False)})
    after = common.write_table(before.distinct().unionByName(added.withColumn("added", F.lit(True)), allowMissingColumns=True), f"{path}/url_topics.parquet")
    rows = after.groupBy(*keys).agg(F.coalesce(F.bool_or("added"), F.lit(False)).alias("added"))
    return rows.join(pending.withColumn("pending", F.lit(True)), keys, "left").select(*keys, "added", F.coalesce("pending", F.lit(False)).alias("pending"))


def decode_wire_records(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Comment messages decoded to typed rows; undecodable ones written to ``<out>/rejects``."""
    path = common.out_dir(spark, "wire_comments", out)
    messages = common.table(spark, base, "wire_messages")
    rows, rejects = wire.decode_comments(messages, wire.topic_key(messages))
    rejects.write.mode("errorifexists").parquet(f"{path}/rejects")
    return rows


def decode_wire_profiles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    path = common.out_dir(spark, "wire_profiles", out)
    messages = common.table(spark, base, "wire_messages")
    rows, rejects = wire.decode_profiles(messages, wire.topic_key(messages))
    rejects.write.mode("errorifexists").parquet(f"{path}/rejects")
    return rows


def decode_wire_posts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    path = common.out_dir(spark, "wire_posts", out)
    messages = common.table(spark, base, "wire_messages")
    rows, rejects = wire.decode_posts(messages, wire.topic_key(messages))
    rejects.write.mode("errorifexists").parquet(f"{path}/rejects")
    return rows


def encode_records(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Deduplicated comments as wire messages, also published to a keyed text sink."""
    path = common.out_dir(spark, "wire_out", out)
    messages = wire.encode_comments(dedup.dedup_comments(common.table(spark, base, "comment_feed")),
                                    wire.topic_key(common.table(spark, base, "wire_messages")))
    stored = common.write_table(messages, f"{path}/messages")
    wire.publish_messages(stored, f"{path}/sink")
    return stored


# Reference SQL (DuckDB): fetches with every topic their exact URL was registered for.
ATTRIBUTE_RESPONSES_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, url FROM api_responses),
r AS (SELECT DISTINCT url, topic_id FROM url_topics)
SELECT f.fetch_id, f.url, r.topic_id FROM f LEFT JOIN r USING (url)
"""
