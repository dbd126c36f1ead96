"""Keyed deduplication and upserts.

"First" and "last" are by arrival order (``seq``). Both are one hash/sort
aggregate with ``min_by``/``max_by`` over a struct of the record: Spark
combines duplicates map-side before the shuffle, so a key redelivered millions
of times still sends one row per map partition, unlike a ``row_number`` window
that would drag every copy of a hot key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMENT_KEY = ["topic_id", "comment_id"]
USER_KEY = ["topic_id", "user_id"]
POST_KEY = ["topic_id", "article_id"]

COMMENT_COLUMNS = ["topic_id", "comment_id", "seq", "article_id", "created_at", "user_id",
                   "user_name", "total_number", "like_count", "text"]
USER_COLUMNS = ["topic_id", "user_id", "seq", "screen_name", "description", "follow_count",
                "followers_count", "gender"]
POST_COLUMNS = ["topic_id", "article_id", "seq", "user_id", "attitudes_count", "article_created_at",
                "comments_count", "reposts_count", "text", "page_url", "followers_count"]


def _pick(df: DataFrame, keys, columns, order: str, newest: bool) -> DataFrame:
    rest = [c for c in columns if c not in keys]
    chooser = F.max_by if newest else F.min_by
    picked = (
        df.groupBy(*keys)
        .agg(chooser(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_r"))
    )
    return picked.select(*keys, *[F.col("_r")[c].alias(c) for c in rest]).select(*columns)


def first_per_key(df: DataFrame, keys, columns, order: str = "seq") -> DataFrame:
    """The earliest-arrived record of each key (rows sharing ``order`` are copies)."""
    return _pick(df, keys, columns, order, newest=False)


def last_per_key(df: DataFrame, keys, columns, order: str = "seq") -> DataFrame:
    """The latest-arrived record of each key; it replaces earlier ones whole, nulls included."""
    return _pick(df, keys, columns, order, newest=True)


def dedup_comments(comments: DataFrame) -> DataFrame:
    return first_per_key(comments, COMMENT_KEY, COMMENT_COLUMNS)


def dedup_users(profiles: DataFrame) -> DataFrame:
    return first_per_key(profiles, USER_KEY, USER_COLUMNS)


def dedup_articles(posts: DataFrame) -> DataFrame:
    return first_per_key(posts, POST_KEY, POST_COLUMNS)


def upsert_users(profiles: DataFrame) -> DataFrame:
    return last_per_key(profiles, USER_KEY, USER_COLUMNS)


def upsert_articles(posts: DataFrame) -> DataFrame:
    return last_per_key(posts, POST_KEY, POST_COLUMNS)


def latest_comments(comments: DataFrame) -> DataFrame:
    return last_per_key(comments, COMMENT_KEY, COMMENT_COLUMNS)


def new_records(batch: DataFrame, seen: DataFrame, keys, columns, order: str = "seq") -> DataFrame:
    """First record of each key of ``batch`` that no earlier load (``seen``) accepted."""
    fresh = batch.join(seen.select(*keys).distinct(), list(keys), "left_anti")
    return first_per_key(fresh, keys, columns, order)


def merge_latest(table: DataFrame, batch: DataFrame, keys, columns, order: str = "seq") -> DataFrame:
    """Upsert ``batch`` into ``table``: the record with the larger ``order`` wins per key."""
    return last_per_key(table.select(*columns).unionByName(batch.select(*columns)), keys, columns, order)
