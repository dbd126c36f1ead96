"""The live monitor: four streams over raw messages keep every topic's figures current.

Comments count once, by their first message; the seen keys are in Spark's state store, so a
batch's work doesn't grow with what came before. Of profiles and posts the latest message is
current. Undecodable messages are set aside. Every stream has its own interval and checkpoint and goes on from it after a stop;
batch sizes, repeated messages and replayed batches change no figure.

The state store holds one record for each comment. For large monitors, let it live on disk:
``spark.sql.streaming.stateStore.providerClass`` names Spark's RocksDB provider in ``session.DEFAULT_CONF``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import hour_of
from ..operators import dedup, metrics, model, search, text
from ..sources import wire
from ..sources.lexicon import Lexicon
from ..sources.tables import read_stream_table
from .topic_tables import TopicTable

#: How often each stream looks for new messages.
INTERVALS = {"comment": "5 seconds", "user": "2 seconds", "article": "60 seconds", "rejects": "60 seconds"}

RECORD = ["msg_seq", "article_id", "created_at", "user_id", "user_name", "total_number", "like_count", "text"]


def first_records(rows: DataFrame, keys: list[str], columns: list[str], order: str) -> DataFrame:
    """On a stream in update mode: the first record of each key, in the batch that brings the key and in no other.

    All rows of a batch bear the batch's time, which a replay keeps. So a key is new where
    its earliest time is its latest. ``fresh_records`` picks those from a batch of the result.
    """
    return (rows.withColumn("batch_time", F.current_timestamp()).groupBy(*keys)
            .agg(F.min_by(F.struct(*columns), order).alias("record"), F.min("batch_time").alias("since"), F.max("batch_time").alias("now")))


def fresh_records(batch: DataFrame, keys: list[str]) -> DataFrame:
    return batch.where("since = now").select(*keys, "record.*")


def summed(*keys: str):
    """Merge rule of running totals ``n``."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n"))


def latest(keys: list[str], columns: list[str]):
    """Merge rule of tables whose latest record of a key replaces earlier ones."""
    return lambda rows: dedup.last_per_key(rows, keys, columns, order="msg_seq")


def latest_terms(rows: DataFrame) -> DataFrame:
    """Merge rule of postings: only those of a post's latest text stay. A post without terms has one row with a null term."""
    last = rows.groupBy("topic_id", "article_id").agg(F.max("msg_seq").alias("msg_seq"))
    return rows.join(last, ["topic_id", "article_id", "msg_seq"], "left_semi").distinct()


class Monitor:
    """Streams and tables of one monitor, all below ``state_dir``.

    ``messages_dir`` receives files of raw messages in the order of ``msg_seq``. ``topic_key`` is the
    messages' name for the topic id. The model stays the same for the life of the monitor.
    """

    def __init__(self, spark: SparkSession, messages_dir: str, state_dir: str, lexicon: Lexicon, fitted: PipelineModel, topic_key: str, files_per_batch: int | None = None):
        self.spark, self.messages_dir, self.state_dir = spark, messages_dir, state_dir.rstrip("/")
        self.lexicon, self.fitted, self.topic_key, self.files_per_batch = lexicon, fitted, topic_key, files_per_batch
        profile = ["topic_id", "user_id", "msg_seq", "screen_name", "description", "follow_count", "followers_count", "gender"]
        post = ["topic_id", "article_id", "msg_seq", "user_id", "attitudes_count", "article_created_at", "comments_count", "reposts_count", "text", "page_url", "followers_count"]
        self.archive = self._table("archive", "topic_id long, comment_id string, msg_seq long, article_id string, created_at timestamp, user_id long, user_name string, total_number long, "
                                              "like_count long, text string, tokens array<string>, prediction double, margin double, polarity int")
        self.hours = self._table("hours", "topic_id long, hour timestamp, polarity int, n long", summed("topic_id", "hour", "polarity"))
        self.words = self._table("words", "topic_id long, word string, n long", summed("topic_id", "word"))
        self.commenters = self._table("commenters", "topic_id long, user_id long, n long", summed("topic_id", "user_id"))
        self.users = self._table("users", "topic_id long, user_id long, msg_seq long, screen_name string, description string, follow_count long, followers_count long, gender string", latest(dedup.USER_KEY, profile))
        self.posts = self._table("posts", "topic_id long, article_id string, msg_seq long, user_id long, attitudes_count long, article_created_at string, comments_count long, reposts_count long, "
                                          "text string, page_url string, followers_count long", latest(dedup.POST_KEY, post))
        self.terms = self._table("terms", "topic_id long, article_id string, msg_seq long, term string, tf long", latest_terms)

    def _table(self, name: str, schema: str, merge=None) -> TopicTable:
        return TopicTable(self.spark, f"{self.state_dir}/{name}", schema, merge)

    def _messages(self) -> DataFrame:
        return read_stream_table(self.spark, self.messages_dir, "wire_messages", self.files_per_batch)

    def _add_comments(self, batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_records(batch, dedup.COMMENT_KEY).withColumn("tokens", text.content_tokens("text", self.lexicon))
        scored = model.score(fresh, self.fitted).withColumn("polarity", F.col("polarity").cast("int"))
        kept = self.archive.write(scored.select("topic_id", "comment_id", *RECORD, "tokens", "prediction", "margin", "polarity"), batch_id)
        count = F.count("*").alias("n")
        self.hours.write(kept.groupBy("topic_id", hour_of("created_at").alias("hour"), "polarity").agg(count), batch_id)
        self.words.write(metrics.word_counts(kept.select("topic_id", text.cloud_tokens("text", self.lexicon).alias("tokens"))), batch_id)
        self.commenters.write(kept.groupBy("topic_id", "user_id").agg(count), batch_id)

    def _add_profiles(self, batch: DataFrame, batch_id: int) -> None:
        self.users.write(self.users.merge(batch), batch_id)

    def _add_posts(self, batch: DataFrame, batch_id: int) -> None:
        changed = self.posts.write(self.posts.merge(batch), batch_id)
        found = search.postings(search.post_terms(changed, self.lexicon))
        self.terms.write(changed.select(*dedup.POST_KEY, "msg_seq").join(found, dedup.POST_KEY, "left").select(*dedup.POST_KEY, "msg_seq", "term", F.col("tf").cast("long").alias("tf")), batch_id)

    def start(self, intervals: dict[str, str] | None = None, once: bool = False) -> list[StreamingQuery]:
        """Start all streams; with ``once``, each works off what is there and ends."""
        every = INTERVALS | (intervals or {})
        raw = self._messages()
        comments = wire.decode_comments(raw, self.topic_key)[0]
        rejects = [decode(raw, self.topic_key)[1] for decode in (wire.decode_comments, wire.decode_profiles, wire.decode_posts)]
        writers = {
            "comment": first_records(comments, dedup.COMMENT_KEY, RECORD, "msg_seq").writeStream.outputMode("update").foreachBatch(self._add_comments),
            "user": wire.decode_profiles(raw, self.topic_key)[0].writeStream.foreachBatch(self._add_profiles),
            "article": wire.decode_posts(raw, self.topic_key)[0].writeStream.foreachBatch(self._add_posts),
            "rejects": rejects[0].union(rejects[1]).union(rejects[2]).dropDuplicates(["msg_seq"]).writeStream.format("parquet").option("path", f"{self.state_dir}/rejects"),
        }
        trigger = {"availableNow": True} if once else None
        return [writer.queryName(f"monitor-{name}").option("checkpointLocation", f"{self.state_dir}/checkpoints/{name}").trigger(**(trigger or {"processingTime": every[name]})).start() for name, writer in writers.items()]

    def catch_up(self) -> None:
        """Work off all messages that have arrived, then stop; an error in any stream is raised."""
        for query in self.start(once=True):
            query.awaitTermination()

    def rejected(self) -> DataFrame:
        """Messages that could not be decoded: ``(msg_seq, stream, value, reason)``."""
        return self.spark.read.schema("msg_seq long, stream string, value string, reason string").parquet(f"{self.state_dir}/rejects")

    def hourly_polarity(self, topic: int | None = None) -> DataFrame:
        return metrics.hourly_from_counts(self.hours.read(topic).where("hour IS NOT NULL"))

    def gender_counts(self, topic: int | None = None) -> DataFrame:
        """Comments by the gender that their authors' current profiles give."""
        people = self.users.read(topic).select("topic_id", "user_id", F.col("gender").alias("code"))
        labelled = self.commenters.read(topic).join(people, dedup.USER_KEY, "left").withColumn("gender", metrics.gender_label("code"))
        return labelled.groupBy("topic_id", "gender").agg(F.sum("n").alias("n"))

    def figures(self, topic: int | None = None) -> DataFrame:
        """One row for each topic with an accepted message: comments by polarity, users, posts and the most-followed user."""
        classes = {"negative": 0, "positive": 1, "neutral": 2}
        comments = self.hours.read(topic).groupBy("topic_id").agg(F.sum("n").alias("comments"), *(F.sum(F.when(F.col("polarity") == k, F.col("n")).otherwise(0)).alias(name) for name, k in classes.items()))
        followed = F.when(F.col("followers_count").isNotNull(), F.struct(F.col("followers_count"), -F.col("user_id")))
        users = self.users.read(topic).groupBy("topic_id").agg(F.count("*").alias("users"), F.max_by("user_id", followed).alias("top_user_id"))
        posts = self.posts.read(topic).groupBy("topic_id").agg(F.count("*").alias("posts"))
        counts = ["comments", *classes, "users", "posts"]
        return (comments.join(users, "topic_id", "full").join(posts, "topic_id", "full")
                .select("topic_id", *(F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in counts), "top_user_id"))
