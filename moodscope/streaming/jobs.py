"""Structured Streaming jobs over record feeds.

Each job reads a folder of Parquet files as a stream (in arrival order, one or
more files per micro-batch), processes every micro-batch with the same batch
operators through ``foreachBatch``, and keeps its state as batch-partitioned
tables under ``state_dir`` (see ``state.py``) next to the stream checkpoint.

State never expires: a comment of any age updates its own hour, and a
duplicate arriving weeks later is still dropped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts, dedup, metrics, model, search, text
from ..sources.lexicon import Lexicon
from ..sources.tables import read_if_present, read_stream_table
from .state import BatchTable, anti_join, read_switch, run_available

COMMENT_TRIGGER_FILES = 1


def _stream(spark, feed_dir, kind, files_per_batch):
    return read_stream_table(spark, feed_dir, kind, max_files_per_trigger=files_per_batch)


def _dedup_step(spark, batch: DataFrame, batch_id: int, seen: BatchTable, keys, columns) -> DataFrame:
    """First record per key of this batch that no earlier batch accepted; stored as the batch's output."""
    firsts = dedup.first_per_key(batch, keys, columns)
    fresh = anti_join(firsts, seen.before(batch_id), keys)
    seen.write(fresh, batch_id)
    return _partition(spark, seen, batch_id)


def _partition(spark, table: BatchTable, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{table.path}/batch_id={int(batch_id)}")


def _add_totals(spark, partial: DataFrame, batch_id: int, counts: BatchTable, totals: BatchTable, keys) -> None:
    """Store this batch's partial counts, then overwrite the totals of the keys it changed."""
    counts.write(partial, batch_id)
    changed = _partition(spark, counts, batch_id).select(*keys).distinct()
    history = counts.upto(batch_id)
    new_totals = history.join(changed, list(keys), "left_semi").groupBy(*keys).agg(F.sum("n").alias("n"))
    totals.write(new_totals, batch_id)


def _resolved_totals(totals: BatchTable, keys) -> DataFrame:
    return totals.latest(keys)


def stream_dedup_comments(spark: SparkSession, feed_dir: str, state_dir: str,
                          files_per_batch: int | None = COMMENT_TRIGGER_FILES) -> DataFrame:
    """Pass each comment per topic once across micro-batches (first-arrived record)."""
    seen = BatchTable(spark, f"{state_dir}/accepted")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _dedup_step(spark, batch, batch_id, seen, dedup.COMMENT_KEY, dedup.COMMENT_COLUMNS)

    run_available(_stream(spark, feed_dir, "comment_feed", files_per_batch), handle, f"{state_dir}/checkpoint")
    return seen.all().select(*dedup.COMMENT_COLUMNS)


def _hourly_handler(spark, lexicon: Lexicon, fitted: PipelineModel, state_dir: str, after=None):
    seen = BatchTable(spark, f"{state_dir}/accepted")
    counts = BatchTable(spark, f"{state_dir}/hourly_counts")
    totals = BatchTable(spark, f"{state_dir}/hourly")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _dedup_step(spark, batch, batch_id, seen, dedup.COMMENT_KEY, dedup.COMMENT_COLUMNS)
        scored = model.score(fresh.withColumn("tokens", text.content_tokens("text", lexicon)), fitted)
        partial = metrics.polarity_counts(scored)
        _add_totals(spark, partial, batch_id, counts, totals, ["topic_id", "hour", "polarity"])
        if after is not None:
            after(batch_id)

    return handle, totals


def hourly_table(totals: BatchTable) -> DataFrame:
    return metrics.hourly_from_counts(_resolved_totals(totals, ["topic_id", "hour", "polarity"]))


def hourly_polarity_stream(spark: SparkSession, feed_dir: str, lexicon: Lexicon, fitted: PipelineModel,
                           state_dir: str, files_per_batch: int | None = COMMENT_TRIGGER_FILES) -> DataFrame:
    """Deduplicate, score and count comments into hourly polarity totals with no lateness limit."""
    handle, totals = _hourly_handler(spark, lexicon, fitted, state_dir)
    run_available(_stream(spark, feed_dir, "comment_feed", files_per_batch), handle, f"{state_dir}/checkpoint")
    return hourly_table(totals)


def word_cloud_stream(spark: SparkSession, feed_dir: str, lexicon: Lexicon, state_dir: str,
                      files_per_batch: int | None = COMMENT_TRIGGER_FILES) -> DataFrame:
    """Running word totals per topic since start; only changed totals are written per batch."""
    seen = BatchTable(spark, f"{state_dir}/accepted")
    counts = BatchTable(spark, f"{state_dir}/word_counts")
    totals = BatchTable(spark, f"{state_dir}/words")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _dedup_step(spark, batch, batch_id, seen, dedup.COMMENT_KEY, dedup.COMMENT_COLUMNS)
        toks = fresh.select("topic_id", text.cloud_tokens("text", lexicon).alias("tokens"))
        _add_totals(spark, metrics.word_counts(toks), batch_id, counts, totals, ["topic_id", "word"])

    run_available(_stream(spark, feed_dir, "comment_feed", files_per_batch), handle, f"{state_dir}/checkpoint")
    return _resolved_totals(totals, ["topic_id", "word"]).select("topic_id", "word", F.col("n").cast("long"))


def current_users(spark: SparkSession, users_dir: str, upto: int | None = None) -> DataFrame | None:
    """The user table kept by ``user_profile_stream``: latest record per (topic, user).

    With ``upto``, the table as it was after that batch of profiles.
    """
    table = BatchTable(spark, users_dir)
    rows = table.all() if upto is None else table.upto(upto)
    if rows is None:
        return None
    return dedup.last_per_key(rows, dedup.USER_KEY, dedup.USER_COLUMNS)


def gender_mix_stream(spark: SparkSession, feed_dir: str, users_dir: str, state_dir: str,
                      files_per_batch: int | None = COMMENT_TRIGGER_FILES) -> DataFrame:
    """Running comment counts per topic and gender, each comment labelled by the user table of its batch.

    How far the user table had come is recorded before any output, so a replayed batch gets the
    same labels although profiles have changed since.
    """
    versions = BatchTable(spark, f"{state_dir}/user_versions")
    seen = BatchTable(spark, f"{state_dir}/accepted")
    counts = BatchTable(spark, f"{state_dir}/gender_counts")
    totals = BatchTable(spark, f"{state_dir}/genders")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _dedup_step(spark, batch, batch_id, seen, dedup.COMMENT_KEY, dedup.COMMENT_COLUMNS)
        recorded = versions.upto(batch_id)
        row = None if recorded is None else recorded.where(F.col("for_batch") == batch_id).first()
        if row is None:
            table = read_if_present(spark, users_dir)
            last = None if table is None else table.agg(F.max("batch_id")).first()[0]
            last = -1 if last is None else int(last)
            versions.write(spark.createDataFrame([(batch_id, last)], "for_batch long, users_batch long"), batch_id)
        else:
            last = row["users_batch"]
        users = current_users(spark, users_dir, last)
        if users is None:
            users = spark.createDataFrame([], "topic_id bigint, user_id bigint, gender string")
        labelled = metrics.with_gender(fresh, users)
        _add_totals(spark, metrics.gender_counts(labelled), batch_id, counts, totals, ["topic_id", "gender"])

    run_available(_stream(spark, feed_dir, "comment_feed", files_per_batch), handle, f"{state_dir}/checkpoint")
    return _resolved_totals(totals, ["topic_id", "gender"]).select("topic_id", "gender", F.col("n").cast("long"))


def user_profile_stream(spark: SparkSession, feed_dir: str, users_dir: str, state_dir: str,
                        files_per_batch: int | None = COMMENT_TRIGGER_FILES) -> DataFrame:
    """Keep the per-topic user table current and refresh the follower ranking of changed topics."""
    users = BatchTable(spark, users_dir)
    ranking = BatchTable(spark, f"{state_dir}/ranking")

    def handle(batch: DataFrame, batch_id: int) -> None:
        users.write(dedup.last_per_key(batch, dedup.USER_KEY, dedup.USER_COLUMNS), batch_id)
        changed = _partition(spark, users, batch_id).select("topic_id").distinct()
        table = dedup.last_per_key(users.upto(batch_id), dedup.USER_KEY, dedup.USER_COLUMNS)
        ranking.write(metrics.top_followers(table.join(changed, "topic_id", "left_semi")), batch_id)

    run_available(_stream(spark, feed_dir, "profile_feed", files_per_batch), handle, f"{state_dir}/checkpoint")
    return current_users(spark, users_dir)


def current_ranking(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per topic, the ranking written by the latest batch that changed it."""
    table = BatchTable(spark, f"{state_dir}/ranking")
    rows = spark.read.parquet(table.path)
    last = rows.groupBy("topic_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["topic_id", "batch_id"], "left_semi").drop("batch_id")


def article_index_stream(spark: SparkSession, feed_dir: str, lexicon: Lexicon, state_dir: str,
                         files_per_batch: int | None = COMMENT_TRIGGER_FILES) -> DataFrame:
    """Replace posts in the post table and rebuild postings and lengths of the changed posts."""
    posts = BatchTable(spark, f"{state_dir}/posts")
    index = BatchTable(spark, f"{state_dir}/postings")
    lengths = BatchTable(spark, f"{state_dir}/doc_lengths")

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = dedup.last_per_key(batch, dedup.POST_KEY, dedup.POST_COLUMNS)
        posts.write(latest, batch_id)
        changed = _partition(spark, posts, batch_id)
        terms = search.post_terms(changed, lexicon).join(changed.select("topic_id", "article_id", "seq"),
                                                         ["topic_id", "article_id"])
        index.write(search.postings(terms.select("topic_id", "article_id", "tokens"))
                    .join(changed.select("topic_id", "article_id", "seq"), ["topic_id", "article_id"]), batch_id)
        lengths.write(search.doc_lengths(terms).join(changed.select("topic_id", "article_id", "seq"),
                                                     ["topic_id", "article_id"]), batch_id)

    run_available(_stream(spark, feed_dir, "post_feed", files_per_batch), handle, f"{state_dir}/checkpoint")
    return current_posts(spark, state_dir)


def current_posts(spark: SparkSession, state_dir: str) -> DataFrame:
    return dedup.last_per_key(BatchTable(spark, f"{state_dir}/posts").all(), dedup.POST_KEY, dedup.POST_COLUMNS)


def current_index(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """(postings, document lengths) of the current post versions only.

    Each post has those of one batch, the last that wrote its current version, so neither a
    replaced post nor one delivered again leaves anything behind.
    """
    keys = ["topic_id", "article_id"]
    live = (spark.read.parquet(f"{state_dir}/posts").groupBy(*keys)
            .agg(F.max(F.struct("seq", "batch_id")).alias("last")).select(*keys, "last.*"))
    of = lambda name: (spark.read.parquet(f"{state_dir}/{name}")
                       .join(live, [*keys, "seq", "batch_id"], "left_semi").drop("seq", "batch_id"))
    return of("postings"), of("doc_lengths")


def score_comment_stream(spark: SparkSession, feed_dir: str, lexicon: Lexicon, store: model.ModelStore,
                         state_dir: str, files_per_batch: int | None = COMMENT_TRIGGER_FILES) -> DataFrame:
    """Score each micro-batch with the model in service at that batch; feed the archive and hourly counts.

    The model version used by a batch id is recorded before any output, so a
    replayed batch is scored with the same version.
    """
    versions = BatchTable(spark, f"{state_dir}/model_versions")
    archive = BatchTable(spark, f"{state_dir}/archive")
    seen = BatchTable(spark, f"{state_dir}/accepted")
    counts = BatchTable(spark, f"{state_dir}/hourly_counts")
    totals = BatchTable(spark, f"{state_dir}/hourly")

    def handle(batch: DataFrame, batch_id: int) -> None:
        recorded = versions.upto(batch_id)
        row = None if recorded is None else recorded.where(F.col("for_batch") == batch_id).first()
        version = row["version"] if row else store.current_version()
        if row is None:
            versions.write(spark.createDataFrame([(batch_id, version)], "for_batch long, version string"), batch_id)
        fitted = store.load(version)
        scored = model.score(batch.withColumn("tokens", text.content_tokens("text", lexicon)), fitted).persist()
        latest = dedup.last_per_key(scored, dedup.COMMENT_KEY,
                                    dedup.COMMENT_COLUMNS + ["tokens", "prediction", "margin", "polarity"])
        archive.write(latest, batch_id)
        fresh = _dedup_step(spark, scored.select(*dedup.COMMENT_COLUMNS, "polarity"), batch_id, seen,
                            dedup.COMMENT_KEY, dedup.COMMENT_COLUMNS + ["polarity"])
        _add_totals(spark, metrics.polarity_counts(fresh), batch_id, counts, totals, ["topic_id", "hour", "polarity"])
        scored.unpersist()

    run_available(_stream(spark, feed_dir, "comment_feed", files_per_batch), handle, f"{state_dir}/checkpoint")
    final = dedup.last_per_key(archive.all(), dedup.COMMENT_KEY,
                               dedup.COMMENT_COLUMNS + ["tokens", "prediction", "margin", "polarity"])
    return final.select("topic_id", "comment_id", "prediction", "margin", "polarity")


def _outbox_step(spark, messages: DataFrame, batch_id: int, outbox: BatchTable, switch_path, default_on) -> None:
    if not read_switch(spark, switch_path, default_on):
        return
    outbox.write(alerts.unsent(messages, outbox.before(batch_id)), batch_id)


def negative_share_alert_job(spark: SparkSession, feed_dir: str, lexicon: Lexicon, fitted: PipelineModel,
                             topics: DataFrame, state_dir: str, switch_path: str | None = None,
                             enabled: bool = True, threshold: float = alerts.NEGATIVE_SHARE,
                             files_per_batch: int | None = COMMENT_TRIGGER_FILES) -> DataFrame:
    """After each comment batch, alert once per topic-hour whose negative share reaches the threshold."""
    outbox = BatchTable(spark, f"{state_dir}/outbox")
    holder = {}

    def after(batch_id: int) -> None:
        totals = holder["totals"]
        current = metrics.hourly_from_counts(
            dedup.last_per_key(spark.read.parquet(totals.path).where(F.col("batch_id") <= batch_id),
                               ["topic_id", "hour", "polarity"], ["topic_id", "hour", "polarity", "n"],
                               order="batch_id"))
        touched = spark.read.parquet(f"{totals.path}/batch_id={batch_id}").select("topic_id", "hour").distinct()
        hot = alerts.negative_alerts(current.join(touched, ["topic_id", "hour"], "left_semi"), threshold)
        messages = alerts.negative_messages(hot, topics)
        _outbox_step(spark, messages, batch_id, outbox, switch_path, enabled)

    handle, totals = _hourly_handler(spark, lexicon, fitted, state_dir, after=after)
    holder["totals"] = totals
    run_available(_stream(spark, feed_dir, "comment_feed", files_per_batch), handle, f"{state_dir}/checkpoint")
    sent = outbox.all()
    if sent is None:
        return spark.createDataFrame([], "topic_id bigint, hour timestamp, name string, share double, message string")
    return sent.where(F.col("kind") == "negative").select("topic_id", "hour", "name", "share", "message")


def influencer_alert_job(spark: SparkSession, feed_dir: str, state_dir: str, switch_path: str | None = None,
                         enabled: bool = True, files_per_batch: int | None = COMMENT_TRIGGER_FILES) -> DataFrame:
    """Alert once when a post is first seen for a topic and its author has over a million followers."""
    seen = BatchTable(spark, f"{state_dir}/accepted")
    outbox = BatchTable(spark, f"{state_dir}/outbox")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _dedup_step(spark, batch, batch_id, seen, dedup.POST_KEY, dedup.POST_COLUMNS)
        messages = alerts.influencer_messages(alerts.influencer_alerts(fresh))
        _outbox_step(spark, messages, batch_id, outbox, switch_path, enabled)

    run_available(_stream(spark, feed_dir, "post_feed", files_per_batch), handle, f"{state_dir}/checkpoint")
    sent = outbox.all()
    if sent is None:
        return spark.createDataFrame([], "topic_id bigint, article_id string, followers_count bigint, message string")
    return sent.select("topic_id", "article_id", "followers_count", "message")


__all__ = [
    "stream_dedup_comments", "hourly_polarity_stream", "word_cloud_stream", "gender_mix_stream",
    "user_profile_stream", "article_index_stream", "score_comment_stream", "negative_share_alert_job",
    "influencer_alert_job", "hourly_table", "current_users", "current_ranking", "current_posts",
    "current_index",
]
