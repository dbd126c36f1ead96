"""Jobs on what is stored already: rescoring old comments, and history for new topics."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dedup, keywords, metrics, model, text
from ..session import run_dir, write_new
from ..sources.tables import read_if_present
from . import audience, common, ingest, polarity


class Snapshots:
    """Versions of several tables that belong together.

    A version is written once, all its tables before it is published. Publishing adds one row, and
    readers take all tables from the version published last: never some old and some new ones.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def save(self, version: str, **tables: DataFrame) -> None:
        for name, rows in tables.items():
            rows.write.mode("errorifexists").parquet(f"{self.root}/{version}/{name}")

    def publish(self, version: str) -> None:
        row = self.spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
        row.write.mode("append").parquet(f"{self.root}/published")

    def versions(self) -> list[str]:
        """Published versions, the one in service last."""
        rows = read_if_present(self.spark, f"{self.root}/published")
        return [] if rows is None else [x.version for x in rows.orderBy("published_at").collect()]

    def read(self, name: str, version: str | None = None) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{version or self.versions()[-1]}/{name}")


def _new_version(spark: SparkSession) -> str:
    return str(spark.range(1).select(F.unix_micros(F.current_timestamp())).first()[0])


def rescore_archive(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Judge the whole comment archive by a retrained model; comments by topic, old class and new class.

    The archive is stored once as first scored, and each run reads its tokens and classes from there. So a second run
    gives the same rows. The model learns from the supplied and the pseudo-labelled rows. The rescored archive and
    the hourly totals that match it become one new version, which readers see only if the model's accuracy on the supplied rows is above the gate.
    """
    store = Snapshots(spark, common.out_dir(spark, "archive_versions", out))
    lex = common.lexicon_of(spark, base)
    supplied = common.training_rows(spark, base, lex).persist(StorageLevel.DISK_ONLY)  # for both models and the accuracy
    if not store.versions():
        fitted = common.fit_corpus_model(spark, base, lex, supplied)
        first = common.write_table(polarity.scored_archive(spark, base, lex, fitted), f"{store.root}/0/archive")
        store.save("0", hourly=metrics.hourly_polarity(first))
        store.publish("0")
    archive = store.read("archive", store.versions()[0])
    fitted = model.fit_polarity_model(model.training_set(supplied, model.pseudo_labels(archive)))
    old = archive.withColumn("old_polarity", F.col("polarity")).drop("prediction", "margin", "polarity")
    version = _new_version(spark)
    store.save(version, archive=model.score(old, fitted))
    rescored = store.read("archive", version)
    store.save(version, hourly=metrics.hourly_polarity(rescored))
    if model.should_publish(model.accuracy_report(model.score(supplied, fitted)).first()["accuracy"]):
        store.publish(version)
    supplied.unpersist()
    return rescored.groupBy("topic_id", "old_polarity", F.col("polarity").alias("new_polarity")).agg(F.count("*").alias("comments"))


def topic_backfill(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """File archived posts that mention a topic's keywords under it, with their comments; one row for each such post.

    ``comments`` counts the post's comments that the topic doesn't have yet. Posts that were
    crawled for the topic itself are left out. Posts and comments are written below ``out``; a
    second run files nothing again.
    """
    path = common.out_dir(spark, "topic_backfill", out)
    feed, comments = common.table(spark, base, "post_feed"), common.table(spark, base, "comment_feed")
    wanted = audience.list_topics(spark, base).select("topic_id", F.explode("keywords").alias("keyword"))
    latest = dedup.last_per_key(feed, ["article_id"], [x for x in dedup.POST_COLUMNS if x != "topic_id"])
    texts = dedup.last_per_key(feed, ["article_id"], ["article_id", "text"])
    found = keywords.mentions(texts, wanted, "article_id").join(wanted, "keyword").select("topic_id", "article_id").distinct()
    matched = common.write_table(found.join(feed.select("topic_id", "article_id"), ["topic_id", "article_id"], "left_anti"), f"{common.out_dir(spark, 'topic_matches', None)}/posts")

    # Which comments are missing is decided on their ids alone; whole records move only once, to be filed.
    ids = matched.join(comments.select("article_id", "comment_id").distinct(), "article_id")
    missing = write_new(ids.join(comments.select("topic_id", "comment_id"), ["topic_id", "comment_id"], "left_anti"), "missing_comments")
    once = dedup.first_per_key(comments, ["article_id", "comment_id"], [x for x in dedup.COMMENT_COLUMNS if x != "topic_id"])
    nameless = matched.join(once.where("comment_id IS NULL"), "article_id")  # no join finds a null id
    theirs = missing.join(once, ["article_id", "comment_id"]).unionByName(nameless)
    _file(spark, matched.join(latest, "article_id").select(*dedup.POST_COLUMNS), f"{path}/posts", dedup.POST_KEY)
    _file(spark, theirs.select(*dedup.COMMENT_COLUMNS), f"{path}/comments", [*dedup.COMMENT_KEY, "article_id"])
    counts = missing.groupBy("topic_id", "article_id").agg(F.count("*").alias("comments"))
    return matched.join(counts, ["topic_id", "article_id"], "left").select("topic_id", "article_id", F.coalesce("comments", F.lit(0)).cast("long").alias("comments"))


def recover_missed_comments(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Find comments that archived fetches hold but the feed never delivered, and correct the hourly polarity by them.

    ``recovered`` tells how many of an hour's comments were missed. Recovered comments and unusable
    fetches are stored below ``out``, each once however often this runs; the corrected hours become a new version, which readers see when it is complete.
    """
    path = common.out_dir(spark, "recovery", out)
    lex = common.lexicon_of(spark, base)
    fitted = common.fit_corpus_model(spark, base, lex)
    scored = lambda rows: model.score(rows.withColumn("tokens", text.content_tokens("text", lex)), fitted)
    delivered = common.table(spark, base, "comment_feed").select(*dedup.COMMENT_KEY)
    missed = ingest.comment_records(spark, base).drop("author").join(delivered, dedup.COMMENT_KEY, "left_anti")
    missed = common.write_table(scored(missed), run_dir(spark, "missed_comments"))
    _file(spark, missed, f"{path}/comments", dedup.COMMENT_KEY)
    _file(spark, ingest.comment_candidates(spark, base)[2].distinct(), f"{path}/rejects", ["fetch_id"])

    counted = ["topic_id", "created_at", "polarity"]
    both = (scored(common.comments(spark, base, ["created_at", "text"])).select(*counted, F.lit(0).alias("missed"))
            .union(missed.select(*counted, F.lit(1))).where("created_at IS NOT NULL"))
    hours = both.groupBy("topic_id", F.date_trunc("hour", "created_at").alias("hour")).agg(
        *[F.count_if(F.col("polarity") == k).alias(name) for k, name in enumerate(("negative", "positive", "neutral"))], F.sum("missed").alias("recovered"))
    store, version = Snapshots(spark, f"{path}/hours"), _new_version(spark)
    store.save(version, hourly=hours)
    store.publish(version)
    return store.read("hourly", version)


def _file(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose key isn't stored at ``path`` yet."""
    stored = read_if_present(spark, path)
    (rows if stored is None else rows.join(stored.select(*keys), keys, "left_anti")).write.mode("append").parquet(path)


# Every topic's keywords are searched for in every post.
TOPIC_BACKFILL_SQL = r"""
WITH words AS (
  SELECT topic_id, unnest(regexp_split_to_array(words, '\s+')) AS word FROM topics),
latest AS (
  SELECT article_id, text FROM post_feed QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY seq DESC) = 1),
matched AS (
  SELECT DISTINCT w.topic_id, p.article_id FROM words w JOIN latest p ON w.word <> '' AND contains(lower(p.text), lower(w.word))
  WHERE NOT EXISTS (SELECT 1 FROM post_feed f WHERE f.topic_id = w.topic_id AND f.article_id = p.article_id))
SELECT m.topic_id, m.article_id, (
  SELECT count(DISTINCT c.comment_id) FROM comment_feed c WHERE c.article_id = m.article_id
    AND NOT EXISTS (SELECT 1 FROM comment_feed h WHERE h.topic_id = m.topic_id AND h.comment_id = c.comment_id)) AS comments
FROM matched m
"""
