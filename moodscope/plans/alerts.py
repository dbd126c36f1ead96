"""Alert jobs: negative-share hours, large-account posts, messages and the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import alerts, dedup
from ..sources.tables import read_if_present
from . import common, polarity


def negative_alerts(spark: SparkSession, base: str, threshold: float = alerts.NEGATIVE_SHARE) -> DataFrame:
    return alerts.negative_alerts(polarity.hourly_polarity(spark, base), threshold)


def influencer_alerts(spark: SparkSession, base: str) -> DataFrame:
    return alerts.influencer_alerts(dedup.dedup_articles(common.table(spark, base, "post_feed")))


def alert_message(spark: SparkSession, base: str) -> DataFrame:
    """Message bodies of every negative-share and large-account alert."""
    negative = alerts.negative_messages(negative_alerts(spark, base), common.table(spark, base, "topics"))
    influencer = alerts.influencer_messages(influencer_alerts(spark, base))
    return alerts.alert_messages(negative, influencer)


def write_outbox(spark: SparkSession, messages: DataFrame, outbox: str, enabled: bool = True) -> DataFrame:
    """Append alerts whose key is not in the outbox yet; nothing while switched off.

    The outbox is append-only: an alert is written once and never removed.
    """
    if not enabled:
        return messages.limit(0)
    fresh = alerts.unsent(messages, read_if_present(spark, outbox))
    fresh.write.mode("append").parquet(outbox)
    return spark.read.parquet(outbox)


def alert_outbox(spark: SparkSession, base: str, enabled: bool = True, out: str | None = None) -> DataFrame:
    """Run the alerts as one batch into an outbox folder and return its contents."""
    path = common.out_dir(spark, "outbox", out)
    written = write_outbox(spark, alert_message(spark, base), path, enabled)
    return written.select("kind", "topic_id", "alert_key", "message")


def alert_digest(spark: SparkSession, base: str, enabled: bool = True) -> DataFrame:
    """Alerts in the outbox per topic and day, for a daily summary mail."""
    posts = dedup.first_per_key(common.table(spark, base, "post_feed"), dedup.POST_KEY, [*dedup.POST_KEY, "ingested_at"])
    return alerts.alert_digest(alert_outbox(spark, base, enabled), posts, common.table(spark, base, "topics"))


# Reference SQL (DuckDB): first-seen posts by authors with more than a million followers.
INFLUENCER_ALERTS_SQL = """
WITH firsts AS (
  SELECT * FROM post_feed
  QUALIFY row_number() OVER (PARTITION BY topic_id, article_id ORDER BY seq) = 1)
SELECT topic_id, article_id, user_id, followers_count,
       'https://m.example.com/status/' || article_id AS article_url
FROM firsts WHERE followers_count > 1000000
"""
