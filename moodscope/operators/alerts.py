"""Alerts on negative share and on posts by large accounts, and their outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import TOPIC_PAGE_URL, hour_label, status_url

NEGATIVE_SHARE = 0.3
INFLUENCER_FOLLOWERS = 1_000_000

# Alert e-mail bodies; NAME, HOUR and URL are substituted literally.
NEGATIVE_MESSAGE = ('<strong>舆情："{name}" 在{hour}点的负面评论占比已超过阈值，请及时处理！'
                    '<a href="{url}" target="_blank">{url}</a></strong>')
INFLUENCER_MESSAGE = ('<strong>有粉丝数大于100W的博主发布了一篇微博，快来看看吧！'
                      '<a href="{url}" target="_blank">{url}</a></strong>')

OUTBOX_KEY = ["kind", "topic_id", "alert_key"]


def _ratio_reached(negative, total, threshold: float):
    """negative / total >= threshold, compared exactly on integers where possible."""
    from fractions import Fraction

    frac = Fraction(str(threshold)).limit_denominator(1_000_000)
    return (negative * frac.denominator >= total * frac.numerator) & (total > 0)


def negative_alerts(hourly: DataFrame, threshold: float = NEGATIVE_SHARE) -> DataFrame:
    """Topic-hours whose negative share reaches ``threshold`` (true ratio, no minimum volume)."""
    total = F.col("negative") + F.col("positive") + F.col("neutral")
    return hourly.where(_ratio_reached(F.col("negative"), total, threshold)).select(
        "topic_id", "hour", "negative", "positive", "neutral",
        (F.col("negative").cast("double") / total).alias("share"))


def influencer_alerts(new_posts: DataFrame, over: int = INFLUENCER_FOLLOWERS) -> DataFrame:
    """First-seen posts whose author has more than ``over`` followers."""
    return new_posts.where(F.col("followers_count") > over).select(
        "topic_id", "article_id", "user_id", "followers_count", status_url("article_id").alias("article_url"))


def _fill(template: str, **cols):
    """Literal substitution of ``{name}`` placeholders by columns (no escaping)."""
    parts = []
    rest = template
    while "{" in rest:
        before, _, tail = rest.partition("{")
        key, _, rest = tail.partition("}")
        parts.append(F.lit(before))
        parts.append(cols[key])
    parts.append(F.lit(rest))
    return F.concat(*parts)


def negative_messages(alerts: DataFrame, topics: DataFrame) -> DataFrame:
    """Named negative-share alerts; the name is empty for an unknown topic.

    ``topics`` is the registered-topic dimension (one row per topic), joined by
    key; the planner broadcasts it when its measured size allows.
    """
    named = alerts.join(topics.select("topic_id", "name"), "topic_id", "left")
    url = F.concat(F.lit(TOPIC_PAGE_URL), F.col("topic_id").cast("string"))
    hour = hour_label("hour")
    return named.select(
        F.lit("negative").alias("kind"), "topic_id", hour.alias("alert_key"),
        _fill(NEGATIVE_MESSAGE, name=F.coalesce(F.col("name"), F.lit("")), hour=hour, url=url).alias("message"),
        "hour", F.coalesce(F.col("name"), F.lit("")).alias("name"), "share")


def influencer_messages(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        F.lit("influencer").alias("kind"), "topic_id", F.col("article_id").alias("alert_key"),
        _fill(INFLUENCER_MESSAGE, url=F.col("article_url")).alias("message"),
        "article_id", "followers_count")


def alert_messages(negative: DataFrame, influencer: DataFrame) -> DataFrame:
    cols = ["kind", "topic_id", "alert_key", "message"]
    return negative.select(*cols).unionByName(influencer.select(*cols))


def alert_digest(outbox: DataFrame, first_posts: DataFrame, topics: DataFrame) -> DataFrame:
    """Alerts of each kind per topic and day.

    A negative-share alert belongs to the day of its hour, a large-account alert to
    the day on which ``first_posts`` has its post. Unknown topics have an empty name.
    """
    posts = first_posts.select(F.lit("influencer").alias("kind"), "topic_id", F.col("article_id").alias("alert_key"), "ingested_at")
    dated = outbox.join(posts, OUTBOX_KEY, "left")
    day = F.when(F.col("kind") == "influencer", F.to_date("ingested_at")).otherwise(F.to_date("alert_key", "yyyy-MM-dd HH"))
    counts = dated.groupBy("topic_id", day.alias("day")).agg(
        F.count_if(F.col("kind") == "negative").alias("negative_alerts"),
        F.count_if(F.col("kind") == "influencer").alias("account_alerts"))
    return counts.join(topics.select("topic_id", "name"), "topic_id", "left").select(
        "topic_id", "day", F.coalesce("name", F.lit("")).alias("name"), "negative_alerts", "account_alerts")


def unsent(alerts: DataFrame, outbox: DataFrame | None) -> DataFrame:
    """Alerts whose key is not yet in the outbox, one per key."""
    fresh = alerts.dropDuplicates(OUTBOX_KEY)
    if outbox is None:
        return fresh
    return fresh.join(outbox.select(*OUTBOX_KEY), OUTBOX_KEY, "left_anti")
