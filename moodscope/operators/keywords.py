"""Which texts mention which keywords, for all keywords at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mentions(texts: DataFrame, keywords: DataFrame, id_col: str) -> DataFrame:
    """Distinct ``(id_col, keyword)`` pairs where ``keyword`` occurs anywhere in ``text``, in either case.

    A keyword can only occur where its first two characters do (its only one, if it has one). So texts
    and keywords meet on such pairs of characters, not each with each, and only texts that meet a
    keyword are searched for it. Null texts and empty keywords match nothing.
    """
    words = keywords.select(F.lower("keyword").alias("word"), "keyword").where(F.length("word") > 0).distinct()
    heads = words.withColumn("head", F.substring("word", 1, 2))
    lowered = texts.where(F.col("text").isNotNull()).select(id_col, F.lower("text").alias("text"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("text")), lambda k: F.substring(F.col("text"), k, F.lit(2)))
    letters = F.filter(F.split("text", ""), lambda x: x != "")
    found = lowered.where(F.length("text") > 0).select(id_col, F.explode(F.array_distinct(F.concat(pairs, letters))).alias("head")).join(heads, "head")
    return found.join(lowered, id_col).where(F.contains("text", "word")).select(id_col, "keyword").distinct()
