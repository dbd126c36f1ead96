"""Labelled training corpus: ``label<TAB>text`` lines.

Parsing tags each line once; accepted rows and rejects (with a reason) are two
filters of the same projection, so a bad line never stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_unicode

_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def tag_labeled_lines(lines: DataFrame) -> DataFrame:
    """Split ``line`` on TAB and attach ``label``, ``text`` and a reject ``reason`` (null if fine)."""
    parts = F.split(F.col("line"), "\t", -1)
    label_text = trim_unicode(F.get(parts, 0))
    reason = (
        F.when(F.col("line").isNull(), F.lit("null line"))
        .when(~F.col("line").contains("\t"), F.lit("no tab"))
        .when(~label_text.rlike(_DECIMAL), F.lit("label is not a number"))
    )
    return lines.select(
        "line_no",
        "line",
        label_text.try_cast("double").alias("label"),
        F.get(parts, 1).alias("text"),
        reason.alias("reason"),
    )


def parse_labeled_corpus(lines: DataFrame) -> DataFrame:
    """Accepted lines: ``line_no, label, text`` (text is the second field verbatim)."""
    return tag_labeled_lines(lines).where(F.col("reason").isNull()).select("line_no", "label", "text")


def corpus_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, with ``line_no``, the raw line and the reason."""
    return tag_labeled_lines(lines).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
