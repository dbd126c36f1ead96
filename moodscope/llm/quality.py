"""Reject documents whose text statistics are outliers among those of their language and source.

Every text gets a vector of transformed statistics. For each group the minimum-covariance-
determinant estimate gives a centre and a covariance that outliers don't distort: it starts from
medians and repeatedly refits mean and covariance to the three quarters of rows that are nearest.
A text is rejected if its Mahalanobis distance is far beyond what the group shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import materialize, read

SPACE = r"[\x20\x09-\x0D]+"
#: Sources with fewer usable documents are judged by all documents of their language.
LEAST_ROWS = 200
#: Share of a group's rows that the estimate rests on, and how often it is refitted.
CORE, STEPS = 0.75, 4
#: Least standard deviation of each statistic, so that constant ones don't make every difference large.
LEAST_SPREAD = [0.06, 0.08, 0.15, 0.15]
#: Squared distance, in units of its expected median, beyond which a text is rejected.
CUTOFF = 12.0
STATISTICS = ["word_length", "symbols", "dup_lines", "repeats"]


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of words, characters in words, symbols, repeated lines and words in repeated five-word windows.

    A null or empty text has zeros. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = docs.withColumns({"_words": F.array_remove(F.split(text, SPACE), ""), "_lines": lines})
    hashed = hashed.withColumns({"_hashes": F.transform("_words", lambda x: F.xxhash64(x)), "_joined": F.array_join("_words", "")})
    window = lambda at: F.xxhash64(*[F.get("_hashes", at + k) for k in range(5)])
    windows = F.when(F.size("_hashes") > 4, F.transform(F.sequence(F.lit(0), F.size("_hashes") - 5), window)).otherwise(F.array().cast("array<bigint>"))
    hashed = hashed.withColumn("_windows", windows)
    ordered = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(F.transform("_windows", lambda x, at: F.struct(x.alias("window"), at.alias("at")))))
    hashed = hashed.withColumn("_ordered", ordered)
    beside = lambda x, at: F.get("_ordered", at)["window"].eqNullSafe(x["window"])
    again = F.sort_array(F.transform(F.filter("_ordered", lambda x, at: F.when(at > 0, beside(x, at - 1)).otherwise(False) | beside(x, at + 1)), lambda x: x["at"]))
    covered = F.aggregate(again, F.struct(F.lit(-5).alias("last"), F.lit(0).alias("n")),
                          lambda state, at: F.struct(at.alias("last"), (state["n"] + F.least(at - state["last"], F.lit(5))).alias("n")), lambda state: state["n"])
    return hashed.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length("_joined").cast("long"), "n_symbols": F.regexp_count("_joined", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"), "n_lines": F.size("_lines").cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_hashes", "_joined", "_windows", "_ordered")


def statistics() -> list[Column]:
    """The counts as rates, steadied for short texts and transformed to even spreads."""
    rate = lambda part, whole, more: F.sqrt(F.col(part) / (F.col(whole) + more))
    return [F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)), rate("n_symbols", "word_chars", 100), rate("n_dup_lines", "n_lines", 5), rate("n_repeat_words", "n_words", 50)]


def _distance(fit: str) -> Column:
    """Squared Mahalanobis distance by forward substitution in the covariance's triangular factor."""
    total, solved = F.lit(0.0), []
    for k, name in enumerate(STATISTICS):
        value = F.col(name) - F.col(f"{fit}.mean{k}")
        for j, x in enumerate(solved):
            value = value - F.col(f"{fit}.low{k}{j}") * x
        solved.append(value / F.col(f"{fit}.low{k}{k}"))
        total = total + solved[-1] * solved[-1]
    return total


def _factor(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Means and the triangular factor of the covariance, from ``mean`` and ``cov`` columns of each group."""
    names = [f"mean{k}" for k in range(len(STATISTICS))]
    for k in range(len(STATISTICS)):
        for j in range(k + 1):
            value = F.col(f"cov{k}{j}") + (LEAST_SPREAD[k] ** 2 if j == k else 0)
            for i in range(j):
                value = value - F.col(f"low{k}{i}") * F.col(f"low{j}{i}")
            sums = sums.withColumn(f"low{k}{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if j == k else value / F.col(f"low{j}{j}"))
            names.append(f"low{k}{j}")
    return sums.select(*keys, F.struct(*names).alias("fit"))


def robust_fits(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each group: its centre and factor ``fit``, and the median squared distance ``middle``."""
    numbers = range(len(STATISTICS))
    medians = rows.groupBy(*keys).agg(*[F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q{k}") for k, name in enumerate(STATISTICS)])
    start = medians.select(*keys, *[F.col(f"q{k}")[1].alias(f"mean{k}") for k in numbers],
                           *[(F.pow((F.col(f"q{k}")[2] - F.col(f"q{k}")[0]) / 1.35, 2) if j == k else F.lit(0.0)).alias(f"cov{k}{j}") for k in numbers for j in range(k + 1)])
    fits = materialize(_factor(start, keys), "quality-fits")
    for _ in range(STEPS):
        near = rows.join(fits, keys).withColumn("distance", _distance("fit"))
        bounds = near.groupBy(*keys).agg(F.percentile_approx("distance", F.lit(CORE), 1000).alias("bound"))
        core = near.join(bounds, keys).where("distance <= bound")
        sums = core.groupBy(*keys).agg(*[F.avg(name).alias(f"mean{k}") for k, name in enumerate(STATISTICS)],
                                       *[F.covar_pop(STATISTICS[k], STATISTICS[j]).alias(f"cov{k}{j}") for k in numbers for j in range(k + 1)])
        fits = materialize(_factor(sums, keys), "quality-fits")
    middle = rows.join(fits, keys).groupBy(*keys).agg(F.percentile_approx(_distance("fit"), F.lit(0.5), 1000).alias("middle"))
    return fits.join(middle, keys)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Rows with the counts of each text, ``base_failed``, ``distance`` and ``kept``.

    Texts of fewer than 10 words, or with over a fifth of their words in repeated windows, fail at
    once; so do null and empty ones. The others are kept unless their distance is beyond
    ``CUTOFF``. The estimate is that of a text's source if it is large, else that of its whole
    language. A null language or source is a group like any other. Repeated rows count each.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source"), F.col(text_col).alias("text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = materialize(with_counts(source).withColumns(dict(zip(STATISTICS, statistics()))).select("id", "lang", "source", *counts, *STATISTICS, failed.alias("base_failed")), "quality-counts")
    usable = rows.where("NOT base_failed")
    large = usable.groupBy("lang", "source").agg(F.count("*").alias("rows")).where(f"rows >= {LEAST_ROWS}").select("lang", "source", F.concat(F.lit("source "), "source").alias("own"))
    grouped = lambda frame: frame.join(large, ["lang", "source"], "left").withColumn("own", F.coalesce("own", F.lit("")))
    both = F.explode(F.array_distinct(F.array("own", F.lit(""))))  # a large source's rows count for it and for the language
    fits = robust_fits(grouped(usable).select("lang", both.alias("own"), *STATISTICS), ["lang", "own"])
    judged = grouped(rows).join(fits, ["lang", "own"], "left")
    expected = 3.357  # median of a chi-squared distribution with 4 degrees of freedom
    distance = _distance("fit") / F.greatest(F.col("middle"), F.lit(expected / 4))
    return (judged.withColumn("distance", distance)
            .select(F.col("id").alias(id_col), *counts, "base_failed", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"), "distance"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(read(spark, sf_dir, "documents"))
