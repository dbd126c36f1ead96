"""Find secrets in texts: by pattern, and by how random a string looks.

Two character models, one of random strings and one of ordinary identifiers, give the chance of
each character after the one before. A string of 16 characters or more is a secret if the
random model explains it better by a set log-likelihood ratio. Everything is a DataFrame
expression: a string's score is a sum of lookups in a small constant table.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

#: Kinds of secrets that a pattern finds: the expression, the group that must be long enough, its least length.
PATTERNS = {
    "assign": (r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}+", 0, 32),
}
#: Strings that the models judge: long, unbroken, with a letter. Only texts with a long string are searched.
RANDOM, LONG = "random", r"[A-Za-z0-9+/_=-]{16,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])" + LONG
KINDS = [*PATTERNS, RANDOM]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Least mean log-likelihood ratio of a secret, for each pair of characters.
LEAST_RATIO = 0.5
#: Least number of different characters; rulers and stretched words have fewer.
LEAST_DISTINCT = 6
#: About as many texts are learned from.
LEARNED_ROWS = 2_000
SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def _pair(text: Column, at: Column) -> Column:
    """The table index of the characters at ``at`` and after it."""
    code = lambda place: F.instr(F.lit(ALPHABET), F.substring(text, place, F.lit(1))) - 1
    return code(at) * len(ALPHABET) + code(at + 1)


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = LEARNED_ROWS) -> DataFrame:
    """Strings ``sample`` and whether each is ``random``, from about ``rows`` rows.

    Random are the secrets that patterns find, and digests of the ids in the usual notations;
    ordinary are all other strings of the same texts.
    """
    total = max(docs.count(), 1)
    some = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).where(F.pmod(F.xxhash64(F.col(text_col)), F.lit(1_000_003)) < rows / total * 1_000_003)
    digest = F.sha2("id", 256)
    found = [F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) for pattern, group, _ in PATTERNS.values()]
    rest = F.regexp_replace("text", "|".join(pattern for pattern, _, _ in PATTERNS.values()), " ")
    random = some.select(F.explode(F.concat(*found, F.array(digest, F.upper(digest), F.base64(F.unhex(digest))))).alias("sample"), F.lit(True).alias("random"))
    ordinary = some.select(F.explode(F.regexp_extract_all(rest, F.lit("[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("sample"), F.lit(False).alias("random"))
    return random.union(ordinary)


def learn_ratios(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of random against ordinary for each pair of ``ALPHABET``'s characters."""
    pairs = samples.select("random", F.explode(F.sequence(F.lit(1), F.length("sample") - 1)).alias("at"), "sample").where("at < length(sample) AND at > 0")
    counts = pairs.groupBy("random", _pair(F.col("sample"), F.col("at")).alias("pair")).agg(F.count("*").alias("n")).where("pair >= 0").collect()
    size = len(ALPHABET)
    seen = {True: [1.0] * size**2, False: [1.0] * size**2}
    for row in counts:
        if row["pair"] < size**2:
            seen[row["random"]][row["pair"]] += row["n"]
    before = {kind: [sum(values[k * size: (k + 1) * size]) for k in range(size)] for kind, values in seen.items()}
    return [math.log(seen[True][k] / before[True][k // size]) - math.log(seen[False][k] / before[False][k // size]) for k in range(size**2)]


def _spans(text: Column, kind: str, pattern: str, group: int, accept) -> Column:
    """Start and end of each match whose group is accepted; the gaps between matches give the places."""
    steps = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["0"])
        end = start + F.coalesce(F.length(x["1"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))).cast(SPANS)
        return F.struct(end.alias("at"), F.when(x["1"].isNotNull() & accept(x["2"]), F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(steps, start, step, lambda state: state["spans"])


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with a column ``out``: the secrets of each text by start, then kind.

    A secret has ``start``, ``end`` (characters, end exclusive) and ``kind``, an index into
    ``KINDS``. Strings judged by the models are added where no pattern found anything. A null or
    empty text has none. A column named ``out`` is replaced; all others stay.
    """
    text, none = F.col(text_col), F.array().cast(SPANS)
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    by_pattern = [F.when(text.rlike(pattern), _spans(text, kind, pattern, group, lambda x, least=least: F.length(x) >= least)).otherwise(none) for kind, (pattern, group, least) in PATTERNS.items()]

    def looks_random(x: Column) -> Column:
        total = F.aggregate(F.sequence(F.lit(1), F.length(x) - 1), F.lit(0.0), lambda sum_, at: sum_ + F.get(table, _pair(x, at)))
        return (F.size(F.array_distinct(F.split(x, ""))) >= LEAST_DISTINCT) & (total >= LEAST_RATIO * (F.length(x) - 1))

    judged = F.when(text.rlike(LONG), _spans(text, RANDOM, CANDIDATE, 0, looks_random)).otherwise(none)
    known, more = f"{out}_by_pattern", f"{out}_by_model"
    apart = F.filter(more, lambda x: ~F.exists(known, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    return (docs.withColumns({known: F.concat(*by_pattern), more: judged})
            .withColumn(out, F.when(F.size(known) + F.size(more) > 0, F.sort_array(F.concat(F.col(known), apart))).otherwise(none)).drop(known, more))


def redact(found: DataFrame, text_col: str = "text", secrets: str = "secrets", mark: str = "<secret>") -> DataFrame:
    """``found`` with ``mark`` in place of each secret in its texts; secrets that overlap get one mark."""
    text = F.col(text_col)

    def step(state: Column, x: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (x["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.when(x["start"] >= state["at"], F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"]).alias("text"))

    clean = F.aggregate(secrets, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")), step,
                        lambda state: F.concat(state["text"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))
    return found.withColumn(text_col, F.when(F.size(secrets) > 0, clean).otherwise(text))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numbers, digest and places of the secrets in every document."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, learn_ratios(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == KINDS.index(kind))).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(_listed(F.filter("secrets", lambda x: x["kind"] != KINDS.index(RANDOM))), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
