"""Judge URLs by a policy, and where it is silent by association rules learned from it.

The policy lists hosts and path prefixes to allow or block. Pages whose documents have quality and
toxicity labels are examples: FP-growth finds the combinations of URL parts that go with good or bad
documents often enough and surely enough, and these rules judge the URLs that the policy doesn't
cover. A rule is filed under its rarest part, so a URL is compared only with rules that share that part.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

#: Verdict and, as ``host/path``, what it holds for. It covers subdomains, and paths that start so.
POLICY = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.8
#: A rule rests on so many examples at least, however few there are in all.
LEAST_EXAMPLES = 10
RULES = "map<string,array<struct<parts:array<string>,verdict:string,confidence:double,support:double>>>"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def query_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), F.lit(""))


def document_of(path: Column) -> Column:
    """The document number that a path ends with, before a file ending or slash; null if there is none."""
    return F.regexp_extract(path, r"/([0-9]{1,18})(?:\.[A-Za-z]+)?/?$", 1).try_cast("long")


def matched_rule(host: Column, path: Column, policy: list[tuple[str, str]] = POLICY) -> Column:
    """The longest rule that fits, or null."""
    rule = F.lit(None).cast("string")
    for _, text in sorted(policy, key=lambda x: len(x[1])):
        domain, start = text.split("/", 1)
        rule = F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}"), text).otherwise(rule)
    return rule


def url_parts(host: Column, path: Column, query: Column) -> Column:
    """The parts of a URL that rules combine: words of its host, folders and names of query fields."""
    named = lambda kind, values: F.transform(F.filter(values, lambda x: x != ""), lambda x: F.concat(F.lit(f"{kind} "), x))
    fields = F.transform(F.split(query, "[&;]"), lambda x: F.substring_index(x, "=", 1))
    return F.array_distinct(F.concat(named("host", F.split(host, "[.-]")), named("folder", F.split(path, "/")), named("field", fields)))


def mine_rules(labelled: DataFrame, parts: str = "parts", verdict: str = "verdict", min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[dict]:
    """Rules ``parts -> verdict`` that labelled URLs support.

    A rule is dropped if one with fewer of its parts is as sure. The number of frequent combinations
    depends on how many parts URLs have in common, not on the input's size.
    """
    items = labelled.select(F.concat(F.col(parts), F.array(F.concat(F.lit("verdict "), verdict))).alias("items"))
    examples = items.count()
    if examples < LEAST_EXAMPLES:
        return []
    found = FPGrowth(itemsCol="items", minSupport=max(min_support, LEAST_EXAMPLES / examples), minConfidence=min_confidence).fit(items).associationRules
    rules = [{"parts": sorted(x["antecedent"]), "verdict": x["consequent"][0][8:], "confidence": x["confidence"], "support": x["support"]}
             for x in found.where("consequent[0] LIKE 'verdict %' AND NOT exists(antecedent, x -> x LIKE 'verdict %')").collect()]
    kept: list[dict] = []
    for rule in sorted(rules, key=lambda x: (len(x["parts"]), x["parts"], x["verdict"])):
        if not any(x["verdict"] == rule["verdict"] and x["confidence"] >= rule["confidence"] and set(x["parts"]) < set(rule["parts"]) for x in kept):
            kept.append(rule)
    return kept


def judge_by_rules(parts: Column, rules: list[dict], default: str = "allow") -> Column:
    """The verdict of the surest rule whose parts a URL has; ``default`` if none fits."""
    if not rules:
        return F.lit(default)
    uses = Counter(part for rule in rules for part in rule["parts"])
    filed: dict[str, list[dict]] = {}
    for rule in rules:
        filed.setdefault(min(rule["parts"], key=lambda x: (uses[x], x)), []).append(rule)
    index = F.from_json(F.lit(json.dumps(filed)), RULES)
    candidates = F.flatten(F.transform(parts, lambda x: F.coalesce(F.try_element_at(index, x), F.array().cast(RULES[len("map<string,"):-1]))))
    fitting = F.filter(candidates, lambda x: F.size(F.array_except(x["parts"], parts)) == 0)
    best = F.array_max(F.transform(fitting, lambda x: F.struct(x["confidence"], F.size(x["parts"]), x["support"], x["verdict"].alias("verdict"))))
    return F.coalesce(best["verdict"], F.lit(default))


def label_verdicts(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``label``: block for documents of low quality or toxic by any of their labels, else allow."""
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    return (labels.where("doc_id IS NOT NULL AND coalesce(quality, toxic) IS NOT NULL").groupBy("doc_id")
            .agg(F.when(F.bool_or(bad), "block").otherwise("allow").alias("label")))


def filter_urls(pages: DataFrame, url_col: str = "url", policy: list[tuple[str, str]] = POLICY, labels: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The verdict is that of the policy's longest fitting ``rule``, else of the rules learned from
    ``labels`` (``doc_id``, ``quality``, ``toxic``), which belong to the pages whose URL ends with the
    document's number. Without labels the URLs that the policy covers are the examples. A URL
    that is null or has no ``://`` has an empty host and path, and no rule forbids it. Columns of
    these names are replaced; repeated rows are judged alike.
    """
    verdicts = F.create_map(*[F.lit(x) for verdict, rule in policy for x in (rule, verdict)])
    judged = (pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
              .withColumn("rule", matched_rule(F.col("host"), F.col("path"), policy))
              .withColumn("url_parts", url_parts(F.col("host"), F.col("path"), query_of(F.col(url_col)))))
    if labels is None:
        examples = judged.where("rule IS NOT NULL").select(F.col("url_parts").alias("parts"), verdicts[F.col("rule")].alias("verdict"))
    else:
        numbered = judged.select(F.col("url_parts").alias("parts"), document_of(F.col("path")).alias("doc_id"))
        examples = numbered.join(label_verdicts(labels), "doc_id").select("parts", F.col("label").alias("verdict"))
    rules = mine_rules(examples)
    return judged.withColumn("verdict", F.coalesce(verdicts[F.col("rule")], judge_by_rules(F.col("url_parts"), rules))).drop("url_parts")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, policy rule and verdict of every page's URL."""
    pages = read(spark, sf_dir, "pages").select("page_id", "url")
    return filter_urls(pages, labels=read(spark, sf_dir, "labels")).select("page_id", "host", "path", "rule", "verdict")
