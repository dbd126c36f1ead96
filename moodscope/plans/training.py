"""Training jobs: corpus preparation, features, model fitting, evaluation and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import model, text
from ..sources import corpus
from ..sources.lexicon import load_word_lists as _load_word_lists
from ..sources.lexicon import merge_stop_lists as _merge_stop_lists
from ..sources.lexicon import write_word_file
from . import common, polarity


def load_word_lists(spark: SparkSession, base: str) -> DataFrame:
    return _load_word_lists(common.table(spark, base, "word_lists"))


def merge_stop_lists(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Distinct stop words of both lists, also written as one text file."""
    path = common.out_dir(spark, "stop_words", out)
    merged = _merge_stop_lists(common.table(spark, base, "word_lists"))
    write_word_file(merged, path)
    return spark.read.text(path).select(F.col("value").alias("word"))


def parse_labeled_corpus(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Accepted corpus lines; unparseable lines are written to ``<out>/rejects``."""
    path = common.out_dir(spark, "corpus", out)
    tagged = corpus.tag_labeled_lines(common.table(spark, base, "corpus_lines"))
    stored = common.write_table(tagged, f"{path}/tagged")
    stored.where(F.col("reason").isNotNull()).select("line_no", "line", "reason") \
        .write.mode("errorifexists").parquet(f"{path}/rejects")
    return stored.where(F.col("reason").isNull()).select("line_no", "label", "text")


def clean_corpus(spark: SparkSession, base: str) -> DataFrame:
    return text.clean_corpus(common.parsed_corpus(spark, base))


def filter_corpus(spark: SparkSession, base: str) -> DataFrame:
    return common.filtered_corpus(spark, base)


def filter_min_tokens(spark: SparkSession, base: str) -> DataFrame:
    return common.training_rows(spark, base)


def tokenize_text(spark: SparkSession, base: str) -> DataFrame:
    """Longest-match tokens of every deduplicated comment's raw text."""
    lex = common.lexicon_of(spark, base)
    return text.tokenize(common.comments(spark, base, ["text"]), lex).select("topic_id", "comment_id", "tokens")


def remove_stopwords(spark: SparkSession, base: str) -> DataFrame:
    lex = common.lexicon_of(spark, base)
    return text.remove_stopwords(tokenize_text(spark, base), lex)


def hashed_term_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return model.hashed_term_frequencies(common.training_rows(spark, base))


def vocab_term_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return model.vocab_term_frequencies(common.training_rows(spark, base))


def tf_idf_weights(spark: SparkSession, base: str) -> DataFrame:
    rows = common.training_rows(spark, base)
    return model.tf_idf_weights(model.hashed_term_frequencies(rows), rows.count())


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return common.training_rows(spark, base).select("line_no", model.split_side().alias("side"))


def _label_counts(rows: DataFrame) -> dict:
    counts = rows.where(F.col("label").isin(0.0, 1.0)).groupBy("label").count().collect()
    return {int(r["label"]): r["count"] for r in counts}


def naive_bayes_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-feature parameters of the model fitted on all training rows."""
    rows = common.training_rows(spark, base).persist()
    weights = model.tf_idf_weights(model.hashed_term_frequencies(rows), rows.count())
    return model.naive_bayes_report(weights, rows.select("line_no", "label"), _label_counts(rows))


def naive_bayes_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit the corpus model, save it as a new version, and return its per-feature report."""
    root = common.out_dir(spark, "models", out)
    store = model.ModelStore(spark, root)
    lex = common.lexicon_of(spark, base)
    store.save(common.fit_corpus_model(spark, base, lex))
    return naive_bayes_report(spark, base)


def model_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the corpus model on its own 0/1-labelled training rows."""
    lex = common.lexicon_of(spark, base)
    rows = common.training_rows(spark, base, lex)
    fitted = model.fit_polarity_model(rows)
    return model.accuracy_report(model.score(rows, fitted))


def publish_model_gate(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Save the corpus model as a new version and publish it only above the gate."""
    root = common.out_dir(spark, "models", out)
    store = model.ModelStore(spark, root)
    lex = common.lexicon_of(spark, base)
    rows = common.training_rows(spark, base, lex)
    fitted = model.fit_polarity_model(rows)
    report = model.accuracy_report(model.score(rows, fitted)).first()
    version = store.save(fitted, report["accuracy"], report["majority_rate"])
    published = model.should_publish(report["accuracy"])
    if published:
        store.publish(version)
    return spark.createDataFrame([(report["accuracy"], published)], "accuracy double, published boolean")


def pseudo_labels(spark: SparkSession, base: str) -> DataFrame:
    lex = common.lexicon_of(spark, base)
    return _confident(spark, base, lex, common.fit_corpus_model(spark, base, lex))


def _confident(spark: SparkSession, base: str, lex, fitted) -> DataFrame:
    return model.pseudo_labels(model.score(polarity.archived_tokens(spark, base, lex), fitted))


def training_set(spark: SparkSession, base: str) -> DataFrame:
    lex = common.lexicon_of(spark, base)
    fitted = common.fit_corpus_model(spark, base, lex)
    return model.training_set(common.training_rows(spark, base, lex), _confident(spark, base, lex, fitted))


def _supplied(spark: SparkSession, base: str, lex) -> DataFrame:
    """The training rows with their side of the split, kept for several passes."""
    return common.training_rows(spark, base, lex).withColumn("side", model.split_side()).persist()


def retrain_round(store: model.ModelStore, supplied: DataFrame, archive: DataFrame, current) -> tuple[dict, object]:
    """One self-training round against the model ``current``; returns (report, new model).

    ``supplied`` holds the training rows with their ``side``, ``archive`` the tokens of all archived comments.
    """
    pseudo = model.pseudo_labels(model.score(archive, current)).persist()
    train = supplied.where(F.col("side") == "train").select("tokens", "label").unionByName(
        pseudo.select("tokens", "label"))
    fitted = model.fit_polarity_model(train, keep=False)
    test = supplied.where(F.col("side") == "test")
    acc = model.accuracy_report(model.score(test, fitted)).first()
    n_corpus = supplied.count()
    n_pseudo = pseudo.count()
    n_test = test.count()
    version = store.save(fitted, acc["accuracy"], acc["majority_rate"])
    published = model.should_publish(acc["accuracy"])
    if published:
        store.publish(version)
    pseudo.unpersist()
    report = {
        "n_corpus": n_corpus, "n_pseudo": n_pseudo, "n_train": n_corpus + n_pseudo - n_test,
        "n_test": n_test, "accuracy": acc["accuracy"], "majority_rate": acc["majority_rate"],
        "published": published, "version": version,
    }
    return report, fitted


_REPORT_SCHEMA = ("n_corpus bigint, n_pseudo bigint, n_train bigint, n_test bigint, "
                  "accuracy double, majority_rate double, published boolean")


def retrain_polarity_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One self-training round starting from the corpus model as the current model."""
    root = common.out_dir(spark, "retrain", out)
    store = model.ModelStore(spark, f"{root}/models")
    lex = common.lexicon_of(spark, base)
    current = store.load() if store.current_version() else common.fit_corpus_model(spark, base, lex)
    corpus.corpus_rejects(common.table(spark, base, "corpus_lines")).write.mode("errorifexists").parquet(f"{root}/rejects")
    supplied = _supplied(spark, base, lex)
    report, _ = retrain_round(store, supplied, polarity.archived_tokens(spark, base, lex), current)
    supplied.unpersist()
    keys = ["n_corpus", "n_pseudo", "n_train", "n_test", "accuracy", "majority_rate", "published"]
    return spark.createDataFrame([tuple(report[k] for k in keys)], _REPORT_SCHEMA)


def self_training_rounds(spark: SparkSession, base: str, rounds: int = 3, out: str | None = None) -> DataFrame:
    """Repeat retraining; each round rescoring the archive with the model then in service.

    The archive is segmented once and stored, as only its scores change between rounds.
    """
    root = common.out_dir(spark, "self_training", out)
    store = model.ModelStore(spark, f"{root}/models")
    lex = common.lexicon_of(spark, base)
    supplied = _supplied(spark, base, lex)
    current = model.fit_polarity_model(supplied, keep=False)
    archive = common.write_table(polarity.archived_tokens(spark, base, lex), f"{root}/archive")
    out_rows = []
    for i in range(1, rounds + 1):
        report, fitted = retrain_round(store, supplied, archive, current)
        if report["published"]:
            current = store.load(report["version"])
        out_rows.append((i, report["version"], report["n_corpus"], report["n_pseudo"], report["n_train"],
                         report["n_test"], report["accuracy"], report["majority_rate"], report["published"]))
    supplied.unpersist()
    return spark.createDataFrame(
        out_rows, "round int, version string, " + _REPORT_SCHEMA)


# Reference SQL (DuckDB) for word-list loading and corpus parsing.

LOAD_WORD_LISTS_SQL = r"""
SELECT DISTINCT list_name, w AS word FROM (
  SELECT list_name, regexp_replace(word, '^[\s\x{3000}\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{1680}\x{0085}]+|[\s\x{3000}\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{1680}\x{0085}]+$', '', 'g') AS w
  FROM word_lists)
WHERE w <> ''
"""

MERGE_STOP_LISTS_SQL = f"""
SELECT DISTINCT word FROM ({LOAD_WORD_LISTS_SQL}) WHERE list_name IN ('stop', 'stop_alt')
"""

PARSE_LABELED_CORPUS_SQL = r"""
WITH parts AS (
  SELECT line_no, line, string_split(line, chr(9)) AS f FROM corpus_lines),
labelled AS (
  SELECT line_no, line, f,
         regexp_replace(f[1], '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS label_text
  FROM parts)
SELECT line_no, CAST(label_text AS DOUBLE) AS label, f[2] AS text
FROM labelled
WHERE contains(line, chr(9)) AND regexp_full_match(label_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
"""
