"""Polarity model: hashed TF-IDF features and two-class multinomial Naive Bayes.

Training and scoring use Spark ML (``HashingTF`` -> ``IDF`` -> ``NaiveBayes``):
fitting is a tree aggregate of per-class sums and scoring is row-local, so a
scored batch never shuffles. The model's size is bounded by the feature space
(262,144 buckets), not by the data. The per-feature report and the term
frequency tables are plain DataFrame aggregations of the same quantities.

Definitions:

* ``idf(f) = ln((N + 1) / (df(f) + 1))`` over the rows the IDF is fitted on.
* ``log_prior_c = ln((N_c + 1) / (N + 2))``; ``log_theta_c(f) = ln((X(c,f) + 1) / (S_c + V))``.
* ``z`` is the log-odds of class 1; ``p1 = 1 / (1 + e^-z)``; ``margin = |2 p1 - 1|``;
  ``prediction = 1 if z > 0``; polarity is 2 (neutral) when margin < band.
"""

from __future__ import annotations

import datetime as _dt
import math
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import computed_once
from ..sources.tables import read_if_present

NUM_FEATURES = 262_144
NEUTRAL_BAND = 0.3
PSEUDO_MARGIN = 0.3
PUBLISH_GATE = 0.8
TEST_SHARE = 0.2
SPLIT_SEED = 2024

_SPARSE = T.StructType([
    T.StructField("type", T.ByteType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def hashing(tokens: str = "tokens", out: str = "tf") -> HashingTF:
    """MurmurHash3 (x86, 32-bit, seed 42) of each token's UTF-8 bytes, modulo 262,144."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=NUM_FEATURES)


def _sparse_entries(vector_col: str):
    """(index, value) structs of a sparse ML vector, read JVM-side through its JSON form."""
    parsed = F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))),
                         T.StructType([T.StructField("v", _SPARSE)]))["v"]
    return F.arrays_zip(parsed["indices"].alias("feature"), parsed["values"].alias("tf"))


def hashed_term_frequencies(rows: DataFrame, id_col: str = "line_no") -> DataFrame:
    """One row per (row id, feature) with the raw count of tokens hashed to it."""
    hashed = hashing().transform(rows.select(id_col, "tokens"))
    return (
        hashed.select(id_col, F.explode(_sparse_entries("tf")).alias("e"))
        .select(id_col, F.col("e.feature").alias("feature"), F.col("e.tf").alias("tf"))
    )


def vocab_term_frequencies(rows: DataFrame, id_col: str = "line_no") -> DataFrame:
    """One row per (row id, distinct token) with its count in the row."""
    return (
        rows.select(id_col, F.explode("tokens").alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_frequencies(tf: DataFrame, id_col: str = "line_no") -> DataFrame:
    """Per feature: the number of rows where it occurs. At most 262,144 rows."""
    return tf.groupBy("feature").agg(F.count(F.lit(1)).alias("df"))


def tf_idf_weights(tf: DataFrame, n_rows: int) -> DataFrame:
    """Weight each (row, feature) by ``ln((N + 1) / (df + 1))``.

    The document-frequency table is bounded by the feature space, so joining it
    by broadcast is safe at any data size.
    """
    dfs = document_frequencies(tf).withColumn(
        "idf", F.log((F.lit(float(n_rows)) + 1.0) / (F.col("df") + 1.0)))
    return (
        tf.join(F.broadcast(dfs.select("feature", "idf")), "feature")
        .select("line_no", "feature", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight"))
    )


def naive_bayes_report(weights: DataFrame, labels: DataFrame, n_rows_by_label: dict) -> DataFrame:
    """Per-feature model parameters from TF-IDF weights and 0/1 labels.

    ``weights`` has (line_no, feature, weight, idf); ``labels`` has (line_no, label).
    """
    n0 = float(n_rows_by_label.get(0, 0))
    n1 = float(n_rows_by_label.get(1, 0))
    n = n0 + n1
    dfs = weights.groupBy("feature").agg(F.count(F.lit(1)).alias("df"), F.first("idf").alias("idf"))
    sums = (
        weights.join(labels.where(F.col("label").isin(0.0, 1.0)), "line_no")
        .groupBy("feature")
        .agg(F.sum(F.when(F.col("label") == 0.0, F.col("weight")).otherwise(0.0)).alias("x0"),
             F.sum(F.when(F.col("label") == 1.0, F.col("weight")).otherwise(0.0)).alias("x1"))
    )
    per_feature = dfs.join(sums, "feature", "left").fillna(0.0, ["x0", "x1"])
    totals = per_feature.agg(F.sum("x0").alias("s0"), F.sum("x1").alias("s1"))
    s0 = totals.select("s0").scalar()
    s1 = totals.select("s1").scalar()
    v = float(NUM_FEATURES)
    return per_feature.select(
        F.col("feature").cast("int").alias("feature"),
        F.col("df").cast("long").alias("df"),
        "idf", "x0", "x1",
        F.log((F.col("x0") + 1.0) / (s0 + v)).alias("log_theta_0"),
        F.log((F.col("x1") + 1.0) / (s1 + v)).alias("log_theta_1"),
        F.lit(math.log((n0 + 1.0) / (n + 2.0))).alias("log_prior_0"),
        F.lit(math.log((n1 + 1.0) / (n + 2.0))).alias("log_prior_1"),
    )


def split_side(id_col="line_no", seed: int = SPLIT_SEED, test_share: float = TEST_SHARE):
    """'test' or 'train' from a hash of the row id and seed only (repeatable, partition-free)."""
    bucket = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(10_000))
    return F.when(bucket < int(round(test_share * 10_000)), F.lit("test")).otherwise(F.lit("train"))


def _binary_label(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isin(0.0, 1.0)).withColumn(
        "label", F.col("label").alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}))


def fit_polarity_model(idf_rows: DataFrame, nb_rows: DataFrame | None = None, keep: bool = True) -> PipelineModel:
    """Fit hashing + IDF on ``idf_rows`` and Naive Bayes on their 0/1-labelled rows.

    ``nb_rows`` defaults to ``idf_rows``; both need ``tokens`` and ``label``. ``keep`` holds the rows
    between the passes; rows that are persisted or stored already don't need it.
    """
    same = nb_rows is None
    idf_input = idf_rows.select("tokens", "label")
    nb_input = idf_input if same else nb_rows.select("tokens", "label")
    if keep:
        idf_input.persist()
        nb_input.persist()
    tf = hashing()
    try:
        idf_model = IDF(inputCol="tf", outputCol="features", minDocFreq=0).fit(tf.transform(idf_input))
        train = idf_model.transform(tf.transform(_binary_label(nb_input)))
        nb_model = NaiveBayes(modelType="multinomial", smoothing=1.0, featuresCol="features",
                              labelCol="label").fit(train)
    finally:
        if keep:
            idf_input.unpersist()
            nb_input.unpersist()
    return PipelineModel(stages=[tf, idf_model, nb_model])


def score(df: DataFrame, model: PipelineModel, band: float = NEUTRAL_BAND) -> DataFrame:
    """Add ``p1, margin, prediction, polarity`` from ``tokens`` (row-local, no shuffle)."""
    out = model.transform(df.withColumn("tokens", computed_once("tokens")))
    out = out.withColumn("_raw", computed_once(vector_to_array(F.col("rawPrediction"))))
    z = F.get("_raw", 1) - F.get("_raw", 0)
    p1 = 1.0 / (1.0 + F.exp(-z))
    scored = out.withColumn("_z", z).withColumn("p1", p1).withColumn("margin", F.abs(2.0 * F.col("p1") - 1.0))
    scored = scored.withColumn("prediction", F.when(F.col("_z") > 0, 1).otherwise(0).cast("int"))
    scored = scored.withColumn(
        "polarity", F.when(F.col("margin") < band, F.lit(2)).otherwise(F.col("prediction")).cast("int"))
    return scored.drop("tf", "features", "rawPrediction", "probability", "_raw", "_z")


def accuracy_report(scored: DataFrame) -> DataFrame:
    """n, correct, accuracy and majority-class rate of predictions against 0/1 labels."""
    labelled = scored.where(F.col("label").isin(0.0, 1.0))
    agg = labelled.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction").cast("double") == F.col("label")).alias("correct"),
        F.count_if(F.col("label") == 1.0).alias("n1"),
    )
    return agg.select(
        F.col("n").cast("long"),
        F.col("correct").cast("long"),
        F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"),
        F.try_divide(F.greatest(F.col("n1"), F.col("n") - F.col("n1")).cast("double"), F.col("n")).alias("majority_rate"),
    )


def should_publish(accuracy, gate: float = PUBLISH_GATE) -> bool:
    return accuracy is not None and accuracy > gate


def pseudo_labels(scored_archive: DataFrame, margin: float = PSEUDO_MARGIN) -> DataFrame:
    """Confident archived predictions as training rows, one per comment (smallest topic wins)."""
    confident = scored_archive.where(F.col("margin") > margin)
    picked = confident.groupBy("comment_id").agg(
        F.min_by(F.struct("prediction", "tokens"), F.col("topic_id")).alias("r"))
    return picked.select(
        "comment_id",
        F.col("r.prediction").cast("double").alias("label"),
        F.col("r.tokens").alias("tokens"),
    )


def training_set(corpus_rows: DataFrame, pseudo: DataFrame) -> DataFrame:
    """Bag union of supplied rows and pseudo-labelled rows; nothing is deduplicated."""
    supplied = corpus_rows.select(F.lit("corpus").alias("origin"), F.col("line_no").cast("string").alias("row_id"),
                                  "label", "tokens")
    extra = pseudo.select(F.lit("pseudo").alias("origin"), F.col("comment_id").alias("row_id"), "label", "tokens")
    return supplied.unionByName(extra)


class ModelStore:
    """Versioned models under one folder.

    Each fit is saved once under ``versions/<id>`` and never rewritten. Publishing
    appends a row to the ``published`` table; the current model is the latest
    published version, so readers never see a half-written model and a failed
    gate leaves the current version untouched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def save(self, model: PipelineModel, accuracy=None, majority_rate=None) -> str:
        now = _dt.datetime.now(_dt.timezone.utc)
        version = now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        model.write().save(self._version_path(version) + "/model")
        self.spark.createDataFrame(
            [(version, accuracy, majority_rate, now.replace(tzinfo=None))],
            "version string, accuracy double, majority_rate double, saved_at timestamp",
        ).write.mode("append").parquet(f"{self.root}/registry")
        return version

    def publish(self, version: str) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(version, now)], "version string, published_at timestamp") \
            .write.mode("append").parquet(f"{self.root}/published")

    def current_version(self) -> str | None:
        pub = read_if_present(self.spark, f"{self.root}/published")
        if pub is None:
            return None
        row = pub.orderBy(F.desc("published_at"), F.desc("version")).select("version").first()
        return row[0] if row else None

    def load(self, version: str | None = None) -> PipelineModel:
        version = version or self.current_version()
        if version is None:
            raise LookupError(f"no published model under {self.root}")
        return PipelineModel.load(self._version_path(version) + "/model")
