"""Readers for the input tables, with declared schemas.

Every table is stored as Parquet under one folder (``<base>/<name>.parquet``).
Readers select only the declared columns so Parquet column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMENT_FIELDS = [
    ("seq", T.LongType()),
    ("topic_id", T.LongType()),
    ("comment_id", T.StringType()),
    ("article_id", T.StringType()),
    ("created_at", T.TimestampType()),
    ("user_id", T.LongType()),
    ("user_name", T.StringType()),
    ("total_number", T.LongType()),
    ("like_count", T.LongType()),
    ("text", T.StringType()),
    ("ingested_at", T.TimestampType()),
]

PROFILE_FIELDS = [
    ("seq", T.LongType()),
    ("topic_id", T.LongType()),
    ("user_id", T.LongType()),
    ("screen_name", T.StringType()),
    ("description", T.StringType()),
    ("follow_count", T.LongType()),
    ("followers_count", T.LongType()),
    ("gender", T.StringType()),
    ("ingested_at", T.TimestampType()),
]

POST_FIELDS = [
    ("seq", T.LongType()),
    ("topic_id", T.LongType()),
    ("article_id", T.StringType()),
    ("user_id", T.LongType()),
    ("attitudes_count", T.LongType()),
    ("article_created_at", T.StringType()),
    ("comments_count", T.LongType()),
    ("reposts_count", T.LongType()),
    ("text", T.StringType()),
    ("page_url", T.StringType()),
    ("followers_count", T.LongType()),
    ("ingested_at", T.TimestampType()),
]

TABLE_FIELDS = {
    "comment_feed": COMMENT_FIELDS,
    "profile_feed": PROFILE_FIELDS,
    "post_feed": POST_FIELDS,
    "topics": [
        ("topic_id", T.LongType()),
        ("name", T.StringType()),
        ("words", T.StringType()),
        ("created_on", T.DateType()),
    ],
    "api_responses": [
        ("fetch_id", T.LongType()),
        ("url", T.StringType()),
        ("fetched_at", T.TimestampType()),
        ("http_status", T.IntegerType()),
        ("body", T.StringType()),
    ],
    "url_topics": [
        ("url", T.StringType()),
        ("topic_id", T.LongType()),
        ("kind", T.StringType()),
        ("set_at", T.TimestampType()),
        ("refetch", T.BooleanType()),
    ],
    "wire_messages": [
        ("msg_seq", T.LongType()),
        ("stream", T.StringType()),
        ("msg_key", T.StringType()),
        ("value", T.StringType()),
        ("published_at", T.TimestampType()),
    ],
    "corpus_lines": [("line_no", T.LongType()), ("line", T.StringType())],
    "word_lists": [("list_name", T.StringType()), ("word", T.StringType())],
    "search_requests": [
        ("request_id", T.LongType()),
        ("topic_id", T.LongType()),
        ("query", T.StringType()),
        ("offset_rows", T.IntegerType()),
        ("limit_rows", T.IntegerType()),
        ("requested_at", T.TimestampType()),
    ],
}


def schema_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in TABLE_FIELDS[name]])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table, projected and cast to its declared schema."""
    df = spark.read.parquet(table_path(base, name))
    return df.select([df[n].cast(t).alias(n) for n, t in TABLE_FIELDS[name]])


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Only absence gives None: a table that cannot be read stops the job.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    there = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.parquet(path) if there else None


def read_stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one table kind as a stream."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
