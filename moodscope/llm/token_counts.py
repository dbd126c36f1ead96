"""Token counts of whole texts, without encoding most of their words and without a shuffle.

Two tiers answer for a word: a compact table of frequent words' lengths in tokens, built once
and broadcast, and a cache in each worker. Only words in neither are encoded. The tokenizer
must treat words apart, as those do that drop white space.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .word_cache import WordCache, chunks, worker_cache, words_of

#: Size of the broadcast table: words, and characters of the longest.
FREQUENT_WORDS = 65_536
LONGEST_FREQUENT = 32
#: About as many rows show which words are frequent; counts never depend on it.
SURVEYED_ROWS = 4_000


def _lengths(definition: str) -> Callable[[list[str]], list[int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return lambda words: [len(x) for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def check_words_apart(definition: str) -> None:
    """Refuse a tokenizer whose tokens can hold white space."""
    steps = json.loads(definition).get("pre_tokenizer") or {}
    kinds = [x.get("type") + str(x.get("behavior", "")) for x in steps.get("pretokenizers", [steps]) if x]
    if not {"SplitRemoved", "Whitespace", "WhitespaceSplit", "BertPreTokenizer"} & set(kinds):
        raise ValueError("this tokenizer keeps white space, so a text's tokens are not those of its words")


def frequent_lengths(docs: DataFrame, text_col: str, definition: str, rows: int = SURVEYED_ROWS) -> dict[str, int]:
    """Tokens of the words that are most frequent in about ``rows`` rows."""
    total = docs.count()
    some = docs.select(F.col(text_col).alias("text")).sample(min(1.0, rows / max(total, 1)), 7)
    words = some.select(F.explode(F.split("text", "[ \n]")).alias("word")).where(F.length("word") <= LONGEST_FREQUENT)
    top = [x.word for x in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()]
    return dict(zip(top, _lengths(definition)(top)))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, n_bytes, n_tokens)``, one for each row of ``docs``.

    ``n_tokens`` is what the tokenizer's own library gives for the whole text without special
    tokens added, padding or truncation. A null text counts as an empty one: no bytes and no
    tokens. Repeated rows are counted each; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    check_words_apart(definition)
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(docs, text_col, definition)))
    key = f"lengths-{hashlib.sha256(definition.encode()).hexdigest()}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, common = shared.value
        cache = worker_cache(key, lambda: WordCache(_lengths(definition), common))
        for batch in batches:
            counts: list[int] = []
            for part in chunks(batch.column("text").to_pylist()):
                words = [words_of(text) for text in part]
                known = cache.lookup(words)
                counts += [sum(map(known.__getitem__, x)) for x in words]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over ``limit`` tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default TOKENIZER_DIR names it.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(read(spark, sf_dir, "documents"), file)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
