"""Exact token ids of whole texts, and texts from token ids, as Spark jobs.

Each worker encodes a word once, by dynamic programming over its prefixes, and keeps the result
for its later texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .prefix_bpe import PrefixEncoder
from .tables import read
from .token_counts import check_words_apart
from .word_cache import WordCache, chunks, worker_cache, words_of


def _cache(definition: str) -> WordCache:
    encoder = PrefixEncoder(definition)
    cache = WordCache(lambda words: [np.array(x, np.int32).tobytes() for x in encoder.encode_words(words)])
    cache.texts = pa.array(encoder.texts)
    return cache


def _lists(parts: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(x) // 4 for x in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def _definition(docs: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    check_words_apart(definition)
    return docs.sparkSession.sparkContext.broadcast(definition), f"ids-{hashlib.sha256(definition.encode()).hexdigest()}"


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Rows ``(id_col, ids)``, one for each row of ``docs``; with ``decoded``, also what the ids give back.

    ``ids`` equal those of the tokenizer's own library for the whole text, without special tokens
    added, padding or truncation. A null or empty text has no ids. Repeated rows are encoded each;
    other columns are ignored, whatever their names.
    """
    shared, key = _definition(docs, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, done = worker_cache(key, lambda: _cache(shared.value)), 0
        for batch in batches:
            done = 0
            for part in chunks(batch.column("text").to_pylist()):
                words = [words_of(text) for text in part]
                known = cache.lookup(words)
                ids = _lists([b"".join(map(known.__getitem__, x)) for x in words])
                columns = [batch.column("id").slice(done, len(part)), ids]
                if decoded:
                    columns.append(_join(ids, cache.texts))
                done += len(part)
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "ids"] + ["decoded"] * decoded
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids array<int>" + ", decoded string" * decoded).withColumnRenamed("id", id_col)


def _join(ids: pa.ListArray, texts: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, texts.take(ids.values)), " ")


def decode_ids(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Rows ``(id_col, decoded)``: the text that the library gives for each list of ids, special tokens included.

    No ids give an empty text, and a null list a null text.
    """
    shared, key = _definition(encoded, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = worker_cache(key, lambda: _cache(shared.value)).texts
        for batch in batches:
            ids = batch.column("ids")
            joined = _join(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()]), pa.int32()), ids.flatten()), texts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pc.if_else(ids.is_valid(), joined, None)], ["id", "decoded"])

    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, decoded string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded text of every document.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default TOKENIZER_DIR names it.
    """
    return id_digests(encode_texts(read(spark, sf_dir, "documents"), word_vocabulary(tokenizer_dir), decoded=True))


def word_vocabulary(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_digests(encoded: DataFrame) -> DataFrame:
    """SHA-256 of the decimal ids joined by blanks, and of the decoded text."""
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
