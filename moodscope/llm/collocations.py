"""Phrases whose words belong together, counted on a weighted graph of overlapping word runs.

The nodes of the graph are runs of three words, its edges runs of four: each edge leads from
its first three words to its last three. Only edges are counted over the corpus. Whatever runs
into a node leaves it by an edge or ends there, with its piece, so shorter counts are sums: a
node's is the weight of the edges that leave it plus the pieces that end in it, and so on down to
single words. A node that passes nearly all its weight on to one edge is compacted into that edge:
it is no phrase of its own.

Rare word pairs are found first. No frequent phrase holds one, so edges stop before them as they
do at the end of a piece, which leaves few different ones to count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .bit_table import bit_table, may_hold
from .shingles import mix, span_hashes
from .tables import materialize, read

#: Words of an edge, the longest phrase.
LONGEST = 4
#: Characters worked on at once; a longer text is worked on alone.
CHUNK_CHARS = 1_000_000
#: What a piece ends with, and what parts its words; other bytes stand for themselves, A-Z for a-z.
PIECE_ENDS, BLANK = b".,;:!?\n\x0b\x0c\r", b" "

_CODES = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + BLANK)), np.uint8)


class Words:
    """The words of several texts: in one run of bytes, parted by single blanks."""

    def __init__(self, texts: list[bytes]):
        raw = _CODES[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
        end = raw == 10
        gap = end | (raw == 32)
        edge = np.diff(gap.view(np.int8), prepend=1)
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        piece = np.cumsum(end)[starts]
        gap[ends] = False  # one blank stays behind each word
        raw = np.where(raw == 10, np.uint8(32), raw)
        self.bytes = raw[~gap]
        self.ends = np.cumsum(ends - starts + 1) - 1
        self.starts = self.ends - (ends - starts)
        self.text = np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), starts, side="right")
        self.runs_on = np.append(piece[1:] == piece[:-1], False)[: len(starts)]

    def pairs(self) -> np.ndarray:
        """A hash of each word and the next; what it is at the end of a piece means nothing."""
        return mix(span_hashes(self.bytes, self.starts, np.append(self.ends[1:], self.ends[-1:])))


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[Words, list[str]]]:
    """The words of a batch of texts and the language of each text, some texts at a time."""
    texts, langs = [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()], batch.column("lang").to_pylist()
    start = size = 0
    for row, text in enumerate(texts, 1):
        size += len(text)
        if size >= CHUNK_CHARS or row == len(texts):
            words = Words(texts[start:row])
            if len(words.starts):
                yield words, langs[start:row]
            start, size = row, 0


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, _ in _chunks(batch):
            pairs, n = np.unique(words.pairs()[words.runs_on], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n, pa.int64())], ["pair", "n"])


def _edge_counts(frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From each word on, the run of up to four that no rare pair and no end of a piece cuts short."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, langs in _chunks(batch):
                bound = words.runs_on & may_hold(frequent, words.pairs())
                place = np.arange(len(bound))
                size, open_ = np.ones(len(bound), np.int64), bound
                for step in range(1, LONGEST):
                    size += open_
                    open_ = open_ & np.append(bound[step:], np.zeros(step, bool))[: len(bound)]
                names = sorted(set(langs))
                lang = np.array([names.index(x) for x in langs])[words.text]
                ends = words.ends[place + size - 1]
                keys = mix(span_hashes(words.bytes, words.starts, ends) + (lang + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                joined = words.bytes.tobytes()
                runs = [joined[a:b] for a, b in zip(words.starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(names).take(pa.array(lang[first])), pa.array(runs, pa.binary()).cast(pa.string()), pa.array(size[first], pa.int32()), pa.array(n, pa.int64())], ["lang", "phrase", "size", "n"])

    return run


def _frequent_pairs(source: DataFrame, least: int) -> DataFrame:
    """The hash of each pair of words that occurs ``least`` times or more, over all languages."""
    return source.mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Two tables: ``(lang, phrase, size, n, onward)`` for phrases of 1 to 4 words, and ``(lang, total)``.

    ``n`` counts the occurrences within pieces and is exact from ``least`` on; rarer phrases are
    left out. ``onward`` is the count of the most frequent phrase that adds a word at the end.
    ``total`` counts all words of a language.
    """
    source = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counted = source.mapInArrow(_edge_counts(bit_table(_frequent_pairs(source, least), "pair")), "lang string, phrase string, size int, n long")
    runs = materialize(counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")), "word-runs")
    level = runs.where(F.col("size") == LONGEST).withColumn("onward", F.lit(0).cast("long"))
    levels = [level]
    for size in range(LONGEST - 1, 0, -1):
        ends_here = runs.where(F.col("size") == size).select("lang", "phrase", "n", F.lit(0).cast("long").alias("onward"))
        passed_on = level.select("lang", F.substring_index("phrase", " ", size).alias("phrase"), "n", F.col("n").alias("onward"))
        level = materialize(ends_here.union(passed_on).groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.max("onward").alias("onward")).select("lang", "phrase", F.lit(size).alias("size"), "n", "onward"), "word-nodes")
        levels.append(level)
    phrases = reduce(DataFrame.unionByName, [x.where(F.col("n") >= least) for x in levels])
    return materialize(phrases, "phrases"), level.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, top: int = 2000, absorbed_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase occurs ``a`` times, at least ``least``. Cut in two, its parts occur ``l`` and ``r`` times;
    the score is 2,000,000 a / (l + r), rounded down, at the cut that gives least (of equal ones the
    first). A phrase is left out if a longer one that holds it has ``absorbed_percent`` of its count or
    more. ``n`` is the number of words of the language. Ties in score go to the larger ``a``, then to the
    smaller phrase. A-Z count as a-z; a null language is ``und``; null and empty texts have no words. An
    empty table gives no rows, and other columns are ignored.
    """
    phrases, totals = phrase_counts(docs, text_col, lang_col, least)
    standing = phrases.where((F.col("size") > 1) & ((F.col("onward") < least) | (100 * F.col("onward") < absorbed_percent * F.col("n")))).drop("onward")
    words = F.split("phrase", " ")
    inner = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), s -> array_join(slice(words, s, k), ' '))))")
    holders = (phrases.where("size > 2").withColumn("words", words).select("lang", F.explode(inner).alias("phrase"), "n")
               .groupBy("lang", "phrase").agg(F.max("n").alias("holder")))
    standing = standing.join(holders, ["lang", "phrase"], "left").where(F.expr(f"holder IS NULL OR 100 * holder < {absorbed_percent} * n")).drop("holder")

    cuts = (standing.withColumn("words", words).select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"), F.expr("array_join(slice(words, k + 1, size - k), ' ')").alias("right")))
    parts = phrases.select("lang", "phrase", "n")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("(CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0))) div (CAST(l AS DECIMAL(19, 0)) + r)")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    spread = W.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = lowest.withColumn("rank", F.row_number().over(spread)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language in all documents, of those that occur 30 times or more."""
    return collocations(read(spark, sf_dir, "documents"))


#: Counts every phrase of every length by itself.
DOCUMENT_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda x: x <> '') AS w FROM pieces
), starts AS (
    SELECT lang, w, unnest(range(1, len(w) + 1)) AS s FROM worded
), grams AS (
    SELECT lang, size, array_to_string(w[s:s + size - 1], ' ') AS phrase, count(*) AS n
    FROM starts, (VALUES (1), (2), (3), (4)) AS sizes(size) WHERE s + size - 1 <= len(w) GROUP BY ALL
), totals AS (
    SELECT lang, sum(n)::BIGINT AS n FROM grams WHERE size = 1 GROUP BY lang
), frequent AS (
    SELECT * FROM grams WHERE n >= 30
), inner_phrases AS (
    SELECT lang, n, array_to_string(string_split(phrase, ' ')[s:s + k - 1], ' ') AS phrase
    FROM frequent g, (VALUES (2), (3)) AS ks(k), (VALUES (1), (2), (3)) AS ss(s) WHERE k < g.size AND s + k - 1 <= g.size
), absorbed AS (
    SELECT DISTINCT lang, f.phrase FROM frequent f JOIN inner_phrases g USING (lang, phrase) WHERE 100 * g.n >= 80 * f.n
), cuts AS (
    SELECT lang, phrase, n AS a, k, array_to_string(string_split(phrase, ' ')[1:k], ' ') AS head, array_to_string(string_split(phrase, ' ')[k + 1:], ' ') AS tail
    FROM frequent, (VALUES (1), (2), (3)) AS ks(k) WHERE k < size
), scored AS (
    SELECT c.*, x.n AS l, y.n AS r, (2000000::HUGEINT * a // (x.n + y.n))::BIGINT AS score
    FROM cuts c JOIN frequent x ON x.lang = c.lang AND x.phrase = c.head JOIN frequent y ON y.lang = c.lang AND y.phrase = c.tail
), lowest AS (
    SELECT *, row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) AS place FROM scored
), ranked AS (
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, score
    FROM lowest ANTI JOIN absorbed USING (lang, phrase) WHERE place = 1
)
SELECT lang, rank, phrase, a, l, r, n, score FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
"""
