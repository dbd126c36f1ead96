"""Dictionary segmentation of Chinese text mixed with Latin words.

Text is lower-cased and split into maximal runs of Han characters and maximal
runs of other letters and digits; every other character only separates runs.
A non-Han run is one token.

* Longest match (scoring, word clouds, training): a Han run is cut left to
  right, taking at each position the longest dictionary word starting there,
  else the single character. This runs inside the JVM as one
  ``regexp_extract_all`` whose pattern is the dictionary compiled into a
  prefix tree: greedy optional groups make the longest word win and
  backtracking falls back to shorter words.
* Fine-grained (post index and queries): every dictionary occurrence in a Han
  run, overlapping ones included, ordered by start then length; characters no
  word covers stay as single-character tokens. Overlaps cannot be produced by
  one regex scan, so this mode is an Arrow-batched ``pandas_udf``.

Only dictionary words made entirely of Han characters can lie inside a Han
run, so other entries are ignored by both modes.
"""

from __future__ import annotations

import sys

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java pattern pieces: a Han character, and a letter or digit that is not Han.
_HAN = r"\p{IsHan}"
_OTHER_RUN = r"[[\p{L}\p{N}]&&[^\p{IsHan}]]+"
# Java tries the branches of a choice one after another; longer choices are split by ranges.
_FEW_BRANCHES = 4

_PY_HAN_WORD = regex.compile(r"^\p{Han}+$")
_PY_RUNS = regex.compile(r"(\p{Han}+)|((?:(?!\p{Han})[\p{L}\p{N}])+)")


def han_words(words) -> list[str]:
    """Lower-cased dictionary words that consist only of Han characters, sorted."""
    out = set()
    for w in words:
        if w is None:
            continue
        w = w.strip().lower()
        if w and _PY_HAN_WORD.match(w):
            out.add(w)
    return sorted(out)


def _trie(words):
    root: dict = {}
    for w in words:
        node = root
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = True
    return root


def _render(node) -> str:
    """Regex of the words below ``node``; a look at the next character's range halves the branches to try."""
    def branch(ch: str) -> str:
        child = node[ch]
        if not any(child):
            return ch
        return ch + "(?:" + _render(child) + ")" + ("?" if "" in child else "")

    def choice(chars: list[str]) -> str:
        if len(chars) <= _FEW_BRANCHES:
            return "|".join(map(branch, chars))
        half = len(chars) // 2
        return "|".join(_within(part) + "(?:" + choice(part) + ")" for part in (chars[:half], chars[half:]))

    return choice(sorted(filter(None, node)))


def _within(chars: list[str]) -> str:
    """Look whether the next character is between the first and the last of ``chars``."""
    return "(?=[" + (chars[0] if len(chars) == 1 else f"{chars[0]}-{chars[-1]}") + "])"


def longest_match_pattern(words) -> str:
    """Java regex whose left-to-right matches are the longest-match tokens."""
    lex = han_words(words)
    pieces = [_within(sorted({w[0] for w in lex})) + "(?:" + _render(_trie(lex)) + ")"] if lex else []
    return "|".join([*pieces, _HAN, _OTHER_RUN])


def tokenize_col(text, words) -> Column:
    """Longest-match tokens of ``text`` (null or empty text gives an empty array)."""
    col = F.col(text) if isinstance(text, str) else text
    pattern = longest_match_pattern(words)
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(pattern), 0)


def fine_tokens(text: str | None, lexicon: frozenset, max_len: int) -> list[str]:
    """Fine-grained tokens of already lower-cased text (helper of ``fine_tokenize_col``)."""
    if not text:
        return []
    out: list[str] = []
    for m in _PY_RUNS.finditer(text):
        run = m.group(1)
        if run is None:
            out.append(m.group(2))
            continue
        n = len(run)
        covered_until = 0
        for i in range(n):
            hits = [run[i:i + k] for k in range(1, min(max_len, n - i) + 1) if run[i:i + k] in lexicon]
            if hits:
                out.extend(hits)
                covered_until = max(covered_until, i + len(hits[-1]))
            elif i >= covered_until:
                out.append(run[i])
    return out


def fine_tokenize_col(text, words) -> Column:
    """Fine-grained tokens of ``text`` as an Arrow-batched pandas UDF over a fixed lexicon."""
    lex = frozenset(han_words(words))
    max_len = max((len(w) for w in lex), default=1)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _fine(texts: pd.Series) -> pd.Series:
        return texts.map(lambda s: fine_tokens(s, lex, max_len))

    col = F.col(text) if isinstance(text, str) else text
    return _fine(F.lower(col))


# Ship this module to executors by value so the fine-grained UDF runs without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
