"""Highlighted fragments of search hits (a per-row helper of a pandas UDF).

This module is shipped to executors by value, so the UDF needs no package
installation on the workers.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAGMENT_CHARS = 100
MARK_OPEN = "<mark>"
MARK_CLOSE = "</mark>"


def fragment(text: str | None, terms, width: int = FRAGMENT_CHARS) -> str | None:
    """One fragment of at most ``width`` characters around the first term occurrence.

    Occurrences are found case-insensitively; overlapping or touching ones merge
    into one span, wrapped in mark tags with the text's own characters.
    """
    if text is None:
        return None
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(ch.lower() if len(ch.lower()) == 1 else ch for ch in text)
    spans = []
    for term in set(t for t in (terms or []) if t):
        start = lowered.find(term)
        while start >= 0:
            spans.append((start, start + len(term)))
            start = lowered.find(term, start + 1)
    spans.sort()
    merged: list[list[int]] = []
    for s, e in spans:
        if merged and s <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], e)
        else:
            merged.append([s, e])
    if len(text) <= width:
        lo, hi = 0, len(text)
    elif merged:
        first = merged[0][0]
        lo = max(0, min(first - width // 5, len(text) - width))
        hi = lo + width
    else:
        lo, hi = 0, width
    out, pos = [], lo
    for s, e in merged:
        s, e = max(s, lo), min(e, hi)
        if s >= e:
            continue
        out.append(text[pos:s])
        out.append(MARK_OPEN + text[s:e] + MARK_CLOSE)
        pos = e
    out.append(text[pos:hi])
    return "".join(out)



def highlight_col(text: Column, terms: Column) -> Column:
    """Arrow-batched fragment of ``text`` for the query ``terms`` (array of lower-cased terms)."""

    @F.pandas_udf(T.StringType())
    def _highlight(texts: pd.Series, term_lists: pd.Series) -> pd.Series:
        return pd.Series([fragment(t, list(q) if q is not None else []) for t, q in zip(texts, term_lists)])

    return _highlight(text, terms)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
