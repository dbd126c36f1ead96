"""Texts cut into words at blanks and line ends, and a bounded cache of results per word.

A tokenizer that drops white space treats every word alone, so a text's result is its words'
results in order. The word, not the text, is then the unit to encode, and most words recur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

#: What one worker keeps at most: a word costs its characters and a fixed share.
CACHE_CHARS = 40_000_000
WORD_SHARE = 100
#: Characters worked on at once.
CHUNK_CHARS = 2_000_000


def words_of(text: str | None) -> list[str]:
    return (text or "").replace("\n", " ").split(" ")


def chunks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Runs of about ``CHUNK_CHARS`` characters of text; a longer text ends its run."""
    start = size = 0
    for row, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS:
            yield texts[start: row + 1]
            start, size = row + 1, 0
    if start < len(texts):
        yield texts[start:]


class WordCache:
    """Results by word; ``compute`` gives those of a list of new words."""

    def __init__(self, compute: Callable[[list[str]], list], common: dict | None = None):
        self.compute, self.common = compute, common or {}
        self.known, self.size = dict(self.common), 0

    def lookup(self, texts: list[list[str]]) -> dict:
        """A table that has every word of ``texts``."""
        needed = set().union(*texts)
        new = list(needed.difference(self.known))
        self.size += sum(map(len, new)) + WORD_SHARE * len(new)
        if self.size > CACHE_CHARS:  # start anew, with the words in use
            old, self.known = self.known, dict(self.common)
            self.known.update((word, old[word]) for word in needed if word in old)
            self.size = sum(map(len, needed)) + WORD_SHARE * len(needed)
        self.known.update(zip(new, self.compute(new)))
        return self.known


_caches: dict[str, WordCache] = {}


def worker_cache(key: str, build: Callable[[], WordCache]) -> WordCache:
    """The cache of this Python worker for ``key``, which its later tasks use again."""
    if key not in _caches:
        _caches.clear()
        _caches[key] = build()
    return _caches[key]
