"""Word shingles as 64-bit hashes, computed for a whole text at once with numpy.

Words are runs of characters other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256).astype(np.uint64)
EMPTY = np.empty(0, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """The distinct ``width``-word shingles of a UTF-8 text as sorted hashes.

    A text of fewer words is one shingle; a null text or one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return EMPTY
    joined = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _powers(max(1 << 16, 1 << (len(joined) - 1).bit_length()))
    prefix = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(BYTE_CODES[joined] * up[: len(joined)], out=prefix[1:])
    gaps = np.flatnonzero(joined == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(joined)]))
    count = max(len(words) - width + 1, 1)
    last = ends[width - 1:] if len(words) >= width else ends[-1:]
    return np.unique(mix((prefix[last] - prefix[starts[:count]]) * down[starts[:count]]))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a run of bytes; equal spans have equal ones. They still need ``mix``."""
    up, down = _powers(max(1 << 16, 1 << (len(data) - 1).bit_length()))
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=prefix[1:])
    return (prefix[ends] - prefix[starts]) * down[starts]
