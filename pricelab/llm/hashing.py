"""Hashes of words and of runs of words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Runs are hashed from the words' hashes, so white
space between words doesn't count.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = 0x9E3779B97F4A7C15


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each ``size`` consecutive words, in order."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * np.uint64((_STEP * (2 * i + 1)) % (1 << 64))
    return scramble(total)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, A-Z in lower case.

    A text with fewer words is one run; without words there is none.
    """
    words = (text or "").encode().lower().split()
    return np.unique(runs(word_hashes(words), min(size, len(words)))) if words else np.empty(0, np.uint64)
