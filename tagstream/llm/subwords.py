"""Character n-grams of words, hashed to a fixed number of buckets."""

from __future__ import annotations

import numpy as np

SHORTEST, LONGEST = 3, 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def subword_buckets(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of each word, with marks at its ends: the word's index and the bucket.

    All words are hashed at once: a window's hash is built from its code
    points, and windows that cross into the next word are left out.
    """
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    owners, found = [], []
    hashed = letters.astype(np.uint64)
    for n in range(2, LONGEST + 1):
        hashed = (hashed[:-1] * _FACTOR) ^ letters[n - 1:]
        if n >= SHORTEST:
            inside = owner[:len(hashed)] == owner[n - 1:]
            owners.append(owner[:len(hashed)][inside])
            found.append((hashed[inside] * _FACTOR >> np.uint64(32)) % np.uint64(buckets))
    return np.concatenate(owners), np.concatenate(found).astype(np.int64)
