"""Hashed word shingles of many texts at once, in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Words of a shingle.
WORDS = 5
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64."""
    up, down = np.full(n, ODD), np.full(n, np.uint64(pow(int(ODD), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each span of a byte array, which depends on the bytes in the span alone."""
    up, down = _powers(1 << int(len(data)).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * up[:len(data)])])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, A-Z lower-cased, and the number of words of each text."""
    raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]  # of bytes: only A-Z change
    data = np.frombuffer(b"".join(r + b" " for r in raw), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[0::2], edges[1::2]
    words = hash_spans(data, starts, ends)
    bounds = np.cumsum([0, *[len(r) + 1 for r in raw]])
    return words, np.diff(np.searchsorted(starts, bounds))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The set of hashed shingles of each text, as sorted signed integers.

    A text with fewer words than a shingle has is one shingle as a whole; one without words has none.
    """
    words, counts = word_hashes(texts)
    n = max(0, len(words) - WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(WORDS):
        runs = mixed(runs * ODD + words[k:k + n])
    out, at = [], 0
    for count in counts.tolist():
        if count >= WORDS:
            out.append(np.unique(runs[at:at + count - WORDS + 1].view(np.int64)))
        else:
            whole = np.full(min(count, 1), count, np.uint64)
            for k in range(count):
                whole = mixed(whole * ODD + words[at + k:at + k + 1])
            out.append(whole.view(np.int64))
        at += count
    return out
