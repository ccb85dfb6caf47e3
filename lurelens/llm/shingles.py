"""Hashes of the words and word shingles of a batch of texts, as flat numpy arrays."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
LOWER[SPACE] = 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> 32)) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> 32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> 32)


def powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text index, byte offset in its text) of every word, in order; A-Z count as a-z."""
    data = [t.encode() for t in texts]
    at = np.cumsum([0, *(len(d) + 1 for d in data)])
    buffer = np.frombuffer(b" ".join([*data, b""]), np.uint8)
    space = SPACE[buffer]
    start = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), start
    # Spaces add nothing, so each sum is over one word; the inverse power removes its position.
    sums = np.add.reduceat(LOWER[buffer] * powers(BASE, len(buffer)), start)
    owner = np.searchsorted(at, start, "right") - 1
    return mix(sums * powers(BASE_INVERSE, len(buffer))[start]), owner, start - at[owner]


def shingle_hashes(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text index) of every run of ``width`` words; a shorter text is one run of all its words."""
    h, owner, _ = word_hashes(texts)
    if not len(h):
        return h, owner
    words = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(np.r_[0, words])[:-1][owner]
    place = np.arange(len(h)) - first
    length = np.minimum(words[owner], width)
    keep = np.flatnonzero(place <= words[owner] - length)
    found = length[keep].astype(np.uint64)
    for k in range(width):
        inside = k < length[keep]
        found = mix(found * np.uint64(BASE) + np.where(inside, h[np.minimum(keep + k, len(h) - 1)], np.uint64(0)))
    return found, owner[keep]
