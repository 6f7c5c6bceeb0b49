"""Words and word shingles of a text as hashes, for the operators that compare texts."""

from __future__ import annotations

from zlib import crc32

import numpy as np

WIDTH = 5
_SLOTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                   0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def word_shingles(text: str | None) -> np.ndarray:
    """The hash of each run of five words, in text order.

    Words are separated by ASCII white space and compared without regard to the case
    of A-Z. A text of one to four words is a single shingle; a null or blank text has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    codes = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    count = len(codes) - WIDTH + 1
    if count < 1:
        if not len(codes):
            return codes
        # the word count keeps a short text apart from every full shingle
        return mix((codes * _SLOTS[:len(codes)]).sum(keepdims=True) + np.uint64(len(codes)))
    total = codes[:count] * _SLOTS[0]
    for slot in range(1, WIDTH):
        total += codes[slot:slot + count] * _SLOTS[slot]
    return mix(total)


def word_runs(text: str | None, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words, one to five, as a text of just these words has it."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if width == WIDTH:
        return word_shingles(text) if len(words) >= WIDTH else np.empty(0, dtype=np.uint64)
    codes = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    total = np.full(max(0, len(codes) - width + 1), width, dtype=np.uint64)
    for slot in range(width):
        total += codes[slot:slot + len(total)] * _SLOTS[slot]
    return mix(total)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    return np.unique(word_shingles(text))


def hash_family(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of ``size`` universal hash functions on 64-bit values."""
    draw = np.random.default_rng(seed)
    high = np.iinfo(np.uint64).max
    factors = draw.integers(0, high, size, dtype=np.uint64, endpoint=True) | np.uint64(1)
    return factors, draw.integers(0, high, size, dtype=np.uint64, endpoint=True)


def minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a non-empty set, its upper 32 bits."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        hashed = np.multiply.outer(factors, shingles[start:start + 2048])
        hashed += offsets[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least >> np.uint64(32)
