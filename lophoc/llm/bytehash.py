"""Polynomial hashes of stretches of bytes, words and word shingles, with numpy.

Prefix sums of byte value times a power of an odd base, modulo 2^64, give the
hash of any stretch in constant time: the difference of two prefix sums, moved
back to power zero with the inverse of the base.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SHINGLE_WORDS = 5

_random = np.random.default_rng(20240229)
#: A random 64-bit value for each byte.
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64."""
    return _powers(base, 1 << max(19, (n - 1).bit_length()))[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """prefix_sums(data)[i] covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=out[1:])
    return out


def stretch_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to before each end."""
    return mix((prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row, start and end of every word: a run of ASCII letters, digits and non-ASCII characters in one row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _WORD_BYTES[data]
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    cuts = offsets[1:-1]  # words do not run on from one row into the next
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    rows = np.searchsorted(offsets, starts, "right") - 1
    return stretch_hashes(prefix_sums(data), starts, ends), rows, starts, ends


def shingles(word_hashes: np.ndarray, rows: np.ndarray, size: int = SHINGLE_WORDS, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of `size` words of one row.

    With `short`, a row of fewer words has one shingle of all its words.
    """
    def joined(first: np.ndarray, n: int) -> np.ndarray:
        h = np.full(len(first), n, np.uint64)
        for i in range(n):
            h = h * np.uint64(BASE) + word_hashes[first + i]
        return mix(h)

    first = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1 :]) if len(rows) >= size else np.zeros(0, np.int64)
    found, of = [joined(first, size)], [rows[first]]
    if short and len(rows):
        begins = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        counts = np.diff(np.r_[begins, len(rows)])
        for n in range(1, size):
            few = begins[counts == n]
            found.append(joined(few, n))
            of.append(rows[few])
    return np.concatenate(found), np.concatenate(of)
