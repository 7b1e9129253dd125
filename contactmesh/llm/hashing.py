"""Hashes of words and of runs of words, a block of text at a time.

Everything is an array operation over the bytes or words of a whole block:
sums of bytes times powers of an odd number, modulo 2**64, give each word's
hash from two look-ups, and the same over word hashes gives the hash of every
window of words."""

from __future__ import annotations

import numpy as np

BYTE_BASE, WINDOW_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

SEGMENT = 1 << 16

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse modulo 2**64."""
    up, down = _tables.get(base, (np.ones(1, np.uint64), np.ones(1, np.uint64)))
    while len(up) < n:
        size = len(up)
        up = np.concatenate([up, up * np.uint64(pow(base, size, 1 << 64))])
        down = np.concatenate([down, down * np.uint64(pow(base, -size, 1 << 64))])
    _tables[base] = (up, down)
    return up[:n], down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in a block of bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands. Works on
    some tens of kilobytes at a time, which keeps the sums in the cache."""
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + SEGMENT, SEGMENT)))
    for a, b in zip(cuts, cuts[1:]):
        low, high = int(starts[a]), int(ends[b - 1])
        up, down = powers(BYTE_BASE, high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        hashes[a:b] = (sums[ends[a:b] - low] - sums[starts[a:b] - low]) * down[starts[a:b] - low]
    return mix(hashes)


def window_hashes(words: np.ndarray, size: int, base: int = WINDOW_BASE) -> np.ndarray:
    """A 64-bit hash of every `size` consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(base, len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up, out=sums[1:])
    return mix((sums[size:] - sums[:count]) * down[:count])
