"""Document fingerprints from prefix polynomial hashes.

A text's code points are summed up as a polynomial modulo a prime, and the sum
is kept at every position. Two look-ups in that prefix array give the hash of
any span, so the equality of two spans costs the same whatever their length,
and a binary search over lengths finds how far two texts run alike from any
two positions.

A fingerprint holds the length, the hash of the whole text, and the smallest
hashes of its spans of 16 code points. Equal texts have equal fingerprints.
Two fingerprints estimate which share of their spans two texts have in common.

Defined cases: a NULL text counts as empty; a text shorter than a span is one
span; an empty text has none and is like another empty text only; columns of
the input with the names written are replaced.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

PRIME = (1 << 31) - 1
BASES = (1_000_003, 911_382_323)
SPAN = 16
KEPT = 64


class _Powers:
    """Powers of a base and of its inverse, extended as texts need them."""

    def __init__(self, base: int) -> None:
        self.steps = (base, pow(base, -1, PRIME))
        self.tables = [np.ones(1, np.int64), np.ones(1, np.int64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        for i, step in enumerate(self.steps):
            while len(self.tables[i]) < n:
                t = self.tables[i]
                self.tables[i] = np.concatenate([t, t * pow(step, len(t), PRIME) % PRIME])
        return self.tables[0][:n], self.tables[1][:n]


_powers = [_Powers(base) for base in BASES]


class PrefixHashes:
    """Prefix arrays of a text: span hashes, span equality, common extensions."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
        self.n = len(codes)
        self.sums = []
        for powers in _powers:
            sums = np.zeros(self.n + 1, np.int64)
            np.cumsum(codes * powers.upto(self.n)[0] % PRIME, out=sums[1:])
            sums %= PRIME
            self.sums.append(sums)

    def spans(self, length: int, lane: int = 0) -> np.ndarray:
        """Hash of the span of `length` code points at every position."""
        count = self.n - length + 1
        inverse = _powers[lane].upto(count)[1]
        return (self.sums[lane][length:] - self.sums[lane][:count]) % PRIME * inverse % PRIME

    def span(self, start: int, length: int) -> tuple[int, ...]:
        """Hash of one span; equal spans have equal hashes in any text."""
        return tuple(
            int(s[start + length] - s[start]) * int(p.upto(start + 1)[1][start]) % PRIME
            for s, p in zip(self.sums, _powers)
        )

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """Code points for which this text from `start` and `other` from `at`
        run alike."""
        low, high = 0, min(self.n - start, other.n - at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(at, middle):
                low = middle
            else:
                high = middle - 1
        return low


def _smallest(hashes: np.ndarray, kept: int) -> np.ndarray:
    """The smallest distinct values, without sorting all of a long text's."""
    if len(hashes) > 16 * kept:
        few = np.unique(np.partition(hashes, 8 * kept)[: 8 * kept])
        if len(few) >= kept:
            return few[:kept]
    return np.unique(hashes)[:kept]


def fingerprint_of(text: str | None) -> str:
    """Length, whole-text hash and base64 of the smallest span hashes."""
    prefix = PrefixHashes(text or "")
    if prefix.n == 0:
        return "0-0-0-"
    mixed = (prefix.spans(min(SPAN, prefix.n)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    sketch = _smallest(mixed.astype("<u4"), KEPT)
    whole = prefix.span(0, prefix.n)
    return f"{prefix.n:x}-{whole[0]:x}-{whole[1]:x}-{base64.b64encode(sketch.tobytes()).decode()}"


def likeness_of(a: str, b: str) -> float:
    """Estimated share of common spans (twice the common ones over the sum of
    both texts' distinct spans): 1 for equal texts, 0 for unrelated ones."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(base64.b64decode(f.rpartition("-")[2]), "<u4") for f in (a, b))
    if not len(x) or not len(y):
        return 0.0
    both = np.union1d(x, y)[:KEPT]
    jaccard = np.isin(both, np.intersect1d(x, y, assume_unique=True), assume_unique=True).mean()
    return float(2 * jaccard / (1 + jaccard))


@pandas_udf(T.StringType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprint of a text column."""
    for batch in texts:
        yield batch.map(fingerprint_of)


@pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns."""
    return pd.Series([likeness_of(x, y) for x, y in zip(a, b)], dtype="float64")


@pandas_udf(T.LongType())
def common_start(a: pd.Series, b: pd.Series) -> pd.Series:
    """Code points for which two texts run alike from their start."""
    return pd.Series(
        [PrefixHashes(x or "").common_extension(0, PrefixHashes(y or ""), 0) for x, y in zip(a, b)], dtype="int64"
    )


def with_fingerprint(df: DataFrame, text: str | Column = "text", name: str = "fingerprint") -> DataFrame:
    """`df` with the fingerprint of a text column."""
    return df.withColumn(name, fingerprint(text))
