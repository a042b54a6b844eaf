"""Document fingerprints from prefix polynomial hashes.

A text's code points give two modular prefix arrays. From them, the hash of
any span takes constant time, so spans can be compared without reading them,
and the longest common extension of two positions is a binary search. A
fingerprint is the hash of the whole text and the smallest hashes of its short
spans; shared spans make fingerprints alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

_PRIME = np.uint64(2**31 - 1)
_BASES = (1_103_515_245, 1_299_709_321)
#: Code points per span, and spans per fingerprint.
SPAN, KEPT = 24, 32
_powers = np.ones((2, 2, 1), dtype=np.uint64)


def _folded(x: np.ndarray) -> np.ndarray:
    """A smaller number that is equal to x modulo 2**31 - 1."""
    return (x & _PRIME) + (x >> np.uint64(31))


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo 2**31 - 1."""
    x = _folded(_folded(x))
    return x - _PRIME * (x >= _PRIME)


def _powers_to(n: int) -> np.ndarray:
    """Powers 0 to n of both bases and of their inverses; each step doubles the table."""
    global _powers
    while _powers.shape[2] <= n:
        size = _powers.shape[2]
        top = np.array([[[pow(b, sign * size, int(_PRIME))] for b in _BASES] for sign in (1, -1)], dtype=np.uint64)
        _powers = np.concatenate([_powers, _reduced(_powers * top)], axis=2)
    return _powers


class PrefixHashes:
    """Constant-time hashes of the spans of one text."""

    def __init__(self, text: str) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) + np.uint64(1)
        self.size = len(points)
        power, self._inverse = _powers_to(self.size)
        self._prefix = np.zeros((2, self.size + 1), dtype=np.uint64)
        for k in range(2):
            np.cumsum(_folded(points * power[k, : self.size]), out=self._prefix[k, 1:])

    def _spans(self, k: int, low: np.ndarray | slice, high: np.ndarray | slice) -> np.ndarray:
        return _reduced(_reduced(self._prefix[k, high] - self._prefix[k, low]) * self._inverse[k, : self.size + 1][low])

    def spans(self, start: np.ndarray, size: int) -> np.ndarray:
        """62-bit hashes of the spans of ``size`` code points at ``start``; equal spans have equal ones."""
        first, second = (self._spans(k, start, start + size) for k in range(2))
        return (first << np.uint64(31)) | second

    def every_span(self, size: int) -> np.ndarray:
        """31-bit hashes of all spans of ``size`` code points, in order."""
        return self._spans(0, slice(0, self.size + 1 - size), slice(size, self.size + 1))

    def whole(self) -> int:
        return int(self.spans(np.array([0]), self.size)[0])


def same_span(a: PrefixHashes, i: int, b: PrefixHashes, j: int, size: int) -> bool:
    """Whether the spans of ``size`` code points at i of a and j of b are equal."""
    return max(i, j, 0) >= 0 and i + size <= a.size and j + size <= b.size and a.spans(np.array([i]), size)[0] == b.spans(np.array([j]), size)[0]


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many code points from i of a and j of b on are equal."""
    low, high = 0, min(a.size - i, b.size - j)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if same_span(a, i, b, j, middle) else (low, middle - 1)
    return low


def fingerprint(text: str | None) -> str:
    """``<code points>-<hash of the whole>-<smallest span hashes>``; null counts as empty.

    Texts shorter than a span have one span, themselves; an empty text has none.
    """
    hashes = PrefixHashes(text or "")
    size = min(SPAN, hashes.size)
    kept = np.zeros(0, dtype=np.uint32)
    if size:
        mixed = (hashes.every_span(size) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
        low = mixed[mixed <= 2**32 * min(1, 4 * KEPT / len(mixed)) - 1]  # usually holds all that are kept
        kept = np.unique(low)[:KEPT]
        if len(kept) < KEPT:
            kept = np.unique(mixed)[:KEPT]
    return f"{hashes.size:x}-{hashes.whole():016x}-{kept.astype('>u4').tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """Estimated share of spans that two fingerprints' texts have in common, 1 for equal texts."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f.rpartition("-")[2]), dtype=">u4") for f in (a, b))
    least = np.union1d(x, y)[:KEPT]
    return float(np.isin(least, np.intersect1d(x, y)).mean()) if len(least) else 0.0


def _fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(fingerprint, na_action=None).astype(object)


def _likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)


def with_fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text column."""
    return F.pandas_udf(_fingerprints, StringType())(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def with_likeness(a: str | Column, b: str | Column) -> Column:
    """The likeness, 0 to 1, of two fingerprint columns."""
    return F.pandas_udf(_likenesses, DoubleType())(a, b)
