"""Words of UTF-8 text columns as 64-bit hashes, computed for whole Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Hashes come from one prefix
polynomial over the bytes, so the cost per byte does not depend on the words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0xD6E8FEB86659FD93
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]

#: Bytes that template matching strips from both ends of a word.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


class Words(NamedTuple):
    hashes: np.ndarray  # uint64
    document: np.ndarray  # index of the row
    first: np.ndarray  # first byte, in its own case
    last: np.ndarray  # last byte before stripping
    start: np.ndarray  # position of the first byte, and behind the last
    end: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(n, base, dtype=np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def _slices(data: np.ndarray, offsets: np.ndarray, step: int):
    """Cut the bytes into pieces of about ``step`` that split no word."""
    low, end = 0, len(data)
    while low < end:
        high = min(low + step, end)
        if high < end:
            spaces = np.flatnonzero(_SPACE[data[low:high]])
            cut = max(low + spaces[-1] + 1 if len(spaces) else 0, offsets[np.searchsorted(offsets, high, "right") - 1])
            while cut <= low:  # one word fills the piece
                cut = offsets[np.searchsorted(offsets, low, "right")]
                spaces = np.flatnonzero(_SPACE[data[high : min(high + step, cut)]])
                if len(spaces):
                    cut = high + spaces[0] + 1
                elif high + step < cut:
                    high, cut = high + step, low
            high = cut
        yield low, high
        low = high


def words(data: np.ndarray, offsets: np.ndarray, strip: np.ndarray | None = None, step: int = 1 << 19) -> Words:
    """Every word of the rows in order; ``strip`` marks bytes to ignore at a word's ends."""
    parts = []
    for low, high in _slices(data, offsets, step):
        raw = data[low:high]
        inner = ~_SPACE[raw]
        cuts = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, high, "left")] - low
        first, last = inner.copy(), inner.copy()
        first[1:] &= ~inner[:-1]
        last[:-1] &= ~inner[1:]
        first[cuts] |= inner[cuts]
        last[cuts - 1] |= inner[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        tail = raw[ends - 1]
        if strip is not None:
            for edge, step_by, back in ((ends, -1, 1), (starts, 1, 0)):
                open_ = np.arange(len(starts))
                while len(open_ := open_[strip[raw[edge[open_] - back]] & (ends[open_] - starts[open_] > 1)]):
                    edge[open_] += step_by
        power, inverse = _power_tables(len(raw) + 1)
        prefix = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * power[: len(raw)], out=prefix[1:])
        hashes = mixed((prefix[ends] - prefix[starts]) * inverse[starts])
        parts.append(Words(hashes, np.searchsorted(offsets, starts + low, "right") - 1, raw[starts], tail, starts + low, ends + low))
    if not parts:
        none = np.zeros(0, dtype=np.uint8)
        return Words(none.astype(np.uint64), none.astype(np.int64), none, none, none.astype(np.int64), none.astype(np.int64))
    return Words(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def bounds(document: np.ndarray, rows: int) -> np.ndarray:
    """Where each row's words begin and end: rows + 1 positions."""
    return np.concatenate([[0], np.cumsum(np.bincount(document, minlength=rows))]).astype(np.int64)


def hash_of(word: str) -> np.uint64:
    """The hash that ``words`` gives one word."""
    return words(np.frombuffer(word.encode(), dtype=np.uint8), np.array([0, len(word.encode())])).hashes[0]
