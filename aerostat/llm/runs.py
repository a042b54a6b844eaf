"""Periodic runs: stretches of a text where the same words repeat over and over.

Runs are found with a dictionary of basic factors: for every power of two, the
stretches of so many words get a name each, equal stretches the same one. Two
occurrences of a factor that lie within twice its length, with none between
them, propose their distance as a period. Where consecutive words propose the
same period, the proposals join to one run that reaches as far as the period
holds; a run that several lengths propose is kept once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run has at least so many words, and repeats its period at least so often.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Texts are searched together until they have so many words.
_TOGETHER = 1 << 18
_RUNS = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _gaps(name: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every position, how far the next factor of its name is, 0 if there is none; and a number for each name that recurs, else -1."""
    order = np.argsort(name, kind="stable")
    name, at = name[order], at[order]
    same = name[1:] == name[:-1]
    gap, number = np.zeros(size, dtype=np.int64), np.full(size, -1)
    gap[at[:-1][same]] = np.diff(at)[same]
    recurs = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    number[at[recurs]] = np.cumsum(np.concatenate([[True], ~same]))[recurs]
    return gap, number


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> np.ndarray:
    """Rows of (start, length, period) of every run, in order of start and period.

    ``words`` has a number for each word, equal ones for equal words. A run
    repeats its smallest period, and neither neighbour continues it.
    ``least_times`` is 3 or more: shorter runs may have no factor that is at
    least a period long and occurs twice.
    """
    size, length, found = len(words), 1, []
    name, at = words, np.arange(size)
    while len(at):
        gap, number = _gaps(name, at, size)
        gap[gap > length] = 0
        edge = np.flatnonzero(np.diff(gap, prepend=0, append=0))
        low, high = edge[:-1], edge[1:]
        period = gap[low]
        found.append(np.stack([low, high - low + period + length - 1, period])[:, period > 0])
        at = np.flatnonzero(number[: max(size - length, 0)] >= 0)
        at = at[number[at + length] >= 0]
        name = number[at] * (size + 1) + number[at + length]
        length *= 2
    runs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
    runs = runs[:, runs[1] >= np.maximum(least_words, least_times * runs[2])]
    runs = runs[:, np.lexsort((runs[2], runs[0]))]
    new = np.ones(runs.shape[1], dtype=bool)
    new[1:] = (np.diff(runs) != 0).any(axis=0)
    return runs[:, new].T


def _searched(texts: list[list[bytes]]) -> tuple[pa.Array, list[bytes]]:
    """The runs of each text, and the texts without what the runs repeat."""
    names, starts = [], np.zeros(len(texts) + 1, dtype=np.int64)
    for k, words in enumerate(texts):  # a word has other numbers in other texts, so no factor is shared
        names += map({}.setdefault, words, count(starts[k]))
        starts[k + 1] = len(names)
    runs = find_runs(np.array(names, dtype=np.int64))
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    depth = np.zeros(len(names) + 1, dtype=np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(depth) == 0
    for k in np.unique(text):
        texts[k] = list(compress(texts[k], kept[starts[k] : starts[k + 1]]))
    fields = [pa.array(c) for c in (runs[:, 0] - starts[text], runs[:, 1], runs[:, 2])]
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(_RUNS))), [b" ".join(t) for t in texts]


def _together(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        held.append(text.split())
        size += len(held[-1])
        if size >= _TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def _run_columns(texts: pa.Array) -> pa.Array:
    runs, collapsed = [pa.array([], pa.list_(_RUNS))], []
    for part in _together(pc.fill_null(texts, "").cast(pa.binary()).to_pylist()):
        found, left = _searched(part)
        runs.append(found)
        collapsed += left
    return pa.StructArray.from_arrays([pa.concat_arrays(runs), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def with_runs(text: str | Column) -> Column:
    """A struct of ``runs``, an array of (start, length, period) in words, and ``collapsed``, the text with every run cut to its first period.

    Words are separated by ASCII white space; ``collapsed`` has one space
    between them. A word stays only if no run repeats it. A null text counts
    as empty: no runs, and an empty text.
    """
    kind = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
    return F.arrow_udf(_run_columns, kind)(F.col(text) if isinstance(text, str) else text)
