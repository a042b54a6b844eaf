"""Removal of long strings that occur more than once.

Sorting every suffix of a corpus only to find equal strings of LENGTH bytes
moves many times its size. Instead, positions are sampled by their content:
any two equal strings of LENGTH bytes hold a sample at the same place, at
whatever distance they stand. Samples are joined by a hash of their
surroundings (the core). Where a core is shared, the strings around it are
compared by hash, first the whole run that a sample stands for, then blocks of
it, at last single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.llm.tables import in_mask, membership_mask, saved
from aerostat.llm.words import mixed, text_bytes

#: Bytes that a removed string has at least, and bytes of a core on either side of its sample.
LENGTH, SIDE = 200, 33
#: A string's sample is one of this many places, so that its core lies inside the string.
_PLACES = LENGTH - 2 * SIDE
#: Starts handled at a time; they and their strings must fit the 20 bits of a place.
_STEP = 1 << 19
#: Suffixes per block when a run is only repeated in part; the last blocks are single suffixes.
_WIDTHS = (12, 1)
_BASE = 0xD6E8FEB86659FD93
_VALUES = np.random.default_rng(9).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 20) - 1)


def _powers(base: int) -> np.ndarray:
    table = np.full(_STEP + LENGTH + 1, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


class Hashes:
    """Hashes of all spans of a piece of at most _STEP + LENGTH bytes."""

    _power: np.ndarray | None = None

    def __init__(self, raw: np.ndarray) -> None:
        if Hashes._power is None:
            Hashes._power, Hashes._inverse = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
        self._prefix = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[raw] * self._power[: len(raw)], out=self._prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._prefix[end] - self._prefix[start]) * self._inverse[start])


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        x, size = np.minimum(x[:-size], x[size:]), size * 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :])


def samples(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, start, size, sample, core, name) of runs of suffixes that share their sample.

    Only suffixes of LENGTH bytes or more count. ``name`` is the hash of all
    bytes that the run's strings cover, ``core`` that of the sample's surroundings.
    """
    for low in range(0, len(data) - LENGTH + 1, _STEP):
        raw = data[low : low + _STEP + LENGTH - 1]
        count = len(raw) - LENGTH + 1
        whole = np.ones(count + 1, dtype=bool)
        whole[count] = False
        for cut in offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(raw), "left")] - low:
            whole[max(cut - LENGTH + 1, 0) : min(cut, count)] = False
        if not whole.any():
            continue
        eight = raw.astype(np.uint64)
        for step in (1, 2, 4):
            eight = eight[:-step] | eight[step:] << np.uint64(8 * step)
        order = (mixed(eight) & ~_PLACE) | np.arange(len(eight), dtype=np.uint64)
        sample = (_lowest(order[SIDE : SIDE + count + _PLACES - 1], _PLACES) & _PLACE).astype(np.int64)
        new = np.append(np.diff(sample, prepend=-1) != 0, True)
        first = whole & (new | ~np.concatenate([[False], whole[:-1]]))
        start = np.flatnonzero(first)
        last = whole[:-1] & (new[1:] | ~whole[1:])
        end = np.flatnonzero(last) + 1
        hashes, at = Hashes(raw), sample[start]
        row = np.searchsorted(offsets, start + low, "right") - 1
        yield row, start + low - offsets[row], end - start, at + low - offsets[row], hashes.of(at - SIDE, at + SIDE), hashes.of(start, end + LENGTH - 1)


_RUN = "version long, start int, size int, sample int, open boolean, core long, name long"


def _rows(batch: pa.RecordBatch, row: np.ndarray, start: np.ndarray, size: np.ndarray, sample: np.ndarray, is_open: np.ndarray, *hashes: np.ndarray) -> pa.RecordBatch:
    of = [batch.column(n).take(pa.array(row)) for n in ("id", "version")]
    places = [pa.array(x.astype(np.int32)) for x in (start, size, sample)]
    names = ["id", "version", "start", "size", "sample", "open", "core", "name"]
    return pa.RecordBatch.from_arrays([*of, *places, pa.array(is_open), *(pa.array(x.view(np.int64)) for x in hashes)], names=names)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for k in range(0, whole.num_rows, 256):
            batch = whole.slice(k, 256)
            for row, start, size, sample, core, name in samples(*text_bytes(batch.column("text"))):
                yield _rows(batch, row, start, size, sample, np.ones(len(row), bool), core, name)


def _blocks(start: np.ndarray, size: np.ndarray, sample: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(run, first, last, core's start) of the blocks of ``width`` starts, counted back from the sample, of every run."""
    low = (sample - start - size + 1) // width
    count = (sample - start) // width - low + 1
    run = np.repeat(np.arange(len(start)), count)
    near = sample[run] - (np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + low[run]) * width
    return run, np.maximum(start[run], near - width + 1), np.minimum(start[run] + size[run] - 1, near), near


def _split(width: int):
    """Runs cut into blocks of ``width`` suffixes; a block's core is common to all of its strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data, _ = text_bytes(batch.column("text").slice(k, 1))
                runs = batch.column("runs")[k].values
                starts, sizes, samples_ = (runs.field(n).to_numpy() for n in ("start", "size", "sample"))
                is_open = runs.field("open").to_numpy(zero_copy_only=False)
                for low in range(0, len(data), _STEP // 2):
                    here = np.flatnonzero((starts >= low) & (starts < low + _STEP // 2))
                    if len(here):
                        of, first, last, near = _blocks(starts[here], sizes[here], samples_[here], width)
                        hashes = Hashes(data[low : low + _STEP])
                        core = hashes.of(near - low, near - low - width + 1 + LENGTH)
                        name = hashes.of(first - low, last - low + LENGTH)
                        yield _rows(batch, np.full(len(of), k), first, last - first + 1, samples_[here][of], is_open[here][of], core, name)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the strings of their runs."""
    for batch in batches:
        out = []
        for k in range(batch.num_rows):
            data, _ = text_bytes(batch.column("text").slice(k, 1))
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            runs = batch.column("runs")[k].values
            if runs is not None:
                start, size = (runs.field(n).to_numpy() for n in ("start", "size"))
                np.add.at(edges, start, 1)
                np.add.at(edges, start + size + LENGTH - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = data[~gone].tobytes()
            spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            out.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        arrays = [pa.array(x, t) for x, t in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _with_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Texts with the list of their runs; a text has at most one run per byte."""
    of = runs.groupBy("id", "version").agg(F.collect_list(F.struct(*(c for c in runs.columns if c not in ("id", "version")))).alias("runs"))
    t, r = texts.alias("t"), of.alias("r")
    return t.join(r, F.col("t.id").eqNullSafe(F.col("r.id")) & (F.col("t.version") == F.col("r.version")), how).select("t.*", "r.runs")


def _among(texts: DataFrame, runs: DataFrame) -> F.Column:
    """Whether a text may have runs: all that do, and few others, are shuffled with their bytes."""
    mask = membership_mask(runs.select("version").distinct())

    @F.pandas_udf("boolean")
    def hit(version: pd.Series) -> pd.Series:
        return pd.Series(in_mask(mask, version.to_numpy()))

    return hit("version")


def _shared_cores(runs: DataFrame) -> DataFrame:
    """Cores of several runs, at least one of them open."""
    counted = runs.groupBy("core").agg(F.count("*").alias("n"), F.bool_or("open").alias("some"))
    return saved(counted.filter("n > 1 AND some").select("core"), "repeat-shared")


def _settled(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that occur again as a whole, and one of each name that may still share some of its strings.

    Runs that are not open are known to occur again; they only serve others as partners.
    Shared cores are written before runs are joined with them: a join straight
    behind its aggregate could not split a core that a large share of runs has.
    """
    runs = saved(runs.join(_shared_cores(runs), "core"), "repeat-cores")
    place = F.min(F.struct("id", "version", "start", "size", "sample")).alias("place")
    names = runs.groupBy("core", "name").agg(F.expr("count(*) = 1 AND bool_and(open)").alias("open"), place)
    names = saved(names, "repeat-names")
    again = runs.filter("open").join(names.filter("NOT open").select("core", "name"), ["core", "name"]).select("id", "version", "start", "size")
    return again, names.join(_shared_cores(names), "core").select("place.*", "open")


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(id, version, start, size): the starts of all strings of LENGTH bytes that also start elsewhere."""
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {_RUN}"
    found, unclear = _settled(saved(texts.mapInArrow(_sampled, schema), "repeat-samples"))
    for width in _WIDTHS:
        unclear = saved(unclear, "repeat-unclear")
        some = _with_runs(texts.filter(_among(texts, unclear)), unclear, "inner")
        more, unclear = _settled(saved(some.mapInArrow(_split(width), schema), "repeat-blocks"))
        found = found.unionByName(more)
    return saved(found, "repeat-runs")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every text without its repeated strings.

    A byte goes if it lies in a string of LENGTH bytes that starts at more than
    one place of all texts, overlapping ones and those of the same text
    included. ``kept`` are the remaining UTF-8 bytes, which may split a
    character. Null texts count as empty; repeated rows are copies of each other.
    """
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    runs = repeated_runs(texts)
    hit = _among(texts, runs)
    whole = texts.filter(~hit).select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"), F.col("text").cast("binary").alias("kept")
    )
    cut = _with_runs(texts.filter(hit), runs, "left").mapInArrow(_cut, whole.schema)
    return whole.unionByName(cut).withColumnRenamed("id", id_col)
