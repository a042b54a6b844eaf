"""Benchmark decontamination that also finds re-parameterised questions.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are hash-joined between documents and benchmark
items, and the values that fill the placeholders must correspond: one value of
the item to one value of the passage, wherever it recurs there. A document may
hold an item several times, each time with other values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostat.llm.tables import in_mask, membership_mask, saved
from aerostat.llm.words import PUNCTUATION, hash_of, mixed, text_bytes, words

#: Words that measure the number before them.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms lb pound pounds "
    "ounce ounces ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years percent dollar dollars euro euros cent cents degrees kmh mph"
).split()
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SENTENCE_ENDS = np.frombuffer(b".!?:|\"'", dtype=np.uint8)


def template(column: pa.Array, as_is: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(template word, its value or 0 for a literal, row) for the words of a text column; ``as_is``, all are literals."""
    w = words(*text_bytes(column), strip=PUNCTUATION)
    if as_is:
        return w.hashes, np.zeros_like(w.hashes), w.document
    number = (w.first >= 48) & (w.first <= 57)
    same_row = np.zeros(len(w.hashes), dtype=bool)
    same_row[1:] = w.document[1:] == w.document[:-1]
    before = np.concatenate([[False], number[:-1]]) & same_row if len(number) else number
    unit = before & np.isin(w.hashes, _UNIT_HASHES)
    inside = same_row & ~np.isin(np.roll(w.last, 1), _SENTENCE_ENDS)
    name = (w.first >= 65) & (w.first <= 90) & inside
    kind = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    value = np.where(kind > 0, w.hashes, np.uint64(0))
    again = name & same_row & np.roll(name, 1)  # a name of several words is one placeholder
    keep = ~again
    return np.where(kind > 0, kind, w.hashes)[keep], value[keep], w.document[keep]


def _windows(column: pa.Array, lengths: list[int], window: int, min_literal: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """(hash, start, row, value, length) of all windows of each length that have enough literal words; those shorter than ``window`` are of words as they are."""
    forms = {as_is: template(column, as_is) for as_is in {n < window for n in lengths}}
    for n in lengths:
        word, value, row = forms[n < window]
        literal = np.concatenate([[0], np.cumsum(value == 0)])
        if len(word) < n:
            continue
        count = len(word) - n + 1
        hashes = np.full(count, n, dtype=np.uint64)
        for k in range(n):
            hashes = hashes * _STEP + word[k : k + count]
        good = (row[:count] == row[n - 1 :]) & (literal[n:] - literal[:count] >= min_literal * n)
        yield mixed(hashes), np.flatnonzero(good), row, value, n


_SCHEMA = "id long, length int, position long, hash long, slots array<long>"


def template_windows(texts: DataFrame, id_col: str, text_col: str, lengths: list[int], window: int, min_literal: float, mask: np.ndarray | None = None) -> DataFrame:
    """One row per template window; with ``mask``, only those whose hash may be in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                ids = batch.column(0)
                for hashes, start, row, value, n in _windows(batch.column(1), lengths, window, min_literal):
                    if mask is not None:
                        start = start[in_mask(mask, hashes[start])]
                    first = np.searchsorted(row, row[start])
                    slots = value[start[:, None] + np.arange(n)].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array(row[start])),
                            pa.array(np.full(len(start), n, dtype=np.int32)),
                            pa.array(start - first),
                            pa.array(hashes[start].view(np.int64)),
                            pa.ListArray.from_arrays(np.arange(0, len(start) * n + 1, n, dtype=np.int32), slots.ravel()),
                        ],
                        names=["id", "length", "position", "hash", "slots"],
                    )

    return texts.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, _SCHEMA)


def _window_lengths(items: DataFrame, window: int, min_literal: float) -> DataFrame:
    """(id, length) of the windows that each item is cut into: less than ``window`` for one to be found word for word, 0 for one that is mostly placeholders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, value, row = template(batch.column(1))
            n, literal = (np.bincount(x, minlength=batch.num_rows) for x in (row, row[value == 0]))
            as_is = np.bincount(template(batch.column(1), as_is=True)[2], minlength=batch.num_rows)
            length = np.select([n >= window, literal >= min_literal * n], [window, np.minimum(as_is, window - 1)], 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length.astype(np.int32))], names=["id", "length"])

    return items.mapInArrow(run, "id long, length int")


def _passages(offset: Column, reach: Column) -> Column:
    """The passages of a document that a match counts for, given by kind and place.

    ``offset`` is how far into the document the item would begin, ``reach`` the
    item's length. Matches of one unbroken copy share their offset. In a copy
    with words added or left out they lie close together: of two rows of
    stretches, shifted by half, one holds them without the next copy's. The
    whole document counts too, for an item that is scattered over it.
    """
    place = lambda kind, at: F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("place"))
    return F.array(place(0, F.lit(0)), place(1, offset), place(2, F.floor(offset / reach)), place(3, F.floor(offset / reach + 0.5)))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 8,
    min_coverage: float = 0.5,
    min_agreement: float = 0.8,
    min_literal: float = 0.5,
) -> DataFrame:
    """(id, item_id, coverage, agreement, exact) of documents that contain a benchmark item.

    Every passage that may be a copy of the item is judged by itself, and the
    best one is reported. ``coverage`` is the share of the item's windows found
    in it, ``agreement`` the share of placeholder values that correspond one to
    one, ``exact`` whether all values are the item's own. Items shorter than a
    window are only found word for word, as too little of them is left without
    their values. At least ``min_literal`` of a window's words must
    be literal, so bare placeholders match nothing. Items with equal text are
    reported under their smallest id. Null or empty texts, and rows without an
    id, are never reported; documents sharing an id count as one.
    """
    items = (
        benchmark.filter(F.col(item_id_col).isNotNull())
        .groupBy(F.col(item_text_col).alias("text"))
        .agg(F.min(item_id_col).cast("long").alias("id"))
        .select("id", "text")
    )
    lengths = sorted({r[0] for r in _window_lengths(items, window, min_literal).select("length").distinct().collect()} - {0})
    needed = F.when(F.col("length") < window, 1.0).otherwise(min_coverage).alias("needed")
    counted = _window_lengths(items, window, min_literal).withColumnsRenamed({"id": "owner", "length": "own_length"})
    wanted = template_windows(items, "id", "text", lengths, window, min_literal)
    wanted = saved(wanted.join(counted, (F.col("id") == F.col("owner")) & (F.col("length") == F.col("own_length"))).drop("owner", "own_length"), "item-windows")
    of_item = wanted.groupBy("id").agg(F.countDistinct("hash").alias("windows"), F.max(F.col("position") + F.col("length")).alias("reach"))
    found = template_windows(docs.filter(F.col(id_col).isNotNull()), id_col, text_col, lengths, window, min_literal, membership_mask(wanted.select("hash")))
    i = wanted.join(of_item, "id").select(F.col("id").alias("item"), "hash", F.col("slots").alias("item_slots"), F.col("position").alias("item_position"), "windows", "reach", needed)
    offset = (F.col("position") - F.col("item_position")).alias("offset")
    pairs = saved(found.join(i, "hash").select("id", "item", "hash", "slots", "item_slots", offset, "windows", "reach", "needed"), "template-matches")
    pairs = pairs.withColumn("passage", F.explode(_passages(F.col("offset"), F.col("reach"))))
    passage = ["id", "item", "passage"]
    covered = (
        pairs.groupBy(passage)
        .agg((F.countDistinct("hash") / F.max("windows")).alias("coverage"), F.max("needed").alias("needed"))
        .filter(F.col("coverage") >= F.col("needed"))
    )
    votes = (
        pairs.select(*passage, F.inline(F.arrays_zip("item_slots", "slots")))
        .filter(F.col("item_slots") != 0)
        .groupBy(*passage, "item_slots", "slots")
        .agg(F.count("*").alias("n"))
        .groupBy(*passage, "item_slots")
        .agg(F.max("n").alias("most"), F.sum("n").alias("all"), F.sum(F.when(F.col("slots") == F.col("item_slots"), F.col("n")).otherwise(0)).alias("own"))
        .groupBy(passage)
        .agg((F.sum("most") / F.sum("all")).alias("agreement"), (F.sum("own") == F.sum("all")).alias("exact"))
    )
    judged = covered.join(votes, passage, "left").select(
        "id", "item", "coverage", F.coalesce("exact", F.lit(True)).alias("exact"), F.coalesce("agreement", F.lit(1.0)).alias("agreement")
    )
    best = judged.filter(F.col("agreement") >= min_agreement).groupBy("id", "item").agg(F.max(F.struct("coverage", "exact", "agreement")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "best.coverage", "best.agreement", "best.exact")


_UNIT_HASHES = np.array([hash_of(u) for u in UNITS], dtype=np.uint64)
