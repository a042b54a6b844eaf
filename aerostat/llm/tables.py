"""Small helpers for DataFrames: saved intermediates, free column names, membership masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerostat.plans.workspace import run_folder

MASK_BITS = 22


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - MASK_BITS)


def membership_mask(keys: DataFrame) -> np.ndarray:
    """Mark the hashed slots of a one-column table of longs.

    The mask has 2**22 bits whatever the table's size, so it is safe to send
    to every task. A key of the table always hits; others rarely do while the
    table has fewer keys than the mask has bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.unique(_slots(batch.column(0).to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32))], names=["slot"])

    mask = np.zeros(1 << MASK_BITS, dtype=bool)
    mask[keys.mapInArrow(run, "slot int").distinct().toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    return np.packbits(mask)


def in_mask(mask: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be in the table that ``mask`` was made from."""
    slots = _slots(keys)
    return (mask[(slots >> np.uint64(3)).astype(np.int64)] >> (np.uint64(7) - (slots & np.uint64(7))).astype(np.uint8)) & 1 == 1
