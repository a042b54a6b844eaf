"""A keyed table kept in hash buckets, of which each version rewrites only those that change.

A version is a small index: for every bucket, the folder that holds it. Buckets
that a merge leaves alone keep the folder of an earlier version, so the cost of
a merge follows the buckets it touches, not the table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.operators import store

BUCKET = "key_bucket"


class Merged(NamedTuple):
    """The touched buckets before and after a merge, and how many rows the whole table had before."""

    before: DataFrame
    after: DataFrame
    rows_before: int


class BucketedTable:
    """``buckets`` stays the same for the life of a table. One task writes a
    bucket, so choose it such that a bucket fits in a task's memory."""

    def __init__(self, spark: SparkSession, root: str, key: list[str], buckets: int = 64) -> None:
        self.spark, self.key, self.buckets = spark, key, buckets
        self._data, self._index = f"{root}/data", f"{root}/index"

    def folders(self, below: int | None = None) -> dict[int, tuple[str, int]]:
        """Folder and number of rows of every bucket in the newest version, or in the newest one ``below`` a number."""
        found = [path for n, path in store.complete_versions(self.spark, self._index) if below is None or n < below]
        return {r.bucket: (r.path, r.rows) for r in self.spark.read.parquet(found[-1]).collect()} if found else {}

    def read(self) -> DataFrame:
        paths = [path for path, _ in self.folders().values()]
        if not paths:
            raise FileNotFoundError(f"no complete version under {self._index}")
        return self.spark.read.parquet(*paths)

    def merge(self, changes: DataFrame, number: int, combine: Callable[[DataFrame, list[str]], DataFrame]) -> Merged:
        """Publish version ``number``: the version before it with ``changes`` merged in.

        ``combine(rows, key)`` makes one row per key of old and changed rows.
        The same merge done again starts from the same version, so a batch
        that is retried after a stop changes nothing.
        """
        known = self.folders(below=number)
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int").alias(BUCKET)
        touched = [r[0] for r in changes.select(bucket).distinct().collect()]
        paths = [known[b][0] for b in touched if b in known]
        reader = self.spark.read.schema(changes.schema)
        before = reader.parquet(*paths) if paths else self.spark.createDataFrame([], changes.schema)
        # Rows meet by bucket: grouping by bucket and key needs no further shuffle.
        rows = before.unionByName(changes).select("*", bucket).repartition(BUCKET)
        path = store.write_version(combine(rows, [BUCKET, *self.key]), self._data, number, partition_by=[BUCKET])
        after = self.spark.read.schema(f"{_ddl(changes)}, {BUCKET} int").parquet(path)
        new = {r[BUCKET]: (f"{path}/{BUCKET}={r[BUCKET]}", r["count"]) for r in after.groupBy(BUCKET).count().collect()}
        index = [(b, *place) for b, place in (known | new).items()]
        store.write_version(self.spark.createDataFrame(index, "bucket int, path string, rows bigint").coalesce(1), self._index, number)
        return Merged(before, after.drop(BUCKET), sum(rows for _, rows in known.values()))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
