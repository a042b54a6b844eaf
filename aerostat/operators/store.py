"""Versioned tables in a shared folder.

Each version is written to its own new directory (``v-<number>.<token>``)
and becomes current only once complete (``_SUCCESS``), so readers never see a
table being overwritten, a stopped job restarts from the last complete
version, and a retried write goes to a fresh directory instead of replacing
files of an earlier attempt.

:func:`expire` removes old versions. It spares those that a job is reading
(:func:`reading`), and touches only versions that this process wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v-"
_READERS = "readers"
_written: set[str] = set()  # folder names of the versions this process wrote


def _jpath(spark: SparkSession, *parts):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(*parts)


def _fs(spark: SparkSession, path: str):
    p = _jpath(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def holds_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and holds data files of its own."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and any(st.isFile() and st.getPath().getName()[0] not in "_." for st in fs.listStatus(p))


def _number(name: str) -> int | None:
    if not name.startswith(_PREFIX):
        return None
    head = name[len(_PREFIX):].split(".", 1)[0]
    return int(head) if head.isdigit() else None


def _newest_first(spark: SparkSession, root: str) -> Iterator[tuple[int, str]]:
    """(number, path) of the complete versions under ``root``; each is checked when it is asked for."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return
    found = [(_number(st.getPath().getName()), st.getPath().toString()) for st in fs.listStatus(p) if st.isDirectory()]
    for n, path in sorted((v for v in found if v[0] is not None), reverse=True):
        if fs.exists(_jpath(spark, path, "_SUCCESS")):
            yield n, path


def complete_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, path) of every complete version under ``root``, ascending."""
    return list(_newest_first(spark, root))[::-1]


def current(spark: SparkSession, root: str) -> tuple[int, str] | None:
    return next(_newest_first(spark, root), None)


def current_version(spark: SparkSession, root: str) -> int | None:
    c = current(spark, root)
    return None if c is None else c[0]


def current_path(spark: SparkSession, root: str) -> str | None:
    c = current(spark, root)
    return None if c is None else c[1]


def new_version_path(root: str, number: int) -> str:
    """A fresh directory for version ``number``; never an existing one."""
    return f"{root.rstrip('/')}/{_PREFIX}{number:012d}.{uuid.uuid4().hex[:12]}"


def next_version(spark: SparkSession, root: str) -> int:
    v = current_version(spark, root)
    return 0 if v is None else v + 1


def write_version(df: DataFrame, root: str, number: int, partition_by: list[str] | None = None) -> str:
    path = new_version_path(root, number)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    _written.add(path.rpartition("/")[2])
    return path


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a folder written by other means (a saved model) as complete."""
    fs, p = _fs(spark, path)
    fs.create(_jpath(spark, p, "_SUCCESS"), True).close()


@contextmanager
def reading(spark: SparkSession, root: str, number: int | None = None) -> Iterator[str]:
    """The path of a version, by default the newest, which stays until the block ends.

    A file under ``readers`` marks it. The mark of a reader that dies stays,
    and with it the version, until someone removes it.
    """
    fs, _ = _fs(spark, root)
    while True:
        found = dict(complete_versions(spark, root))
        wanted = max(found, default=None) if number is None else number
        if wanted not in found:
            raise FileNotFoundError(f"no complete version {'' if wanted is None else wanted} under {root}")
        mark = _jpath(spark, f"{root.rstrip('/')}/{_READERS}/{wanted}.{uuid.uuid4().hex}")
        fs.create(mark, False).close()
        try:
            if fs.exists(_jpath(spark, found[wanted], "_SUCCESS")):  # else it went before it was marked
                yield found[wanted]
                return
        finally:
            fs.delete(mark, False)


def in_use(spark: SparkSession, root: str) -> set[int]:
    """Numbers of the versions that are being read."""
    fs, marks = _fs(spark, f"{root.rstrip('/')}/{_READERS}")
    return {int(m.getPath().getName().split(".")[0]) for m in fs.listStatus(marks)} if fs.exists(marks) else set()


def expire(spark: SparkSession, root: str, keep: int) -> list[int]:
    """Remove all versions but the newest ``keep`` and those being read; returns the removed numbers.

    Versions of earlier runs stay: whoever runs the job decides about them.
    """
    fs, _ = _fs(spark, root)
    old = complete_versions(spark, root)[: -keep or None]
    old = [(n, path) for n, path in old if path.rpartition("/")[2] in _written]
    removed = []
    for number, path in old:
        if number not in in_use(spark, root):
            fs.delete(_jpath(spark, path, "_SUCCESS"), False)  # no reader starts on it from here on
            fs.delete(_jpath(spark, path), True)
            removed.append(number)
    return removed
