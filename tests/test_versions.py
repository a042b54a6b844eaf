"""Old versions go, but never one that is read or that another run wrote; other stores give the same state."""

import json
import os

import pytest

from aerostat.operators import store


def _write(spark, root, *numbers):
    for n in numbers:
        store.write_version(spark.range(n), root, n)


def test_expiry_spares_readers_and_the_newest(spark, scratch):
    _write(spark, scratch, 1, 2, 3, 4)
    with store.reading(spark, scratch, 2) as path, store.reading(spark, scratch) as newest:
        assert newest == store.current_path(spark, scratch)
        assert store.expire(spark, scratch, keep=1) == [1, 3]
        assert spark.read.parquet(path).count() == 2
    assert [n for n, _ in store.complete_versions(spark, scratch)] == [2, 4]
    assert store.expire(spark, scratch, keep=1) == [2] and store.in_use(spark, scratch) == set()
    assert len([d for d in os.listdir(scratch) if d.startswith("v-")]) == 1
    with pytest.raises(FileNotFoundError), store.reading(spark, scratch, 2):
        pass


def test_versions_of_other_runs_stay(spark, scratch, monkeypatch):
    _write(spark, scratch, 1, 2)
    monkeypatch.setattr(store, "_written", set())
    _write(spark, scratch, 3)
    assert store.expire(spark, scratch, keep=1) == []
    _write(spark, scratch, 4)
    assert store.expire(spark, scratch, keep=1) == [3]
