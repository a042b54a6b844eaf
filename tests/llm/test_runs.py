"""Periodic runs against a version that tries every period at every word."""

import random

import numpy as np

from aerostat.llm.queries import word_runs
from aerostat.llm.runs import find_runs, with_runs
from tests.llm.texts import prose, table, with_odd_rows


def _tried(words, least=6, times=4):
    out = []
    for q in range(1, len(words) // times + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, more in enumerate(same):
            if not more:
                size = i - start + q
                inner = any(words[start : i + q - p] == words[start + p : i + q] for p in range(1, q))
                if i > start and size >= max(least, times * q) and not inner:
                    out.append((start, size, q))
                start = i + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def _periodic(seed):
    rng, words = random.Random(seed), []
    for _ in range(rng.randrange(6)):
        words += [rng.randrange(3) for _ in range(rng.randrange(1, 9))] * rng.choice([1, 1, 3, 4, 9])
    return words


def test_every_run_is_found():
    for seed in range(800):
        words = _periodic(seed)
        assert [tuple(r) for r in find_runs(np.array(words, dtype=np.int64)).tolist()] == _tried(words)


def test_runs_of_texts(spark):
    texts = [" ".join(map(str, _periodic(s))) for s in range(60)] + ["ha\tha " * 30, prose(1, 50)]
    docs = with_odd_rows(spark, table(spark, texts))
    rows = docs.select("doc_id", "text", with_runs("text").alias("r")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = (row.text or "").split()
        runs = _tried(words)
        assert [tuple(r) for r in row.r.runs] == runs
        repeated = {i for start, size, q in runs for i in range(start + q, start + size)}
        assert row.r.collapsed.split(" ") == ([w for i, w in enumerate(words) if i not in repeated] or [""])


def test_strongest_run(spark):
    out = {r.doc_id: r for r in word_runs(table(spark, ["a b a b a b a b c c c c c c x", None, "d d d d d d x e e e e e e"])).collect()}
    assert (out[0].n_runs, out[0].start, out[0].length, out[0].period, out[0].exponent_milli) == (2, 8, 6, 1, 6000)
    assert out[1].n_runs == 0 and out[1].start is None and out[1].exponent_milli is None
    assert (out[2].n_runs, out[2].start) == (2, 0)
    assert word_runs(table(spark, [])).count() == 0
