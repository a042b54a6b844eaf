import hashlib
from collections import Counter

import numpy as np

from aerostat.llm.repeats import LENGTH, remove_repeats
from tests.llm.texts import prose, table, with_odd_rows


def expected(texts):
    raw = [(t or "").encode() for t in texts]
    starts = Counter(b[p : p + LENGTH] for b in raw for p in range(len(b) - LENGTH + 1))
    out = []
    for b in raw:
        gone = np.zeros(len(b), dtype=bool)
        for p in range(len(b) - LENGTH + 1):
            if starts[b[p : p + LENGTH]] > 1:
                gone[p : p + LENGTH] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        out.append((len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_equals_comparison_of_all_strings(spark):
    shared = prose(1, 90)
    texts = [prose(2, 50) + shared + prose(3, 40), "é" + shared[17:], shared[:199], shared[100:300] + "!", "ab" * 300, "x" * 201, "x" * 199, "é" * 150]
    texts += [prose(4, 100), prose(4, 100).replace("ba", "bo", 1), prose(5, 60) + prose(6, 40) + prose(5, 60)]
    docs = with_odd_rows(spark, table(spark, texts))
    found = remove_repeats(docs).select("n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == expected([r.text for r in docs.collect()])


def test_empty_table(spark):
    assert remove_repeats(table(spark, ["a"]).limit(0)).count() == 0
