"""Invented texts for tests, among them odd rows: null, empty, repeated and without an id."""

import random
import re

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "pi", "ra", "su", "te") for b in ("lan", "mor", "nis", "pek", "rud", "sil", "tam", "vor", "zen", "dal")]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id string, n int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts, first=0, sources=("a", "b", None)):
    """Documents with ids from ``first`` on, and columns whose names operators use themselves."""
    return spark.createDataFrame([(first + k, t, sources[k % len(sources)], "x", k) for k, t in enumerate(texts)], SCHEMA)


def with_odd_rows(spark, docs):
    """``docs`` with a repeated row, a null text, an empty one and a row without an id."""
    return docs.unionByName(docs.filter("doc_id = 0")).unionByName(
        spark.createDataFrame([(900, None, None, "x", 0), (901, "", "a", "x", 0), (902, " \n\t", "a", "x", 0), (None, prose(99, 60), None, None, None)], SCHEMA)
    )
