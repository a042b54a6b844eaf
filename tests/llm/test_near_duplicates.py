import random

from aerostat.llm import near_duplicates as near
from aerostat.llm.near_duplicates import near_duplicates
from tests.llm.texts import WORD, prose, table, with_odd_rows


def edited(text, seed, edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = "edit" + str(rng.randrange(50))
    return " ".join(words)


def expected(rows, shingle, percent):
    sets = {}
    for r in rows:
        words = WORD.findall((r.text or "").lower())
        n = min(shingle, len(words))
        sets[r.doc_id] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    lowest = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {i: (len(s), lowest[i], lowest[i] == i) for i, s in sets.items()}


def test_equals_comparison_of_all_pairs(spark):
    texts = [edited(prose(k % 4, 150), k, k % 9) for k in range(40)] + ["One two", "one TWO", "one two three"]
    docs = with_odd_rows(spark, table(spark, texts))
    rows = [r for r in docs.collect() if r.doc_id is not None]
    found = near_duplicates(docs, shingle=5, percent=80).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows, 5, 80)


def test_empty_table(spark):
    assert near_duplicates(table(spark, ["a"]).limit(0)).count() == 0


def test_far_copies_of_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    compared, likely = [], near._likely
    monkeypatch.setattr(near, "_likely", lambda pairs, *rest: compared.append(pairs.count()) or likely(pairs, *rest))
    text = prose(1, 150).split()
    far = [" ".join(f"own{k}x{i}" if i % 25 == k % 25 else w for i, w in enumerate(text)) for k in range(120)]
    found = near_duplicates(table(spark, far), shingle=4, percent=80).collect()
    assert all(r.kept for r in found)
    assert sum(compared[1:]) < len(far)
