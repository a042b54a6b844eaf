"""The two trained models, on texts whose class or next word can be learned."""

import numpy as np
from pyspark.sql import functions as F

from aerostat.llm import attention, quality
from aerostat.llm.queries import TOKENIZERS
from tests.llm.texts import WORD, prose, table, with_odd_rows


def test_quality_network_on_held_out_texts(spark):
    noise = lambda k: "".join(np.random.default_rng(k).choice(list("#$%&xyzqw019 "), 400))
    docs = table(spark, [prose(k, 60) if k % 2 else noise(k) for k in range(240)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    net = quality.fit(docs, labels.filter("doc_id < 160"))
    odd = with_odd_rows(spark, docs)
    rows = quality.score(odd, net).collect()
    held = [(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in rows if r.doc_id is not None and 160 <= r.doc_id < 240]
    assert np.mean(held) > 0.95
    assert len(rows) == odd.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.score(docs.limit(0), quality.fit(docs.limit(0), labels)).count() == 0


def test_language_model_scores(spark):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    docs = with_odd_rows(spark, table(spark, [("red cat sat on my mat " * 8) + prose(k, 3 + k % 20) for k in range(150)] + ["unheardof wordz"]))
    held = F.col("doc_id") % 3 == 1
    rows = attention.score_texts(docs, held, path).collect()
    assert len(rows) == docs.count()

    words = lambda text: WORD.findall((text or "").lower()) + [None]
    counts = {}
    for r in docs.filter(~F.coalesce(held, F.lit(False))).collect():
        for w in words(r.text):
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    base = lambda text: sum(np.log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in words(text))
    want = {r.doc_id: (len(words(r.text)), sum(w in counts for w in words(r.text)), base(r.text)) for r in docs.collect()}
    for r in rows:
        assert r.train_tokens == n and (r.n_tokens, r.n_known) == want[r.doc_id][:2]
        assert abs(r.base_score - want[r.doc_id][2]) < 1e-6 * max(1, abs(r.base_score)) and r.score < 0
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert attention.score_texts(docs.limit(0), held, path).count() == 0


def test_language_model_learns_from_every_text(spark, monkeypatch):
    """Few texts are in the sample; the others are in a script that it lacks."""
    monkeypatch.setattr(attention, "TRAINING_DOCUMENTS", 1)
    learners = []
    original = attention.trained_on_all
    monkeypatch.setattr(attention, "trained_on_all", lambda *a: learners.append((a, original(*a))) or learners[-1][1])
    docs = table(spark, [prose(k, 60) if k % 2 else "кот сидел на окне и смотрел на улицу " * 6 for k in range(40)])
    attention.score_texts(docs, F.lit(False), f"{TOKENIZERS}/word_bpe_49k.json").count()
    assert sum(a[0].count() for a, _ in learners) == 40
    assert all(np.abs(after.embed - a[4].embed).max() > 0 for a, after in learners)
    _, _, rank, by_rank, _ = learners[0][0]
    seen = {i for r in docs.collect() for w in WORD.findall(r.text) for i in attention._tokenizer(f"{TOKENIZERS}/word_bpe_49k.json").encode(w, add_special_tokens=False).ids}
    assert not {int(by_rank[rank[i]]) for i in seen} & {attention.OUTPUTS + attention.TOPICS}


def test_texts_are_cut_into_subwords_once(spark, monkeypatch):
    cuts, original = [], attention._cut
    monkeypatch.setattr(attention, "_cut", lambda path: cuts.append(path) or original(path))
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    attention.score_texts(table(spark, [prose(k, 20) for k in range(6)]), F.lit(False), path)
    assert cuts == [path]


def test_words_encoded_in_lines_equal_single_ones():
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    said = ["Red", "cat's", " ", "́x", "é", "42nd", "<|endoftext|>", "\U0001f469‍\U0001f467", "ΣΑΣ", *prose(1, 300).split()]
    ids, size = attention.Subwords(path)._encoded(said)
    single = [attention._tokenizer(path).encode(w, add_special_tokens=False).ids or [0] for w in said]
    assert [list(x) for x in np.split(ids, np.cumsum(size)[:-1])] == single


def test_slopes_equal_differences_of_the_loss():
    rng = np.random.default_rng(5)
    shapes = [(attention.INPUTS + 2, attention.WIDTH), (2 * attention.HALF, attention.WIDTH), *[(attention.WIDTH,) * 2] * 3, (attention.WIDTH, 9), (9,)]
    model = attention.Attention(*(rng.normal(0, 0.3, s).astype(np.float32) for s in shapes))
    seen, wanted = rng.integers(50, size=(6, 2 * attention.HALF)), rng.integers(9, size=(6, attention.HALF))
    learner = attention.Learner(model)
    slopes = attention.unpacked(learner._slopes(seen, wanted.ravel(), np.ones(wanted.size, dtype=np.float32)), model)
    for k, slope in enumerate(slopes):
        step = 0.01 * slope / np.linalg.norm(slope)
        above, below = (-attention.log_probabilities(model._replace(**{model._fields[k]: model[k] + s}), seen, wanted).mean() for s in (step, -step))
        assert abs((above - below) / 0.02 - np.linalg.norm(slope)) < 0.02 * np.linalg.norm(slope) + 1e-4
