import numpy as np
from pyspark.sql import functions as F

from aerostat.llm.mixing import copies, fold
from tests.llm.texts import prose, table, with_odd_rows


def test_folding_keeps_the_total_and_leaves_one_open():
    rng = np.random.default_rng(0)
    size, share = rng.integers(1, 1000, 500).astype(float), rng.random(500)
    out = fold(size, share, rng)
    assert abs((size * out).sum() - (size * share).sum()) < 1e-5
    assert ((out > 1e-9) & (out < 1 - 1e-9)).sum() <= 1


def test_folding_keeps_expected_shares():
    size, share = np.array([5.0, 1.0, 3.0, 8.0]), np.array([0.2, 0.9, 0.5, 0.4])
    mean = np.mean([fold(size, share, np.random.default_rng(k)) for k in range(4000)], axis=0)
    assert np.abs(mean - share).max() < 0.04


def test_sources_meet_their_targets(spark):
    docs = table(spark, [prose(k, 1 + k % 40) for k in range(900)], sources=["b", "a", "a", "a", None])
    docs = with_odd_rows(spark, docs).withColumn("size", F.coalesce(F.size(F.split(F.trim("text"), r"\s+")), F.lit(0)))
    rows = copies(docs).collect()
    sources = {r.source: [x for x in rows if x.source == r.source] for r in rows}
    whole = sum(r.size for r in rows)
    # By weight 1, 2 and 3: a, b and null; small sources stop at three times their size.
    assert abs(sum(x[0].target for x in sources.values()) - whole) < 1e-3 * whole
    for of in sources.values():
        assert of[0].source_size == sum(r.size for r in of)
        assert of[0].target <= 3 * of[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in of) - of[0].target) <= max(r.size for r in of)
    assert max(r.copies for r in rows) <= 3
    again = copies(docs.repartition(7)).collect()
    assert sorted((str(r.doc), str(r.source), r.copies) for r in again) == sorted((str(r.doc), str(r.source), r.copies) for r in rows)


def test_empty_table(spark):
    assert copies(table(spark, ["a"]).limit(0), size="n").count() == 0


def test_large_ids_stay_exact_beside_a_null(spark):
    ids = [2**60 + 1, 2**60 + 2, None]
    docs = spark.createDataFrame([(k, "a", 5) for k in ids], "doc_id long, source string, size long")
    assert sorted((r.doc for r in copies(docs).collect()), key=str) == sorted(ids, key=str)
