"""Stages of the corpus pipeline on a table of a few invented documents."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, prose(k, 60), "en", "ab"[k % 2], 0) for k in range(60)] + [(100, prose(1, 60), "en", "a", 0), (101, None, None, None, None), (102, "", "en", "b", 0)]
    item = "Tom has 5 apples and gives 2 apples to his friend Eva . How many apples does he have left in the end ?"
    rows += [(103, prose(200, 40) + " " + item, "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(path + "/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(path + "/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(path + "/benchmark.parquet")
    return path


def test_each_stage_keeps_the_columns_and_does_its_work(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for stage in list(stages.values())[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
    ids = lambda name: {r.doc_id for r in stages[name](spark, docs, folder).collect()}
    everything = {r.doc_id for r in docs.collect()}
    assert everything - ids("near duplicates") == {100}
    assert everything - ids("benchmark leaks") == {103}


def test_whole_run(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "lang", "source", "n_chars", "copy"} <= set(out.columns)
    ids = {r.doc_id for r in out.collect()}
    assert ids and not ids & {100, 101, 102, 103}
