"""From raw documents to a training mix: the stages in order, each on all that its predecessor kept.

A stage takes (spark, docs, tables_dir) and returns a DataFrame; every stage
but the last returns the columns of ``documents``. ``run`` writes each result
to the shared folder before the next stage reads it, so a lost executor never
costs more than one stage. What a stage drops or takes grows with the documents,
so it is never broadcast: joins with it are merge joins at every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm import line_spread, mixing, near_duplicates, quality, templates
from aerostat.llm.queries import WORD, table
from aerostat.llm.tables import free_name, saved


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects; it learns from ``labels``."""
    score = free_name(docs, "score")
    net = quality.fit(docs, table(spark, tables_dir, "labels"))
    return quality.score(docs, net, score_col=score).filter(F.col(score) >= quality.THRESHOLD).select(docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that recur on many sources; ``n_chars`` follows the text."""
    removed = free_name(docs, "n_removed")
    out = line_spread.remove_boilerplate(docs, removed_col=removed)
    length = F.when(F.col(removed) > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return out.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs, shingle=5, percent=80)
    return docs.join(saved(groups.filter(~F.col("kept")).select("doc_id"), "near-dropped").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, re-parameterised ones included."""
    leaks = templates.contaminated(docs, table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target shares; ``copy`` numbers the repeats."""
    words = free_name(docs, "words")
    taken = mixing.copies(docs.withColumn(words, F.regexp_count("text", F.lit(WORD))), size=words)
    taken = taken.filter("copies > 0").select(F.col("doc").alias("its_id"), F.col("source").alias("its_source"), "copies")
    d, t = docs.alias("d"), taken.alias("t")
    same = F.col("d.doc_id").eqNullSafe(F.col("t.its_id")) & F.col("d.source").eqNullSafe(F.col("t.its_source"))
    copy = F.explode(F.sequence(F.lit(1), F.col("t.copies").cast("int"))).alias(free_name(docs, "copy"))
    return d.join(t.hint("merge"), same).select(*(F.col(f"d.`{c}`") for c in docs.columns), copy)


STAGES = [
    ("quality", keep_good),
    ("boilerplate lines", cut_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix made from the ``documents`` table of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
