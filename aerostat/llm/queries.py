"""Each operator applied to the whole of its table, with production parameters.

Every function takes a session and the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm import attention, licences, line_spread, mixing, near_duplicates, personal_data, quality, repeats, reputation, templates, token_alignment
from aerostat.llm.runs import with_runs

#: Words are runs of anything but the six ASCII space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Folder of tokenizer files, the same on all machines.
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")

#: Sites that are always taken (true) or left out; the longest rule that fits a page decides.
URL_RULES = {"org/": True, "example.org/es/": False, "example.org/en/1": False, "com/fr/": True, "com/de/": False}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_fold(doc_id: F.Column, folds: int, fold: int) -> F.Column:
    """Whether a document belongs to one of ``folds`` parts, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def line_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with lines that recur on ten or more sources cut from its text."""
    docs = table(spark, tables_dir, "documents")
    return line_spread.remove_boilerplate(docs).select("doc_id", "text", "n_removed")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = table(spark, tables_dir, "documents").withColumn("words", F.regexp_count("text", F.lit(WORD)))
    out = mixing.copies(docs, size="words")
    return out.select(F.col("doc").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, also with other numbers, names or units."""
    return templates.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def licence_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, blocks and lines that are a known licence text or notice as a whole."""
    return licences.find_licences(table(spark, tables_dir, "documents"), licences.known_licences(spark))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are at least 80 % alike."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), shingle=4, percent=80)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside fold 0 of 5."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    net = quality.fit(docs, table(spark, tables_dir, "labels").filter(~held_out))
    scored = quality.score(docs, net)
    good = F.col("score") >= quality.THRESHOLD
    return scored.select("doc_id", held_out.alias("held_out"), "score", good.cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, plain and disguised, by position."""
    return personal_data.personal_data(table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str, tokenizer_file: str = f"{TOKENIZERS}/word_bpe_49k.json") -> DataFrame:
    """Log probabilities of every document, learned from those outside fold 2 of 7."""
    docs = table(spark, tables_dir, "documents")
    return attention.score_texts(docs, in_fold(F.col("doc_id"), 7, 2), tokenizer_file)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    return repeats.remove_repeats(table(spark, tables_dir, "documents")).drop("kept")


def word_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text: their number, the one that repeats most often, and digests of all runs and of the text without them.

    The strongest run has the greatest length in periods; of equal ones the
    first counts, then the one with the shorter period.
    """
    found = docs.select("doc_id", with_runs("text").alias("found")).select("doc_id", "found.*")
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), -r["start"], -r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    best = found.withColumn("best", F.array_max(ranked)["run"])
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take each page, by the rules for sites or else by its host's reputation."""
    return reputation.judge(table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def token_alignment_digests(spark: SparkSession, tables_dir: str, folder: str = TOKENIZERS) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    docs = table(spark, tables_dir, "documents")
    out = token_alignment.align(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return out.withColumn("groups_sha256", digest).drop("groups")
