"""Removal of boilerplate lines: lines that recur on many distinct sites.

The number of sites of every line is estimated with mergeable HyperLogLog
sketches in one aggregation; only lines whose estimate is close to the
threshold are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostat.llm.tables import free_name, saved

#: Relative standard deviation of the sketches, and how many of them an
#: estimate must lie from the threshold to be trusted.
SKETCH_ERROR = 0.1
TRUSTED_ERRORS = 4


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))


def _sites_needed(line: Column, min_sites: int, min_words: int) -> Column:
    """On how many sites a line must stand to be boilerplate; null if it never is.

    Short lines also recur by chance: with half of ``min_words`` words, a line
    needs four times as many sites. Short lines without a letter, such as
    closing brackets and rules, belong to the text around them.
    """
    n = F.least(F.regexp_count(line, F.lit(r"\S+")), F.lit(min_words))
    by_words = lambda sites: F.get(F.array(*(F.lit(x).cast("int") for x in sites)), n)
    short = [math.ceil(min_sites * (min_words / k) ** 2) for k in range(1, min_words)]
    return F.when(line.rlike(r"\p{L}"), by_words([None, *short, min_sites])).otherwise(by_words([None] * min_words + [min_sites]))


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """(key, keeper) of lines on as many sites as they need; keeper is their smallest document id."""
    spread = saved(
        lines.groupBy("key")
        .agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("doc").alias("keeper"), F.max("needed").alias("needed"))
        .filter(F.col("sites") >= F.col("needed") * (1 - TRUSTED_ERRORS * SKETCH_ERROR)),
        "line-spread",
    )
    sure = F.col("sites") > F.col("needed") * (1 + TRUSTED_ERRORS * SKETCH_ERROR)
    exact = (
        lines.join(spread.filter(~sure).select("key"), "key", "left_semi")
        .groupBy("key", "site")
        .agg(F.min("doc").alias("doc"), F.max("needed").alias("needed"))
        .groupBy("key")
        .agg(F.count("*").alias("sites"), F.min("doc").alias("keeper"), F.max("needed").alias("needed"))
        .filter(F.col("sites") >= F.col("needed"))
    )
    return spread.filter(sure).select("key", "keeper").unionByName(exact.select("key", "keeper"))


def remove_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = 10,
    min_words: int = 4,
    removed_col: str = "n_removed",
) -> DataFrame:
    """``docs`` with boilerplate lines cut from its text, and the number of lines cut.

    A line counts by its words without regard to case and spacing. Lines of
    fewer than ``min_words`` words must be on more than ``min_sites`` sites,
    the more the shorter they are. One copy of every boilerplate line
    stays too, in the document with the smallest id, so that no text is lost
    from the corpus. A null site is a site of its own. A null text stays null.
    Rows without an id keep their text, and rows sharing an id count as one
    document. If ``removed_col`` is taken, the count gets a longer name.
    """
    split = lambda text: F.split(text, "\n", -1)
    lines = saved(
        docs.select(F.col(id_col).alias("doc"), F.xxhash64(site_col).alias("site"), F.explode(split(F.col(text_col))).alias("line"))
        .select("doc", "site", _line_key(F.col("line")).alias("key"), _sites_needed(F.col("line"), min_sites, min_words).alias("needed")),
        "lines",
    ).filter(F.col("needed").isNotNull())
    cut = (
        lines.join(boilerplate_lines(lines), "key")
        .filter(F.col("doc") != F.col("keeper"))
        .groupBy("doc")
        .agg(F.collect_set("key").alias("keys"))
    )
    keys, doc, removed = (free_name(docs, x) for x in ("cut_keys", "cut_doc", removed_col))
    joined = docs.join(cut.select(F.col("doc").alias(doc), F.col("keys").alias(keys)), F.col(id_col) == F.col(doc), "left")
    kept = F.filter(split(F.col(text_col)), lambda line: ~F.array_contains(keys, _line_key(line)))
    text = F.when(F.col(keys).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    n_removed = F.when(F.col(keys).isNull(), F.lit(0)).otherwise(F.size(split(F.col(text_col))) - F.size(kept))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, n_removed.cast("long").alias(removed))
