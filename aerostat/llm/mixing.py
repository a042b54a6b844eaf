"""Mixing documents of several sources to target shares by dependent rounding.

Each source gets a target number of words. Its documents start with the same
expected number of copies, and a pivotal scheme rounds these to whole numbers:
two documents exchange words until one of them is settled, so the source's
total never moves by more than the one document left at the end. Groups of
documents are folded in parallel; what each leaves open is folded again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aerostat.llm.tables import saved

#: Documents folded by one task at a time, and open rows merged per step above.
GROUP_ROWS = 4096
_NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """(source, source_no, source_size, n_docs, target) from (source, size).

    Sources in code-point order, null last, take the weights in turn and share
    the whole size by weight. No target exceeds ``max_repeats`` times its
    source; what a full source cannot take goes to the others by weight. There
    is one row per source, so ranking them is small work.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = per_source.withColumn("source_no", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    )
    ranked = ranked.withColumn("most", F.col("source_size") * float(max_repeats)).withColumn("fills_at", F.col("most") / F.col("weight"))
    everything, filling = W.partitionBy(), W.orderBy("fills_at", "source_no")
    before = filling.rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / sharing)
    fits = F.when(F.col("level") <= F.col("fills_at") * (1 + _NEAR), F.struct("fills_at", "source_no", "level"))
    level = F.min(fits).over(everything)["level"]
    return levels.select("source", "source_no", "source_size", "n_docs", F.least("most", level * F.col("weight")).alias("target"))


def fold(size: np.ndarray, share: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round ``share`` so that sum(size * share) stays and at most one entry is left open.

    Every step moves words between two documents in one of two directions,
    with odds that leave each document's expected share unchanged.
    """
    share = share.copy()
    i, draws = 0, rng.random(len(share))
    for j in range(1, len(share)):
        to_i = min((1 - share[i]) * size[i], share[j] * size[j])
        to_j = min(share[i] * size[i], (1 - share[j]) * size[j])
        moved = to_i if draws[j] * (to_i + to_j) < to_j else -to_j
        share[i] += moved / size[i]
        share[j] -= moved / size[j]
        for k in (i, j):
            if abs(share[k] - round(share[k])) < _NEAR:
                share[k] = round(share[k])
        if share[i] in (0.0, 1.0):
            i = j
    return share


def _fold_group(last: bool, seed: int):
    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["no_doc", "doc", "size"], kind="stable")
        rng = np.random.default_rng([seed, *(int(k) for k in key)])
        share = rows["share"].to_numpy(dtype=float)
        open_ = (share > 0) & (share < 1)
        share[open_] = fold(rows["size"].to_numpy(dtype=float)[open_], share[open_], rng)
        if last:
            open_ = (share > 0) & (share < 1)
            share[open_] = rng.random(open_.sum()) < share[open_]
        return rows.assign(share=share)

    return run


def copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: str | F.Column = "size",
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 5,
) -> DataFrame:
    """(doc, source, size, source_size, target, copies): how often the mix takes each document.

    Null sizes count as 0; documents of size 0 are never taken. Reruns agree.
    Rows of one source that share an id, or have none, count as one document.
    """
    sizes = saved(
        docs.select(
            F.col(id_col).cast("long").alias("doc"),
            F.col(source_col).alias("source"),
            F.coalesce(F.col(size) if isinstance(size, str) else size, F.lit(0)).cast("long").alias("size"),
        )
        .groupBy("doc", "source")
        .agg(F.sum("size").alias("size")),
        "mix-sizes",
    )
    targets = saved(source_targets(sizes, weights, max_repeats), "mix-targets")
    t = targets.withColumnRenamed("source", "its_source")
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.join(t, F.col("source").eqNullSafe(F.col("its_source")))
        .withColumn("whole", F.floor(expected + _NEAR))
        .withColumn("share", F.greatest(expected - F.col("whole"), F.lit(0.0)))
        .withColumn("share", F.when(F.col("share") < _NEAR, 0.0).otherwise(F.col("share")))
        .withColumn("part", F.pmod(F.xxhash64("doc"), F.ceil(F.col("n_docs") / GROUP_ROWS)))
        # No null among the ids: pandas would round large numbers beside one.
        .withColumns({"no_doc": F.col("doc").isNull(), "doc": F.coalesce("doc", F.lit(0))})
        .select("doc", "no_doc", "source", "size", "source_no", "source_size", "target", "whole", "share", "part")
    )
    groups = -(-(targets.agg(F.max("n_docs")).first()[0] or 0) // GROUP_ROWS)
    done = []
    while True:
        last = groups <= 1
        rows = saved(rows.groupBy("source_no", "part").applyInPandas(_fold_group(last, seed + len(done)), rows.schema), "mix-step")
        is_open = (F.col("share") > 0) & (F.col("share") < 1)
        done.append(rows.filter(~is_open))
        if last:
            break
        rows = rows.filter(is_open).withColumn("part", F.floor(F.col("part") / GROUP_ROWS))
        groups = -(-groups // GROUP_ROWS)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    doc = F.when(~F.col("no_doc"), F.col("doc")).alias("doc")
    return out.select(doc, "source", "size", "source_size", "target", (F.col("whole") + F.col("share")).cast("long").alias("copies"))
