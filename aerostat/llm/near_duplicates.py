"""Near-duplicate groups of documents by SetSketch registers.

Every document's set of word shingles is summarised by registers: minima of
exponentially distributed hashes on a logarithmic scale. Registers of equal
sets are equal, those of similar sets often so. Bands of registers propose
pairs, the likelihood of all registers estimates each pair's similarity, and
pairs that may pass are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.llm.components import components
from aerostat.llm.tables import in_mask, membership_mask, saved
from aerostat.llm.words import bounds, mixed, text_bytes, words

#: 24 bands of 4 registers: at similarity 0.8 a pair shares no band in 3 of a million cases.
REGISTERS = 96
_BASE = 1.001
_OFFSET = 5000  # the register of a minimum of 1
_FACTORS = np.random.default_rng(8).integers(1 << 62, size=REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
#: Standard errors by which an estimate may miss the threshold and still be confirmed.
_ERRORS = 5
#: Members of a bucket that all others are compared with before pairs are listed.
_LEADERS = 8
#: Parts of a shingle set, by hash, that are counted one by one to bound what two sets have in common.
_PART_BITS = 4
_PARTS = range(1 << _PART_BITS)


def shingle_set(word_hashes: np.ndarray, shingle: int) -> np.ndarray:
    """Distinct hashes of runs of ``shingle`` words; a shorter text is one run, no words give none."""
    n = min(shingle, len(word_hashes))
    if not n:
        return word_hashes
    count = len(word_hashes) - n + 1
    out = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        out = out * _STEP + word_hashes[k : k + count]
    return np.unique(mixed(out))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set; those of a union are the larger ones of its parts."""
    low = np.full(REGISTERS, 2**64 - 1, dtype=np.uint64)
    for k in range(0, len(shingles), 1024):
        np.minimum(low, (shingles[k : k + 1024, None] * _FACTORS).min(axis=0), out=low)
    waits = -np.log1p(-np.minimum((low.astype(np.float64) + 1) / 2.0**64, 1 - 1e-16))
    return np.clip(np.floor(_OFFSET - np.log(waits) / np.log(_BASE)), 0, 65535).astype(np.uint16)


def _part_sizes(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles >> np.uint64(64 - _PART_BITS)).astype(np.int64), minlength=len(_PARTS)).astype(np.int32)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of set pairs, from rows of registers and the set sizes."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    j = np.linspace(0, 1, 51)[None, :] * np.minimum(u, 1 - u) / np.maximum(u, 1 - u)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (_BASE - 1) / _BASE) / np.log(_BASE)
    p_more, p_less = chance(u - (1 - u) * j), chance((1 - u) - u * j)
    equal = np.maximum(1 - p_more - p_less, 1e-9)
    likelihood = more * np.log(p_more) + less * np.log(p_less) + (REGISTERS - more - less) * np.log(equal)
    return np.take_along_axis(j, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def sketches(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, registers, parts): set_a and set_b identify the shingle set, parts are the sizes of its parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                found = words(*text_bytes(batch.column(1)))
                edge = bounds(found.document, batch.num_rows)
                rows = []
                for low, high in zip(edge[:-1], edge[1:], strict=True):
                    s = shingle_set(found.hashes[low:high], shingle)
                    total = np.array([s.sum(dtype=np.uint64), mixed(s ^ _STEP).sum(dtype=np.uint64)]).view(np.int64)
                    rows.append((len(s), total[0], total[1], registers(s).view(np.int64), _part_sizes(s)))
                size, a, b, regs, parts = zip(*rows, strict=True)
                width = REGISTERS // 4
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(size, pa.int64()),
                        pa.array(a, pa.int64()),
                        pa.array(b, pa.int64()),
                        pa.ListArray.from_arrays(np.arange(0, len(rows) * width + 1, width, dtype=np.int32), np.concatenate(regs)),
                        pa.ListArray.from_arrays(np.arange(0, len(rows) * len(_PARTS) + 1, len(_PARTS), dtype=np.int32), np.concatenate(parts)),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "registers", "parts"],
                )

    schema = "id long, n_shingles long, set_a long, set_b long, registers array<long>, parts array<int>"
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(run, schema)


def _both(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` (a, b) with ``columns`` of ``table`` for either side."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs


def _likely(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs whose registers don't rule out the similarity ``least``."""
    floor = least - _ERRORS * np.sqrt(least * (1 - least) / REGISTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = {n: batch.column(n) for n in batch.schema.names}
                regs = [rows[f"registers_{s}"].flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for s in "ab"]
                sizes = [rows[f"n_shingles_{s}"].to_numpy() for s in "ab"]
                good = np.concatenate(
                    [estimated_similarity(*(x[k : k + 1024] for x in (*regs, *sizes))) >= floor for k in range(0, batch.num_rows, 1024)]
                )
                yield batch.select(["a", "b"]).filter(pa.array(good))

    return _both(pairs, sets, ["n_shingles", "registers"]).mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs with 100 * common >= percent * all shingles, counted on the full sets."""
    mask = membership_mask(pairs.select(F.explode(F.array("a", "b"))).distinct())

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_mask(mask, batch.column(0).to_numpy())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch, sides = whole.slice(at, 256), []
                for name in ("text_a", "text_b"):
                    found = words(*text_bytes(batch.column(name)))
                    edge = bounds(found.document, batch.num_rows)
                    sides.append([found.hashes[i:j] for i, j in zip(edge[:-1], edge[1:], strict=True)])
                good = []
                for x, y in zip(*sides, strict=True):
                    x, y = shingle_set(x, shingle), shingle_set(y, shingle)
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(100 * common >= percent * (len(x) + len(y) - common))
                yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    texts = docs.mapInArrow(candidates, "id long, text string")
    return _both(pairs, texts, ["text"]).mapInArrow(run, "a long, b long")


def _proposed(buckets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document with the best-connected one of each of its buckets; and the shared buckets.

    One pair per member and bucket, however large the bucket: near copies of
    one text meet at the text that most of them resemble.
    """
    counted = saved(buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "bucket"), "near-buckets")
    reach = counted.groupBy("id").agg(F.sum("n").alias("reach"))
    lead = counted.join(reach, "id").groupBy("bucket").agg(F.max_by("id", F.struct("reach", -F.col("id"))).alias("b"))
    return counted.join(lead, "bucket").filter(F.col("id") != F.col("b")).select(F.col("id").alias("a"), "b").distinct(), counted


def _separate(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of those buckets that still hold several groups, with their group."""
    placed = members.join(groups, F.col("id") == F.col("node"), "left")
    placed = placed.select(*members.columns, F.coalesce("component", "id").alias("component"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return saved(placed.join(several.select("bucket"), "bucket", "left_semi"), "near-separate")


def _own_shingles(ids: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """(id, own_0, own_1, ...): how many shingles of each part no other of these documents has."""
    mask = membership_mask(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = whole.filter(pa.array(in_mask(mask, whole.column(0).to_numpy())))
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                found = words(*text_bytes(batch.column(1)))
                edge = bounds(found.document, batch.num_rows)
                sets = [shingle_set(found.hashes[low:high], shingle) for low, high in zip(edge[:-1], edge[1:], strict=True)]
                keys = np.repeat(batch.column(0).to_numpy(), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate(sets).view(np.int64))], names=["id", "shingle"])

    held = docs.mapInArrow(run, "id long, shingle long").groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    part = F.shiftrightunsigned("shingle", 64 - _PART_BITS)
    return held.filter("n = 1").groupBy("id").agg(*(F.count_if(part == k).alias(f"own_{k}") for k in _PARTS))


def _linkable(members: DataFrame, docs: DataFrame, sets: DataFrame, repeated: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Members that may be linked with another one of their bucket, with n_shingles and shared_0, shared_1, ...: what others share of each part.

    Shingles that no other document has can't be common to a pair. So a copy
    with many changes of its own is told from a whole family of near copies by
    one count, not by a comparison with each.
    """
    # Rows that share an id may differ in text, so shingles of one are not taken off another's.
    own = _own_shingles(members.select("id").distinct(), docs, shingle).join(repeated, "id", "left_anti")
    shared = [(F.col("parts")[k] - F.coalesce(f"own_{k}", F.lit(0))).cast("int").alias(f"shared_{k}") for k in _PARTS]
    counts = saved(sets.join(own, "id", "left").select("id", "n_shingles", *shared), "near-shared")
    counted = members.select("id", "bucket").join(counts, "id")
    least = counted.groupBy("bucket").agg(F.min("n_shingles").alias("least"))
    total = sum((F.col(f"shared_{k}") for k in _PARTS), F.lit(0))
    union = F.col("n_shingles") + F.greatest(F.col("least") - total, F.lit(0))
    return saved(counted.join(least, "bucket").filter(total * 100 >= union * percent).drop("least"), "near-linkable")


def _between_groups(placed: DataFrame, percent: int, leaders: int | None = None) -> DataFrame:
    """Pairs of one bucket but different groups that may be alike: all of them, or those with some leading members."""
    others = placed
    if leaders:
        part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(leaders)).alias("part")
        lead = placed.groupBy("bucket", part).agg(F.max_by(F.struct(*(c for c in placed.columns if c != "bucket")), F.xxhash64("id")).alias("lead"))
        others = lead.select("bucket", "lead.*")
    # Few rows, but many comparisons: a fixed number of partitions keeps them from being merged into a few tasks.
    spread = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    x, y = placed.repartition(spread, "bucket").alias("x"), others.repartition(spread, "bucket").alias("y")
    apart = F.col("x.component") != F.col("y.component") if leaders else F.col("x.component") < F.col("y.component")
    common = sum((F.least(f"x.shared_{k}", f"y.shared_{k}") for k in _PARTS), F.lit(0))
    alike = common * 100 >= (F.col("x.n_shingles") + F.col("y.n_shingles") - common) * percent
    pairs = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & apart & alike)
    return pairs.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every document.

    Documents are linked when their sets of ``shingle``-word runs have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks that document. Texts
    without words are linked with nothing. Rows without an id are left out;
    rows sharing an id give a row each but count as one document.

    Equal sets are merged first. Others meet at the leader of each bucket, then
    at several leaders. By then a family of near copies is mostly one group.
    Every pair of a bucket that is still in different groups is tested, unless
    too many shingles of either are its own.
    """
    docs = docs.filter(F.col(id_col).isNotNull())
    all_sets = saved(sketches(docs, id_col, text_col, shingle), "near-sets")
    same = ["n_shingles", "set_a", "set_b"]
    filled = all_sets.filter("n_shingles > 0")
    classes = saved(filled.groupBy(same).agg(F.min("id").alias("first")), "near-classes")
    sets = saved(filled.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"]), "near-firsts")
    buckets = sets.select("id", F.posexplode("registers")).select("id", F.xxhash64("pos", "col").alias("bucket"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def linked(pairs: DataFrame) -> DataFrame:
        likely = saved(_likely(pairs, sets, percent / 100), "near-pairs")
        return saved(_confirmed(likely, texts, shingle, percent), "near-links")

    pairs, counted = _proposed(buckets)
    groups = components(linked(pairs))
    repeated = filled.groupBy("id").agg(F.count("*").alias("rows")).filter("rows > 1")
    members = _linkable(_separate(counted.select("id", "bucket"), groups), texts, sets, repeated, shingle, percent)
    for leaders in (_LEADERS, None):
        between = _between_groups(_separate(members, groups), percent, leaders)
        groups = components(groups.union(linked(between)))

    found = (
        all_sets.join(classes, same, "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select("id", "n_shingles", F.coalesce("component", "first", "id").alias("component_id"))
    )
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
