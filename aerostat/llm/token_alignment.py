"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers cut a text into tokens whose ends are two rising lists of byte
offsets. The shorter list is searched in the longer one by galloping: steps
that double until they pass the value, then a binary search within the last
step. Ends that both lists share cut the tokens into groups, and the
difference between the ranks of neighbouring ends tells how many tokens of the
other side each token overlaps.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.llm.tables import saved

#: How the byte-level tokenizer splits a text before it merges bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that share one table of pairs.
BLOCK_BYTES = 1 << 21


class _Tokenizers:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        with open(byte_file, encoding="utf-8") as f:
            spec = json.load(f)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
        letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["id"] for t in spec["added_tokens"] if t["special"]}
        ranks = {bytes(map(letters.get, t)): k for t, k in spec["model"]["vocab"].items() if k not in special}
        self._a = tiktoken.Encoding("bytes", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        ids = range(self._b.get_piece_size())
        text = [self._b.id_to_piece(k).replace("▁", " ").encode() for k in ids]
        self._pieces = [bytes([int(text[k][3:-1], 16)]) if self._b.is_byte(k) else text[k] for k in ids]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.a_sizes[list(ranks.values())] = [len(t) for t in ranks]
        self.b_sizes = np.array([len(p) for p in self._pieces])

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[list[int]]]:
        """The ids of a space and each text by both tokenizers; none if the text is null or empty, or if the pieces don't spell it."""
        a, b = [], self._b.encode([t or "" for t in texts], num_threads=1)  # adds the space itself
        for k, text in enumerate(texts):
            spelt = text and b"".join(map(self._pieces.__getitem__, b[k])) == f" {text}".encode()
            a.append(self._a.encode_to_numpy(f" {text}") if spelt else np.zeros(0, dtype=np.uint32))
            b[k] = b[k] if spelt else []
        return a, b


_tokenizers = cache(_Tokenizers)


def _search(values: np.ndarray, ends: np.ndarray, low: np.ndarray) -> np.ndarray:
    """How many ends are smaller than each value; all searches go step by step together, each from its ``low``."""
    low, high, step = low.copy(), low.copy(), 1
    passed = np.arange(len(values))
    while len(passed := passed[ends[high[passed]] < values[passed]]):
        low[passed] = high[passed] + 1
        high[passed] = np.minimum(high[passed] + step, len(ends) - 1)
        step *= 2
    wide = np.flatnonzero(low < high)
    while len(wide):
        middle = (low[wide] + high[wide]) // 2
        less = ends[middle] < values[wide]
        low[wide[less]] = middle[less] + 1
        high[wide[~less]] = middle[~less]
        wide = wide[low[wide] < high[wide]]
    return low


def gallop(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of the rising ``ends`` are smaller than each of the rising ``values``, none of which is above the last end.

    Each search starts where an earlier value was found: first every 4096th
    value, then every 512th, and so on.
    """
    rank, stride = np.zeros(len(values), dtype=np.int64), 4096
    while stride and len(values):
        at = np.arange(0, len(values), stride)
        rank[at] = _search(values[at], ends, rank[at // (8 * stride) * (8 * stride)])
        stride //= 8
    return rank


class Links(NamedTuple):
    """All pairs of tokens that share bytes, in the order of several texts."""

    text: np.ndarray
    a: np.ndarray  # ids
    b: np.ndarray
    new_a: np.ndarray  # whether the token is another one than in the link before
    new_b: np.ndarray


def link_tokens(texts: list[str | None], byte_file: str, piece_file: str) -> Links:
    """Align both tokenizers on each text; texts without tokens have no links."""
    both = _tokenizers(byte_file, piece_file)
    a, b = both.encode(texts)
    text = np.repeat(np.arange(len(texts)), [len(x) for x in a])
    a = np.concatenate([np.zeros(0, dtype=np.int64), *a]).astype(np.int64)
    b = np.fromiter(chain.from_iterable(b), dtype=np.int64)
    ends = np.cumsum(both.a_sizes[a]), np.cumsum(both.b_sizes[b])  # one list for all texts: every text's end is in both
    short, long = ends if len(a) <= len(b) else ends[::-1]
    rank = gallop(short, long)
    past = rank + (long[rank] == short)
    begin = np.concatenate([np.zeros(1, dtype=np.int64), past])[: len(short)]
    size = rank - begin + 1
    first = np.cumsum(size) - size
    from_short = np.repeat(np.arange(len(short)), size)
    from_long = np.repeat(begin - first, size) + np.arange(size.sum())
    at_a, at_b = (from_short, from_long) if len(a) <= len(b) else (from_long, from_short)
    return Links(text[at_a], a[at_a], b[at_b], np.diff(at_a, prepend=-1) > 0, np.diff(at_b, prepend=-1) > 0)


def _joined(ids: np.ndarray, new: np.ndarray, group: np.ndarray) -> pa.Array:
    """The ids of each group's tokens with commas between them."""
    offsets = np.concatenate([np.cumsum(new)[group] - 1, [new.sum()]]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(ids[new]).cast(pa.string())), ",")


def groups_as_text(links: Links, size: int) -> tuple[pa.Array, np.ndarray]:
    """The groups of each of ``size`` texts as ``a1,a2|b1;a3|b2,b3``, and their number."""
    group = np.flatnonzero(links.new_a & links.new_b)
    groups = pc.binary_join_element_wise(_joined(links.a, links.new_a, group), _joined(links.b, links.new_b, group), "|")
    offsets = np.searchsorted(links.text[group], np.arange(size + 1))
    return pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), groups), ";"), np.diff(offsets)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the rows into pieces of about BLOCK_BYTES of text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(sizes // BLOCK_BYTES, prepend=0)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
            if high > low:
                yield batch.slice(low, high - low)


def _packed(codes: np.ndarray) -> bytes:
    """Small numbers, compressed byte by byte of their four."""
    return pa.compress(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) if len(codes) else b""


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * size, "zstd", asbytes=True) if size else b"", dtype=np.uint8)
    return planes.reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the alignment of its tokens by a byte-level tokenizer (A) and a piece tokenizer (B).

    Columns: the id, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs
    of tokens that share bytes), ``n_best`` (links to a B token that most
    documents link to this A token, ties included), ``count_sum`` (the sum of
    these numbers of documents over all links), and ``groups`` like
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that a tokenizer
    changes, have zeros and an empty ``groups``. Every row gives a row, also
    if ids are repeated or null. The byte-level tokenizer's ids must follow
    the order of its merges.

    Texts are read and encoded once, in blocks of two megabytes. A block's
    links are kept as numbers of the pairs that occur in it. Later each block
    gets the counts of these pairs alone, so no task ever holds all pairs.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The links of each row, and after each block one row with its pairs, the frequent ones first."""
        task = TaskContext.get().partitionId() << 32
        for k, part in enumerate(_blocks(batches)):
            links = link_tokens(part.column("text").to_pylist(), byte_file, piece_file)
            pair, pairs = pd.factorize((links.a << 32) | links.b)
            order = np.argsort(-np.bincount(pair, minlength=len(pairs)), kind="stable")
            number = np.argsort(order)[pair]
            once = pd.unique(links.text * len(pairs) + number) % max(len(pairs), 1)
            documents = np.bincount(once, minlength=len(pairs))
            offsets = np.searchsorted(links.text, np.arange(len(part) + 1))
            codes = 4 * number + 2 * links.new_a + links.new_b
            packed = [_packed(codes[low:high]) for low, high in zip(offsets[:-1], offsets[1:], strict=True)]
            columns = [
                pa.array(np.full(len(part) + 1, task + k)),
                pa.concat_arrays([part.column("id"), pa.nulls(1, part.column("id").type)]),
                pa.array([*np.diff(offsets), None], pa.int64()),
                pa.array([*packed, None], pa.binary()),
                pa.array([None] * len(part) + [pairs[order]], pa.list_(pa.int64())),
                pa.array([None] * len(part) + [documents], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "id", "n_links", "links", "pairs", "documents"])

    def scored(rows: pa.Table, counts: pa.Table) -> pa.Table:
        size, n_links = len(rows), rows.column("n_links").to_numpy()
        codes = [_unpacked(x, n) for x, n in zip(rows.column("links").to_pylist(), n_links, strict=True)]
        codes = np.concatenate([np.zeros(0, dtype=np.int64), *codes])
        order = np.argsort(counts.column("number").to_numpy())
        pairs, documents, best = (counts.column(c).to_numpy()[order][codes >> 2] for c in ("pair", "documents", "best"))
        links = Links(np.repeat(np.arange(size), n_links), pairs >> 32, pairs & 0xFFFFFFFF, codes & 2 > 0, codes & 1 > 0)
        groups, n_groups = groups_as_text(links, size)
        sums = [np.bincount(links.text, w, size).astype(np.int64) for w in (links.new_a, links.new_b, best, documents)]
        columns = [sums[0], sums[1], n_groups, n_links, sums[2], sums[3]]
        names = [id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
        return pa.Table.from_arrays([rows.column("id"), *map(pa.array, columns), groups], names=names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"block long, id {id_type}, n_links long, links binary, pairs array<long>, documents array<long>"
    rows = saved(rows.mapInArrow(linked, schema), "token-links")
    of_blocks = rows.filter(F.col("pairs").isNotNull())
    own = of_blocks.select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("number", "held"))
    own = own.select("block", "number", F.col("held.pairs").alias("pair"), F.col("held.documents").alias("documents"))
    counts = own.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    counts = saved(counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best")), "pair-counts")
    tables = own.drop("documents").join(counts, "pair").withColumnRenamed("block", "of_block")
    texts = rows.filter(F.col("pairs").isNull()).select("block", "id", "n_links", "links")
    schema = f"`{id_col}` {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return texts.groupBy("block").cogroup(tables.groupBy("of_block")).applyInArrow(scored, schema)
