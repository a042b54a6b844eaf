"""Document quality by a byte-level convolutional network in numpy.

The network slides learned filters over the bytes of overlapping chunks that
cover the whole text, keeps each filter's strongest response per chunk, turns
these into a logit per chunk, and averages the logits into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from aerostat.llm.words import text_bytes

WIDTH, FILTERS, CHUNK = 5, 16, 256
#: Bounds of the training sample: labelled documents, and bytes of all their texts together.
TRAINING_DOCUMENTS, TRAINING_BYTES = 3000, 1 << 26
#: Score from which a document counts as good.
THRESHOLD = 0.3


class Network(NamedTuple):
    filters: np.ndarray  # (WIDTH, 256, FILTERS): response of each filter to each byte at each place
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows, each followed by zeros up to whole chunks, and the number of chunks of each row.

    At least WIDTH - 1 zeros follow a row, so that filters never see two rows at once.
    """
    sizes = np.diff(offsets)
    chunks = -(-(sizes + WIDTH - 1) // CHUNK)
    out = np.zeros(int(chunks.sum()) * CHUNK + WIDTH, dtype=np.uint8)
    shift = np.concatenate([[0], np.cumsum(chunks)[:-1]]) * CHUNK
    for a, b, to in zip(offsets[:-1], offsets[1:], shift, strict=True):
        out[to : to + b - a] = data[a:b]
    return out, chunks


def responses(net: Network, data: np.ndarray) -> np.ndarray:
    """(chunks, CHUNK, FILTERS) responses; a chunk sees WIDTH - 1 bytes of the next."""
    n = len(data) - WIDTH
    out = net.filters[0].take(data[:n], axis=0)
    for k in range(1, WIDTH):
        out += net.filters[k].take(data[k : k + n], axis=0)
    return out.reshape(-1, CHUNK, FILTERS)


def _peaks(net: Network, chunks: np.ndarray, block: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """(n, FILTERS) places of the strongest responses in each of n chunks, and the responses."""
    where, strongest = np.zeros((len(chunks), FILTERS), np.int64), np.zeros((len(chunks), FILTERS), np.float32)
    for at in range(0, len(chunks), block):
        x = chunks[at : at + block]
        wide = net.filters[0].take(x[:, :CHUNK], axis=0)
        for k in range(1, WIDTH):
            wide += net.filters[k].take(x[:, k : k + CHUNK], axis=0)
        where[at : at + block] = wide.argmax(axis=1)
        strongest[at : at + block] = wide.max(axis=1)
    return where, strongest


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scores(net: Network, data: np.ndarray, offsets: np.ndarray, block: int = 64) -> np.ndarray:
    """Probability that each row is good. Every byte counts; an empty text is one empty chunk."""
    data, chunks = padded(data, offsets)
    logits = []
    for k in range(0, int(chunks.sum()), block):
        piece = data[k * CHUNK : min((k + block) * CHUNK, len(data) - WIDTH) + WIDTH]
        strongest = responses(net, piece).max(axis=1)
        logits.append(np.maximum(strongest + net.bias, 0) @ net.weights + net.offset)
    edge = np.concatenate([[0], np.cumsum(chunks)[:-1]])
    return _sigmoid(np.add.reduceat(np.concatenate(logits), edge) / chunks)


def train(data: np.ndarray, document: np.ndarray, labels: np.ndarray, epochs: int = 10, rate: float = 0.01, seed: int = 10) -> Network:
    """Fit the network to chunks (n, CHUNK + WIDTH - 1) of documents with 0/1 labels, by Adam."""
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )
    net.filters[:, 0] = 0  # padding says nothing
    first, second, step = [np.zeros_like(x) for x in net], [np.zeros_like(x) for x in net], 0
    start = np.searchsorted(document, np.arange(len(labels) + 1))
    places = np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 32):
            picked = order[at : at + 32]
            rows = np.concatenate([np.arange(start[i], start[i + 1]) for i in picked])
            counts = start[picked + 1] - start[picked]
            x = data[rows]
            where, strongest = _peaks(net, x)
            pooled = np.maximum(strongest + net.bias, 0)
            edge = np.concatenate([[0], np.cumsum(counts)[:-1]])
            p = _sigmoid(np.add.reduceat(pooled @ net.weights + net.offset, edge) / counts)
            error = np.repeat((p - labels[picked]) / counts, counts)[:, None] / len(picked)
            back = error * net.weights * (pooled > 0)
            slope = np.zeros_like(net.filters)
            for k in range(WIDTH):
                np.add.at(slope[k], (x[np.arange(len(x))[:, None], where + k], places), back)
            slope[:, 0] = 0
            slopes = (slope + 1e-4 * net.filters, back.sum(0), (error * pooled).sum(0) + 1e-4 * net.weights, error.sum(0))
            step += 1
            for value, g, m, v in zip(net, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _all_chunks(text: bytes) -> np.ndarray:
    """Every chunk of a text, each with the first bytes of the next."""
    row, _ = padded(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
    return np.lib.stride_tricks.sliding_window_view(row[:-1], CHUNK + WIDTH - 1)[::CHUNK]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Network:
    """Train on the whole texts of at most TRAINING_DOCUMENTS labelled documents, those with the smallest hashed ids.

    Fewer are taken if their texts have more than TRAINING_BYTES together.
    Null labels are skipped; with several labels for an id the smallest counts.
    """
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("doc")).agg(F.min(label_col).cast("int").alias("label"))
    place = F.struct(F.xxhash64("doc").alias("hash"), "doc")
    sample = known.withColumn("place", place).orderBy("place").limit(TRAINING_DOCUMENTS)
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(sample), "doc")
    so_far = F.sum(F.octet_length("text")).over(W.orderBy("place", "text"))  # over the sample alone
    rows = rows.withColumn("bytes", so_far).filter(F.col("bytes") <= TRAINING_BYTES).select("label", "text").toPandas()
    rows = rows.sort_values(["label", "text"], kind="stable")  # the same order on every run
    if not len(rows):
        return train(np.zeros((1, CHUNK + WIDTH - 1), np.uint8), np.zeros(1, int), np.ones(1), epochs=1)
    chunks = [_all_chunks(bytes(text)) for text in rows["text"]]
    document = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
    return train(np.concatenate(chunks), document, rows["label"].to_numpy(dtype=np.float32))


def score(docs: DataFrame, net: Network, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of being good; null and empty texts get a score too."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                found = scores(net, *text_bytes(batch.column(names.index(text_col))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=[*names, score_col])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
