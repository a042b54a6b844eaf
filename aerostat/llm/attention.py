"""Language-model scores from a small causal self-attention model in numpy.

Texts to learn from are cut into the subwords of a public tokenizer once and
saved so, with counts of words and subwords. The model reads them in overlapping windows: half of a window is context, the
other half is scored, so every token is scored exactly once. A word's probability is the product of its subwords'.
Word counts over all training texts sharpen it: the model says how likely a
group of words is in this context, and counts divide that among its words.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostat.llm.tables import saved
from aerostat.llm.words import bounds, text_bytes, words

#: Tokens scored per window, and as many of context before them.
HALF = 16
#: Size of vectors, most frequent subwords with a vector of their own, and with an output of their own.
WIDTH, INPUTS, OUTPUTS = 16, 1024, 96
#: Outputs for the other subwords, by the kind of text that they are typical of; one more is for those that no text has.
TOPICS = 12
#: Parts of the texts that the model learns from one after the other, each from the mean of the tasks before.
ROUNDS = 2
#: Bounds: documents that the first model learns from, windows of them, and words whose counts every task holds.
TRAINING_DOCUMENTS, TRAINING_WINDOWS, HELD_WORDS = 1000, 12_000, 1 << 19
_END = np.uint64(0)  # stands for the end of a text among word hashes
_OPEN = (np.arange(2 * HALF)[:, None] <= HALF + np.arange(HALF)[None, :]).astype(np.float32)  # places that each scored one may see
_ONES = np.ones((1, 2 * HALF), dtype=np.float32)
_SLOTS = np.arange((INPUTS + 2) * WIDTH).reshape(-1, WIDTH)  # of each input's vector among all weights of its kind


class Attention(NamedTuple):
    embed: np.ndarray
    place: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    out: np.ndarray
    bias: np.ndarray


class Forward(NamedTuple):
    """What the model computes for the last HALF places of windows, one row a place; the first three give the probabilities."""

    odds: np.ndarray  # of each output by context, to be weighed by ``often``
    often: np.ndarray  # weight of each output in any context
    total: np.ndarray  # of the weighed odds
    inputs: np.ndarray
    own: np.ndarray
    query: np.ndarray
    share: np.ndarray  # of each place of a window (rows) in what a scored place (columns) sees
    mean: np.ndarray
    hidden: np.ndarray


def _exp(x: np.ndarray) -> np.ndarray:
    """Exponentials in place, kept within the range of a float."""
    return np.exp(np.minimum(x, 80, out=x), out=x)


def _turned(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _mix(m: Attention) -> np.ndarray:
    """Queries and keys only ever meet in products, so their matrices are multiplied first."""
    return m.query @ m.key.T / np.float32(np.sqrt(WIDTH))


def forward(m: Attention, seen: np.ndarray) -> Forward:
    """Read windows (n, 2 * HALF)."""
    e = np.take(m.embed, seen, axis=0)
    e += m.place
    own = e[:, HALF:].reshape(-1, WIDTH)
    q = (own @ _mix(m)).reshape(-1, HALF, WIDTH)
    a = _exp(e @ _turned(q))
    a *= _OPEN
    a /= np.maximum(_ONES @ a, 1e-30)
    mean = (a.transpose(0, 2, 1) @ e).reshape(-1, WIDTH)
    h = own + mean @ m.value
    odds, often = h @ m.out, np.exp(m.bias)
    odds = np.exp(odds, out=odds) if np.abs(h).max(initial=0) * np.abs(m.out).sum(axis=0).max() < 80 else _exp(odds)
    return Forward(odds, often, np.maximum(odds @ often, 1e-30), e, own, q, a, mean, h)


def log_probabilities(m: Attention, seen: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Natural logarithms of the probabilities of the ``wanted`` outputs (n, HALF)."""
    f, right = forward(m, seen), wanted.ravel()
    p = f.odds[np.arange(len(right)), right] * f.often[right] / f.total
    return np.log(np.maximum(p, 1e-30)).reshape(wanted.shape)


class Learner:
    """A model with the running means that Adam keeps of its slopes."""

    def __init__(self, model: Attention, seed: int = 1) -> None:
        self._weights = np.concatenate([x.ravel() for x in model])
        self.model, self.step, self._rng = unpacked(self._weights, model), 0, np.random.default_rng(seed)
        self._first, self._second = np.zeros((2, len(self._weights)), dtype=np.float32)

    def learn(self, seen: np.ndarray, wanted: np.ndarray, real: np.ndarray, rate: float) -> None:
        """Go through the windows once; ``wanted`` are the outputs to predict where ``real`` holds."""
        order = self._rng.permutation(len(seen))
        for at in range(0, len(order), 128):
            rows = order[at : at + 128]
            g = self._slopes(seen[rows], wanted[rows].ravel(), real[rows].ravel())
            self.step += 1
            self._first += np.float32(0.1) * (g - self._first)
            self._second += np.float32(0.001) * (g * g - self._second)
            spread = np.sqrt(self._second / np.float32(1 - 0.999**self.step)) + np.float32(1e-8)
            self._weights -= np.float32(rate / (1 - 0.9**self.step)) * self._first / spread

    def _slopes(self, seen: np.ndarray, wanted: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Slopes of the mean loss by every weight."""
        m = self.model
        d, often, total, e, own, q, a, mean, h = forward(m, seen)
        weight = (real / (np.float32(max(1, real.sum())) * total))[:, None]
        d[np.arange(len(wanted)), wanted] -= total / often[wanted]
        dh = (d @ (m.out * often).T) * weight
        # One product a few windows at a time is faster than a single long one.
        sides = np.concatenate([h * weight, weight], axis=1).reshape(len(seen), HALF, -1)
        parts = 16 if len(seen) % 16 == 0 else 1
        last = (sides.reshape(parts, -1, WIDTH + 1).transpose(0, 2, 1) @ d.reshape(parts, -1, d.shape[1])).sum(axis=0) * often
        dmean = dh @ m.value.T
        dm = dmean.reshape(q.shape)
        ds = e @ _turned(dm)
        ds -= np.einsum("ij,ij->i", dmean, mean).reshape(-1, 1, HALF)
        ds *= a
        dq = (ds.transpose(0, 2, 1) @ e).reshape(-1, WIDTH)
        de = a @ dm
        de += ds @ q
        de[:, HALF:] += (dh + dq @ _mix(m).T).reshape(q.shape)
        dmix = own.T @ dq / np.float32(np.sqrt(WIDTH))
        embed = np.bincount(np.take(_SLOTS, seen, axis=0).ravel(), de.ravel(), m.embed.size)
        slopes = (embed, de.sum(axis=0), dmix @ m.key, dmix.T @ m.query, mean.T @ dh, last)
        return np.concatenate([x.ravel() for x in slopes], dtype=np.float32, casting="same_kind")


def unpacked(weights: np.ndarray, like: Attention) -> Attention:
    """The model whose weights stand one after the other in ``weights``."""
    parts = np.split(weights, np.cumsum([x.size for x in like])[:-1])
    return Attention(*(part.reshape(x.shape) for part, x in zip(parts, like, strict=True)))


def train(seen: np.ndarray, wanted: np.ndarray, real: np.ndarray, epochs: int = 6, rate: float = 0.01, seed: int = 1) -> Attention:
    """A first model, from a sample of the windows."""
    rng = np.random.default_rng(seed)
    shapes = [(INPUTS + 2, WIDTH), (2 * HALF, WIDTH), *[(WIDTH, WIDTH)] * 3, (WIDTH, OUTPUTS + TOPICS + 1), (OUTPUTS + TOPICS + 1,)]
    learner = Learner(Attention(*(rng.normal(0, 0.1, s).astype(np.float32) for s in shapes)), seed)
    for _ in range(epochs):
        learner.learn(seen, wanted, real, rate)
    return learner.model


def _use(seen: np.ndarray, block: int = 1024) -> np.ndarray:
    """How much each window uses the frequent subwords, as unit vectors."""
    use = np.empty((len(seen), OUTPUTS))
    for k in range(0, len(seen), block):
        some = np.minimum(seen[k : k + block], OUTPUTS)
        some += np.arange(len(some))[:, None] * (OUTPUTS + 1)
        counts = np.bincount(some.ravel(), minlength=len(some) * (OUTPUTS + 1)).reshape(-1, OUTPUTS + 1)[:, :OUTPUTS] ** 0.5
        use[k : k + block] = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    return use


def _centres(sums: np.ndarray) -> np.ndarray:
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def first_topics(seen: np.ndarray, steps: int = 20, seed: int = 3) -> np.ndarray:
    """Centres of groups of windows that use the same frequent subwords, which mostly tells languages and genres apart (k-means on the unit sphere)."""
    use = _use(seen)
    centres = use[np.random.default_rng(seed).integers(len(use), size=TOPICS)]
    for _ in range(steps):
        centres = _centres(np.eye(TOPICS)[(use @ centres.T).argmax(axis=1)].T @ use)
    return centres


def topic_outputs(counts: np.ndarray) -> np.ndarray:
    """The output of each subword, given by rank, from its counts by topic: one of its own, or that of the topic it is most typical of."""
    best = (counts / (counts.sum(axis=1, keepdims=True) + 1)).argmax(axis=0)
    out = OUTPUTS + np.where(counts.sum(axis=0) > 0, best, TOPICS)
    out[:OUTPUTS] = np.arange(OUTPUTS)[: len(out)]
    return out


@functools.cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


class Subwords:
    """Subword ids of words by word hash; a worker encodes a word once while it remembers it.

    Of more than ``most`` words, those met in several batches are remembered.
    """

    def __init__(self, path: str, most: int = 400_000) -> None:
        self._tokenizer, self._most = _tokenizer(path), most
        self.end_id = self._tokenizer.get_vocab_size() - 1
        self._hashes, self._start, self._size, self._met = np.array([_END]), np.array([0]), np.array([1]), np.array([0])
        self._ids = np.array([self.end_id], dtype=np.int32)

    def _forget(self) -> None:
        keep = self._met > 1
        if keep.sum() > self._most // 2:
            keep[:] = False
        keep[0] = True  # the end of a text
        self._ids = _spread(self._ids, self._start[keep], self._size[keep])
        self._hashes, self._size = self._hashes[keep], self._size[keep]
        self._start, self._met = np.cumsum(self._size) - self._size, np.zeros(len(self._size), dtype=np.int64)

    def _encoded(self, said: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(flat subword ids, number of them per word); words are encoded in lines, which takes half the time of single ones."""
        flat, sizes = [], []
        for k in range(0, len(said), 200):
            line = said[k : k + 200]
            found = self._tokenizer.encode(" ".join(line), add_special_tokens=False)
            ends = np.cumsum([len(w) + 1 for w in line])
            size = np.bincount(np.searchsorted(ends, [at for at, _ in found.offsets], "right"), minlength=len(line))
            flat.append(np.insert(np.array(found.ids, dtype=np.int32), (np.cumsum(size) - size)[size == 0], 0))
            sizes.append(np.maximum(size, 1))
        return np.concatenate(flat), np.concatenate(sizes)

    def of(self, hashes: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(flat subword ids, number of them per word) of distinct words given by hash and place in the text."""
        if len(self._hashes) > self._most:
            self._forget()
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        new = np.flatnonzero(self._hashes[at] != hashes)
        if len(new):
            new, raw = new[np.argsort(hashes[new])], text.tobytes()
            ids, size = self._encoded([raw[start[i] : end[i]].decode("utf-8", "replace") for i in new])
            place = np.searchsorted(self._hashes, hashes[new])
            self._start = np.insert(self._start, place, len(self._ids) + np.cumsum(size) - size)
            self._hashes, self._size, self._met = (np.insert(x, place, y) for x, y in ((self._hashes, hashes[new]), (self._size, size), (self._met, 0)))
            self._ids = np.concatenate([self._ids, ids])
            at = np.searchsorted(self._hashes, hashes)
        self._met[at] += 1
        return _spread(self._ids, self._start[at], self._size[at]), self._size[at]


def _spread(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs values[start : start + size], one after the other."""
    ends = np.cumsum(size)
    return values[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]


@functools.cache
def _subwords(path: str) -> Subwords:
    return Subwords(path)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct values, index of each value among them)."""
    found = pa.array(hashes).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def _id_type(path: str) -> np.dtype:
    """The smallest type that holds all subword ids."""
    return np.min_scalar_type(_tokenizer(path).get_vocab_size())


class Tokens(NamedTuple):
    """A batch of texts: distinct words, the words in order with an end after each text, their subwords."""

    distinct: np.ndarray
    word: np.ndarray  # index into distinct
    row: np.ndarray
    ids: np.ndarray  # subwords of all words in order
    first: np.ndarray  # place of each word's first subword
    lengths: np.ndarray  # subwords per text


def _tokens(column: pa.Array, subwords: Subwords) -> Tokens:
    data, offsets = text_bytes(column)
    w = words(data, offsets)
    edge = bounds(w.document, len(column))
    hashes, start, end = (np.insert(x, edge[1:], 0) for x in (w.hashes, w.start, w.end))
    edge += np.arange(len(edge))
    distinct, word = _distinct(hashes)
    at = np.empty(len(distinct), dtype=np.int64)
    at[word[::-1]] = np.arange(len(word))[::-1]
    flat, size = subwords.of(distinct, data, start[at], end[at])
    ends = np.concatenate([[0], np.cumsum(size[word])])
    ids = _spread(flat, (np.cumsum(size) - size)[word], size[word])
    return Tokens(distinct, word, np.repeat(np.arange(len(column)), np.diff(edge)), ids, ends[:-1], np.diff(ends[edge]))


def _cut(path: str):
    """Packed subword ids of texts (kind -1), then counts of words (0), subwords (1) and first subwords of words (2) in all of a task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, id_type = _subwords(path), _id_type(path)
        inner, opening = np.zeros((2, subwords.end_id + 1), dtype=np.int64)
        held, counts, waiting = [], [], 0

        def rows(size: int, kind: int, **given: pa.Array) -> pa.RecordBatch:
            columns = [given.get(f.name, pa.nulls(size, f.type)) for f in schema]
            return pa.RecordBatch.from_arrays([pa.array(np.full(size, kind, np.int32)), *columns], names=["kind", *schema.names])

        def added_up() -> pa.RecordBatch:
            distinct, where = np.unique(np.concatenate(held), return_inverse=True)
            n = np.bincount(where, np.concatenate(counts)).astype(np.int64)
            return rows(len(n), 0, key=pa.array(distinct.view(np.int64)), n=pa.array(n))

        for whole in batches:
            schema = pa.schema([whole.schema.field("id"), ("part", pa.int32()), ("ids", pa.binary()), ("key", pa.int64()), ("n", pa.int64())])
            for k in range(0, whole.num_rows, 512):
                batch = whole.slice(k, 512)
                t = _tokens(batch.column("text"), subwords)
                places = np.concatenate([[0], np.cumsum(t.lengths)]).astype(np.int32) * np.int32(id_type.itemsize)
                packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(places), pa.py_buffer(t.ids.astype(id_type))])
                yield rows(batch.num_rows, -1, id=batch.column("id"), part=batch.column("part"), ids=packed)
                inner += np.bincount(t.ids, minlength=len(inner))
                opening += np.bincount(t.ids[t.first], minlength=len(inner))
                held.append(t.distinct)
                counts.append(np.bincount(t.word))
                waiting += len(t.distinct)
                if waiting > 1_000_000:
                    yield added_up()
                    held, counts, waiting = [], [], 0
        if held:
            yield added_up()
        for kind, n in ((1, inner), (2, opening)):
            if n.any():
                yield rows(np.count_nonzero(n), kind, key=pa.array(np.flatnonzero(n)), n=pa.array(n[n > 0]))

    return run


def _unpacked_ids(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """(subword ids of all texts, number of them per text)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]].view(kind), np.diff(at) // kind.itemsize


def _windows(ids: np.ndarray, lengths: np.ndarray, inputs: np.ndarray, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(seen, wanted, real) for the texts' tokens, in order: inputs of each window, outputs of the places to score, whether they exist."""
    count, low = -(-lengths // HALF), np.cumsum(lengths) - lengths
    # Each window is two neighbouring blocks, which are cut one place before those to score; so a text has a block more than windows.
    text = np.repeat(np.arange(len(count)), count + 1)
    nth = np.arange(len(text)) - (np.cumsum(count + 1) - count - 1)[text]
    at = (low[text] + nth * HALF)[:, None] + np.arange(HALF)
    before = at - HALF - 1
    blocks = np.where(before < low[text][:, None], INPUTS + 1, inputs[ids][np.clip(before, 0, len(ids) - 1)])
    first = np.flatnonzero(nth < count[text])
    seen = blocks[first[:, None] + np.arange(2)].reshape(-1, 2 * HALF)
    real = at[first] < (low + lengths)[text[first]][:, None]
    return seen, outputs[ids][np.minimum(at[first], len(ids) - 1)], real


class Scorer(NamedTuple):
    """All that scoring needs: the model, subword statistics and counts of frequent words."""

    model: Attention
    rank: np.ndarray  # of each subword by frequency
    output: np.ndarray  # of each subword
    log_inner: np.ndarray  # log probability of a subword given its output
    log_share: np.ndarray  # of each output among the first subwords of words
    held: np.ndarray  # sorted hashes of frequent words
    counts: np.ndarray
    n: int
    v: int

    def log_words(self, t: Tokens, block: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """The attention model's natural log probability of every word, and how much likelier than usual its group is."""
        seen, wanted, real = _windows(t.ids, t.lengths, np.minimum(self.rank, INPUTS), self.output)
        logs = np.concatenate([log_probabilities(self.model, seen[k : k + block], wanted[k : k + block]) for k in range(0, len(seen), block)])[real]
        lift = np.exp(logs[t.first] - self.log_share[self.output[t.ids[t.first]]])
        return np.add.reduceat(logs + self.log_inner[t.ids], t.first), lift


def _sampled_windows(path: str, rank: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, lengths = _unpacked_ids(batch.column(0), _id_type(path))
                windows = _windows(ids, lengths, np.minimum(rank, INPUTS), rank)
                pick = np.random.default_rng(len(ids)).permutation(len(windows[0]))[: TRAINING_WINDOWS * len(lengths) // TRAINING_DOCUMENTS + 1]
                packed = np.concatenate(windows, axis=1)[pick].astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in packed], pa.binary())], names=["window"])

    return run


def _all_windows(batches: Iterator[pa.RecordBatch], path: str, rank: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(seen, rank of the subwords to predict, real) for some texts at a time."""
    for whole in batches:
        for k in range(0, whole.num_rows, 256):
            yield _windows(*_unpacked_ids(whole.column(0).slice(k, 256), _id_type(path)), np.minimum(rank, INPUTS), rank)


def topic_counts(texts: DataFrame, path: str, rank: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(centres of the topics, counts of subwords by topic) over all texts, whose windows join the nearest of the given centres."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((TOPICS, OUTPUTS + len(rank)))
        for seen, wanted, real in _all_windows(batches, path, rank):
            use = _use(seen)
            topic = (use @ centres.T).argmax(axis=1)
            sums[:, :OUTPUTS] += np.eye(TOPICS)[topic].T @ use
            sums[:, OUTPUTS:] += np.bincount((topic[:, None] * len(rank) + wanted)[real], minlength=TOPICS * len(rank)).reshape(TOPICS, -1)
        topic, key = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(topic.astype(np.int32)), pa.array(key.astype(np.int32)), pa.array(sums[topic, key])], names=["topic", "key", "n"])

    rows = texts.mapInArrow(run, "topic int, key int, n double").groupBy("topic", "key").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros((TOPICS, OUTPUTS + len(rank)))
    sums[rows["topic"], rows["key"]] = rows["n"]
    return _centres(sums[:, :OUTPUTS]), sums[:, OUTPUTS:]


def trained_on_all(texts: DataFrame, path: str, rank: np.ndarray, by_rank: np.ndarray, model: Attention, rate: float = 0.002) -> Attention:
    """The model after every task has trained a copy on all windows of its texts; copies count by their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, n = Learner(model), 0
        for seen, wanted, real in _all_windows(batches, path, rank):
            learner.learn(seen, by_rank[wanted], real.astype(np.float32), rate)
            n += len(seen)
        if n:
            weights = np.concatenate([x.ravel() for x in learner.model]).astype(np.float64)
            columns = [np.arange(len(weights), dtype=np.int32), weights * n, np.full(len(weights), n)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["place", "weight", "n"])

    rows = texts.mapInArrow(run, "place int, weight double, n long").groupBy("place").agg((F.sum("weight") / F.sum("n")).alias("weight")).toPandas()
    if rows.empty:
        return model
    weights = rows.sort_values("place")["weight"].to_numpy(dtype=np.float32)
    return unpacked(weights, model)


def score_texts(docs: DataFrame, held_out: Column, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every text.

    Tokens are words in lower case and one end per text; null counts as empty.
    The model and all counts come from all texts that are not held out: a first
    model learns from a sample, and every task then trains it on its own texts.
    ``base_score`` is the add-one unigram model, ``score`` the attention
    model, both log10 probabilities of the whole text. Repeated rows and rows
    without an id are scored like any other; a null ``held_out`` counts as false.

    Counts of the HELD_WORDS most frequent words go to every task; the others
    are looked up by a join, so the vocabulary may grow without bound.
    """
    path = os.fspath(tokenizer_file)
    text = F.coalesce(text_col, F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text.alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    part = F.pmod(F.xxhash64("text"), F.lit(ROUNDS)).cast("int").alias("part")
    learned = docs.filter(~F.col("held_out")).select("id", part, "text")
    cut = saved(learned.mapInArrow(_cut(path), f"kind int, id {id_type}, part int, ids binary, key long, n long"), "text-subwords")
    known = cut.filter("kind = -1").select("id", "part", "ids")
    counts = saved(cut.filter("kind >= 0").groupBy("kind", "key").agg(F.sum("n").alias("n")), "word-counts")
    vocabulary = counts.filter("kind = 0").select("key", "n")
    n, v = (int(x or 0) for x in vocabulary.agg(F.sum("n"), F.count("*")).first())

    inner = np.full(_tokenizer(path).get_vocab_size(), 0.5)
    opening = np.zeros(len(inner))
    for kind, key, count in counts.filter("kind > 0").toPandas().itertuples(index=False):
        (inner if kind == 1 else opening)[key] += count
    rank = np.empty(len(inner), dtype=np.int64)
    rank[np.argsort(-inner, kind="stable")] = np.arange(len(inner))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS).select("ids")
    packed = sample.mapInArrow(_sampled_windows(path, rank), "window binary").toPandas()["window"].sort_values()
    rows = np.frombuffer(b"".join(packed), dtype=np.int32).reshape(-1, 4 * HALF).astype(np.int64)
    seen, wanted, real = rows[:, : 2 * HALF], rows[:, 2 * HALF : 3 * HALF], rows[:, 3 * HALF :].astype(np.float32)
    by_rank, texts = np.minimum(np.arange(len(rank)), OUTPUTS), known.select("ids")
    if len(rows):
        centres, _ = topic_counts(texts, path, rank, first_topics(seen))
        by_rank = topic_outputs(topic_counts(texts, path, rank, centres)[1])
    model, output = train(seen, by_rank[wanted], real), by_rank[rank]
    for part in range(ROUNDS):
        model = trained_on_all(known.filter(F.col("part") == part).select("ids"), path, rank, by_rank, model)
    log_inner = np.log(inner / np.bincount(output, inner)[output])
    log_share = np.log(np.maximum(np.bincount(output, opening, minlength=OUTPUTS + TOPICS + 1), 0.5) / max(opening.sum(), 1))

    spread = vocabulary.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(HELD_WORDS).toPandas()
    fits = spread["n"][spread["words"].cumsum() <= HELD_WORDS]
    least = int(fits.min()) if len(fits) else 2**62
    held = vocabulary.filter(F.col("n") >= least).toPandas()
    hashes = held["key"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    scorer = Scorer(model, rank, output, log_inner, log_share, hashes[order], held["n"].to_numpy(dtype=np.int64)[order], n, v)
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s, subwords = shared.value, _subwords(path)
        row_id = TaskContext.get().partitionId() << 40
        for whole in batches:
            for k in range(0, whole.num_rows, 256):
                batch = whole.slice(k, 256)
                t = _tokens(batch.column(2), subwords)
                log_p, lift = s.log_words(t)
                at = np.minimum(np.searchsorted(s.held, t.distinct), max(len(s.held) - 1, 0))
                is_held = s.held[at] == t.distinct if len(s.held) else np.zeros(len(t.distinct), bool)
                count = np.where(is_held, s.counts[at], 0)[t.word] if len(s.held) else np.zeros(len(t.word))
                found = is_held[t.word]
                total = lambda x: np.bincount(t.row, x, minlength=batch.num_rows)
                mixed = np.log10((count * lift + s.v * np.exp(log_p)) / (s.n + s.v)) if s.n else log_p / np.log(10)
                rare = np.flatnonzero(~found)
                places = np.concatenate([[0], np.cumsum(np.bincount(t.row[rare], minlength=batch.num_rows))]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(places, pa.array(x)) for x in (t.distinct[t.word[rare]].view(np.int64), log_p[rare], lift[rare])]
                columns = [pa.array(row_id + np.arange(batch.num_rows)), batch.column(0), batch.column(1)]
                sums = [total(None).astype(np.int64), total(found).astype(np.int64), total(np.log10(count + 1) * found), total(np.where(found, mixed, 0))]
                row_id += batch.num_rows
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, sums), *lists], names=names)

    names = ["row", "id", "held_out", "n_tokens", "n_known", "base", "score", "rare", "rare_p", "lift"]
    schema = f"row long, id {id_type}, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>, rare_p array<double>, lift array<double>"
    scored = saved(docs.mapInArrow(run, schema), "text-scores")
    lookups = scored.select("row", F.inline(F.arrays_zip("rare", "rare_p", "lift"))).join(vocabulary.filter(F.col("n") < least), F.col("rare") == F.col("key"), "left")
    count = F.coalesce("n", F.lit(0))
    # For words never seen, the prior may be too small for a double: its logarithm is used as it is.
    prior = (F.lit(float(np.log(max(v, 1)))) + F.col("rare_p")) / float(np.log(10))
    word_score = F.when(count > 0, F.log10(count * F.col("lift") + F.lit(float(v)) * F.exp("rare_p"))).otherwise(prior) - float(np.log10(max(n + v, 1)))
    looked_up = lookups.groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(count + 1.0)).alias("more_base"), F.sum(word_score).alias("more_score")
    )
    both = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.join(looked_up, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        both("n_known", "more_known").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (both("base", "more_base") - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        both("score", "more_score").alias("score"),
    )
