"""Token alignment against a version that follows both tokenizers byte by byte."""

import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from aerostat.llm.token_alignment import align, gallop
from tests.llm.texts import prose, table, with_odd_rows

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
ODD = ["a  b\n\n c\t\n", "don't <|endoftext|> <s>", "▁bar", "ﬁ ½ é 漢字 🎉", "\x00 \x1c x", "A" * 3000, "   ", "1234567 --- ...", " lead and trail  "]


def _owners(sizes):
    return [k for k, n in enumerate(sizes) for _ in range(n)]


def _aligned(text, a_model, b_model):
    """Groups and links of one text; the token of every byte tells which tokens overlap."""
    if not text:
        return "", [], 0, 0
    a = a_model.encode(" " + text, add_special_tokens=False)
    b = b_model.encode(text)
    pieces = [b_model.id_to_piece(k).replace("▁", " ").encode() if not b_model.is_byte(k) else b"?" for k in b]
    if b_model.decode(b) != text or sum(map(len, pieces)) != len(text.encode()) + 1:
        return "", [], 0, 0
    links = sorted(set(zip(_owners([len(t) for t in a.tokens]), _owners(map(len, pieces)), strict=True)))
    groups = []
    for k, (i, j) in enumerate(links):
        if not k or (links[k - 1][0] != i and links[k - 1][1] != j):
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = a.ids[i], b[j]
    written = ";".join("|".join(",".join(map(str, side.values())) for side in g) for g in groups)
    return written, [(a.ids[i], b[j]) for i, j in links], len(a.ids), len(b)


def test_every_row_as_byte_by_byte(spark):
    a_model, b_model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    docs = with_odd_rows(spark, table(spark, ODD + [prose(k, 40 * k) for k in range(25)])).repartition(3)
    texts = {(r.doc_id, r.text): _aligned(r.text, a_model, b_model) for r in docs.collect()}
    documents = Counter(p for r in docs.collect() for p in set(texts[r.doc_id, r.text][1]))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    want = []
    for r in docs.collect():
        groups, links, n_a, n_b = texts[r.doc_id, r.text]
        best = sum(documents[p] == most[p[0]] for p in links)
        want.append((r.doc_id, n_a, n_b, groups.count(";") + (groups != ""), len(links), best, sum(documents[p] for p in links), groups))
    got = [tuple(r) for r in align(docs, *FILES).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert align(docs.limit(0), *FILES).count() == 0


def test_galloping_search():
    rng = np.random.default_rng(1)
    for size in (1, 2, 50, 20_000):
        ends = np.cumsum(rng.integers(1, 9, size))
        values = np.unique(rng.integers(0, ends[-1] + 1, size))
        assert (gallop(values, ends) == np.searchsorted(ends, values)).all()
