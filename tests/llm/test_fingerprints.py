from hypothesis import given, settings
from hypothesis import strategies as st

from aerostat.llm.fingerprints import PrefixHashes, common_extension, fingerprint, likeness, same_span, with_fingerprint
from tests.llm.texts import prose, table, with_odd_rows

LETTERS = st.text("abé", max_size=40)


@settings(max_examples=300, deadline=None)
@given(LETTERS, LETTERS, st.integers(0, 40), st.integers(0, 40), st.integers(0, 40))
def test_spans_and_extensions_equal_those_of_the_texts(a, b, i, j, size):
    x, y = PrefixHashes(a), PrefixHashes(b)
    if i + size <= len(a) and j + size <= len(b):
        assert same_span(x, i, y, j, size) == (a[i : i + size] == b[j : j + size])
    if i <= len(a) and j <= len(b):
        k = common_extension(x, i, y, j)
        assert a[i : i + k] == b[j : j + k]
        assert i + k == len(a) or j + k == len(b) or a[i + k] != b[j + k]


def test_likeness_follows_shared_text():
    text, other = prose(1, 400), prose(2, 400)
    half = text[: len(text) // 2] + other[len(text) // 2 :]
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert likeness(fingerprint(text), fingerprint(other)) < 0.1 < likeness(fingerprint(text), fingerprint(half)) < 0.7


def test_every_row_has_a_fingerprint(spark):
    docs = with_odd_rows(spark, table(spark, ["a", "b" * 100_000]))
    found = [r[0] for r in docs.select(with_fingerprint("text")).collect()]
    assert len(found) == docs.count() and None not in found
