import re

from hypothesis import given, settings
from hypothesis import strategies as st

from aerostat.llm.personal_data import _DISGUISED, _MAYBE_DISGUISED, find_spans, personal_data
from tests.llm.texts import table, with_odd_rows

# All addresses and numbers here are made up for the tests.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    figures = lambda m: re.sub(r"[^0-9]", "", m.group())
    return {
        "email": [m.span() for m in EMAIL.finditer(text)],
        "ip": [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))],
        "card": [m.span() for m in CARD.finditer(text) if 13 <= len(figures(m)) <= 19 and luhn(figures(m))],
        "phone": [m.span() for m in PHONE.finditer(text) if 9 <= len(figures(m)) <= 15],
    }


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b@", "@", ".", "c.de", "-", " ", "+", "(", "1", "255", "4111 1111 1111 1111", "+49 30 1234567", "10.0.0.1", "é", "at", "dot"]), max_size=14))
def test_plain_spans_equal_the_patterns(parts):
    text = "".join(parts)
    found, every = find_spans(text)
    assert found == plain(text)
    assert all(set(found[k]) <= set(every[k]) for k in found)


def test_disguised_data_maps_back_to_its_source():
    for text, kind, source in [
        ("é write to jo.doe [at] mail [dot] example [dot] com now", "email", "jo.doe [at] mail [dot] example [dot] com"),
        ("mail jо@exаmple.com!", "email", "jо@exаmple.com"),
        ("server １０.0.0.1 is up", "ip", "１０.0.0.1"),
        ("server 10[.]0[.]0[.]1 is up", "ip", "10[.]0[.]0[.]1"),
        ("server 10 dot 0 dot 0 dot 1 is up", "ip", "10 dot 0 dot 0 dot 1"),
        ("call +49 dot 30 dot 1234567 now", "phone", "+49 dot 30 dot 1234567"),
        ("ask jane @ example.com", "email", "jane @ example.com"),
        ("ask: jane at example.com", "email", "jane at example.com"),
        ("ask: a dot 1 dot 2 dot 3 (AT) example.com", "email", "a dot 1 dot 2 dot 3 (AT) example.com"),
    ]:
        plain_spans, every = find_spans(text)
        assert not plain_spans[kind] or text[slice(*plain_spans[kind][0])] != source
        assert source in [text[a:b] for a, b in every[kind]]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(["a", "jo", "@", "at", "At", "dot", ".", "[", "]", "(", ")", " ", "  ", "\n", "example", "com", "1"]), max_size=16))
def test_quick_search_misses_no_disguised_address(parts):
    text = "jo" + "".join(parts) + "example.com"
    assert _MAYBE_DISGUISED.search(text) or not _DISGUISED.search(text)


def test_prose_is_left_alone():
    assert not any(find_spans("It is available at example.com, in version 1 . 2 or 10 dot 5.")[1].values())
    assert not any(find_spans("We met at noon. The dot is on the map, at one two places.")[1].values())


def test_every_row_has_a_result(spark):
    docs = with_odd_rows(spark, table(spark, ["a@b.com", "none"]))
    assert personal_data(docs).count() == docs.count()
    assert personal_data(docs.limit(0)).count() == 0


def test_a_longer_disguised_span_stands_beside_the_plain_one():
    plain_spans, every = find_spans("é jo@mail.example [dot] com")
    assert plain_spans["email"] == [(2, 17)] and every["email"] == [(2, 17), (2, 27)]


def test_large_ids_stay_exact_beside_a_null(spark):
    ids = [2**60 + 1, 2**60 + 2, None]
    docs = spark.createDataFrame([(k, "a@b.com") for k in ids], "doc_id long, text string").coalesce(1)
    assert [r.doc_id for r in personal_data(docs).collect()] == ids
