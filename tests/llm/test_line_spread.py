import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from aerostat.llm.line_spread import remove_boilerplate
from tests.llm.texts import prose, table, with_odd_rows


def test_lines_on_many_sites_go_but_for_one_copy(spark):
    texts = [f"{prose(k, 8)}\nAll rights reserved  by us\nshort line" + ("\nseen on nine sites only" if k < 9 else "") for k in range(12)]
    docs = with_odd_rows(spark, table(spark, texts, sources=[f"s{k}" for k in range(12)])).withColumn("n_removed", F.lit("taken"))
    out = {r.doc_id: r for r in remove_boilerplate(docs, min_sites=10).collect() if r.doc_id is not None}
    assert "All rights" in out[0].text and out[0]["n_removed_"] == 0
    for k in range(1, 12):
        assert "All rights" not in out[k].text and "short line" in out[k].text and out[k]["n_removed_"] == 1
        assert ("nine sites" in out[k].text) == (k < 9)
    assert out[900].text is None and out[901].text == ""
    assert remove_boilerplate(docs).count() == docs.count()


def test_short_lines_need_more_sites(spark):
    texts = [f"{prose(k, 8)}\n}}\nMain-menu" + ("\nAll rights reserved.\nLes." if k < 20 else "") for k in range(165)]
    out = {r.doc_id: r.text.split("\n")[1:] for r in remove_boilerplate(table(spark, texts, sources=[f"s{k}" for k in range(165)])).collect()}
    assert out[0] == ["}", "Main-menu", "All rights reserved.", "Les."]
    assert all(out[k] == (["}", "Les."] if k < 20 else ["}"]) for k in range(1, 165))


def _counted_one_by_one(rows, min_sites, min_words):
    """Every text without its boilerplate, from the set of sites of every line."""
    key = lambda line: " ".join(line.lower().split())
    sites, first = defaultdict(set), {}
    for doc, text, source in rows:
        for line in text.split("\n"):
            sites[key(line)].add(source)
            first[key(line)] = min(doc, first.get(key(line), doc))

    def stays(doc, line):
        words = len(line.split())
        short = words < min_words
        if not words or (short and not any(c.isalpha() for c in line)) or first[key(line)] == doc:
            return True
        return len(sites[key(line)]) < (math.ceil(min_sites * (min_words / words) ** 2) if short else min_sites)

    return {doc: "\n".join(line for line in text.split("\n") if stays(doc, line)) for doc, text, _ in rows}


def test_as_counted_one_by_one(spark):
    rng = random.Random(4)
    lines = [prose(k, 1 + k % 7) for k in range(120)] + ["", "} )", "- 1 - 2 3 4", "* * *"]
    common = [1 / (1 + k) for k in range(len(lines))]
    rng.shuffle(lines)
    texts = ["\n".join(rng.choice([str.upper, str, "  {} ".format])(x) for x in rng.choices(lines, common, k=rng.randrange(1, 12))) for _ in range(400)]
    docs = table(spark, texts, sources=[None, *(f"s{k}" for k in range(40))])
    want = _counted_one_by_one([(r.doc_id, r.text, r.source) for r in docs.collect()], 12, 4)
    got = {r.doc_id: r.text for r in remove_boilerplate(docs, min_sites=12).collect()}
    assert got == want and want != dict(enumerate(texts))


def test_one_busy_site_is_no_spread(spark):
    docs = table(spark, ["the very same line again"] * 50, sources=["one"])
    assert {r.n_removed for r in remove_boilerplate(docs).collect()} == {0}


def test_empty_table(spark):
    assert remove_boilerplate(table(spark, ["a"]).limit(0)).count() == 0
