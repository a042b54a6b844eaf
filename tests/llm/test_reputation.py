"""URL rules against a plain version, and hosts judged by the outcomes of known pages."""

from pyspark.sql import functions as F

from aerostat.llm.queries import URL_RULES
from aerostat.llm.reputation import domain_and_suffix, judge, reputations

HOSTS = ["a.example.org", "Example.ORG", "example.organic", "myexample.org", "x.com", "com", "a.b.net", "user@x.com:80", ""]
PATHS = ["", "/", "/es/1", "/en/12?x=/de/", "/en/2#top", "/de/", "/fr/x", "?q=/es/", "#/es/"]


def _split(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end], rest[end:]
    return "".join(c.lower() if c < "\x80" else c for c in host), path.split("?")[0].split("#")[0]


def _rule(host, path):
    fits = [r for r in URL_RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return max(fits, key=len, default=None)


def test_rules_decide_before_reputation(spark):
    urls = [f"https://{h}{p}" for h in HOSTS for p in PATHS] + [None, "", "no host", "http://É.Org/a://b", "a\nb://x.org/\n?y"]
    pages = spark.createDataFrame([(k, u, "kept") for k, u in enumerate(urls + urls[:3])], "page_id long, url string, HOST string")
    rows = judge(pages, URL_RULES).collect()
    assert len(rows) == len(urls) + 3
    for row in rows:
        host, path = _split(row.url)
        assert (row.host, row.path, row.rule) == (host, path, _rule(host, path))
        assert row.verdict == ("allow" if URL_RULES[row.rule] else "block") if row.rule else row.verdict in ("allow", "block")


def test_registered_domains(spark):
    hosts = {
        "a.b.example.com": ("example.com", "com"), "www.x.co.uk": ("x.co.uk", "co.uk"), "co.uk": ("co.uk", "uk"), "x.de": ("x.de", "de"),
        "me@x.com:80": ("x.com", "com"), "x.com.": ("x.com", "com"), "10.0.0.1:80": ("10.0.0.1", ""), "localhost": ("localhost", "localhost"), "": ("", ""),
    }
    out = spark.createDataFrame([(h,) for h in hosts], "h string").select("h", *domain_and_suffix(F.col("h"))).collect()
    assert {r[0]: (r[1], r[2]) for r in out} == hosts


def test_few_known_pages_follow_the_domain(spark):
    """Made-up outcomes: bad.com and all its hosts are bad, the ten others good."""
    known = [("www.bad.com", False)] * 60 + [(f"h{k}.bad.com", False) for k in range(8)] + [(f"www.good{k}.com", True) for k in range(10) for _ in range(20)]
    asked = [("new.bad.com", None), ("new.good1.com", None), ("www.other.net", None), ("once.good2.com", False), ("", None)]
    out = {r.host: r for r in reputations(spark.createDataFrame(known + asked, "host string, good boolean")).collect()}
    assert len(out) == 1 + 8 + 10 + 5
    assert out["www.bad.com"].share < 0.1 and out["new.bad.com"].share < 0.3 < 0.7 < out["new.good1.com"].share
    assert 0.5 < out["www.other.net"].share < 0.95
    assert out["once.good2.com"].share < out["new.good1.com"].share
    assert out["www.bad.com"].weight > out["new.bad.com"].weight
    nothing = reputations(spark.createDataFrame(asked[:3], "host string, good boolean")).collect()
    assert all(abs(r.share - 0.5) < 1e-9 for r in nothing)
    assert reputations(spark.createDataFrame([], "host string, good boolean")).count() == 0
