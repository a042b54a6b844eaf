"""Failed requests are sent again until they are answered, and no others (no network in tests)."""

import os
from collections import Counter

import pytest

from aerostat.operators import store
from aerostat.sources import retry
from aerostat.sources.fetch import fetch_responses
from aerostat.sources.retry import Retries, fetch_until_answered

# Made-up provider: what each station's attempts give, the last one for good.
ANSWERS = {"GOOD": [200], "SLOW": [None, 503, 200], "BUSY": [429], "DOWN": [None], "GONE": [404], "ONCE": [500, 404]}


def _provider(calls):
    """A transport that writes each call to a file, as it runs in other processes."""

    def call(url, headers, params):
        station = url.rsplit("/", 1)[-1]
        with open(f"{calls}/{station}", "a+") as f:
            f.write("x")
            f.seek(0)
            n = len(f.read())
        status = ANSWERS[station][min(n, len(ANSWERS[station])) - 1]
        if status is None:
            raise ConnectionError("unreachable")
        return status, f"{station} {n}"

    return call


def _calls(folder):
    return {name: os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder)}


def test_each_request_is_sent_until_it_is_answered(spark, scratch):
    calls, log = f"{scratch}/calls", f"{scratch}/log"
    os.mkdir(calls)
    rows = [(1, s, f"https://example.invalid/{s}") for s in ANSWERS]
    requests = spark.createDataFrame(rows + rows[:2], "poll_id bigint, station string, url string")
    fetch, waits = (lambda asked: fetch_responses(asked, transport=_provider(calls))), []
    key = ["poll_id", "station"]
    got = fetch_until_answered(requests.where("station <> 'GONE'"), key, log, fetch, Retries(3, 60), waits.append)
    got = {r.station: (r.attempts, r.answered, r.http_status, r.body) for r in got.collect()}
    assert got == {"GOOD": (1, True, 200, "GOOD 1"), "SLOW": (3, True, 200, "SLOW 3"), "BUSY": (3, False, 429, "BUSY 3"),
                   "DOWN": (3, False, None, None), "ONCE": (2, True, 404, "ONCE 2")}
    assert waits[0] == 0 and 40 < waits[1] <= 60 < 80 < waits[2] <= 180
    again = fetch_until_answered(requests, key, log, fetch, Retries(3, 60), waits.append)
    assert again.count() == len(ANSWERS)
    assert _calls(calls) == {"GOOD": 1, "SLOW": 3, "BUSY": 3, "DOWN": 3, "GONE": 1, "ONCE": 2}
    attempts = spark.read.parquet(*[path for _, path in store.complete_versions(spark, log)])
    assert Counter(r.station for r in attempts.collect()) == _calls(calls)


def test_a_round_that_stops_is_sent_again(spark, scratch):
    requests = spark.createDataFrame([(1, "u")], "poll_id bigint, url string")

    def stop(asked):
        raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        fetch_until_answered(requests, ["poll_id"], scratch, stop)
    got = fetch_until_answered(requests, ["poll_id"], scratch, lambda asked: asked.selectExpr("*", "200 AS http_status", "'made up' AS body"))
    assert [tuple(r) for r in got.collect()] == [(1, 1, True, 200, "made up")]
    assert fetch_until_answered(requests.limit(0), ["poll_id"], f"{scratch}/none", stop).count() == 0
    assert retry.outcomes(spark, f"{scratch}/none", ["poll_id"]) is None
