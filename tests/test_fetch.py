"""Executor-side fetching with a fake transport (no network in tests)."""

import json

from pyspark.sql import functions as F

from aerostat.operators import weather
from aerostat.plans import ingest
from aerostat.sources import feeds
from aerostat.sources.fetch import bearer, fetch_responses


def fake_transport(url, headers, params):
    # Made-up provider behaviour for the test: one station errors, one fails.
    station = url.rsplit("/", 1)[-1]
    assert headers == {"Authorization": "BEARER test-token"}
    if station == "DOWN":
        raise ConnectionError("unreachable")
    if station == "JPZN":
        return 404, json.dumps({"error": "JPZN does not publish reports"})
    return 200, json.dumps({"station": station, "flight_rules": "VFR", "wind_speed": {"value": len(station)}})


def test_weather_fetch_and_parse(spark):
    stations = spark.createDataFrame([(1, "LFPG"), (1, "JPZN"), (2, "DOWN")], "poll_id bigint, dep_icao string")
    reqs = weather.station_requests(stations)
    got = fetch_responses(reqs, headers=bearer("test-token"), transport=fake_transport, partitions=2)
    assert "test-token" not in " ".join(str(v) for r in got.collect() for v in r)
    reports = got.select("poll_id", F.col("dep_icao").alias("station"), "body")
    w = {r.station: (r.flight_rules, r.wind_speed) for r in weather.station_weather(reports).collect()}
    assert w == {"LFPG": ("VFR", 4), "JPZN": (None, None), "DOWN": (None, None)}
    down = got.where("dep_icao = 'DOWN'").first()
    assert down.http_status is None and down.error.startswith("ConnectionError")


def test_fetched_envelopes_unwrap_like_saved_ones(spark):
    def schedules(url, headers, params):
        # Made-up schedule envelope.
        return 200, json.dumps({"response": [{"flight_icao": "AFR1", "status": "landed"}], "terms": "t"})

    reqs = spark.createDataFrame([(5, "https://example.invalid/schedules")], "poll_id bigint, url string")
    recs = feeds.unwrap_schedule_responses(fetch_responses(reqs, transport=schedules))
    assert [(r.poll_id, r.pos, r.flight_icao) for r in recs.collect()] == [(5, 0, "AFR1")]


def test_stored_state_scan_prunes_status(spark, tables_root, scratch):
    d = f"{tables_root}/sf0.001"
    obs, metar = spark.read.parquet(f"{d}/schedule_obs.parquet"), spark.read.parquet(f"{d}/metar_reports.parquet")
    ingest.ingest_polls(spark, obs, scratch)
    scan = ingest.scan_stored_state(spark, scratch, "landed")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(status" in plan
    want = ingest.state.landed_state(obs).select(*scan.columns)
    assert sorted(map(tuple, scan.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
