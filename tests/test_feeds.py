"""Envelope unwrapping, quarantine, saved files and writers."""

import json
import os

from pyspark.sql import functions as F

from aerostat.plans import exports
from aerostat.sources import feeds, sinks

# Response bodies made up for the test: good, empty, error, HTML and truncated.
GOOD = json.dumps({"request": {"method": "schedules"}, "response": [
    {"flight_icao": "AFR1", "status": "active", "duration": 60, "dep_delayed": None, "dep_time_utc": "2026-03-01 10:05"},
    {"status": "landed", "flight_icao": 7, "duration": "60", "remarks": "x"},
], "terms": "t"})
BODIES = [
    (1, 200, GOOD),
    (2, 200, '{"response": []}'),
    (3, 200, '{"error": "rate limited"}'),
    (4, 503, "<html>busy</html>"),
    (5, 200, GOOD[:40]),
    (6, 200, None),
    (1, 200, GOOD),  # redelivered copy
]


def _responses(spark):
    return spark.createDataFrame(
        [(10 + i, p, s, b) for i, (p, s, b) in enumerate(BODIES)],
        "response_id bigint, poll_id bigint, http_status bigint, body string")


def test_unwrap_in_feed_order_with_types(spark):
    recs = feeds.unwrap_schedule_responses(_responses(spark)).orderBy("poll_id", "pos").collect()
    assert [(r.poll_id, r.pos) for r in recs] == [(1, 0), (1, 1)]
    first, second = recs
    assert first.flight_icao == "AFR1" and first.duration == 60 and first.dep_delayed is None
    assert str(first.dep_time_utc) == "2026-03-01 10:05:00"
    assert second.flight_icao is None and second.duration is None  # wrong JSON types
    assert json.loads(first.raw) == json.loads(GOOD)["response"][0]
    assert list(json.loads(second.raw)) == ["status", "flight_icao", "duration", "remarks"]


def test_quarantine_is_disjoint_and_complete(spark):
    bad = {r.poll_id: r.reason for r in feeds.quarantine_responses(_responses(spark)).collect()}
    assert bad == {3: "no_records", 4: "not_json", 5: "not_json", 6: "not_json"}
    unwrapped = {r.poll_id for r in feeds.unwrap(_responses(spark), "response").collect()}
    assert unwrapped.isdisjoint(bad) and unwrapped | set(bad) | {2} == {1, 2, 3, 4, 5, 6}


def test_saved_array_and_envelope_files_agree(spark, scratch):
    records = json.loads(GOOD)["response"]
    for form, doc in [("array", records), ("envelope", {"response": records, "terms": "t"})]:
        d = os.path.join(scratch, f"poll_id=1/form={form}")
        os.makedirs(d)
        with open(os.path.join(d, "part.json"), "w") as fh:
            json.dump(doc, fh, indent=2)
    recs = exports.load_schedule_files(spark, scratch)
    by_form = {}
    for r in recs.select("form", "pos", "flight_icao", "status").collect():
        by_form.setdefault(r.form, []).append((r.pos, r.flight_icao, r.status))
    assert sorted(by_form["array"]) == sorted(by_form["envelope"]) == [(0, "AFR1", "active"), (1, None, "landed")]


def test_raw_record_lines_round_trip(spark, scratch):
    recs = feeds.unwrap(feeds.distinct_responses(_responses(spark)), "response").select(
        "poll_id", "pos", F.col("raw").alias("record"))
    out = os.path.join(scratch, "lines")
    sinks.write_raw_records(recs, out)
    back = sinks.read_raw_records(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, recs.collect()))


def test_csv_keeps_empty_and_number_like_strings(spark, scratch):
    rows = spark.createDataFrame([("1", "", None, "007", 'say "hi", ok')], "a string, b string, c string, d string, e string")
    out = os.path.join(scratch, "csv")
    sinks.write_csv(rows, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "a,b,c,d,e"
    assert tuple(sinks.read_csv(spark, out, rows.schema).first()) == ("1", "", None, "007", 'say "hi", ok')


def test_json_lines_keep_nulls(spark, scratch):
    rows = spark.createDataFrame([(1, None, 2.5)], "poll_id bigint, airline_iata string, lat double")
    out = os.path.join(scratch, "jl")
    sinks.write_json_lines(rows, out)
    lines = [ln for f in sorted(os.listdir(out)) if f.endswith(".json")
             for ln in open(os.path.join(out, f)).read().splitlines() if ln.strip()]
    assert [json.loads(ln) for ln in lines] == [{"poll_id": 1, "airline_iata": None, "lat": 2.5}]


def test_append_log_doubles_on_replay(spark, scratch):
    rows = spark.createDataFrame([(1, 0), (1, 0)], "poll_id bigint, pos bigint")
    log = os.path.join(scratch, "log")
    sinks.append_records(rows, log)
    sinks.append_records(rows, log)
    assert spark.read.parquet(log).count() == 4
