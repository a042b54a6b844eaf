"""Delay reports: null as zero, null airport as a group, Python rounding, order."""

import json

from aerostat.operators import delays
from aerostat.schemas import LANDED_VIEW

# Landed state rows made up for the test: (dep_icao, dep_delayed).
LANDED_DELAYS = [("LFPG", 10), ("LFPG", 20), ("LFPG", None), (None, 4), ("LFPO", 1)] + [("LFPO", None)] * 7 + [
    ("KJFK", None), ("KJFK", None), ("EGLL", -3)]


def _landed(spark, rows):
    data = [(f"F{i}", "AFR", dep, "X", 60, d) for i, (dep, d) in enumerate(rows)]
    return spark.createDataFrame(
        data, "flight_icao string, airline_icao string, dep_icao string, arr_icao string, duration bigint, "
              "dep_delayed bigint").select(*LANDED_VIEW)


def test_report_order_and_values(spark):
    got = [tuple(r) for r in delays.airports_delay_report(_landed(spark, LANDED_DELAYS)).collect()]
    assert got == [("LFPG", 10.0), (None, 4.0), ("LFPO", 0.12), ("KJFK", 0.0), ("EGLL", -3.0)]


def test_report_json(spark):
    rep = delays.airports_delay_report(_landed(spark, LANDED_DELAYS))
    text = delays.airports_delay_json(rep).first()[0]
    assert text == '{"LFPG":10.0,"null":4.0,"LFPO":0.12,"KJFK":0.0,"EGLL":-3.0}'
    assert list(json.loads(text)) == ["LFPG", "null", "LFPO", "KJFK", "EGLL"]


def test_ties_break_by_airport_null_last(spark):
    rows = [("B", 1), ("A", 1), (None, 1), ("C", 2)]
    got = [r.dep_icao for r in delays.airports_delay_report(_landed(spark, rows)).collect()]
    assert got == ["C", "A", "B", None]


def test_overall_mean_weights_flights(spark):
    r = delays.mean_delay_report(_landed(spark, LANDED_DELAYS)).first()
    assert r.mean_delay == 2.13  # 32 / 15
    assert r.json == '{"Retard moyen d\'airfrance":2.13}'
    s = delays.delay_summary(_landed(spark, LANDED_DELAYS)).first()
    assert (s.total, s.flights) == (32, 15)


def test_no_landed_rows(spark):
    empty = _landed(spark, [])
    r = delays.mean_delay_report(empty).first()
    assert r.mean_delay is None and r.json == '{"Retard moyen d\'airfrance":null}'
    assert delays.airports_delay_json(delays.airports_delay_report(empty)).first()[0] == "{}"
    assert delays.delay_summary(empty).first().total == 0


def test_totals_add_over_disjoint_subsets(spark):
    a, b = _landed(spark, LANDED_DELAYS[:6]), _landed(spark, LANDED_DELAYS[6:])
    whole = {r.dep_icao: (r.total_delay, r.flights) for r in delays.airport_delay_totals(_landed(spark, LANDED_DELAYS)).collect()}
    parts = {}
    for part in (a, b):
        for r in delays.airport_delay_totals(part).collect():
            t, n = parts.get(r.dep_icao, (0, 0))
            parts[r.dep_icao] = (t + r.total_delay, n + r.flights)
    assert parts == whole
