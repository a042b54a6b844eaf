"""From due times to the stored state in one stream, with a made-up provider (no network in tests)."""

import json
import os

from pyspark.sql import functions as F

from aerostat.operators import delays, state
from aerostat.operators.buckets import BUCKET, BucketedTable
from aerostat.schemas import STATE_KEY
from aerostat.sources.fetch import bearer, fetch_responses
from tests.flightrows import schedule_df, schedule_row, weather_body

TOKEN = "made-up-token"


def _flights(poll):
    """Made-up records: one flight moves to another airport, one becomes active, one is new in every poll."""
    return [
        {"flight_icao": "AFR1", "flight_number": "1", "status": "landed", "dep_icao": "LFPG" if poll < 2 else "LFPO", "dep_delayed": 10 * poll},
        {"flight_icao": "AFR2", "flight_number": "2", "status": "active", "dep_icao": "LFPG", "dep_delayed": None},
        {"flight_icao": f"AFR9{poll}", "flight_number": "9", "status": "landed", "dep_icao": "DOWN", "dep_delayed": 3},
    ]


def _provider(calls):
    def call(url, headers, params):
        assert headers == bearer(TOKEN)
        name = url.rsplit("/", 1)[-1]
        with open(f"{calls}/{name}", "a") as f:
            f.write("x")
        if name == "DOWN":
            raise ConnectionError("unreachable")
        if name.isdigit():
            return 200, json.dumps({"response": _flights(int(name))})
        return 200, weather_body("IFR", len(os.listdir(calls)))

    return lambda asked: fetch_responses(asked, headers=bearer(TOKEN), transport=call)


def test_a_merge_writes_only_the_buckets_it_touches(spark, scratch):
    rows = [schedule_row(p, i, {"flight_icao": f"AFR{i}", "flight_number": str(i), "status": "landed", "dep_delayed": p}) for p in (1, 2) for i in range(60)]
    first, second = (state.fold_records(schedule_df(spark, part)) for part in (rows[:60], rows[60:62]))
    table = BucketedTable(spark, scratch, STATE_KEY, buckets=16)
    table.merge(first, 0, state.combine_states)
    before = table.folders()
    merged = table.merge(second, 1, state.combine_states)
    again = table.merge(second, 1, state.combine_states)
    assert merged.rows_before == again.rows_before == 60
    changed = {b for b, place in table.folders().items() if place != before[b]}
    assert 1 <= len(changed) <= 2 and len(before) > 8
    assert merged.after.count() == merged.before.count() and BUCKET not in merged.after.columns
    want = state.fold_records(schedule_df(spark, rows[:62]))
    assert sorted(map(str, table.read().select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_changes_after_each_poll_add_up_to_the_report(spark):
    rows = [schedule_row(p, i, f) for p in range(4) for i, f in enumerate(_flights(p))]
    records = schedule_df(spark, rows + rows[:3])
    changes = delays.airport_delay_changes(records).collect()
    for poll in range(4):
        latest = {}
        for r in sorted((r for r in changes if r.poll_id <= poll), key=lambda r: r.poll_id):
            latest[r.dep_icao] = r
        shown = {(a, r.mean_delay) for a, r in latest.items() if r.flights}
        assert shown == {tuple(r) for r in delays.airports_delay_report(state.landed_state(records.where(F.col("poll_id") <= poll))).collect()}
    moved = [tuple(r) for r in changes if r.dep_icao == "LFPG" and r.flights == 0]
    assert moved == [(2, "LFPG", 0, 0, None)]
