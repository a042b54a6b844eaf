"""Build small schedule and weather tables for tests, shaped like the feeds."""

from __future__ import annotations

import datetime as dt
import json

from aerostat.schemas import SCHEDULE_RECORD_FIELDS

ABSENT = object()
_TYPES = {"duration": "bigint", "dep_delayed": "bigint", "arr_delayed": "bigint",
          "dep_time_utc": "timestamp", "arr_time_utc": "timestamp"}
SCHEDULE_DDL = ", ".join(
    ["poll_id bigint", "pos bigint", "fetched_at timestamp", "landed_at timestamp"]
    + [f"{f} {_TYPES.get(f, 'string')}" for f in SCHEDULE_RECORD_FIELDS]
    + ["raw string"]
)
METAR_DDL = ("report_id bigint, poll_id bigint, station string, fetched_at timestamp, landed_at timestamp, "
             "http_status bigint, body string")
START = dt.datetime(2026, 3, 1)


def poll_time(poll_id: int, hours_per_poll: int = 1) -> dt.datetime:
    return START + dt.timedelta(hours=poll_id * hours_per_poll)


def schedule_row(poll_id: int, pos: int, fields: dict, hours_per_poll: int = 1, late_hours: int = 0) -> tuple:
    """One schedule record; fields set to ABSENT are left out of raw."""
    present = {k: v for k, v in fields.items() if v is not ABSENT}
    raw = {}
    for k, v in present.items():
        raw[k] = v.strftime("%Y-%m-%d %H:%M") if isinstance(v, dt.datetime) else v
    fetched = poll_time(poll_id, hours_per_poll)
    typed = [present.get(f) for f in SCHEDULE_RECORD_FIELDS]
    return (poll_id, pos, fetched, fetched + dt.timedelta(hours=late_hours), *typed, json.dumps(raw))


def schedule_df(spark, rows):
    return spark.createDataFrame(rows, SCHEDULE_DDL)


def metar_df(spark, reports):
    """reports: (poll_id, station, body)."""
    rows = [(i, p, s, poll_time(p), poll_time(p), 200, b) for i, (p, s, b) in enumerate(reports)]
    return spark.createDataFrame(rows, METAR_DDL)


def weather_body(rules, wind) -> str:
    return json.dumps({"flight_rules": rules, "wind_speed": {"value": wind}})
