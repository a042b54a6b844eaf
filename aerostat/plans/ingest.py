"""Ingest jobs: weather lookups, keyed upserts into flight state, and the
record-level views of what each upsert did."""

from __future__ import annotations

import datetime as dt
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.operators import records as rec
from aerostat.operators import state, store
from aerostat.operators import weather as wx
from aerostat.plans.workspace import run_folder
from aerostat.schemas import LANDED_VIEW
from aerostat.sources.feeds import typed_field
from aerostat.sources.tables import METAR_REPORTS, SCHEDULE_OBS, read_table


def _schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCHEDULE_OBS)


def _metar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, METAR_REPORTS)


def _poll_range(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.min("poll_id"), F.max("poll_id")).first()
    return int(row[0] or 0), int(row[1] or 0)


def default_cutoffs(spark: SparkSession, tables_dir: str) -> tuple[int, int]:
    """Two poll-id cutoffs, at one half and three quarters of the poll range."""
    lo, hi = _poll_range(_schedule(spark, tables_dir))
    return lo + (hi - lo) // 2, lo + 3 * (hi - lo) // 4


# -- weather ---------------------------------------------------------------

def extract_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wx.station_weather(_metar(spark, tables_dir))


def departure_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wx.departure_stations(_schedule(spark, tables_dir))


def station_requests(spark: SparkSession, tables_dir: str, base: str = wx.METAR_BASE_URL) -> DataFrame:
    return wx.station_requests(wx.departure_stations(_schedule(spark, tables_dir)), base)


def attach_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = rec.distinct_schedule_records(_schedule(spark, tables_dir).select(
        "poll_id", "pos", "flight_icao", "flight_number", "status", "dep_icao"
    ))
    return wx.attach_weather(records, wx.station_weather(_metar(spark, tables_dir)))


def insert_only_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.insert_only_weather(_schedule(spark, tables_dir), _metar(spark, tables_dir))


# -- record views ----------------------------------------------------------

def split_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = rec.distinct_schedule_records(_schedule(spark, tables_dir).select("poll_id", "pos", "status"))
    return rec.split_active(r)


def filter_carrier(spark: SparkSession, tables_dir: str, code: str = "AFR", column: str = "airline_icao") -> DataFrame:
    obs = _schedule(spark, tables_dir).select("poll_id", "pos", "airline_icao", "airline_iata", "flight_icao")
    return rec.distinct_schedule_records(rec.filter_carrier(obs, code, column))


def known_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = _schedule(spark, tables_dir).select("poll_id", "pos", "dep_icao")
    return rec.distinct_schedule_records(rec.known_departures(obs))


def parse_schedule_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays read from each record's raw JSON, with key-presence flags."""
    obs = _schedule(spark, tables_dir).select("poll_id", "pos", "raw")
    flagged = rec.presence_flags(rec.distinct_schedule_records(obs), ["dep_delayed", "arr_delayed"])
    doc = F.try_parse_json(F.col("raw"))
    return flagged.select(
        "poll_id", "pos",
        typed_field(doc, "dep_delayed", "bigint").alias("dep_delayed"), "has_dep_delayed",
        typed_field(doc, "arr_delayed", "bigint").alias("arr_delayed"), "has_arr_delayed", "extra_keys",
    )


def dedupe_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.landing_report(_schedule(spark, tables_dir).select("poll_id", "pos", "fetched_at", "landed_at"))


def match_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.match_state(_schedule(spark, tables_dir))


def upsert_poll_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.upsert_poll_metrics(_schedule(spark, tables_dir))


# -- stored state ------------------------------------------------------------

#: Folder per status in a stored state. Folder names turn an empty text into
#: null, so the status itself stays a column of the data.
STATUS_FOLDER = "status_folder"


def status_folder(status: F.Column) -> F.Column:
    return F.coalesce(F.concat(F.lit("is-"), status), F.lit("none"))


def ingest_polls(spark: SparkSession, records: DataFrame, state_root: str) -> str:
    """Merge new schedule records into the current stored state under
    ``state_root``, publish the result as the next version and return its path.

    The previous version stays readable until the new one is complete. A
    stop before completion leaves the previous version current; re-running
    with the same records is harmless, since merging is idempotent. Weather is
    attached when the state is read, so a report may land after its poll.
    """
    merged = state.fold_records(records)
    current = store.current(spark, state_root)
    if current is not None:
        old = spark.read.schema(merged.schema).parquet(current[1]).select(*merged.columns)
        merged = state.combine_states(old.unionByName(merged))
    number = 0 if current is None else current[0] + 1
    return store.write_version(merged.withColumn(STATUS_FOLDER, status_folder(F.col("status"))), state_root, number,
                               partition_by=[STATUS_FOLDER])


def ingest_in_steps(spark: SparkSession, records: DataFrame, state_root: str, steps: int) -> None:
    """Ingest all records in ``steps`` ranges of poll ids, one version each.

    After a stop, the same call goes on behind the last complete version. Polls
    may have landed since and moved the ranges, so its first step also takes
    all earlier polls again: merging a record twice changes nothing.
    """
    lo, hi = _poll_range(records)
    width = (hi - lo) // steps + 1
    first = min(store.next_version(spark, state_root), steps - 1)
    for k in range(first, steps):
        start = lo if k == first else lo + k * width
        ingest_polls(spark, records.where(F.col("poll_id").between(start, lo + (k + 1) * width - 1)), state_root)


def stored_state(spark: SparkSession, state_root: str, metar: DataFrame | None) -> DataFrame:
    """The current stored state with weather frozen at each active key's first record."""
    path = store.current_path(spark, state_root)
    if path is None:
        raise FileNotFoundError(f"no complete state under {state_root}")
    folded = spark.read.parquet(path)
    if metar is None:
        return folded
    return state.attach_first_weather(folded, state.station_weather(metar))


def ingest_flight_state(spark: SparkSession, tables_dir: str, steps: int = 1) -> DataFrame:
    """Upsert every schedule record into a new stored flight state, at once or
    in steps, with weather frozen at each active key's first record."""
    root = run_folder(spark, "flight_state")
    ingest_in_steps(spark, _schedule(spark, tables_dir), root, steps)
    return state.public_state(stored_state(spark, root, _metar(spark, tables_dir)))


def merge_polls_into_state(spark: SparkSession, tables_dir: str, cutoff: int | None = None) -> DataFrame:
    """Store the state of polls before ``cutoff``, then merge the later polls
    into it as a new version; the result equals one pass over all polls."""
    if cutoff is None:
        cutoff = default_cutoffs(spark, tables_dir)[0]
    obs = _schedule(spark, tables_dir)
    root = run_folder(spark, "flight_state")
    ingest_polls(spark, obs.where(F.col("poll_id") < F.lit(cutoff)), root)
    ingest_polls(spark, obs.where(F.col("poll_id") >= F.lit(cutoff)), root)
    return state.public_state(stored_state(spark, root, _metar(spark, tables_dir)))


def state_snapshot_diff(spark: SparkSession, tables_dir: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Keys whose stored values changed between the states at poll cutoffs
    ``a`` < ``b`` (by default half and three quarters through the polls)."""
    if a is None or b is None:
        a, b = default_cutoffs(spark, tables_dir)
    return state.state_changes(_schedule(spark, tables_dir), a, b)


def scan_stored_state(spark: SparkSession, state_root: str, status: str = "landed",
                      columns: list[str] | None = None, metar: DataFrame | None = None) -> DataFrame:
    """Read the current stored state version with a status filter and a
    column projection. The state has a folder per status, so the filter
    prunes whole folders and only the projected columns are read. With
    ``metar``, weather columns can be read too."""
    rows = stored_state(spark, state_root, metar)
    return rows.where(F.col(STATUS_FOLDER) == status_folder(F.lit(status))).select(*(columns or LANDED_VIEW))


def expire_state_versions(spark: SparkSession, tables_dir: str, keep: int = 3, in_use: tuple[int, ...] = (1,)) -> DataFrame:
    """Ingest the records day by day (UTC, by fetch time), one state version
    each, and remove old versions after every day. The newest ``keep`` stay,
    and those ``in_use``, which a reader holds from the start. One row per
    version tells its size and whether it can still be read."""
    obs = _schedule(spark, tables_dir)
    root = run_folder(spark, "daily_state")
    day = F.floor(F.unix_seconds("fetched_at") / 86400)
    days = sorted(r[0] for r in obs.select(day.alias("day")).distinct().collect())
    written = []
    with ExitStack() as readers:
        for number, day in enumerate(days, 1):
            start, end = (F.timestamp_seconds(F.lit(86400 * d)) for d in (day, day + 1))
            merged = state.fold_records(obs.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < end)))
            before = store.current_path(spark, root)
            if before is not None:
                merged = state.combine_states(spark.read.schema(merged.schema).parquet(before).unionByName(merged))
            path = store.write_version(merged, root, number)
            written.append((number, dt.date(1970, 1, 1) + dt.timedelta(days=day), spark.read.parquet(path).count()))
            if number in in_use:
                readers.enter_context(store.reading(spark, root, number))
            store.expire(spark, root, keep)
        left = {number for number, _ in store.complete_versions(spark, root)}
    rows = [(*version, version[0] in left) for version in written]
    return spark.createDataFrame(rows, "version bigint, batch_date date, state_rows bigint, readable boolean")
