"""Feed unwrapping, quarantine and exports of schedule, position and airline records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.operators import airlines, geo
from aerostat.plans.workspace import run_folder
from aerostat.schemas import AIRLINE_FIELDS
from aerostat.sources import feeds, sinks
from aerostat.sources.tables import (
    AIRLINE_CATALOG,
    LIVE_FLIGHTS,
    POSITION_OBS,
    SCHEDULE_RESPONSES,
    read_table,
)

_UNWRAP_COLUMNS = [
    "poll_id", "pos", "airline_icao", "flight_icao", "flight_number", "status",
    "dep_icao", "arr_icao", "duration", "dep_delayed", "arr_delayed", "raw",
]


def unwrap_schedule_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed schedule records of every usable raw response, in feed order."""
    recs = feeds.unwrap_schedule_responses(read_table(spark, tables_dir, SCHEDULE_RESPONSES))
    return recs.select(*_UNWRAP_COLUMNS)


def quarantine_bad_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write unusable responses with their reason, and return them."""
    bad = feeds.quarantine_responses(read_table(spark, tables_dir, SCHEDULE_RESPONSES))
    out = run_folder(spark, "quarantine")
    bad.write.parquet(out)
    return spark.read.schema(bad.schema).parquet(out)


def schedules_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every usable response's records as JSON Lines, one object per
    record with the record embedded unchanged, and read the folder back."""
    recs = feeds.unwrap(feeds.distinct_responses(read_table(spark, tables_dir, SCHEDULE_RESPONSES)), "response")
    out = run_folder(spark, "schedules_export")
    sinks.write_raw_records(recs.select("poll_id", "pos", F.col("raw").alias("record")), out)
    return sinks.read_raw_records(spark, out)


def positions_export(spark: SparkSession, tables_dir: str, code: str | None = "AF") -> DataFrame:
    """Write one carrier's positions (by IATA code; None for all carriers) as
    JSON Lines with every column and nulls kept, and read the folder back."""
    pos = geo.distinct_positions(read_table(spark, tables_dir, POSITION_OBS))
    if code is not None:
        pos = pos.where(F.col("airline_iata") == F.lit(code))
    out = run_folder(spark, "positions_export")
    sinks.write_json_lines(pos, out)
    back = sinks.read_json_lines(spark, out, pos.schema)
    return back.select("poll_id", "pos", "airline_iata", "lat", "lng")


def airline_profile_export(spark: SparkSession, tables_dir: str, name: str = "Air France") -> DataFrame:
    """First catalog airline named exactly ``name``, exported as a JSON object
    file and a one-row CSV (fields in catalog order, nulls kept)."""
    best = airlines.first_airline_named(read_table(spark, tables_dir, AIRLINE_CATALOG), name)
    out = run_folder(spark, "airline_profile")
    best = best.select("pos", *AIRLINE_FIELDS)
    # At most one row, so a single output file.
    sinks.write_json_lines(best.select(*AIRLINE_FIELDS).coalesce(1), f"{out}/json")
    sinks.write_csv(best.select(*AIRLINE_FIELDS).coalesce(1), f"{out}/csv")
    return best


def live_flights_for_airline(spark: SparkSession, tables_dir: str, name: str = "American Airlines") -> DataFrame:
    flights = read_table(spark, tables_dir, LIVE_FLIGHTS).dropDuplicates(["poll_id", "pos"])
    kept = airlines.live_flights_for_airline(flights, name)
    return kept.select(
        "poll_id", "pos", "flight_status", F.col("airline.name").alias("airline_name"),
        F.col("flight.icao").alias("flight_icao"),
    )


def airline_record_at(spark: SparkSession, tables_dir: str, index: int = 17) -> DataFrame:
    rec = airlines.airline_record_at(read_table(spark, tables_dir, AIRLINE_CATALOG), index)
    return rec.select("pos", "id", "airline_name", "icao_code")


def airline_catalog_by_code(spark: SparkSession, tables_dir: str, code: str = "AFR", column: str = "icao_code") -> DataFrame:
    rec = airlines.airline_catalog_by_code(read_table(spark, tables_dir, AIRLINE_CATALOG), code, column)
    return rec.select("pos", "airline_name", "icao_code", "iata_code")


# -- saved JSON files ---------------------------------------------------------

def load_schedule_files(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule records of saved response files (bare arrays or envelopes with
    the array under ``response``), one folder per poll (``poll_id=<id>``)."""
    files = feeds.read_json_files(spark, folder)
    keep = [c for c in files.columns if c not in ("text", "file")]
    recs = feeds.file_records(files, "response", keep=keep)
    return feeds.schedule_fields(recs)


def load_live_flight_files(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Live-flight records of saved files holding a bare array or an envelope
    with the array under ``data``; each record is parsed with ``schema``."""
    files = feeds.read_json_files(spark, folder)
    recs = feeds.file_records(files, "data", keep=[])
    parsed = recs.select(F.from_json("raw", schema).alias("r"))
    return parsed.select("r.*")


def append_flight_log(spark: SparkSession, folder: str, log_path: str, schema) -> DataFrame:
    """Append the records of saved live-flight files to the log table at
    ``log_path`` without de-duplication, and return the whole log."""
    sinks.append_records(load_live_flight_files(spark, folder, schema), log_path)
    return spark.read.schema(schema).parquet(log_path)


def load_airline_objects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per saved airline JSON object file, fifteen strings in
    catalog order; number-like and empty strings are kept as they are."""
    from aerostat.schemas import AIRLINE_DDL

    return spark.read.schema(AIRLINE_DDL).option("multiLine", "true").json(folder)


def airline_table_export(spark: SparkSession, folder: str, csv_path: str,
                         jdbc_url: str | None = None, table: str = "airline",
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Load airline object files, write them as CSV with a header and, when a
    connection is given, to a database table."""
    rows = load_airline_objects(spark, folder)
    sinks.write_csv(rows, csv_path)
    if jdbc_url is not None:
        sinks.write_jdbc(rows, jdbc_url, table, properties)
    return rows
