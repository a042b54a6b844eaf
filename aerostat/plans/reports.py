"""Delay reports and flight-state views over the schedule and weather feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.operators import delays, state
from aerostat.plans import ingest
from aerostat.plans.workspace import run_folder
from aerostat.schemas import LANDED_VIEW, STATE_KEY, TRAINING_VIEW
from aerostat.sources.tables import METAR_REPORTS, SCHEDULE_OBS, read_table


def _schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCHEDULE_OBS)


def _metar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, METAR_REPORTS)


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed flight state (one row per landed key)."""
    return state.landed_state(_schedule(spark, tables_dir))


def active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active flight state with weather frozen at first insert."""
    return state.active_state(_schedule(spark, tables_dir), _metar(spark, tables_dir))


def landed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.landed_view(landed(spark, tables_dir))


def active_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active(spark, tables_dir).select(
        "flight_icao", "flight_number", "dep_icao", "dep_delayed", "flight_rules", "wind_speed"
    )


def known_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.known_delays(landed(spark, tables_dir))


def airport_delay_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.airport_delay_totals(landed(spark, tables_dir))


def total_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_summary(landed(spark, tables_dir)).select("total")


def flight_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_summary(landed(spark, tables_dir)).select("flights")


def delay_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.delay_ratio(delays.airport_delay_totals(landed(spark, tables_dir)))


def round_two_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.round_ratios(delay_ratio(spark, tables_dir))


def airports_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which departure airports have the worst mean delay."""
    return delays.airports_delay_report(landed(spark, tables_dir))


def airports_delay_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.airports_delay_json(airports_delay_report(spark, tables_dir))


def mean_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.mean_delay_report(landed(spark, tables_dir))


def labelled_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_delay_report(spark, tables_dir).select("json")


def delay_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    from aerostat.functions.numeric import delay_or_zero as dz

    obs = _schedule(spark, tables_dir).select("poll_id", "pos", "dep_delayed").distinct()
    return obs.select("poll_id", "pos", dz("dep_delayed").alias("delay"))


def scan_flight_state(
    spark: SparkSession,
    tables_dir: str,
    status: str = "landed",
    columns: list[str] | None = None,
) -> DataFrame:
    """Store the flight state, then read the rows of one status from it, projected to the given
    columns (by default the six the delay reports read)."""
    root = run_folder(spark, "flight_state")
    ingest.ingest_polls(spark, _schedule(spark, tables_dir), root)
    return ingest.scan_stored_state(spark, root, status, columns, _metar(spark, tables_dir) if columns else None)


def training_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active(spark, tables_dir).select(*TRAINING_VIEW)


def airport_delay_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each poll changed in the airport delay report."""
    return delays.airport_delay_changes(_schedule(spark, tables_dir))
