"""Departure weather: which stations each poll needs, the requests for them,
and the per-record lookup for active flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.operators.state import station_weather

# Default AVWX METAR endpoint; the airport code is appended.
METAR_BASE_URL = "https://avwx.rest/api/metar/"

__all__ = ["station_weather", "departure_stations", "station_requests", "attach_weather", "METAR_BASE_URL"]


def departure_stations(records: DataFrame) -> DataFrame:
    """Distinct (poll_id, dep_icao) over records of every status, null airports
    skipped: the airports whose weather one poll must fetch."""
    return (
        records.where(F.col("dep_icao").isNotNull())
        .select("poll_id", "dep_icao")
        .distinct()
    )


def station_requests(stations: DataFrame, base: str = METAR_BASE_URL) -> DataFrame:
    """One weather request URL per (poll_id, dep_icao). Credentials are added
    by the fetcher at run time and never stored."""
    return stations.select("poll_id", "dep_icao", F.concat(F.lit(base), F.col("dep_icao")).alias("url"))


def attach_weather(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Same-poll departure weather for active records (status exactly
    'active', known airport); null weather for every other record."""
    w = weather.select(
        F.col("poll_id").alias("_w_poll"),
        F.col("station").alias("_w_station"),
        F.col("flight_rules").alias("_w_rules"),
        F.col("wind_speed").alias("_w_wind"),
    )
    cond = (
        (F.col("status") == F.lit("active"))
        & (F.col("poll_id") == F.col("_w_poll"))
        & (F.col("dep_icao") == F.col("_w_station"))
    )
    joined = records.join(w, cond, "left")
    return joined.select(
        *records.columns, F.col("_w_rules").alias("flight_rules"), F.col("_w_wind").alias("wind_speed")
    )
