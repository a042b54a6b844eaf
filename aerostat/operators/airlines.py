"""Airline catalog and live-flight lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.schemas import AIRLINE_FIELDS


def live_flights_for_airline(flights: DataFrame, name: str = "American Airlines") -> DataFrame:
    """Whole live-flight records whose nested ``airline.name`` equals ``name``
    exactly (case, spaces and accents matter); a null airline never matches."""
    return flights.where(F.col("airline.name") == F.lit(name))


def airline_record_at(catalog: DataFrame, index: int = 17) -> DataFrame:
    """The catalog record at zero-based position ``index``; none when the
    catalog is shorter."""
    return catalog.where(F.col("pos") == F.lit(index))


def airline_catalog_by_code(catalog: DataFrame, code: str = "AFR", column: str = "icao_code") -> DataFrame:
    """Catalog airlines whose ICAO (default) or IATA code equals ``code``."""
    if column not in ("icao_code", "iata_code"):
        raise ValueError("column must be 'icao_code' or 'iata_code'")
    return catalog.where(F.col(column) == F.lit(code))


def first_airline_named(catalog: DataFrame, name: str = "Air France") -> DataFrame:
    """The matching record with the smallest catalog position, or no row.
    A global ``min_by`` with partial aggregation: no sort of the catalog."""
    record = F.struct("pos", *AIRLINE_FIELDS)
    best = catalog.where(F.col("airline_name") == F.lit(name)).agg(F.min_by(record, F.col("pos")).alias("r"))
    return best.where(F.col("r").isNotNull()).select("r.*")
