"""Aircraft position maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostat.operators import geo
from aerostat.sources.tables import POSITION_OBS, read_table


def _positions(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return geo.distinct_positions(read_table(spark, tables_dir, POSITION_OBS).select(*columns))


def to_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.to_points(_positions(spark, tables_dir, ["poll_id", "pos", "hex", "lat", "lng"]))


def to_web_mercator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _projected(spark, tables_dir)


def _projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.to_web_mercator(_positions(spark, tables_dir, ["poll_id", "pos", "lat", "lng"]))


def position_density(spark: SparkSession, tables_dir: str, width: int = 3600, height: int = 3600) -> DataFrame:
    return geo.position_density(_projected(spark, tables_dir), width, height)


def map_extent(spark: SparkSession, tables_dir: str, zoom: int = 3) -> DataFrame:
    return geo.map_extent(_projected(spark, tables_dir), zoom)


def flights_map_grid(spark: SparkSession, tables_dir: str, zoom: int = 3) -> DataFrame:
    return geo.flights_map_grid(_projected(spark, tables_dir), zoom)
