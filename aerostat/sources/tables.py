"""Parquet feed tables, and the copy rule shared by every feed.

Feeds are redelivered: rows equal in their record key (``poll_id, pos`` for
schedule, position and live-flight records) are exact copies. Operators that
fold records with order-insensitive aggregates (latest value by arrival
order, first value by arrival order) need no de-duplication; operators that
count records remove copies first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEDULE_OBS = "schedule_obs"
METAR_REPORTS = "metar_reports"
SCHEDULE_RESPONSES = "schedule_responses"
POSITION_OBS = "position_obs"
LIVE_FLIGHTS = "live_flights"
AIRLINE_CATALOG = "airline_catalog"
PREDICTION_REQUESTS = "prediction_requests"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One feed table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_records(df: DataFrame, key: list[str]) -> DataFrame:
    """Drop redelivered copies: one row per record key (copies are identical)."""
    return df.dropDuplicates(key)
