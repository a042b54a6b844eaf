"""Record-level filters and views of schedule records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.schemas import SCHEDULE_RECORD_FIELDS


def distinct_schedule_records(obs: DataFrame) -> DataFrame:
    """One row per (poll_id, pos). Redelivered copies are identical in every
    column, so a plain ``distinct`` of the projected columns removes them
    with hash aggregation (select the needed columns first)."""
    return obs.distinct()


def split_active(records: DataFrame) -> DataFrame:
    """``is_active`` is true for status exactly 'active'; a null status or
    another spelling is false, so the two routes are disjoint and complete."""
    return records.select("*", F.coalesce(F.col("status") == F.lit("active"), F.lit(False)).alias("is_active"))


def filter_carrier(records: DataFrame, code: str = "AFR", column: str = "airline_icao") -> DataFrame:
    """Records of one carrier by ICAO (default) or IATA code; null never matches."""
    if column not in ("airline_icao", "airline_iata"):
        raise ValueError("column must be 'airline_icao' or 'airline_iata'")
    return records.where(F.col(column) == F.lit(code))


def known_departures(records: DataFrame) -> DataFrame:
    """Records with a departure airport (an empty string counts as known)."""
    return records.where(F.col("dep_icao").isNotNull())


def presence_flags(records: DataFrame, fields: list[str], raw: str = "raw") -> DataFrame:
    """``has_<field>`` for each field: the raw JSON object has that key, even
    with a null value; plus ``extra_keys``, the number of top-level keys
    outside the typed schedule fields."""
    keys = F.json_object_keys(F.col(raw))
    typed = F.array(*[F.lit(f) for f in SCHEDULE_RECORD_FIELDS])
    extra = F.size(F.filter(keys, lambda k: ~F.array_contains(typed, k)))
    return records.select(
        "*",
        *[F.coalesce(F.array_contains(keys, F.lit(f)), F.lit(False)).alias(f"has_{f}") for f in fields],
        F.when(keys.isNotNull(), extra).cast("bigint").alias("extra_keys"),
    )


def landing_report(obs: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """One row per record with its number of copies, and ``late`` when it
    landed more than ``late_after`` after it was fetched."""
    # Copies are identical, so min() picks the shared value (hash-aggregable).
    g = obs.groupBy("poll_id", "pos").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    late = F.col("landed_at") > F.col("fetched_at") + F.expr(f"INTERVAL {late_after}")
    return g.select("poll_id", "pos", "fetched_at", "landed_at", "copies", late.alias("late"))
