"""Airlines by their latest flight records: punctuality, and partners that share flights."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.functions.numeric import delay_or_zero, ratio, round2
from aerostat.sources.tables import AIRLINE_CATALOG, LIVE_FLIGHTS, read_table


def latest_flights(live: DataFrame) -> DataFrame:
    """(status, airline_icao, dep_delayed, partner) of every flight by its latest record.

    Records that share a date and flight code are one flight, others one each.
    Copies are told by a hash of all columns, so the wide rows aren't shuffled.
    """
    flat = live.select(
        "flight_date", F.col("flight.icao").alias("code"), "poll_id", "pos", F.xxhash64(*live.columns).alias("row"),
        F.col("flight_status").alias("status"), F.col("airline.icao").alias("airline_icao"), F.col("departure.delay").alias("dep_delayed"),
        F.col("flight.codeshared.airline_name").alias("partner"),
    )
    known = F.col("flight_date").isNotNull() & F.col("code").isNotNull()
    values = ["status", "airline_icao", "dep_delayed", "partner"]
    one = F.max_by(F.struct(*values), F.struct("poll_id", "pos", "row")).alias("one")
    together = flat.where(known).groupBy("flight_date", "code").agg(one).select("one.*")
    return together.unionByName(flat.where(~known).distinct().select(*values))


def airline_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure delay per airline, worst first, with name and country from the catalog."""
    landed = latest_flights(read_table(spark, tables_dir, LIVE_FLIGHTS)).where("status = 'landed'")
    totals = landed.groupBy("airline_icao").agg(F.count(F.lit(1)).alias("flights"), F.sum(delay_or_zero("dep_delayed")).alias("total"))
    catalog = read_table(spark, tables_dir, AIRLINE_CATALOG).groupBy(F.col("icao_code").alias("airline_icao"))
    named = catalog.agg(F.min_by(F.struct("airline_name", "country_name"), "pos").alias("its"))
    ranked = totals.join(named, "airline_icao", "left").select(
        "airline_icao", "its.airline_name", "its.country_name", "flights", round2(ratio("total", "flights")).alias("mean_delay")
    )
    return ranked.orderBy(F.desc("mean_delay"), F.col("airline_icao").asc_nulls_last())


def _plain(names: pa.Array) -> pa.Array:
    """Names without accents, in lower case, with single spaces."""
    parts = [unicodedata.normalize("NFD", name) if name is not None else None for name in names.to_pylist()]
    bare = ["".join(c for c in p if not unicodedata.combining(c)) if p is not None else None for p in parts]
    return pa.array([" ".join(b.lower().split()) if b is not None else None for b in bare], pa.string())


def codeshare_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many flights each airline shares with which partner.

    The feed gives partners only by name, so names that differ in case,
    accents or spaces count as one, and the catalog's first airline of that
    name gives the code. Python sees each spelling once, not each flight.
    """
    plain = F.arrow_udf(_plain, "string")
    shared = latest_flights(read_table(spark, tables_dir, LIVE_FLIGHTS)).where(F.col("partner").isNotNull())
    spelled = shared.groupBy("airline_icao", "partner").agg(F.count(F.lit(1)).alias("flights"))
    flights = spelled.withColumn("partner", plain("partner")).groupBy("airline_icao", "partner").agg(F.sum("flights").alias("flights"))
    catalog = read_table(spark, tables_dir, AIRLINE_CATALOG).select("pos", "icao_code", plain("airline_name").alias("partner"))
    codes = catalog.groupBy("partner").agg(F.min_by(F.struct("icao_code"), "pos")["icao_code"].alias("partner_icao"))
    return flights.join(codes, "partner", "left").select("airline_icao", "partner", "partner_icao", "flights")
