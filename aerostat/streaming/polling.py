"""One continuous job from the provider to the stored flight state.

For every due poll the job requests the schedules, then the weather of each
departure airport in the response, and merges the records into the flight
state with the weather frozen at an active key's first record. Failed requests
are sent again. Delay totals per airport are kept up by the rows that changed.

All that a batch receives is in its own log before it is used. A batch that is
retried after a stop reads the log instead of calling the provider again, and
merges into the same version of the state. Credentials are bound into the two
fetch functions; no table holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostat.functions.numeric import ratio, round2
from aerostat.operators import delays, state, store, weather
from aerostat.operators.buckets import BucketedTable, Merged
from aerostat.schemas import STATE_KEY
from aerostat.sources import feeds
from aerostat.sources.retry import Fetch, Retries, fetch_until_answered


def flight_state(spark: SparkSession, root: str) -> BucketedTable:
    """The state that the job under ``root`` keeps, with arrival stamps and weather."""
    return BucketedTable(spark, f"{root}/state", STATE_KEY)


def _landed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("status") == F.lit("landed"))


def _publish_totals(spark: SparkSession, merged: Merged, root: str, number: int) -> None:
    """Take the changed buckets' old totals from the airports' totals and add their new ones."""
    gone, come = (delays.airport_delay_totals(_landed(rows)) for rows in (merged.before, merged.after))
    parts = come.unionByName(gone.select("dep_icao", (-F.col("total_delay")).alias("total_delay"), (-F.col("flights")).alias("flights")))
    earlier = [path for n, path in store.complete_versions(spark, root) if n < number]
    if earlier:
        parts = parts.unionByName(spark.read.parquet(earlier[-1]))
    totals = parts.groupBy("dep_icao").agg(F.sum("total_delay").alias("total_delay"), F.sum("flights").alias("flights"))
    store.write_version(totals.where(F.col("flights") > 0), root, number)


def _poll_counts(polls: DataFrame, records: DataFrame, reports: DataFrame, merged: Merged) -> DataFrame:
    """Per poll of a batch: records, weather requests and responses, and the rows of the state after it."""
    new = merged.after.groupBy(F.col(state.FIRST_AT)["poll_id"].alias("poll_id")).agg(F.count(F.lit(1)).alias("new"))
    asked = reports.groupBy("poll_id").agg(F.count(F.lit(1)).alias("stations"), F.count("http_status").alias("answered"))
    found = polls.join(records.groupBy("poll_id").agg(F.count(F.lit(1)).alias("records")), "poll_id", "left")
    found = found.join(asked, "poll_id", "left").join(new, "poll_id", "left").na.fill(0)
    so_far = F.sum("new").over(Window.orderBy("poll_id"))  # one row per poll of the batch
    return found.select("poll_id", "records", "stations", "answered", (so_far + merged.rows_before).alias("state_rows"))


def poll_job(due: DataFrame, schedules: Fetch, reports: Fetch, root: str, retries: Retries = Retries(), **trigger) -> StreamingQuery:
    """Start polling. ``due`` is a stream with one row per ``poll_id`` in rising
    order, e.g. of :mod:`aerostat.streaming.timetable`, and any columns that
    ``schedules`` needs for its request. ``reports`` gets (poll_id, station, url).

    ``trigger`` is that of the query, by default every minute. Everything is
    kept under ``root``, the checkpoint included.
    """
    spark = due.sparkSession

    def apply(batch: DataFrame, number: int) -> None:
        if number in dict(store.complete_versions(spark, f"{root}/polls")):
            return
        responses = fetch_until_answered(batch, ["poll_id"], f"{root}/schedules/{number}", schedules, retries)
        records = feeds.schedule_fields(feeds.unwrap(responses, "response"))
        records = spark.read.schema(records.schema).parquet(store.write_version(records, f"{root}/records", number))
        stations = weather.station_requests(weather.departure_stations(records)).withColumnRenamed("dep_icao", "station")
        received = fetch_until_answered(stations, ["poll_id", "station"], f"{root}/weather/{number}", reports, retries)
        merged = flight_state(spark, root).merge(state.build_state(records, received), number, state.combine_states)
        _publish_totals(spark, merged, f"{root}/delays", number)
        store.write_version(_poll_counts(batch.select("poll_id").distinct(), records, received, merged), f"{root}/polls", number)

    writer = due.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/checkpoint")
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def finished_polls(spark: SparkSession, root: str) -> DataFrame:
    """(poll_id, records, stations, answered, state_rows) of every poll that the job has finished."""
    return spark.read.parquet(*[path for _, path in store.complete_versions(spark, f"{root}/polls")])


def delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean departure delay per airport after the last batch, worst first, from the totals alone."""
    totals = spark.read.parquet(store.current_path(spark, f"{root}/delays"))
    mean = round2(ratio("total_delay", "flights")).alias("mean_delay")
    return totals.select("dep_icao", mean).orderBy(F.col("mean_delay").desc(), F.col("dep_icao").asc_nulls_last())
