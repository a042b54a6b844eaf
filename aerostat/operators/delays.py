"""Departure-delay reports over landed flight state.

A null delay counts as 0 and stays in the denominator; negative delays are
kept; a null departure airport is its own group. Means are rounded to two
places the way Python rounds. Each report is one Catalyst plan with partial
(map-side) aggregation, so the hub airport that departs a large share of
flights is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostat.functions.jsonfmt import json_decimal, json_string, labelled_json
from aerostat.functions.numeric import delay_or_zero, ratio, round2
from aerostat.operators import state
from aerostat.schemas import LANDED_VIEW, MEAN_DELAY_LABEL


def landed_view(landed: DataFrame) -> DataFrame:
    """The six fields the delay reports read."""
    return landed.select(*LANDED_VIEW)


def known_delays(landed: DataFrame) -> DataFrame:
    """Non-null departure delays of landed flights, repeats kept."""
    return landed.select("dep_delayed").where(F.col("dep_delayed").isNotNull())


def airport_delay_totals(landed: DataFrame) -> DataFrame:
    """Per departure airport: sum of delays (null as 0) and number of flights.
    Totals of disjoint subsets add up to the totals of their union."""
    return landed.groupBy("dep_icao").agg(
        F.sum(delay_or_zero("dep_delayed")).cast("bigint").alias("total_delay"),
        F.count(F.lit(1)).alias("flights"),
    )


def delay_ratio(totals: DataFrame) -> DataFrame:
    """total_delay / flights as a double, unrounded; null when flights is 0."""
    return totals.select("dep_icao", ratio("total_delay", "flights").alias("ratio"))


def round_ratios(ratios: DataFrame) -> DataFrame:
    return ratios.select("dep_icao", round2("ratio").alias("rounded"))


def airports_delay_report(landed: DataFrame) -> DataFrame:
    """Mean delay per departure airport, rounded to two places, worst first;
    ties by airport code with the null airport last."""
    totals = airport_delay_totals(landed)
    report = totals.select("dep_icao", round2(ratio("total_delay", "flights")).alias("mean_delay"))
    return report.orderBy(F.col("mean_delay").desc(), F.col("dep_icao").asc_nulls_last())


def airports_delay_json(report: DataFrame) -> DataFrame:
    """The report as one JSON object from airport to mean delay, in report order
    (a null airport becomes the key "null"). One row per airport reaches the
    single output row, which is bounded by the number of airports."""
    entry = F.struct(
        F.col("mean_delay").alias("m"),
        F.col("dep_icao").alias("a"),
        F.concat(json_string(F.coalesce(F.col("dep_icao"), F.lit("null"))), F.lit(":"),
                 json_decimal("mean_delay")).alias("t"),
    )
    members = report.agg(F.collect_list(entry).alias("e"))
    ordered = F.array_sort(
        F.col("e"),
        lambda l, r: F.when(l["m"] > r["m"], F.lit(-1))
        .when(l["m"] < r["m"], F.lit(1))
        .when(l["a"].isNull() & r["a"].isNull(), F.lit(0))
        .when(l["a"].isNull(), F.lit(1))
        .when(r["a"].isNull(), F.lit(-1))
        .when(l["a"] < r["a"], F.lit(-1))
        .when(l["a"] > r["a"], F.lit(1))
        .otherwise(F.lit(0)),
    )
    text = F.concat(F.lit("{"), F.array_join(F.transform(ordered, lambda x: x["t"]), ","), F.lit("}"))
    return members.select(F.coalesce(text, F.lit("{}")).alias("json"))


def delay_summary(landed: DataFrame) -> DataFrame:
    """One row: total of non-null delays (0 when none) and landed flights."""
    return landed.agg(
        F.coalesce(F.sum("dep_delayed"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("flights"),
    )


def mean_delay_report(landed: DataFrame, label: str = MEAN_DELAY_LABEL) -> DataFrame:
    """Overall mean delay weighting flights, not airports, in one scan;
    null when there are no landed flights; and its labelled JSON form."""
    s = delay_summary(landed)
    mean = round2(ratio("total", "flights"))
    return s.select(mean.alias("mean_delay")).select("mean_delay", labelled_json("mean_delay", label).alias("json"))


def airport_delay_changes(records: DataFrame) -> DataFrame:
    """After each poll, the airports whose number of landed flights or total
    delay differs from before it, with their new values.

    Every record takes what its flight counted before from the flight's old
    airport and adds what it counts now to the new one. These moves are summed
    per poll and airport first, so an airport's running totals go over polls,
    not records.
    """
    fields = ["dep_icao", "dep_delayed"]
    seen = state.prior_writes(records.where(F.col("status") == F.lit("landed")), fields)
    old = {f: F.col(f"prior_{f}")["v"] for f in fields}
    new = {f: F.when(F.col(state.has_col(f)), F.col(f)).otherwise(old[f]) for f in fields}
    known = F.col("prior_seq").isNotNull().cast("bigint")
    moves = F.array(*[
        F.struct(values["dep_icao"].alias("dep_icao"), n.alias("n"), (n * delay_or_zero(values["dep_delayed"])).alias("delay"))
        for values, n in ((new, F.lit(1).cast("bigint")), (old, -known))
    ])
    changes = seen.select("poll_id", F.inline(moves)).groupBy("poll_id", "dep_icao").agg(F.sum("n").alias("n"), F.sum("delay").alias("delay"))
    so_far = Window.partitionBy("dep_icao").orderBy("poll_id")
    totals = changes.where((F.col("n") != 0) | (F.col("delay") != 0)).select(
        "poll_id", "dep_icao", F.sum("n").over(so_far).alias("flights"), F.sum("delay").over(so_far).alias("total_delay")
    )
    return totals.select("*", round2(ratio("total_delay", "flights")).alias("mean_delay"))
