"""Flight history: the state with the departure date in its key, and what is reported from it.

The plain flight state keeps one row per flight number and status, so each day
overwrites the last. With the date in the key every day stays on record.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostat.functions.numeric import delay_or_zero, ratio, round2
from aerostat.functions.weather import weather_from_body
from aerostat.operators import model as m
from aerostat.operators import state
from aerostat.plans.training import publish_model, snapshot
from aerostat.plans.workspace import run_folder
from aerostat.schemas import FLIGHT_RULES, PREDICTORS, STATE_FIELDS, STATE_KEY, WEATHER_FIELDS
from aerostat.sources.tables import METAR_REPORTS, SCHEDULE_OBS, read_table

DATE = "flight_date"
HISTORY_KEY = [*STATE_KEY, DATE]


def utc_date(moment: Column | str) -> Column:
    """The date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / F.lit(86400)).cast("int"))


def records(spark: SparkSession, tables_dir: str, status: str | None = None) -> DataFrame:
    """Schedule records with their departure date, of one status if given."""
    found = read_table(spark, tables_dir, SCHEDULE_OBS).withColumn(DATE, utc_date("dep_time_utc"))
    return found if status is None else found.where(F.col("status") == F.lit(status))


def with_weather(folded: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.attach_first_weather(folded, state.station_weather(read_table(spark, tables_dir, METAR_REPORTS)))


def flight_state_history(spark: SparkSession, tables_dir: str, key: list[str] = HISTORY_KEY) -> DataFrame:
    """Write the flight state of all records under ``key`` as a table, and return it."""
    rows = with_weather(state.fold_records(records(spark, tables_dir), key), spark, tables_dir)
    return snapshot(spark, rows.select(*key, *STATE_FIELDS, *WEATHER_FIELDS), "flight_history")


def _delays(flights: DataFrame, *by: str) -> DataFrame:
    """Flights, total delay and mean delay per group; unknown delays count as 0."""
    totals = flights.groupBy(*by).agg(
        F.count(F.lit(1)).alias("flights"), F.sum(delay_or_zero("dep_delayed")).cast("bigint").alias("total_delay")
    )
    return totals.select(*by, "flights", "total_delay", round2(ratio("total_delay", "flights")).alias("mean_delay"))


def airport_delay_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay of every airport day by day, over all landed flights."""
    return _delays(state.fold_records(records(spark, tables_dir, "landed"), HISTORY_KEY), "dep_icao", DATE)


def weather_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure delay per flight rules in force when the flight became active."""
    landed = state.fold_records(records(spark, tables_dir, "landed"), HISTORY_KEY).alias("l")
    active = with_weather(state.fold_records(records(spark, tables_dir, "active"), HISTORY_KEY), spark, tables_dir).alias("a")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"a.{c}")) for c in HISTORY_KEY if c != "status"]
    flights = landed.join(active, same, "left").select("a.flight_rules", "l.dep_delayed")
    return _delays(flights, "flight_rules").drop("total_delay")


def labelled_days(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Column]:
    """Complete active flights of every day with their delay as ``label``, and the condition for the latest quarter of the days."""
    active = with_weather(state.fold_records(records(spark, tables_dir, "active"), HISTORY_KEY), spark, tables_dir)
    label = delay_or_zero("dep_delayed").cast("bigint").alias("label")
    rows = m.complete_cases(active.select("flight_icao", "flight_number", DATE, label, *PREDICTORS))
    rows = snapshot(spark, rows.where(F.col(DATE).isNotNull() & F.col("flight_rules").isin(FLIGHT_RULES)), "backtest_rows")
    days = sorted(r[0] for r in rows.select(DATE).distinct().collect())  # one row per day
    return rows, F.col(DATE) >= F.lit(days[-(-(-len(days) // 4))]) if days else F.lit(False)


def backtest_delay_model(spark: SparkSession, tables_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    """Fit the delay model on the earlier days and predict the latest quarter of them.

    Returns one row per test flight; ``baseline`` is the mean label of the
    training rows. The mean absolute errors of both are written beside it. No
    published model is read or replaced.
    """
    rows, tested = labelled_days(spark, tables_dir)
    training = rows.where(~tested).select("label", *PREDICTORS)
    fitted = m.train_delay_model(training, seed)
    baseline = training.agg(F.avg("label")).first()[0]

    vocabulary = m.model_vocabulary(fitted)
    test = rows.where(tested)
    seen = m.seen_by_model(vocabulary)
    predicted = fitted.transform(test.where(seen)).select(*test.columns, "prediction")
    unseen = test.where(~seen).select("*", F.lit(None).cast("double").alias("prediction"))
    columns = ["flight_icao", "flight_number", DATE, "label", F.lit(baseline).cast("double").alias("baseline"), "prediction"]
    out = snapshot(spark, predicted.unionByName(unseen).select(*columns), "backtest")
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("label"))).alias(f"{guess}_error")
    snapshot(spark, out.where(F.col("prediction").isNotNull()).agg(error("prediction"), error("baseline")), "backtest_errors")
    return out


def tune_delay_model(spark: SparkSession, tables_dir: str, trees: tuple[int, ...] = (20, 50), depths: tuple[int, ...] = (5, 10),
                     models_root: str | None = None, seed: int = m.DEFAULT_SEED) -> DataFrame:
    """Measure the delay model with each number of trees and depth on days that
    it has not seen, then fit the best setting on all days and publish it.

    Test flights from or to an airport that the training days lack are left
    out. Equal errors go to fewer trees, then to less depth.
    """
    rows, tested = labelled_days(spark, tables_dir)
    known = rows.where(~tested).select("label", *PREDICTORS)
    n_known = m.check_training_rows(known)
    encoder = Pipeline(stages=m.feature_stages()).fit(known)
    train = snapshot(spark, encoder.transform(known).select("label", m.FEATURES), "tuning_rows")
    unseen = rows.where(tested).where(m.seen_by_model(m.model_vocabulary(encoder)))
    test = snapshot(spark, encoder.transform(unseen).select("label", m.FEATURES), "tuning_rows")
    measured = []
    for n in sorted(trees):
        for depth in sorted(depths):
            fitted = m.fit_forest(train, n_known, encoder, seed, numTrees=n, maxDepth=depth)
            error = F.avg(F.abs(F.col("prediction") - F.col("label")))
            measured.append((n, depth, *fitted.transform(test).agg(F.count(F.lit(1)), error).first()))
    if not measured[0][2]:
        raise m.TrainingInputError("no flight of the test days has airports of the training days")
    best = min(measured, key=lambda row: (row[3], row[0], row[1]))
    chosen = m.train_delay_model(rows.select("label", *PREDICTORS), seed, numTrees=best[0], maxDepth=best[1])
    publish_model(spark, chosen, models_root or run_folder(spark, "models"))
    schema = "trees bigint, depth bigint, test_rows bigint, mean_abs_error double, chosen boolean"
    return spark.createDataFrame([(*row, row == best) for row in measured], schema)


# -- what was known when ---------------------------------------------------------


def announced_delay_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the delays announced before departure are from the final ones, by
    whole hours before the announced departure time. A delay model that is to
    be of use has to beat these errors."""
    final = state.fold_records(records(spark, tables_dir, "landed"), HISTORY_KEY)
    final = final.where(F.col(DATE).isNotNull() & F.col("dep_delayed").isNotNull()).alias("f")
    told = records(spark, tables_dir, "scheduled").where(F.col("dep_delayed").isNotNull() & F.col(DATE).isNotNull())
    told = told.select("poll_id", "pos", "flight_icao", "flight_number", DATE, "dep_time_utc", "fetched_at", "dep_delayed").distinct().alias("t")
    flight = [c for c in HISTORY_KEY if c != "status"]
    both = told.join(final, [F.col(f"t.{c}").eqNullSafe(F.col(f"f.{c}")) for c in flight])
    ahead = F.floor((F.unix_micros("t.dep_time_utc") - F.unix_micros("t.fetched_at")) / 3_600_000_000)
    error = F.col("t.dep_delayed") - F.col("f.dep_delayed")
    return both.groupBy(ahead.alias("hours_before")).agg(
        F.count(F.lit(1)).alias("announcements"), F.count_distinct(F.struct(*[f"t.{c}" for c in flight])).alias("flights"),
        F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"),
    )


def latest_before(events: DataFrame, reports: DataFrame, value: str) -> DataFrame:
    """Add ``value`` of the latest report at or before each event of its station.

    ``events`` and ``reports`` have ``station`` and ``at``, reports also a
    ``tie`` number that decides between equal times. A busy station is no
    single task: days are searched on their own, and what was last known
    before a day is carried in from one row per station and day.
    """
    day = F.floor(F.unix_seconds("at") / 86400).alias("_day")
    found = F.struct("at", "tie", value)
    news = reports.select("station", "at", day, "tie", found.alias("_told"))
    asked = events.where(F.col("station").isNotNull() & F.col("at").isNotNull()).select("*", day)
    by_day = news.groupBy("station", "_day").agg(F.max_by("_told", F.struct("at", "tie")).alias("_last"))
    days = asked.select("station", "_day").distinct().join(by_day, ["station", "_day"], "full")
    earlier = Window.partitionBy("station").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("station", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    rows = asked.withColumn("_event", F.lit(True)).unionByName(news, allowMissingColumns=True)
    so_far = Window.partitionBy("station", "_day").orderBy("at", F.col("_event").asc_nulls_first(), "tie")
    same_day = rows.withColumn("_same", F.last("_told", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    told = same_day.where("_event").join(carried, ["station", "_day"]).select(*events.columns, F.coalesce("_same", "_carried").alias("_found"))
    rest = events.where(F.col("station").isNull() | F.col("at").isNull())
    return told.unionByName(rest, allowMissingColumns=True).select(*events.columns, F.col("_found.at").alias("told_at"), F.col(f"_found.{value}").alias(value))


def weather_at_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed flight with the last weather reported at its airport before it left."""
    landed = state.fold_records(records(spark, tables_dir, "landed"), HISTORY_KEY)
    left = F.timestamp_micros(F.unix_micros("dep_time_utc") + delay_or_zero("dep_delayed") * 60_000_000)
    flights = landed.select("flight_icao", "flight_number", DATE, F.col("dep_icao").alias("station"), left.alias("at"))
    rules, wind = weather_from_body("body")
    reports = read_table(spark, tables_dir, METAR_REPORTS).select(
        "station", F.col("fetched_at").alias("at"), F.col("report_id").alias("tie"), F.struct(rules.alias("flight_rules"), wind.alias("wind_speed")).alias("weather")
    )
    reports = reports.where(F.col("weather.flight_rules").isNotNull() & F.col("weather.wind_speed").isNotNull())
    return latest_before(flights, reports, "weather").select(
        "flight_icao", "flight_number", DATE, F.col("station").alias("dep_icao"), F.col("at").alias("departed_at"), "weather.flight_rules", "weather.wind_speed",
        F.floor((F.unix_micros("at") - F.unix_micros("told_at")) / 60_000_000).alias("age_minutes"),
    )
