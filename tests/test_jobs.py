"""Jobs on values that occur in the tables, and on the cases that once lost rows or fields."""

import json
import os

import pytest
from pyspark.sql import functions as F

from aerostat.operators import model as m
from aerostat.operators import state, store
from aerostat.plans import exports, history, ingest, training
from aerostat.sources import feeds, fetch
from tests.flightrows import metar_df, schedule_df, schedule_row, weather_body


def _record(poll, pos, number, status, dep="LFPG", **fields):
    """A made-up schedule record."""
    return schedule_row(poll, pos, {"flight_icao": f"AFR{number}", "flight_number": number, "status": status, "dep_icao": dep} | fields)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def _most_frequent(df, column):
    return df.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count"), column).first()[0]


def test_row_index_numbers_every_row_in_order(spark):
    n = 1_000_000
    rows = spark.range(n).select(F.sha2(F.col("id").cast("string"), 256).alias("text"))
    numbered = m.with_row_index(rows, ["text"])
    seen = numbered.agg(F.count("*"), F.countDistinct("row_id"), F.min("row_id"), F.max("row_id")).first()
    assert tuple(seen) == (n, n, 0, n - 1)
    share = F.conv(F.substring("text", 1, 8), 16, 10).cast("double") / 2**32
    assert numbered.agg(F.max(F.abs(F.col("row_id") / n - share))).first()[0] < 0.01


def test_stored_state_keeps_empty_status_and_takes_late_weather(spark, scratch):
    records = schedule_df(spark, [_record(1, 0, "1", ""), _record(1, 1, "1", None), _record(2, 0, "1", ""), _record(2, 1, "2", "active")])
    ingest.ingest_in_steps(spark, records.where("poll_id = 1"), scratch, 1)
    ingest.ingest_polls(spark, records.where("poll_id = 2"), scratch)
    none_yet, landed = metar_df(spark, [(1, "LFPO", "{}")]), metar_df(spark, [(2, "LFPG", weather_body("IFR", 9))])
    assert ingest.stored_state(spark, scratch, none_yet).where("flight_rules IS NOT NULL").count() == 0
    got = state.public_state(ingest.stored_state(spark, scratch, landed))
    assert _sorted(got.select("flight_number", "status", "flight_rules")) == sorted(
        [("1", "", None), ("1", None, None), ("2", "active", "IFR")], key=str)
    assert ingest.scan_stored_state(spark, scratch, "", ["flight_number"]).count() == 1


def test_ingest_in_steps_goes_on_after_a_stop(spark, scratch):
    records = schedule_df(spark, [_record(p, 0, str(p % 3), "landed", dep_delayed=p) for p in range(1, 9)])
    ingest.ingest_polls(spark, records.where("poll_id < 3"), scratch)  # the first of four steps, then a stop
    ingest.ingest_in_steps(spark, records, scratch, 4)
    assert store.current_version(spark, scratch) == 3
    assert _sorted(ingest.stored_state(spark, scratch, None).select("flight_number", "dep_delayed")) == [("0", 6), ("1", 7), ("2", 8)]


def test_ingest_in_steps_keeps_polls_that_land_during_a_stop(spark, scratch):
    records = schedule_df(spark, [_record(p, 0, str(p), "landed") for p in (1, 2, 3, 4, 5, 6, 20, 30, 40)])
    ingest.ingest_polls(spark, records.where("poll_id < 3"), scratch)  # the first of three steps over polls 1 to 6, then a stop
    ingest.ingest_in_steps(spark, records, scratch, 3)
    assert ingest.stored_state(spark, scratch, None).count() == 9
    late = schedule_df(spark, [_record(0, 0, "0", "landed")])
    ingest.ingest_in_steps(spark, records.unionByName(late), scratch, 3)
    assert ingest.stored_state(spark, scratch, None).count() == 10


def test_arrival_order_is_the_poll_not_its_time(spark):
    early, late = _record(5000, 0, "1", "landed"), _record(9000, 0, "1", "landed")
    records = schedule_df(spark, [early[:2] + late[2:4] + early[4:], late[:2] + early[2:4] + late[4:]])
    prior = {r.poll_id: r.prior_poll_id for r in state.match_state(records).collect()}
    assert prior == {5000: None, 9000: 5000}


def test_a_repeated_key_does_not_reject_a_response(spark):
    # A made-up response with a key given twice, and a truncated one.
    bodies = ['{"terms": 1, "terms": 2, "response": [{"status": "landed"}, {"status": "active"}]}', '{"response": [{"status": "landed"}']
    responses = spark.createDataFrame(list(enumerate(bodies)), "poll_id bigint, body string")
    got = feeds.unwrap(responses, "response")
    assert _sorted(got.select("poll_id", "pos")) == [(0, 0), (0, 1)] and dict(got.dtypes)["pos"] == "bigint"


def test_positions_of_all_carriers_read_back_equal(spark, tables_root, scratch):
    from aerostat.operators import geo
    from aerostat.sources import sinks

    rows = geo.distinct_positions(spark.read.parquet(f"{tables_root}/sf0.001/position_obs.parquet"))
    sinks.write_json_lines(rows, f"{scratch}/positions")
    back = sinks.read_json_lines(spark, f"{scratch}/positions", rows.schema)
    assert back.count() == rows.count() > 0 and back.exceptAll(rows).count() == 0


def test_filters_on_values_that_occur(spark, tables_root):
    d = f"{tables_root}/sf0.001"
    read = lambda name: spark.read.parquet(f"{d}/{name}.parquet")
    for column in ("airline_icao", "airline_iata"):
        code = _most_frequent(read("schedule_obs"), column)
        want = read("schedule_obs").where(F.col(column) == code).select("poll_id", "pos").distinct()
        assert _sorted(ingest.filter_carrier(spark, d, code, column).select("poll_id", "pos")) == _sorted(want) != []
    code = _most_frequent(read("position_obs"), "airline_iata")
    assert exports.positions_export(spark, d, code).count() == read("position_obs").where(F.col("airline_iata") == code).distinct().count() > 0
    name = _most_frequent(read("live_flights").select("airline.name"), "name")
    assert {r.airline_name for r in exports.live_flights_for_airline(spark, d, name).collect()} == {name}
    catalog = read("airline_catalog").where("icao_code IS NOT NULL AND airline_name IS NOT NULL").orderBy("pos")
    first = catalog.first()
    assert exports.airline_profile_export(spark, d, first.airline_name).first().pos == catalog.where(F.col("airline_name") == first.airline_name).first().pos
    assert first.pos in [r.pos for r in exports.airline_catalog_by_code(spark, d, first.icao_code).collect()]


def test_requests_are_scored_once_within_the_labels(spark, tables_root):
    d = f"{tables_root}/sf0.01"
    rows = training.snapshot(spark, training.training_rows(spark, d), "rows")
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    fitted = m.train_delay_model(rows.where("dep_icao <> 'none'"))
    checked = training.validate_prediction_requests(spark, d)
    scored, rejected = training.predict_requests(fitted, checked)
    assert scored.where(~F.col("prediction").between(low, high)).count() == 0
    assert scored.count() == scored.select("request_id").distinct().count() > 0
    assert scored.count() + rejected.count() == checked.count()
    assert rejected.where("reason = 'unseen'").join(rows.select("dep_icao", "arr_icao").distinct(), ["dep_icao", "arr_icao"], "left_semi").count() == 0


def test_backtest_learns_from_earlier_days_only(spark, tables_root):
    d = f"{tables_root}/sf0.01"
    rows = history.backtest_delay_model(spark, d)
    active = history.flight_state_history(spark, d).where("status = 'active'").dropna("any", subset=[history.DATE, *m.PREDICTORS])
    days = sorted(r[0] for r in active.select(history.DATE).distinct().collect())
    tested = days[len(days) - (len(days) + 3) // 4:]
    assert {r[0] for r in rows.select(history.DATE).distinct().collect()} == set(tested)
    early = active.where(~F.col(history.DATE).isin(tested)).agg(F.avg(F.coalesce("dep_delayed", F.lit(0)))).first()[0]
    assert rows.where(F.abs(F.col("baseline") - early) > 1e-9).count() == 0


def test_tuning_publishes_the_setting_with_the_least_error(spark, tables_root, scratch):
    rows = history.tune_delay_model(spark, f"{tables_root}/sf0.01", trees=(4, 2), depths=(1, 3), models_root=scratch).collect()
    assert [(r.trees, r.depth) for r in rows] == [(2, 1), (2, 3), (4, 1), (4, 3)] and len({r.test_rows for r in rows}) == 1
    best = min(rows, key=lambda r: (r.mean_abs_error, r.trees, r.depth))
    assert [r for r in rows if r.chosen] == [best] and best.test_rows > 0
    forest = training.current_model(spark, scratch).stages[-1]
    assert (forest.getNumTrees, forest.getMaxDepth()) == (best.trees, best.depth)


def test_landed_responses_are_fetched_once(spark, scratch):
    requests = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u3")], "poll_id bigint, url string")
    asked = []

    def fetch_some(rows):
        asked.append(rows.count())
        return rows.select("*", F.when(F.col("poll_id") != 2, F.lit(200)).alias("http_status"), F.lit("made up").alias("body"))

    landing = f"{scratch}/landing"
    os.mkdir(landing)  # as after a job that stopped before its first file
    fetch.land_responses(requests.where("poll_id < 3"), ["poll_id"], landing, fetch_some)
    got = fetch.land_responses(requests, ["poll_id"], landing, fetch_some)
    assert asked == [2, 1] and _sorted(got.select("poll_id", "answered")) == [(1, True), (2, False), (3, True)]


def test_typed_readers_of_positions_and_airlines(spark):
    # Made-up responses: a field of another type, an absent one, an unknown one.
    record = {"hex": "0012", "lat": 48, "lng": None, "alt": "high", "updated": "2026-03-01 10:00:00.000001", "more": 1}
    responses = spark.createDataFrame([(7, json.dumps({"response": [record, {}]}))], "poll_id bigint, body string")
    first, second = feeds.position_records(responses).orderBy("pos").collect()
    assert (first.hex, first.lat, first.lng, first.alt, str(first.updated)) == ("0012", 48.0, None, None, "2026-03-01 10:00:00.000001")
    assert second.pos == 1 and second.hex is None
    rows = spark.createDataFrame([(json.dumps({k: [{"id": "01", "type": ""}]}),) for k in ("response", "data")], "body string")
    assert _sorted(feeds.airline_records(rows).select("envelope", "pos", "id", "type")) == [("data", 0, "01", ""), ("response", 0, "01", "")]
