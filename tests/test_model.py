"""Encoders and the delay model."""

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from aerostat.operators import model as m

ROWS_DDL = "label bigint, dep_icao string, arr_icao string, duration bigint, flight_rules string, wind_speed bigint"


def _rows(spark, n=200):
    data = []
    for i in range(n):
        dep, arr = ["B", "A", "C", "C"][i % 4], ["X", "Y"][i % 2]
        rules = m.FLIGHT_RULES[i % 4]
        wind = (7 * i) % 30
        data.append((int(3 * wind - 20 + (i % 5)), dep, arr, 60 + i % 90, rules, wind))
    return spark.createDataFrame(data, ROWS_DDL)


def test_rules_index_is_fixed_and_categorical(spark):
    df = spark.createDataFrame([(r,) for r in ["LIFR", "VFR", "IFR", "MVFR"]], "flight_rules string")
    out = m.rules_indexer().transform(df)
    assert [r[0] for r in out.select(m.RULES_INDEX).collect()] == [3.0, 0.0, 2.0, 1.0]
    meta = out.schema[m.RULES_INDEX].metadata["ml_attr"]
    assert meta["type"] == "nominal" and meta["vals"] == ["VFR", "MVFR", "IFR", "LIFR"]
    with pytest.raises(Exception):
        m.rules_indexer().transform(spark.createDataFrame([("vfr",)], "flight_rules string")).collect()


def test_airport_index_by_frequency_then_code(spark):
    rows = _rows(spark, 4)
    table = {(r.column, r.code): (r.rows, r.idx) for r in m.airport_index_table(rows).collect()}
    assert table[("dep_icao", "C")] == (2, 0) and table[("dep_icao", "A")] == (1, 1)
    assert table[("dep_icao", "B")] == (1, 2)
    enc = {(r.column, r.code): (r.width, r.hot) for r in m.airport_encoding_table(m.airport_index_table(rows)).collect()}
    assert enc[("dep_icao", "C")] == (2, 0) and enc[("dep_icao", "A")] == (2, 1) and enc[("dep_icao", "B")] == (2, None)


def test_feature_layout(spark):
    from pyspark.ml import Pipeline

    rows = _rows(spark, 8)
    feats = Pipeline(stages=m.feature_stages()).fit(rows).transform(rows)
    arr = feats.select(vector_to_array(m.FEATURES).alias("a"), "duration", "wind_speed").collect()
    assert all(len(r.a) == 1 + 2 + 1 + 2 for r in arr)
    assert all(r.a[0] == r.duration and r.a[-1] == r.wind_speed for r in arr)


def test_model_checks(spark, scratch):
    rows = _rows(spark)
    fitted = m.train_delay_model(rows, seed=1)
    scored = fitted.transform(rows)
    lo, hi = rows.agg(F.min("label"), F.max("label")).first()
    stats = scored.agg(F.min("prediction"), F.max("prediction"),
                       F.avg((F.col("prediction") - F.col("label")) ** 2),
                       F.variance("label")).first()
    assert lo <= stats[0] and stats[1] <= hi
    assert stats[2] < stats[3]  # beats predicting the mean on its training rows
    path = os.path.join(scratch, "model")
    m.save_model(fitted, path)
    m.save_model(fitted, path)
    again = m.load_model(path).transform(rows).select("prediction").collect()
    assert again == scored.select("prediction").collect()


def test_fails_on_empty_or_single_airport(spark):
    with pytest.raises(m.TrainingInputError):
        m.train_delay_model(_rows(spark).limit(0))
    one = _rows(spark).withColumn("dep_icao", F.lit("A"))
    with pytest.raises(m.TrainingInputError):
        m.train_delay_model(one)


def test_unseen_values_are_detected(spark):
    fitted = m.train_delay_model(_rows(spark), seed=1)
    vocab = m.model_vocabulary(fitted)
    reqs = spark.createDataFrame([("A", "X", "VFR"), ("Z", "X", "VFR"), ("A", "X", "vfr")],
                                 "dep_icao string, arr_icao string, flight_rules string")
    assert [r[0] for r in reqs.select(m.seen_by_model(vocab)).collect()] == [True, False, False]


def test_row_index_is_consecutive(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    out = m.with_row_index(df.repartition(5), [F.col("k")]).collect()
    assert sorted((r.k, r.row_id) for r in out) == [(k, k) for k in range(1000)]


def test_a_forest_is_fitted_on_parts_that_fit_in_a_task(spark, monkeypatch):
    fitted_on = []
    regressor = m.delay_regressor

    class Watched:
        def __init__(self, *args, **params):
            self.forest = regressor(*args, **params)

        def fit(self, rows):
            fitted_on.append([part for part, in rows.select(F.spark_partition_id()).collect()])
            return self.forest.fit(rows)

    monkeypatch.setattr(m, "delay_regressor", Watched)
    monkeypatch.setattr(m, "TASK_VALUES", 100)  # 20 rows of five airports
    m.train_delay_model(_rows(spark).coalesce(1), numTrees=2)
    parts = fitted_on[0]
    assert len(parts) == 200 and max(map(parts.count, parts)) <= 25
