"""Training, publishing and scoring of the delay-prediction model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.functions.jsonfmt import labelled_json
from aerostat.operators import model as m
from aerostat.operators import state, store
from aerostat.plans.workspace import run_folder
from aerostat.schemas import PREDICTION_LABEL, PREDICTORS
from aerostat.sources.requests import validate_requests
from aerostat.sources.tables import METAR_REPORTS, PREDICTION_REQUESTS, SCHEDULE_OBS, read_table


def _active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.active_state(read_table(spark, tables_dir, SCHEDULE_OBS), read_table(spark, tables_dir, METAR_REPORTS))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.training_rows(_active(spark, tables_dir))


def snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.
    Model fitting passes over its input several times; reading a written
    snapshot cuts the lineage back to the raw feeds and survives lost executors."""
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.with_label(_active(spark, tables_dir))


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_rows(spark, tables_dir)


def publish_model(spark: SparkSession, model: PipelineModel, models_root: str) -> str:
    """Save the model to a new version folder and mark it complete; scoring
    reads the newest complete version, so a model being written is never read."""
    path = store.new_version_path(models_root, store.next_version(spark, models_root))
    m.save_model(model, path)
    store.mark_complete(spark, path)
    return path


def current_model(spark: SparkSession, models_root: str) -> PipelineModel:
    path = store.current_path(spark, models_root)
    if path is None:
        raise FileNotFoundError(f"no published model under {models_root}")
    return m.load_model(path)


def fit_and_publish(spark: SparkSession, rows: DataFrame, models_root: str, seed: int = m.DEFAULT_SEED) -> str:
    return publish_model(spark, m.train_delay_model(rows, seed), models_root)


def train_delay_model(spark: SparkSession, tables_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    """Fit on complete active flights, publish the model, and return each
    training row with its in-sample prediction."""
    rows = snapshot(spark, training_rows(spark, tables_dir), "training_rows")
    path = fit_and_publish(spark, rows, run_folder(spark, "models"), seed)
    model = m.load_model(path)
    return model.transform(rows).select("label", *PREDICTORS, "prediction")


def index_flight_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_rows(spark, tables_dir)
    return m.rules_indexer().transform(rows).select("flight_rules", m.RULES_INDEX)


def index_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.airport_index_table(training_rows(spark, tables_dir))


def encode_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_rows(spark, tables_dir)
    m.check_training_rows(rows)
    return m.airport_encoding_table(m.airport_index_table(rows))


def _ordered_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete active rows numbered by their state key (flight_icao,
    flight_number), nulls first."""
    act = _active(spark, tables_dir)
    rows = m.complete_cases(
        act.select("flight_icao", "flight_number",
                   F.coalesce(F.col("dep_delayed"), F.lit(0)).cast("bigint").alias("label"), *PREDICTORS)
    )
    return m.with_row_index(rows, [F.col("flight_icao").asc_nulls_first(), F.col("flight_number").asc_nulls_first()])


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _ordered_training_rows(spark, tables_dir)
    m.check_training_rows(rows)
    return m.feature_entries(rows)


def delay_regressor_fit(spark: SparkSession, tables_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    """Fit the forest alone on assembled features; rows with label and prediction."""
    from pyspark.ml import Pipeline

    rows = snapshot(spark, _ordered_training_rows(spark, tables_dir), "training_rows")
    n = m.check_training_rows(rows)
    encoder = Pipeline(stages=m.feature_stages()).fit(rows)
    feats = encoder.transform(rows)
    forest = m.fit_forest(feats, n, encoder, seed)
    return forest.transform(feats).select("row_id", "label", "prediction")


def save_and_load_model(spark: SparkSession, tables_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    rows = snapshot(spark, training_rows(spark, tables_dir), "training_rows")
    fitted = m.train_delay_model(rows, seed)
    path = run_folder(spark, "model")
    m.save_model(fitted, path)
    m.save_model(fitted, path)  # saving again replaces the model in place
    loaded = m.load_model(path)
    before = fitted.transform(rows).select(*rows.columns, F.col("prediction").alias("prediction_saved"))
    after = loaded.transform(before)
    return after.select("label", "prediction_saved", F.col("prediction").alias("prediction_loaded"))


def score_flight_state(spark: SparkSession, tables_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    act = _active(spark, tables_dir)
    keyed = snapshot(spark, m.complete_cases(
        act.select("flight_icao", "flight_number",
                   F.coalesce(F.col("dep_delayed"), F.lit(0)).cast("bigint").alias("label"), *PREDICTORS)
    ), "training_rows")
    fitted = m.train_delay_model(keyed.select("label", *PREDICTORS), seed)
    return m.score(fitted, keyed).select("flight_icao", "flight_number", "prediction")


def validate_prediction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid requests and rejected ones with a reason; rejected rows
    are also written out."""
    checked = validate_requests(read_table(spark, tables_dir, PREDICTION_REQUESTS))
    out = run_folder(spark, "rejected_requests")
    checked.where(~F.col("valid")).write.parquet(out)
    return checked


def predict_requests(model: PipelineModel, checked: DataFrame, fail_on_unseen: bool = False) -> tuple[DataFrame, DataFrame]:
    """Score valid requests with a loaded model. Requests with an airport or
    flight rule the model never saw are rejected as 'unseen' (or fail the job
    when ``fail_on_unseen``). Returns (scored, rejected)."""
    valid = checked.where(F.col("valid"))
    if fail_on_unseen:
        seen = valid
        unseen = valid.limit(0)
    else:
        cond = m.seen_by_model(m.model_vocabulary(model))
        seen = valid.where(cond)
        unseen = valid.where(~cond).withColumn("reason", F.lit("unseen"))
    scored = m.score(model, seen.select("request_id", *PREDICTORS))
    out = scored.select("request_id", "prediction", labelled_json("prediction", PREDICTION_LABEL).alias("json"))
    rejected = checked.where(~F.col("valid")).unionByName(unseen.select(*checked.columns))
    return out, rejected


def predict_delay_requests(spark: SparkSession, tables_dir: str, seed: int = m.DEFAULT_SEED) -> DataFrame:
    """Train and publish a model from the state, load it once, and score the
    valid prediction requests; rejected requests are written with reasons."""
    models_root = run_folder(spark, "models")
    rows = snapshot(spark, training_rows(spark, tables_dir), "training_rows")
    fit_and_publish(spark, rows, models_root, seed)
    model = current_model(spark, models_root)
    checked = validate_requests(read_table(spark, tables_dir, PREDICTION_REQUESTS))
    scored, rejected = predict_requests(model, checked)
    rejected.write.parquet(run_folder(spark, "rejected_requests"))
    return scored
