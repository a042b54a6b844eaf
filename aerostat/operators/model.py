"""Delay-prediction model: random-forest regression on active flight state.

Training rows are active state rows; the label is the departure delay with
null as 0, and rows with any null predictor are dropped after labelling.
Features, in order: duration, one-hot departure airport, one-hot arrival
airport (indexed by falling frequency then code, last category dropped), the
flight-rules index (VFR 0, MVFR 1, IFR 2, LIFR 3, a categorical feature) and
wind speed.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostat.functions.numeric import round2
from aerostat.plans.workspace import run_folder
from aerostat.schemas import FLIGHT_RULES, PREDICTORS, TRAINING_VIEW

RULES_INDEX = "flight_rules_index"
AIRPORT_INDEX = {"dep_icao": "dep_icao_index", "arr_icao": "arr_icao_index"}
AIRPORT_VECTOR = {"dep_icao": "dep_icao_vec", "arr_icao": "arr_icao_vec"}
FEATURES = "features"
DEFAULT_SEED = 20240101
#: Feature values that a task may hold while a forest is fitted, at four bytes each.
TASK_VALUES = 16_000_000


class TrainingInputError(ValueError):
    """Raised when the training rows cannot give a model."""


def with_label(training: DataFrame) -> DataFrame:
    """``label`` = departure delay, 0 when null; no other column is filled."""
    return training.select(
        F.coalesce(F.col("dep_delayed"), F.lit(0)).cast("bigint").alias("label"), *PREDICTORS
    )


def complete_cases(labelled: DataFrame) -> DataFrame:
    """Rows with every predictor known (the label was filled first)."""
    return labelled.dropna("any", subset=PREDICTORS)


def training_rows(active_state: DataFrame) -> DataFrame:
    return complete_cases(with_label(active_state.select(*TRAINING_VIEW)))


def rules_indexer(handle_invalid: str = "error") -> StringIndexerModel:
    """Fixed flight-rules vocabulary; other values fail unless skipped."""
    return StringIndexerModel.from_labels(
        FLIGHT_RULES, inputCol="flight_rules", outputCol=RULES_INDEX, handleInvalid=handle_invalid
    )


def airport_indexer(handle_invalid: str = "error") -> StringIndexer:
    """Separate departure and arrival indexes: most frequent code first,
    equal counts in ascending code order."""
    return StringIndexer(
        inputCols=list(AIRPORT_INDEX),
        outputCols=list(AIRPORT_INDEX.values()),
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def airport_encoder() -> OneHotEncoder:
    return OneHotEncoder(
        inputCols=list(AIRPORT_INDEX.values()), outputCols=list(AIRPORT_VECTOR.values()), dropLast=True
    )


def feature_assembler() -> VectorAssembler:
    return VectorAssembler(
        inputCols=["duration", AIRPORT_VECTOR["dep_icao"], AIRPORT_VECTOR["arr_icao"], RULES_INDEX, "wind_speed"],
        outputCol=FEATURES,
    )


def delay_regressor(seed: int = DEFAULT_SEED, **params) -> RandomForestRegressor:
    """Random-forest regression with the service's settings: 20 trees,
    depth 5, 32 bins, variance impurity, bootstrap."""
    settings = dict(numTrees=20, maxDepth=5, maxBins=32, impurity="variance", bootstrap=True)
    settings.update(params)
    return RandomForestRegressor(featuresCol=FEATURES, labelCol="label", seed=seed, **settings)


def feature_stages(handle_invalid: str = "error") -> list:
    return [rules_indexer(handle_invalid), airport_indexer(handle_invalid), airport_encoder(), feature_assembler()]


def check_training_rows(rows: DataFrame) -> int:
    """Fail clearly on empty input or a column with a single airport (one-hot
    encoding with the last category dropped would give an empty vector).
    One aggregated row reaches the Spark driver."""
    r = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("dep_icao").alias("dep"),
        F.count_distinct("arr_icao").alias("arr"),
    ).first()
    if r["n"] == 0:
        raise TrainingInputError("no complete active flights to train on")
    if r["dep"] < 2 or r["arr"] < 2:
        raise TrainingInputError("training needs at least two distinct departure and arrival airports")
    return int(r["n"])


def fit_forest(encoded: DataFrame, n: int, encoder: PipelineModel, seed: int = DEFAULT_SEED, **params) -> RandomForestRegressionModel:
    """Fit the forest on ``n`` rows that ``encoder`` has encoded.

    The forest unfolds each row to one value per airport, so a small file of
    rows can fill a task's memory. Rows are spread over enough parts for that.
    """
    width = sum(len(labels) for labels in fitted_airport_indexer(encoder).labelsArray)
    parts = math.ceil(n * width / TASK_VALUES)
    if parts > 1:
        encoded = encoded.repartition(max(parts, encoded.sparkSession.sparkContext.defaultParallelism))
    return delay_regressor(seed, **params).fit(encoded)


def train_delay_model(rows: DataFrame, seed: int = DEFAULT_SEED, unknown_rules: str = "error", **params) -> PipelineModel:
    """Fit indexers, encoder, assembler and forest on all training rows.
    ``unknown_rules="skip"`` leaves out rows whose flight rules are outside
    the vocabulary; by default they fail the job. ``params`` are the forest's."""
    if unknown_rules == "skip":
        rows = rows.where(F.col("flight_rules").isin(FLIGHT_RULES))
    n = check_training_rows(rows)
    encoder = Pipeline(stages=feature_stages()).fit(rows)
    return PipelineModel([*encoder.stages, fit_forest(encoder.transform(rows), n, encoder, seed, **params)])


def save_model(model: PipelineModel, path: str) -> str:
    """Save, replacing any model already at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def fitted_airport_indexer(model: PipelineModel) -> StringIndexerModel:
    """The airport indexer of a fitted delay model (its only multi-column indexer)."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and len(stage.labelsArray) == len(AIRPORT_INDEX):
            return stage
    raise ValueError("model has no airport indexer")


def model_vocabulary(model: PipelineModel) -> dict[str, list[str]]:
    """Codes the model can score: its airport labels and the rules vocabulary.
    Bounded by the number of airports, so it is held on the Spark driver."""
    labels = fitted_airport_indexer(model).labelsArray
    return {"dep_icao": list(labels[0]), "arr_icao": list(labels[1]), "flight_rules": list(FLIGHT_RULES)}


def seen_by_model(vocabulary: dict[str, list[str]]):
    """Condition: every categorical field has a value the model was fitted on."""
    cond = F.lit(True)
    for field, values in vocabulary.items():
        cond = cond & F.col(field).isin(values)
    return cond


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Model prediction per row, rounded to two places like Python's round."""
    out = model.transform(rows)
    return out.select(*rows.columns, round2("prediction").alias("prediction"))


# -- encoders as tables -----------------------------------------------------

def airport_index_table(rows: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """(column, code, rows, idx) for both airport columns, using the fitted
    airport indexer (fitted here when no model is given)."""
    indexer = fitted_airport_indexer(model) if model is not None else airport_indexer().fit(rows)
    parts = []
    for i, col in enumerate(AIRPORT_INDEX):
        counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        single = StringIndexerModel.from_arrays_of_labels(
            [indexer.labelsArray[i]], inputCols=[col], outputCols=["idx"]
        )
        parts.append(
            single.transform(counts).select(
                F.lit(col).alias("column"), F.col(col).alias("code"), "rows", F.col("idx").cast("bigint")
            )
        )
    return parts[0].unionByName(parts[1])


def airport_encoding_table(index_table: DataFrame) -> DataFrame:
    """(column, code, width, hot): the one-hot vector of each code, dropping
    the last category (all zeros)."""
    k = F.max("idx").over(Window.partitionBy("column")) + F.lit(1)
    return index_table.select(
        "column", "code", (k - F.lit(1)).alias("width"),
        F.when(F.col("idx") < k - F.lit(1), F.col("idx")).alias("hot"),
    )


def with_row_index(df: DataFrame, order: list, name: str = "row_id") -> DataFrame:
    """Consecutive 0-based row numbers in the given order, without moving all
    rows into one task: range-partition and sort, count rows per partition,
    and add each partition's offset (one small row per partition).

    The sorted rows are written once and both uses read that copy: range
    partitioning samples its input, so a second run may split it differently.
    """
    path = run_folder(df.sparkSession, "numbered_rows")
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df.select("*", F.spark_partition_id().alias("_part"),
                     F.monotonically_increasing_id().alias("_mid")).write.parquet(path)
    tagged = df.sparkSession.read.parquet(path)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.select(
        *df.columns, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_mid") - F.col("_first")).alias(name)
    )


def feature_entries(rows: DataFrame, row_id: str = "row_id") -> DataFrame:
    """(row_id, feature, value) for every non-zero feature position of training rows.

    A row has at most five, whatever the number of airports, so they are
    taken from the indexes instead of widening the assembled vector.
    """
    indexer = airport_indexer().fit(rows)
    departures, arrivals = (len(labels) - 1 for labels in indexer.labelsArray)
    indexed = indexer.transform(rules_indexer().transform(rows))
    hot = lambda column, width: F.when(F.col(column) < F.lit(width), F.lit(1.0))
    dep, arr = AIRPORT_INDEX.values()
    places = [
        (F.lit(0), F.col("duration")),
        (F.lit(1) + F.col(dep), hot(dep, departures)),
        (F.lit(1 + departures) + F.col(arr), hot(arr, arrivals)),
        (F.lit(1 + departures + arrivals), F.col(RULES_INDEX)),
        (F.lit(2 + departures + arrivals), F.col("wind_speed")),
    ]
    entries = F.array(*[F.struct(at.cast("bigint").alias("feature"), v.cast("double").alias("value")) for at, v in places])
    return indexed.select(row_id, F.inline(entries)).where(F.col("value") != F.lit(0.0))
