"""Delay predictions by the model that was the newest when a request arrived.

Models are published under the time from which they count. Each batch looks
for models anew, so a retrained one takes over without a restart, and a
request is always scored by the model of its own time, however late its batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostat.operators import model as m
from aerostat.operators import store
from aerostat.schemas import PREDICTORS
from aerostat.sources.requests import validate_requests


def publish_model(spark: SparkSession, rows: DataFrame, models_root: str, at: datetime, seed: int = m.DEFAULT_SEED) -> str | None:
    """Fit the delay model on ``rows`` and publish it as the newest from ``at`` on.

    Returns None, and leaves the older model in force, if the rows can't give
    one. Rows with flight rules outside the vocabulary are skipped.
    """
    try:
        fitted = m.train_delay_model(rows, seed, unknown_rules="skip")
    except m.TrainingInputError:
        return None
    path = store.new_version_path(models_root, int(at.timestamp()))
    m.save_model(fitted, path)
    store.mark_complete(spark, path)
    return path


def score_arrivals(requests: DataFrame, models_root: str) -> DataFrame:
    """Add ``model_at`` and ``prediction`` to checked requests by their ``received_at``.

    Both are null before the first model; the prediction also for airports or
    flight rules that the model has never seen. Only models that were the
    newest at some time within the batch are loaded.
    """
    spark = requests.sparkSession
    first, last = requests.agg(*[f(F.unix_seconds("received_at")) for f in (F.min, F.max)]).first()
    models = {n: path for n, path in store.complete_versions(spark, models_root) if last is not None and n <= last}
    oldest = max((n for n in models if n <= first), default=None) if models else None
    models = {n: path for n, path in models.items() if oldest is None or n >= oldest}
    chosen = F.lit(None).cast("bigint")
    for n in sorted(models):
        chosen = F.when(F.unix_seconds("received_at") >= n, F.lit(n)).otherwise(chosen)
    rows = requests.select("request_id", *PREDICTORS, chosen.alias("model"))
    nothing = F.lit(None).cast("double").alias("prediction")
    scored = rows.where(F.col("model").isNull()).select("*", nothing)
    for n, path in models.items():
        model, its = m.load_model(path), rows.where(F.col("model") == n)
        seen = m.seen_by_model(m.model_vocabulary(model))
        scored = scored.unionByName(m.score(model, its.where(seen))).unionByName(its.where(~seen).select("*", nothing))
    return scored.select("request_id", F.timestamp_seconds("model").alias("model_at"), "prediction")


def scoring_job(requests: DataFrame, models_root: str, root: str, **trigger) -> StreamingQuery:
    """Score a stream of (request_id, received_at, body) as it arrives.

    Results and rejected requests, with their reasons, are kept under ``root``
    with the number of their batch. A batch that was finished before a stop is
    not scored again, and a repeated request counts once.
    """
    spark = requests.sparkSession

    def apply(batch: DataFrame, number: int) -> None:
        if number in dict(store.complete_versions(spark, f"{root}/scored")):
            return
        checked = validate_requests(batch, keep=("received_at",)).persist()
        try:
            store.write_version(checked.where(~F.col("valid")).select("request_id", "received_at", "reason"), f"{root}/rejected", number)
            store.write_version(score_arrivals(checked.where("valid"), models_root), f"{root}/scored", number)
        finally:
            checked.unpersist()

    writer = requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(apply)
    return writer.option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def results(spark: SparkSession, root: str, kind: str = "scored") -> DataFrame:
    """Everything that the job has ``scored`` or ``rejected``, each batch once."""
    return spark.read.parquet(*dict(store.complete_versions(spark, f"{root}/{kind}")).values())
