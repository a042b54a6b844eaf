"""Provider requests that are sent until they are answered.

Every attempt is one row of a log in the shared folder: which request, the
how-manyth attempt, what came back and when the next one is due. The log alone
decides what to send, so a job that stops goes on where it was, and a request
that was answered is never sent again. A failing request holds up no other.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.operators import store

#: Turns requests into responses: the same rows with ``http_status`` and ``body``.
Fetch = Callable[[DataFrame], DataFrame]
TOO_MANY_REQUESTS, SERVER_ERROR = 429, 500


@dataclass(frozen=True)
class Retries:
    """How long to go on with one provider: each request is sent at most
    ``limit`` times, ``wait`` seconds after the first attempt and then after
    twice the time before."""

    limit: int = 3
    wait: float = 60.0


def is_answer(http_status: Column) -> Column:
    """Whether a response settles its request. No response, too many requests
    and server errors may pass; anything else, 404 included, is an answer."""
    return F.coalesce((http_status != TOO_MANY_REQUESTS) & (http_status < SERVER_ERROR), F.lit(False))


def outcomes(spark: SparkSession, log: str, key: list[str]) -> DataFrame | None:
    """The last attempt of every request in the log and its number as ``attempts``."""
    paths = [path for _, path in store.complete_versions(spark, log)]
    if not paths:
        return None
    last = F.max_by(F.struct("answered", "http_status", "body", "next_due"), "attempt")
    return spark.read.parquet(*paths).groupBy(*key).agg(F.max("attempt").alias("attempts"), last.alias("last")).select(*key, "attempts", "last.*")


def _open(requests: DataFrame, key: list[str], log: str, limit: int) -> DataFrame:
    """Requests that are neither answered nor out of attempts, with the number of ``attempts`` so far."""
    known = outcomes(requests.sparkSession, log, key)
    if known is None:
        return requests.withColumns({"attempts": F.lit(0).cast("bigint"), "next_due": F.lit(0.0)})
    tried = requests.join(known.select(*key, "attempts", "answered", "next_due"), key, "left")
    tried = tried.where(F.col("attempts").isNull() | (~F.col("answered") & (F.col("attempts") < limit)))
    return tried.select(*requests.columns, F.coalesce("attempts", F.lit(0)).alias("attempts"), F.coalesce("next_due", F.lit(0.0)).alias("next_due"))


def fetch_until_answered(requests: DataFrame, key: list[str], log: str, fetch: Fetch, retries: Retries = Retries(),
                         sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send each request until it is answered or has been sent ``retries.limit`` times.

    ``requests`` are told apart by ``key``, which holds no nulls; repeated rows
    are sent once. ``fetch`` also gets the number of earlier ``attempts``.
    Returns per request ``attempts``, ``answered`` and what the last attempt
    received. The requests of one round are logged together: a round that was
    cut short counts as not sent.
    """
    spark = requests.sparkSession
    requests = requests.dropDuplicates(key)
    while True:
        due = _open(requests, key, log, retries.limit)
        first = due.agg(F.min("next_due")).first()[0]
        if first is None:
            break
        sleep(max(0.0, first - time.time()))
        now = time.time()
        got = fetch(due.where(F.col("next_due") <= max(now, first)).drop("next_due"))
        status = F.col("http_status").cast("bigint")
        attempt = got.select(
            *key, (F.col("attempts") + 1).alias("attempt"), F.lit(now).alias("sent_at"), is_answer(status).alias("answered"),
            status.alias("http_status"), "body", (now + retries.wait * F.pow(F.lit(2.0), "attempts")).alias("next_due"),
        )
        store.write_version(attempt, log, store.next_version(spark, log))
    known = outcomes(spark, log, key)
    if known is None:  # nothing was asked
        return requests.select(*key, F.lit(0).cast("bigint").alias("attempts"), F.lit(False).alias("answered"),
                               F.lit(None).cast("bigint").alias("http_status"), F.lit(None).cast("string").alias("body"))
    return requests.select(*key).join(known.drop("next_due"), key)
