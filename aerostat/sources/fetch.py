"""Fetch provider responses on executors.

A table of requests (one URL per row, e.g. from
:func:`aerostat.operators.weather.station_requests`) is spread over the
cluster and each task calls the provider for its rows, giving one response
row per request: ``(..request columns.., http_status, body, error)``. The
responses are then parsed exactly like saved ones (:mod:`aerostat.sources.feeds`),
so live and replayed ingest share one code path. Keys and tokens are passed
at call time, added to each call by the transport, and never written to any
column.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# transport(url, headers, params) -> (http_status, body text)
Transport = Callable[[str, dict, dict], tuple[int, str]]

AIRLABS_BASE = "https://airlabs.co/api/v9/"
AVIATIONSTACK_BASE = "http://api.aviationstack.com/v1/"


def http_get(url: str, headers: dict, params: dict, timeout: float = 30.0) -> tuple[int, str]:
    """Plain HTTP GET; an HTTP error status still returns its body."""
    full = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(params) if params else url
    req = urllib.request.Request(full, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def fetch_responses(
    requests: DataFrame,
    url_col: str = "url",
    headers: dict | None = None,
    params: dict | None = None,
    transport: Transport | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One response row per request row. ``partitions`` bounds how many
    tasks call the provider at once (its rate limit); a failed call gives a
    null status and body and the error text, instead of failing the job."""
    call = transport or http_get
    hdrs, prms = dict(headers or {}), dict(params or {})
    schema = StructType(
        requests.schema.fields
        + [StructField("http_status", LongType()), StructField("body", StringType()),
           StructField("error", StringType())]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            status, body, error = [], [], []
            for url in pdf[url_col]:
                try:
                    s, b = call(url, hdrs, prms)
                    status.append(s)
                    body.append(b)
                    error.append(None)
                except Exception as e:  # network failures become rows, not task failures
                    status.append(None)
                    body.append(None)
                    error.append(f"{type(e).__name__}: {e}")
            out = pdf.copy()
            out["http_status"] = pd.array(status, dtype="Int64")
            out["body"] = body
            out["error"] = error
            yield out

    spread = requests.repartition(partitions) if partitions else requests
    return spread.mapInPandas(run, schema)


def bearer(token: str) -> dict:
    """Authorization header of the weather provider."""
    return {"Authorization": f"BEARER {token}"}


def land_responses(requests: DataFrame, key: list[str], landing: str, fetch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fetch what has not landed yet, write it to ``landing`` and return all landed rows.

    ``requests`` has one row per ``key``, and ``fetch`` turns requests into
    responses, e.g. :func:`fetch_responses` with its credentials bound. Results
    are read from the folder, so reading them again calls no provider. A failed
    call lands too, with ``answered`` false; it stops no other. A job that stops
    half-way lands nothing, and its next run sends those requests again.
    """
    spark = requests.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(landing)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        landed = spark.read.schema(requests.select(*key).schema).parquet(landing)  # a job that stopped may have left no file
        requests = requests.join(landed, key, "left_anti")
    got = fetch(requests)
    got = got.select(*requests.columns, F.col("http_status").isNotNull().alias("answered"), F.col("http_status").cast("bigint"), "body")
    got.write.mode("append").parquet(landing)
    return spark.read.schema(got.schema).parquet(landing)
