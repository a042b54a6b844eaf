"""Provider responses: envelopes holding an ordered record array.

Schedule and position responses carry their records under ``response``,
catalog and live-flight responses under ``data``. A response is one row
(``poll_id``, ``body``); unwrapping explodes its array with each element's
zero-based place, which together with ``poll_id`` is the arrival order.
Elements keep their original JSON text (key order and values unchanged);
typed fields are read from each element with exact JSON type checks, so a
field of the wrong type is null on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.schemas import AIRLINE_DDL, POSITION_DDL, SCHEDULE_RECORD_TYPES

# JSON value types (as Spark's variant reports them) accepted per Spark type.
_VARIANT_TYPES = {"string": ["STRING"], "bigint": ["BIGINT"], "timestamp": ["STRING"]}
# Provider time format of schedule records, in UTC.
SCHEDULE_TIME_FORMAT = "yyyy-MM-dd HH:mm"
# Time format of aircraft positions, in UTC.
POSITION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def record_texts(body: Column, key: str | None) -> Column:
    """The JSON text of each element of the array under ``key`` (or of a bare
    top-level array when ``key`` is None); null when there is no such array."""
    if key is None:
        return F.from_json(body, "array<string>")
    return F.from_json(body, f"struct<`{key}`: array<string>>")[key]


def is_json(body: Column) -> Column:
    """Whether a text parses as JSON. It is read as a stream, so neither its
    size nor a repeated key matters, as they would for a variant value."""
    return F.coalesce(F.get_json_object(body, "$").isNotNull() | (F.trim(body) == F.lit("null")), F.lit(False))


def body_kind(body: Column, key: str) -> Column:
    """'records' when the body is a JSON object with an array under ``key``,
    'no_records' when it is JSON without one, 'not_json' otherwise."""
    return (
        F.when(~is_json(body), F.lit("not_json"))
        .when(record_texts(body, key).isNotNull(), F.lit("records"))
        .otherwise(F.lit("no_records"))
    )


def typed_field(doc: Column, name: str, spark_type: str) -> Column:
    """Field ``name`` of a parsed record, null when absent, null or of another
    JSON type. Times are 'YYYY-MM-DD HH:MM' text in UTC."""
    v = F.try_variant_get(doc, f"$.`{name}`" if not name.isidentifier() else f"$.{name}", "variant")
    ok = F.schema_of_variant(v).isin(*_VARIANT_TYPES[spark_type])
    if spark_type == "timestamp":
        text = F.try_variant_get(v, "$", "string")
        value = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(SCHEDULE_TIME_FORMAT + " XXX"))
    else:
        value = F.try_variant_get(v, "$", spark_type)
    return F.when(ok, value)


def _placed(records: DataFrame) -> DataFrame:
    """Places as 64-bit numbers, like those of stored records."""
    return records.withColumn("pos", F.col("pos").cast("bigint"))


def unwrap(responses: DataFrame, key: str | None, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per array element: the kept response columns, ``pos`` and
    ``raw`` (the element's JSON text). Bodies without an array yield nothing."""
    keep = keep if keep is not None else ["poll_id"]
    texts = record_texts(F.col(body), key)
    if key is not None:
        texts = F.when(is_json(F.col(body)), texts)
    return _placed(responses.select(*keep, F.posexplode(texts).alias("pos", "raw")))


def schedule_fields(records: DataFrame, raw: str = "raw") -> DataFrame:
    """Add the typed schedule columns read from each record's JSON text."""
    doc = F.try_parse_json(F.col(raw))
    return records.select(
        "*", *[typed_field(doc, name, t).alias(name) for name, t in SCHEDULE_RECORD_TYPES.items()]
    )


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Responses equal in ``poll_id`` are redelivered copies."""
    return responses.dropDuplicates(["poll_id"])


def unwrap_schedule_responses(responses: DataFrame) -> DataFrame:
    """Typed schedule records of every usable response, in feed order."""
    recs = unwrap(distinct_responses(responses), "response")
    return schedule_fields(recs)


def airline_records(responses: DataFrame, body: str = "body") -> DataFrame:
    """Typed airline records of raw responses, whichever of the two envelope
    keys holds their array: (envelope, pos, the fifteen strings)."""
    keys = ("response", "data")
    doc = F.from_json(body, ", ".join(f"{k} array<struct<{AIRLINE_DDL.replace('` ', '`: ')}>>" for k in keys))
    arrays = F.array(*[F.struct(F.lit(k).alias("envelope"), doc[k].alias("records")) for k in keys])
    found = responses.select(F.inline(arrays)).select("envelope", F.posexplode("records").alias("pos", "record"))
    return _placed(found.select("envelope", "pos", "record.*"))


def position_records(responses: DataFrame) -> DataFrame:
    """Typed aircraft positions of raw responses, in feed order. Times are UTC
    text; a field that is absent, null or of another type is null on its own."""
    options = {"timestampFormat": POSITION_TIME_FORMAT, "timeZone": "UTC"}
    records = unwrap(responses, "response")
    return records.select("poll_id", "pos", F.from_json("raw", POSITION_DDL, options).alias("r")).select("poll_id", "pos", "r.*")


def quarantine_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be unwrapped, with the reason: 'not_json' (null,
    HTML, truncated) or 'no_records' (JSON without a response array, whatever
    the HTTP status)."""
    kind = body_kind(F.col("body"), "response")
    reasons = responses.select("response_id", "poll_id", "http_status", kind.alias("reason"))
    # Copies are dropped after the bodies, so no body is shuffled.
    return distinct_responses(reasons.where(F.col("reason") != F.lit("records")))


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole JSON files as rows (``file``, ``text``, plus any partition
    columns of the folder layout). One file is one provider response, so each
    file is parsed by one task and many files spread over the cluster."""
    df = spark.read.text(path, wholetext=True)
    return df.select("*", F.col("_metadata.file_path").alias("file")).withColumnRenamed("value", "text")


def file_records(files: DataFrame, key: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Records of saved JSON files holding either a bare array or an envelope
    with the array under ``key``; both give the same rows, in file order."""
    keep = keep if keep is not None else [c for c in files.columns if c != text]
    body = F.col(text)
    # An array schema does not match an object and vice versa, so at most one applies.
    texts = F.coalesce(record_texts(body, None), record_texts(body, key))
    return _placed(files.select(*keep, F.posexplode(texts).alias("pos", "raw")))
