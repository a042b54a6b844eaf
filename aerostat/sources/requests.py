"""Delay-prediction requests: a JSON body with five required typed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Required request fields and the JSON type each must have.
REQUEST_FIELDS = {
    "dep_icao": "STRING",
    "arr_icao": "STRING",
    "duration": "BIGINT",
    "flight_rules": "STRING",
    "wind_speed": "BIGINT",
}
_SPARK_TYPE = {"STRING": "string", "BIGINT": "bigint"}


def validate_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields plus ``valid`` and ``reason`` for every distinct request (see :func:`check_requests`)."""
    return check_requests(requests.select("request_id", *keep, "body").distinct(), keep)


def check_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields plus ``valid`` and ``reason`` for every request.

    A request is valid when its body is a JSON object whose five fields are
    present, non-null and of their JSON type (strings, or integers without a
    fraction). Otherwise the first reason that applies: 'not_json',
    'missing' (absent or null), 'type'. Extra fields are ignored and strings
    are kept exactly. Invalid requests carry null fields. Columns to ``keep``
    follow the request id.
    """
    doc = F.try_parse_json(F.col("body"))
    is_object = F.try_variant_get(doc, "$", "map<string, variant>").isNotNull()
    kinds = {f: F.schema_of_variant(F.try_variant_get(doc, f"$.{f}", "variant")) for f in REQUEST_FIELDS}
    missing = F.lit(False)
    wrong = F.lit(False)
    for f, t in REQUEST_FIELDS.items():
        missing = missing | kinds[f].isNull() | (kinds[f] == F.lit("VOID"))
        wrong = wrong | (kinds[f] != F.lit(t))
    reason = (
        F.when(doc.isNull() | ~is_object, F.lit("not_json"))
        .when(missing, F.lit("missing"))
        .when(wrong, F.lit("type"))
    )
    typed = [
        F.when(reason.isNull(), F.try_variant_get(doc, f"$.{f}", _SPARK_TYPE[t])).alias(f)
        for f, t in REQUEST_FIELDS.items()
    ]
    return requests.select("request_id", *keep, *typed, reason.isNull().alias("valid"), reason.alias("reason"))
