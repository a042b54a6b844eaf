"""Departure weather read from a raw airport weather (METAR) report body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weather_from_body(body: Column | str) -> tuple[Column, Column]:
    """Return ``(flight_rules, wind_speed)`` read from a report body.

    ``flight_rules`` is the top-level JSON string ``flight_rules``;
    ``wind_speed`` is the JSON integer at ``wind_speed.value``. Each is null on
    its own when missing, null, of another JSON type (a bare number for
    ``wind_speed``, a fraction, a string) or when the body is not JSON at all
    (error pages). Strings are copied exactly.
    """
    b = F.col(body) if isinstance(body, str) else body
    doc = F.try_parse_json(b)
    rules_v = F.try_variant_get(doc, "$.flight_rules", "variant")
    wind_v = F.try_variant_get(doc, "$.wind_speed.value", "variant")
    flight_rules = F.when(
        F.schema_of_variant(rules_v) == F.lit("STRING"), F.try_variant_get(rules_v, "$", "string")
    )
    wind_speed = F.when(
        F.schema_of_variant(wind_v) == F.lit("BIGINT"), F.try_variant_get(wind_v, "$", "bigint")
    )
    return flight_rules, wind_speed
