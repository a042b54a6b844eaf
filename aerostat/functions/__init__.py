"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation."""

from aerostat.functions.numeric import delay_or_zero, ratio, round2
from aerostat.functions.jsonfmt import json_decimal, json_string, labelled_json
from aerostat.functions.weather import weather_from_body
from aerostat.functions.geo import mercator_x, mercator_y

__all__ = [
    "delay_or_zero",
    "ratio",
    "round2",
    "json_decimal",
    "json_string",
    "labelled_json",
    "weather_from_body",
    "mercator_x",
    "mercator_y",
]
