"""Spherical Web Mercator (EPSG:3857) projection of EPSG:4326 degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 semi-major axis used by spherical Web Mercator, in metres.
EARTH_RADIUS = 6378137.0
# Latitude limit of the square Web Mercator world, in degrees.
MAX_LATITUDE = 85.0511287798066
# Half the world's width, and the whole width, in metres.
ORIGIN_SHIFT = math.pi * EARTH_RADIUS
WORLD_WIDTH = 2.0 * ORIGIN_SHIFT


def _usable(lat: Column, lng: Column) -> Column:
    return lat.isNotNull() & lng.isNotNull() & (F.abs(lat) <= F.lit(MAX_LATITUDE))


def mercator_x(lat: Column | str, lng: Column | str) -> Column:
    """x in metres; null when either coordinate is missing or the latitude lies
    beyond the Web Mercator limit."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lng) if isinstance(lng, str) else lng
    return F.when(_usable(la, lo), F.lit(EARTH_RADIUS) * F.radians(lo))


def mercator_y(lat: Column | str, lng: Column | str) -> Column:
    """y in metres, with the same null rule as :func:`mercator_x`."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lng) if isinstance(lng, str) else lng
    return F.when(
        _usable(la, lo),
        F.lit(EARTH_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4.0) + F.radians(la) / F.lit(2.0))),
    )
