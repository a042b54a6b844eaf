"""Aircraft positions on a Web Mercator map: points, projection, pixel-grid
counts and the map's extent. The map image itself is replaced by the table of
per-pixel counts with the opacity that points drawn at alpha 0.5 reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.functions.geo import ORIGIN_SHIFT, WORLD_WIDTH, mercator_x, mercator_y

TILE_SIZE = 256


def distinct_positions(positions: DataFrame) -> DataFrame:
    """One row per (poll_id, pos); redelivered copies are identical in every
    column, so ``distinct`` of the projected columns removes them."""
    return positions.distinct()


def to_points(positions: DataFrame) -> DataFrame:
    """EPSG:4326 points: x = lng, y = lat, both null when either is missing;
    lat and lng are dropped. No range check."""
    ok = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    return positions.select(
        *[c for c in positions.columns if c not in ("lat", "lng")],
        F.when(ok, F.col("lng")).alias("x"),
        F.when(ok, F.col("lat")).alias("y"),
    )


def to_web_mercator(positions: DataFrame) -> DataFrame:
    """x and y in metres; null for missing coordinates or polar latitudes."""
    return positions.select(
        *[c for c in positions.columns if c not in ("lat", "lng")],
        mercator_x("lat", "lng").alias("x"),
        mercator_y("lat", "lng").alias("y"),
    )


def _opacity(n):
    return F.lit(1.0) - F.pow(F.lit(0.5), n.cast("double"))


def extent(projected: DataFrame) -> DataFrame:
    """One row: bounding box of the usable projected points and their number."""
    usable = projected.where(F.col("x").isNotNull())
    return usable.agg(
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.count(F.lit(1)).alias("points"),
    )


def _tile(metres_from_edge, zoom: int):
    n = 2 ** zoom
    t = F.floor(metres_from_edge / F.lit(WORLD_WIDTH) * F.lit(float(n)))
    # least() skips nulls, so keep an empty extent null explicitly.
    return F.when(t.isNotNull(), F.least(t, F.lit(n - 1))).cast("bigint")


def map_extent(projected: DataFrame, zoom: int = 3) -> DataFrame:
    """Bounding box and the range of map tiles covering it at ``zoom``; all
    null with ``points`` 0 when no position is usable."""
    e = extent(projected)
    return e.select(
        "min_x", "max_x", "min_y", "max_y", "points",
        _tile(F.col("min_x") + F.lit(ORIGIN_SHIFT), zoom).alias("tile_x0"),
        _tile(F.col("max_x") + F.lit(ORIGIN_SHIFT), zoom).alias("tile_x1"),
        _tile(F.lit(ORIGIN_SHIFT) - F.col("max_y"), zoom).alias("tile_y0"),
        _tile(F.lit(ORIGIN_SHIFT) - F.col("min_y"), zoom).alias("tile_y1"),
    )


def _cell(offset, span, size: int):
    scaled = F.when(span > F.lit(0.0), F.floor(offset / span * F.lit(float(size)))).otherwise(F.lit(0))
    return F.least(scaled, F.lit(size - 1)).cast("bigint")


def position_density(projected: DataFrame, width: int = 3600, height: int = 3600) -> DataFrame:
    """Positions per cell of a ``width`` x ``height`` pixel grid stretched over
    the points' bounding box. The box is one aggregated row joined to every
    point (a broadcast of exactly one row); cells are counted with map-side
    partial aggregation, so a crowded cell does not overload one task."""
    usable = projected.where(F.col("x").isNotNull())
    box = extent(projected).select("min_x", "max_x", "min_y", "max_y")
    placed = usable.crossJoin(F.broadcast(box)).select(
        _cell(F.col("x") - F.col("min_x"), F.col("max_x") - F.col("min_x"), width).alias("px"),
        _cell(F.col("max_y") - F.col("y"), F.col("max_y") - F.col("min_y"), height).alias("py"),
    )
    return placed.groupBy("px", "py").agg(F.count(F.lit(1)).alias("n")).select(
        "px", "py", "n", _opacity(F.col("n")).alias("opacity")
    )


def flights_map_grid(projected: DataFrame, zoom: int = 3) -> DataFrame:
    """Positions per pixel of the whole Web Mercator world at ``zoom``
    (256 * 2^zoom pixels square), with the opacity of points drawn at 0.5."""
    size = TILE_SIZE * 2 ** zoom
    usable = projected.where(F.col("x").isNotNull())
    px = F.least(F.floor((F.col("x") + F.lit(ORIGIN_SHIFT)) / F.lit(WORLD_WIDTH) * F.lit(float(size))),
                 F.lit(size - 1)).cast("bigint")
    py = F.least(F.floor((F.lit(ORIGIN_SHIFT) - F.col("y")) / F.lit(WORLD_WIDTH) * F.lit(float(size))),
                 F.lit(size - 1)).cast("bigint")
    cells = usable.select(px.alias("px"), py.alias("py"))
    return cells.groupBy("px", "py").agg(F.count(F.lit(1)).alias("n")).select(
        "px", "py", "n", _opacity(F.col("n")).alias("opacity")
    )
