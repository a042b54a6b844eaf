"""Web Mercator projection, pixel grids and map extent."""

import math

import pytest

from aerostat.operators import geo


def _positions(spark, rows):
    return spark.createDataFrame(
        [(1, i, lat, lng) for i, (lng, lat) in enumerate(rows)], "poll_id long, pos long, lat double, lng double"
    )


def test_known_points(spark):
    rows = [(0.0, 0.0), (2.55, 49.01), (-73.78, 40.64), (180.0, 85.0511287798066), (10.0, 86.0), (None, 1.0)]
    got = geo.to_web_mercator(_positions(spark, rows)).orderBy("pos").collect()
    want = [(0, 0), (283864.70, 6276558.36), (-8213152.03, 4959385.89), (20037508.34, 20037508.34), None, None]
    for r, w in zip(got, want):
        if w is None:
            assert r.x is None and r.y is None
        else:
            assert r.x == pytest.approx(w[0], abs=0.01) and r.y == pytest.approx(w[1], abs=0.01)


def test_points_keep_range_and_drop_inputs(spark):
    pts = geo.to_points(_positions(spark, [(200.0, 95.0), (1.0, None)])).orderBy("pos").collect()
    assert (pts[0].x, pts[0].y) == (200.0, 95.0)
    assert (pts[1].x, pts[1].y) == (None, None)
    assert "lat" not in pts[0].asDict()


def test_world_grid_counts_and_opacity(spark):
    rows = [(0.0, 0.0), (0.0, 0.0), (180.0, 0.0), (-180.0, -85.0), (None, None), (0.0, 89.0)]
    grid = geo.flights_map_grid(geo.to_web_mercator(_positions(spark, rows)), zoom=0)
    cells = {(r.px, r.py): (r.n, r.opacity) for r in grid.collect()}
    assert cells[(128, 128)] == (2, 0.75)
    assert cells[(255, 128)][0] == 1  # longitude 180 is clamped to the last pixel
    assert sum(n for n, _ in cells.values()) == 4


def test_extent_tiles_and_density(spark):
    rows = [(-10.0, -10.0), (10.0, 10.0), (10.0, 10.0)]
    proj = geo.to_web_mercator(_positions(spark, rows))
    e = geo.map_extent(proj, zoom=3).first()
    assert e.points == 3 and e.tile_x0 == 3 and e.tile_x1 == 4 and e.tile_y0 == 3 and e.tile_y1 == 4
    dens = {(r.px, r.py): r.n for r in geo.position_density(proj, 10, 10).collect()}
    assert dens == {(0, 9): 1, (9, 0): 2}


def test_empty_extent(spark):
    e = geo.map_extent(geo.to_web_mercator(_positions(spark, [(None, None)])), zoom=3).first()
    assert e.points == 0 and e.min_x is None and e.tile_x0 is None
    assert math.isclose(geo.WORLD_WIDTH, 40075016.68557849)
