"""Dissolve (union area and centroid) and the inverse projection.

Shapes are small hand-made polygons with known answers, random rectangle
sets checked against an exact brute force on compressed coordinates, and
random slanted triangles checked by comparing the window path with the
crossing-aware sweep on every slab.
"""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import Row

from citypulse.operators.dissolve import dissolve_moments, sweep_slab
from citypulse.functions.projection import to_lonlat
from citypulse.operators.zones import borough_area_and_centroid, region_centroids

SCHEMA = "grp string, fid long, rings array<array<struct<x:double,y:double>>>"


def rect(x0, y0, x1, y1, clockwise=True):
    pts = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    if not clockwise:
        pts = pts[::-1]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def run(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    out = dissolve_moments(df, "grp", "fid", "rings", **kw).collect()
    return {r.grp: (r.area, r.cx, r.cy) for r in out}


def close(a, b, tol=1e-7):
    return a is not None and b is not None and abs(a - b) <= tol * max(1.0, abs(b))


@pytest.mark.parametrize("sweep_all", [False, True])
def test_hand_made_cases(spark, sweep_all):
    rows = [
        ("shared", 1, [rect(0, 0, 2, 2)]), ("shared", 2, [rect(2, 0, 6, 2)]),
        ("hole", 1, [rect(0, 0, 4, 4), rect(1, 1, 2, 2, clockwise=False)]),
        ("islands", 1, [rect(0, 0, 1, 1)]), ("islands", 2, [rect(4, 0, 6, 2)]),
        ("overlap", 1, [rect(0, 0, 4, 2)]), ("overlap", 2, [rect(3, 0, 5, 2)]),
        ("repeated", 1, [rect(0, 0, 2, 2)]), ("repeated", 2, [rect(0, 0, 2, 2)]),
        ("filled_hole", 1, [rect(0, 0, 4, 4), rect(1, 1, 2, 2, clockwise=False)]),
        ("filled_hole", 2, [rect(1, 1, 2, 2)]),
        ("empty", 1, None), ("empty", 2, []),
    ]
    got = run(spark, rows, sweep_all=sweep_all)
    expected = {
        "shared": (12, 3, 1), "hole": (15, 61 / 30, 61 / 30), "islands": (5, 4.1, 0.9),
        "overlap": (10, 2.5, 1), "repeated": (4, 1, 1), "filled_hole": (16, 2, 2),
    }
    for g, (a, cx, cy) in expected.items():
        assert close(got[g][0], a) and close(got[g][1], cx) and close(got[g][2], cy), (g, got[g])
    assert got["empty"] == (0.0, None, None)


def test_collinear_points_and_start_point_do_not_matter(spark):
    base = [(0, 0), (0, 3), (5, 3), (5, 0), (0, 0)]
    extra = [(2.5, 3), (5, 3), (5, 0), (2, 0), (0, 0), (0, 1.5), (0, 3), (2.5, 3)]
    # ring b starts mid-edge and carries extra collinear points
    rows = [("a", 1, [[{"x": float(x), "y": float(y)} for x, y in base]]),
            ("b", 1, [[{"x": float(x), "y": float(y)} for x, y in extra]])]
    got = run(spark, rows)
    assert close(got["a"][0], 15) and close(got["b"][0], 15)
    assert close(got["a"][1], got["b"][1]) and close(got["a"][2], got["b"][2])


def _brute_force_rectangles(rects):
    xs = sorted({v for r in rects for v in (r[0], r[2])})
    ys = sorted({v for r in rects for v in (r[1], r[3])})
    area = mx = my = 0.0
    for (xa, xb), (ya, yb) in itertools.product(zip(xs, xs[1:]), zip(ys, ys[1:])):
        cx, cy = (xa + xb) / 2, (ya + yb) / 2
        if any(r[0] <= cx <= r[2] and r[1] <= cy <= r[3] for r in rects):
            a = (xb - xa) * (yb - ya)
            area += a
            mx += a * cx
            my += a * cy
    return area, mx / area, my / area


def test_random_rectangles_match_brute_force(spark):
    rng = random.Random(7)
    rows, truth = [], {}
    for g in range(6):
        rects = []
        for i in range(rng.randint(1, 7)):
            x0, y0 = rng.randint(0, 20), rng.randint(0, 20)
            rects.append((x0, y0, x0 + rng.randint(1, 9), y0 + rng.randint(1, 9)))
            rows.append((f"g{g}", i, [rect(*rects[-1], clockwise=bool(rng.getrandbits(1)))]))
        truth[f"g{g}"] = _brute_force_rectangles(rects)
    got = run(spark, rows, cuts_per_cell=2)
    for g, (a, cx, cy) in truth.items():
        assert close(got[g][0], a) and close(got[g][1], cx) and close(got[g][2], cy), (g, got[g], truth[g])


def test_slanted_overlaps_agree_between_paths(spark):
    rng = random.Random(11)
    rows = []
    for g in range(4):
        for i in range(5):
            pts = [(rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(3)]
            ring = [{"x": x, "y": y} for x, y in pts + pts[:1]]
            rows.append((f"t{g}", i, [ring]))
    fast = run(spark, rows)
    swept = run(spark, rows, sweep_all=True)
    for g in fast:
        for a, b in zip(fast[g], swept[g]):
            assert close(a, b, 1e-9), (g, fast[g], swept[g])


def test_two_crossing_triangles_exact(spark):
    # a square split by its diagonals into two overlapping triangles: union is the square
    t1 = [{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 4.0}, {"x": 4.0, "y": 0.0}, {"x": 0.0, "y": 0.0}]
    t2 = [{"x": 0.0, "y": 4.0}, {"x": 4.0, "y": 0.0}, {"x": 0.0, "y": 0.0}, {"x": 0.0, "y": 4.0}]
    t3 = [{"x": 0.0, "y": 4.0}, {"x": 4.0, "y": 4.0}, {"x": 2.0, "y": 2.0}, {"x": 0.0, "y": 4.0}]
    got = run(spark, [("sq", 1, [t1]), ("sq", 2, [t2]), ("sq", 3, [t3])])
    assert close(got["sq"][0], 16) and close(got["sq"][1], 2) and close(got["sq"][2], 2)


def test_sweep_slab_single_crossing():
    import numpy as np
    # feature a spans y in [0, 1 + 2x], feature b spans [0, 3 - 2x]; their tops cross at x = 0.5
    ya = np.array([0.0, 1.0, 0.0, 3.0])
    yb = np.array([0.0, 3.0, 0.0, 1.0])
    fid = np.array(["a", "a", "b", "b"])
    a, mx, my = sweep_slab(0.0, 1.0, ya, yb, fid)
    assert abs(a - 2.5) < 1e-12
    # by symmetry about x = 0.5 the x moment is half the area
    assert abs(mx - 1.25) < 1e-12


def test_inverse_projection_textbook_point(spark):
    # Clarke 1866 ellipsoid, parallels 33 N and 45 N, origin 23 N 96 W
    crs = "+proj=lcc +lat_1=33 +lat_2=45 +lat_0=23 +lon_0=-96 +x_0=0 +y_0=0 +a=6378206.4 +rf=294.9786982 +units=m"
    df = spark.createDataFrame([Row(x=1894410.9, y=1564649.5, crs=crs),
                                Row(x=-75.0, y=35.0, crs="EPSG:4326")])
    out = {r.crs: (r.lon, r.lat) for r in to_lonlat(df, "x", "y", "crs").collect()}
    lon, lat = out[crs]
    assert abs(lon + 75) < 1e-6 and abs(lat - 35) < 1e-6
    assert out["EPSG:4326"] == (-75.0, 35.0)


def test_unsupported_projection_fails(spark):
    df = spark.createDataFrame([Row(x=1.0, y=2.0, crs="+proj=merc +ellps=GRS80")])
    with pytest.raises(Exception, match="unsupported coordinate system"):
        to_lonlat(df, "x", "y", "crs").collect()


def test_zone_table_regions(spark):
    from tests.conftest import data_dir

    zones = spark.read.parquet(data_dir("sf0.01") + "/taxi_zones.parquet")
    planar = {r.borough: r for r in borough_area_and_centroid(zones).collect()}
    assert None not in planar
    assert planar["Unknown"].area == 0 and planar["Unknown"].cx is None
    # the window path and the sweep agree on the real zone shapes
    swept = {r.borough: r for r in dissolve_moments(zones, "borough", "objectid", "rings", sweep_all=True).collect()}
    for b, r in planar.items():
        assert close(r.area, swept[b].area, 1e-9)
        if r.cx is not None:
            assert close(r.cx, swept[b].cx, 1e-9) and close(r.cy, swept[b].cy, 1e-9)
    cents = {r.borough: r for r in region_centroids(zones).collect()}
    assert set(cents) == set(planar)
    for b, r in cents.items():
        if planar[b].area > 0:
            assert -75 < r.lon < -73 and 40 < r.lat < 41.5
        else:
            assert r.lon is None and r.lat is None


def _scanline_union(features, n_lines=2000):
    """Union area and centroid by horizontal scan lines (independent of the slab method).

    ``features`` is a list of edge arrays (x0, y0, x1, y1); each line's covered
    length is exact for the even-odd rule per feature and union across them.
    """
    import numpy as np

    ys_all = np.concatenate([np.r_[f[:, 1], f[:, 3]] for f in features])
    lo, hi = ys_all.min(), ys_all.max()
    dy = (hi - lo) / n_lines
    area = mx = my = 0.0
    for k in range(n_lines):
        y = lo + (k + 0.5) * dy
        intervals = []
        for f in features:
            x0, y0, x1, y1 = f.T
            hit = (np.minimum(y0, y1) <= y) & (np.maximum(y0, y1) > y)
            xs = np.sort(x0[hit] + (y - y0[hit]) * (x1[hit] - x0[hit]) / (y1[hit] - y0[hit]))
            intervals += list(zip(xs[0::2], xs[1::2]))
        intervals.sort()
        cur_a = cur_b = None
        for a, b in intervals + [(float("inf"), float("inf"))]:
            if cur_b is None or a > cur_b:
                if cur_b is not None:
                    area += (cur_b - cur_a) * dy
                    mx += (cur_b ** 2 - cur_a ** 2) / 2 * dy
                    my += (cur_b - cur_a) * y * dy
                cur_a, cur_b = a, b
            else:
                cur_b = max(cur_b, b)
    return area, mx / area, my / area


def test_zone_regions_match_scanline_brute_force(spark):
    import numpy as np
    from tests.conftest import data_dir

    zones = spark.read.parquet(data_dir("sf0.01") + "/taxi_zones.parquet")
    planar = {r.borough: r for r in borough_area_and_centroid(zones).collect()}
    by_borough = {}
    for r in zones.select("borough", "rings").collect():
        if r.borough is None or not r.rings:
            continue
        edges = [(p.x, p.y, q.x, q.y) for ring in r.rings for p, q in zip(ring, ring[1:])]
        by_borough.setdefault(r.borough, []).append(np.array(edges, dtype=float))
    for b, feats in by_borough.items():
        area, cx, cy = _scanline_union(feats)
        assert abs(planar[b].area - area) <= 2e-3 * area, (b, planar[b].area, area)
        assert abs(planar[b].cx - cx) <= 5.0 and abs(planar[b].cy - cy) <= 5.0, (b, planar[b], cx, cy)
