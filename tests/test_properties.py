"""Properties: dissolve against closed forms, and count conservation on the sf0.01 tables.

Polygons are generated for the tests.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from citypulse.operators.dissolve import dissolve_moments
from citypulse.plans import batch
from tests.conftest import data_dir

SCHEMA = "grp string, fid long, rings array<array<struct<x:double,y:double>>>"


def _star(rng, cx, cy, n):
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    pts = [(cx + r * math.cos(a), cy + r * math.sin(a)) for a, r in ((a, rng.uniform(1, 10)) for a in angles)]
    return pts + pts[:1]


def _shoelace(pts):
    ox, oy = pts[0]
    local = [(x - ox, y - oy) for x, y in pts]
    a = mx = my = 0.0
    for (x0, y0), (x1, y1) in zip(local, local[1:]):
        c = x0 * y1 - x1 * y0
        a += c
        mx += (x0 + x1) * c
        my += (y0 + y1) * c
    return abs(a) / 2, ox + mx / (3 * a), oy + my / (3 * a)


def test_simple_polygons_match_shoelace(spark):
    rng = random.Random(3)
    rows, truth = [], {}
    for g in range(40):
        pts = _star(rng, rng.uniform(-1e5, 1e5), rng.uniform(-1e5, 1e5), rng.randint(3, 40))
        rows.append((f"s{g}", 1, [[{"x": x, "y": y} for x, y in pts]]))
        truth[f"s{g}"] = _shoelace(pts)
    got = {r.grp: r for r in dissolve_moments(spark.createDataFrame(rows, SCHEMA), "grp", "fid").collect()}
    for g, (a, cx, cy) in truth.items():
        assert abs(got[g].area - a) <= 1e-9 * a, (g, got[g], a)
        assert abs(got[g].cx - cx) <= 1e-7 and abs(got[g].cy - cy) <= 1e-7, (g, got[g], cx, cy)


def test_splitting_a_polygon_keeps_area_and_centroid(spark):
    rng = random.Random(5)
    rows = []
    for g in range(10):
        x0, y0 = rng.uniform(0, 100), rng.uniform(0, 100)
        w, h, cut = rng.uniform(1, 50), rng.uniform(1, 50), rng.uniform(0.1, 0.9)
        # a trapezoid with a slanted top, whole and split by a vertical line into two features
        top = lambda x: y0 + h + (x - x0) * 0.3
        whole = [(x0, y0), (x0, top(x0)), (x0 + w, top(x0 + w)), (x0 + w, y0), (x0, y0)]
        xm = x0 + cut * w
        left = [(x0, y0), (x0, top(x0)), (xm, top(xm)), (xm, y0), (x0, y0)]
        right = [(xm, y0), (xm, top(xm)), (x0 + w, top(x0 + w)), (x0 + w, y0), (xm, y0)]
        ring = lambda pts: [[{"x": x, "y": y} for x, y in pts]]
        rows += [(f"w{g}", 1, ring(whole)), (f"p{g}", 1, ring(left)), (f"p{g}", 2, ring(right))]
    got = {r.grp: r for r in dissolve_moments(spark.createDataFrame(rows, SCHEMA), "grp", "fid").collect()}
    for g in range(10):
        w, p = got[f"w{g}"], got[f"p{g}"]
        assert abs(w.area - p.area) <= 1e-9 * w.area
        assert abs(w.cx - p.cx) <= 1e-9 * abs(w.cx) + 1e-9 and abs(w.cy - p.cy) <= 1e-9 * abs(w.cy) + 1e-9


def test_demand_counts_sum_to_joined_valid_trips(spark):
    d = data_dir("sf0.01")
    total = batch.hourly_demand(spark, d).agg(F.sum("ride_count")).first()[0]
    assert total == batch.trips_with_borough(spark, d).count()


def test_weather_join_keeps_every_demand_row(spark):
    d = data_dir("sf0.01")
    demand = batch.hourly_demand(spark, d).count()
    assert batch.demand_with_weather(spark, d).count() >= demand
    assert batch.demand_with_weather_local_clock(spark, d).count() >= demand
