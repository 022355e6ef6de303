"""Area and centroid of the union of polygons per group (a "dissolve").

Only the union's area and first moments are needed, never its outline, so the
plane is cut into vertical strips and each strip is measured by one task:

1. Every ring edge becomes a row, oriented left to right; vertical edges
   bound no area and are dropped.
2. The x axis of each group is divided into cells of equal width, a power of
   two, so that coordinates on their borders are exact.  A cell holds about
   ``cuts_per_cell`` vertices on average, and an edge is sent to each cell it
   crosses, so no task sees more than one thin strip of a group.
3. Within a cell, the strip is cut at every vertex into slabs, in which no edge
   begins or ends.  Edges ordered bottom to top split a slab into trapezoids.
   A point is inside a feature when an odd number of that feature's edges lie
   below it (the even-odd rule), and inside the union when it is inside at
   least one feature, so overlaps and repeated features count once.
4. Where edges cross inside a slab (overlapping features), the slab is swept
   and split at each crossing.

All groups work in parallel, and the edges are moved once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.geometry import closed_ring, ring_edges

# Average number of vertices per cell.
DEFAULT_CUTS_PER_CELL = 64

_MOMENTS = ["area", "mx", "my"]


def _cell_widths(shapes: DataFrame, cuts_per_cell: int) -> DataFrame:
    """Per group: the power-of-two cell width ``w`` giving about ``cuts_per_cell`` vertices a cell."""
    x = F.flatten("rings").getField("x")
    stats = shapes.groupBy("grp").agg(F.min(F.array_min(x)).alias("low"), F.max(F.array_max(x)).alias("high"),
                                      F.sum(F.size(x)).alias("n"))
    target = (F.col("high") - F.col("low")) * cuts_per_cell / F.greatest(F.col("n"), F.lit(1))
    return stats.select("grp", F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(target, F.lit(1e-9))))).alias("w"))


def edges_by_cell(shapes: DataFrame, cuts_per_cell: int = DEFAULT_CUTS_PER_CELL) -> DataFrame:
    """One row per edge and cell it crosses: grp, k (cell number), w, fid, xl, yl, xr, yr (xl < xr)."""
    e = F.col("edge")
    flip = e.x0 > e.x1
    edges = (shapes.join(_cell_widths(shapes, cuts_per_cell), "grp")
             .select("grp", "w", "fid", F.explode("rings").alias("ring"))
             .select("grp", "w", "fid", F.explode(ring_edges(closed_ring(F.col("ring")))).alias("edge"))
             .filter(e.x0 != e.x1)
             .select("grp", "w", "fid",
                     F.when(flip, e.x1).otherwise(e.x0).alias("xl"), F.when(flip, e.y1).otherwise(e.y0).alias("yl"),
                     F.when(flip, e.x0).otherwise(e.x1).alias("xr"), F.when(flip, e.y0).otherwise(e.y1).alias("yr")))
    first, last = (F.floor(F.col(x) / F.col("w")).cast("bigint") for x in ("xl", "xr"))
    return edges.withColumn("k", F.explode(F.sequence(first, last)))


def _trapezoid_moments(x0, x1, l0, l1, u0, u1):
    """Area and first moments of the regions between two lines over [x0, x1]."""
    dx = x1 - x0
    h0 = u0 - l0
    h1 = u1 - l1
    area = dx * (h0 + h1) / 2
    mx = dx / 6 * (x0 * (2 * h0 + h1) + x1 * (h0 + 2 * h1))
    # (u0^2 + u0 u1 + u1^2) - (l0^2 + l0 l1 + l1^2), written as heights times coordinates so that
    # no two large squares cancel
    my = dx / 6 * (h0 * (u0 + l0) + h1 * (u1 + l1) + h1 * u0 + h0 * l1)
    return area, mx, my


def _covered_moments(x0, x1, y0, y1, fid):
    """Moments covered by at least one feature, edges given bottom to top."""
    order = np.argsort(fid, kind="stable")
    earlier = np.empty(len(fid), dtype=np.int64)  # edges of the same feature below
    earlier[order] = np.arange(len(fid)) - np.searchsorted(fid[order], fid[order])
    covered = np.cumsum(np.where(earlier % 2 == 0, 1, -1))[:-1] > 0
    return np.array([part.sum() for part in _trapezoid_moments(
        x0, x1, y0[:-1][covered], y1[:-1][covered], y0[1:][covered], y1[1:][covered])])


def sweep_slab(xa: float, xb: float, ya: np.ndarray, yb: np.ndarray, fid: np.ndarray):
    """Exact covered area and moments of one slab whose pieces may cross.

    Starting at the left end, pieces are ordered by height and then slope
    (the order just right of the current x).  The nearest crossing of two
    neighbours in that order ends a sub-slab with a fixed order; the sweep
    repeats from there until the right end.
    """
    slope = (yb - ya) / (xb - xa)
    span = max(float(np.max(np.abs(np.concatenate([ya, yb])))), 1.0)
    tol = span * 1e-12
    x = xa
    total = np.zeros(3)
    while x < xb:
        y = np.where(x == xa, ya, ya + (x - xa) * slope)
        rough = np.argsort(y, kind="stable")
        cluster = np.empty(len(y), dtype=np.int64)
        cluster[rough] = np.concatenate([[0], np.cumsum(np.diff(y[rough]) > tol)])
        order = np.lexsort((slope, cluster))
        ys, ss = y[order], slope[order]
        gap = ys[1:] - ys[:-1]
        closing = ss[:-1] - ss[1:]
        meet = closing > 0
        nxt = xb
        if meet.any():
            cand = x + np.maximum(gap[meet], 0.0) / closing[meet]
            cand = cand[cand > x]
            if cand.size:
                nxt = min(float(cand.min()), xb)
        y_next = np.where(nxt == xb, yb, ya + (nxt - xa) * slope)
        total += _covered_moments(x, nxt, y[order], y_next[order], fid[order])
        x = nxt
    return total


def strip_moments(low: float, high: float, edges: np.ndarray, fid: np.ndarray, sweep_all: bool = False) -> np.ndarray:
    """Covered area and moments between two x values; ``edges`` has the columns xl, yl, xr, yr."""
    xl, yl, xr, yr = edges.T
    slope = (yr - yl) / (xr - xl)
    cuts = np.unique(np.clip(np.concatenate([xl, xr, [low, high]]), low, high))
    total = np.zeros(3)
    for xa, xb in zip(cuts[:-1], cuts[1:]):
        here = np.flatnonzero((xl <= xa) & (xr >= xb))
        if not len(here):
            continue
        ya = np.where(xl[here] == xa, yl[here], yl[here] + (xa - xl[here]) * slope[here])
        yb = np.where(xr[here] == xb, yr[here], yl[here] + (xb - xl[here]) * slope[here])
        order = np.lexsort((yb, ya))
        if sweep_all or (np.diff(yb[order]) < 0).any():  # some edge ends above the next one
            total += sweep_slab(xa, xb, ya, yb, fid[here])
        else:
            total += _covered_moments(xa, xb, ya[order], yb[order], fid[here][order])
    return total


def dissolve_moments(shapes: DataFrame, group: str, feature: str, rings: str = "rings",
                     cuts_per_cell: int = DEFAULT_CUTS_PER_CELL, sweep_all: bool = False,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Per group: area, cx, cy of the union of its features' even-odd shapes.

    ``group`` rows that are null are ignored.  Groups whose union has zero
    area (for example only null or empty rings) get area 0 and null cx, cy.
    Columns named in ``carry`` are added with their smallest value per group.
    ``sweep_all`` sweeps every slab, to check both ways against each other.
    """
    def measure(cell: pa.Table) -> pa.Table:
        w, k = cell["w"][0].as_py(), cell["k"][0].as_py()
        edges = np.stack([cell[c].to_numpy() for c in ("xl", "yl", "xr", "yr")], axis=1)
        total = strip_moments(k * w, (k + 1) * w, edges, cell["fid"].to_numpy(), sweep_all)
        return pa.table({"grp": cell["grp"][:1], **{name: [v] for name, v in zip(_MOMENTS, total.tolist())}})

    kept = shapes.filter(F.col(group).isNotNull())
    # an exact copy of a feature adds nothing to the union; dropping copies keeps
    # a heavily repeated shape from multiplying every strip it crosses
    unique_shapes = (kept.select(F.col(group).cast("string").alias("grp"), F.xxhash64(feature).alias("fid"),
                                 F.col(rings).alias("rings")).dropDuplicates(["grp", "rings"]))
    moments = (edges_by_cell(unique_shapes, cuts_per_cell).groupBy("grp", "k")
               .applyInArrow(measure, "grp string, area double, mx double, my double"))
    nothing = kept.select(F.col(group).cast("string").alias("grp"), *(F.lit(0.0).alias(m) for m in _MOMENTS), *carry)
    totals = (nothing.unionByName(moments, allowMissingColumns=True).groupBy("grp")
              .agg(*(F.sum(m).alias(m) for m in _MOMENTS), *(F.min(c).alias(c) for c in carry)))
    positive = F.col("area") > 0
    return totals.select(F.col("grp").alias(group), F.when(positive, F.col("area")).otherwise(F.lit(0.0)).alias("area"),
                         F.when(positive, F.col("mx") / F.col("area")).alias("cx"),
                         F.when(positive, F.col("my") / F.col("area")).alias("cy"), *carry)
