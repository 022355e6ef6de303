"""Polygon ring helpers as column expressions.

Rings are ``array<struct<x:double,y:double>>`` and a feature's shape is
``array<ring>``.  A shape is the set of points inside an odd number of its
rings (the even-odd rule), so holes need no orientation convention.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def closed_ring(ring: Column) -> Column:
    """The ring with its first point appended when it is not already closed."""
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    return F.when((F.size(ring) > 0) & ((first.x != last.x) | (first.y != last.y)),
                  F.concat(ring, F.array(first))).otherwise(ring)


def ring_edges(ring: Column) -> Column:
    """``array<struct<x0,y0,x1,y1>>`` of consecutive point pairs of a closed ring."""
    n = F.size(ring) - 1
    return F.when(n > 0, F.zip_with(
        F.slice(ring, 1, n), F.slice(ring, 2, n),
        lambda p, q: F.struct(p.x.alias("x0"), p.y.alias("y0"), q.x.alias("x1"), q.y.alias("y1"))))
