"""Borough regions from zone shapes: planar area and centroid, and coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.projection import to_lonlat
from citypulse.operators.dissolve import DEFAULT_CUTS_PER_CELL, dissolve_moments


def borough_area_and_centroid(zones: DataFrame, cuts_per_cell: int = DEFAULT_CUTS_PER_CELL) -> DataFrame:
    """Area (square units of the crs) and planar centroid of each borough's region.

    A borough's region is the union of its features' shapes; rows with a
    null borough are ignored and boroughs group by exact string.  Features
    are told apart by ``objectid``, so a repeated feature under another
    ``objectid`` still counts once through the union.
    """
    return dissolve_moments(zones, "borough", "objectid", "rings", cuts_per_cell)


def region_centroids(zones: DataFrame, cuts_per_cell: int = DEFAULT_CUTS_PER_CELL) -> DataFrame:
    """One (lon, lat) per borough: the planar centroid of its region, unprojected.

    The centroid is taken in the projected coordinates first and only the
    point is converted, as a geographic centroid would differ.  Both are
    null when the region has zero area.
    """
    planar = dissolve_moments(zones, "borough", "objectid", "rings", cuts_per_cell, carry=("crs",))
    return to_lonlat(planar, "cx", "cy", "crs", systems=zones).select("borough", "lon", "lat")


def distinct_boroughs(zones: DataFrame) -> DataFrame:
    """The distinct non-null borough strings of the zone table."""
    return zones.select("borough").filter(F.col("borough").isNotNull()).distinct()
