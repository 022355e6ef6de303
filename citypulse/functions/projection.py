"""Inverse Lambert conformal conic projection with Spark column expressions.

Formulas follow J. P. Snyder, *Map Projections: A Working Manual* (USGS
Professional Paper 1395, 1987), ellipsoidal form: the series for latitude
from the conformal latitude (his equation 3-5) gives a start that two steps
of the fixed-point iteration refine to full double precision.  Parameters come
from a PROJ definition string held in a column.  They are parsed once per
distinct definition into a small parameter table, which is joined to the
points; the inverse itself is a chain of named intermediate columns, so
the plan stays small.  No datum shift is applied.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Semi-major axis (m) and inverse flattening of the ellipsoids accepted in ``+ellps=``.
ELLIPSOIDS = {
    "GRS80": (6378137.0, 298.257222101),
    "WGS84": (6378137.0, 298.257223563),
    "clrk66": (6378206.4, 294.9786982),
}

# Metres per unit for the linear units accepted in ``+units=``.
UNITS = {"m": 1.0, "us-ft": 1200.0 / 3937.0, "ft": 0.3048}

_RAD = math.pi / 180.0


def _param(crs: Column, name: str) -> Column:
    raw = F.regexp_extract(crs, rf"\+{name}=([^ ]+)", 1)
    return F.when(raw != "", raw)


def _num(crs: Column, name: str) -> Column:
    return _param(crs, name).cast("double")


def _choose(key: Column, table: dict, pick) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(key == k, F.lit(pick(v))) if expr is None else expr.when(key == k, F.lit(pick(v)))
    return expr


def is_geographic(crs: Column) -> Column:
    """True for longitude/latitude definitions (EPSG:4326 or ``+proj=longlat``)."""
    c = F.lower(F.trim(crs))
    return (c.isin("epsg:4326", "wgs84", "crs84") | c.contains("+proj=longlat") | c.contains("+proj=latlong"))


def definition_from_wkt(wkt: Column) -> Column:
    """PROJ definition of a Lambert conformal conic or geographic system worded as ESRI WKT; other text stays."""
    number = r"([-+0-9.eE]+)"

    def parameter(name: str) -> Column:
        return F.regexp_extract(wkt, rf'(?i)PARAMETER\["{name}",\s*{number}\]', 1)

    metres = F.regexp_extract(wkt, rf'(?is).*UNIT\["[^"]*",\s*{number}\]', 1).try_cast("double")
    unit = F.coalesce(*[F.when(F.abs(metres - size) < 1e-8, F.lit(name)) for name, size in UNITS.items()], F.lit("unknown"))
    ellipsoid = F.concat(F.lit("+a="), F.regexp_extract(wkt, rf'(?i)SPHEROID\["[^"]*",\s*{number}', 1),
                         F.lit(" +rf="), F.regexp_extract(wkt, rf'(?i)SPHEROID\["[^"]*",[^,]*,\s*{number}', 1))
    conic = F.concat(F.lit("+proj=lcc +lat_1="), parameter("Standard_Parallel_1"),
                     F.lit(" +lat_2="), parameter("Standard_Parallel_2"),
                     F.lit(" +lat_0="), parameter("Latitude_Of_Origin"), F.lit(" +lon_0="), parameter("Central_Meridian"),
                     F.lit(" +x_0="), parameter("False_Easting"), F.lit(" +y_0="), parameter("False_Northing"),
                     F.lit(" "), ellipsoid, F.lit(" +units="), unit)
    return (F.when(wkt.rlike(r'(?i)PROJECTION\["Lambert_Conformal_Conic(_2SP)?"\]'), conic)
            .when(wkt.rlike(r"(?i)^\s*GEOGCS\["), F.concat(F.lit("+proj=longlat "), ellipsoid)).otherwise(wkt))


def _stage(df: DataFrame, **cols: Column) -> DataFrame:
    return df.withColumns(cols)


def lcc_parameters(crs_table: DataFrame, crs: str = "crs") -> DataFrame:
    """Per distinct definition: kind ('geo', 'lcc' or null) and the LCC constants.

    Returns crs, kind, p_a, p_e, p_e2, p_n, p_af (a*F), p_rho0, p_lam0,
    p_x0, p_y0, p_unit.
    """
    c = F.col(crs)
    d = crs_table.select(c.alias(crs)).distinct()
    d = _stage(d,
               kind=F.when(is_geographic(c), F.lit("geo")).when(F.lower(c).contains("+proj=lcc"), F.lit("lcc")),
               p_a=F.coalesce(_num(c, "a"), _choose(_param(c, "ellps"), ELLIPSOIDS, lambda v: v[0])),
               p_rf=F.coalesce(_num(c, "rf"), _choose(_param(c, "ellps"), ELLIPSOIDS, lambda v: v[1])),
               p_b=_num(c, "b"),
               p_unit=F.coalesce(_choose(_param(c, "units"), UNITS, lambda v: v), F.lit(1.0)),
               p_phi1=_num(c, "lat_1") * _RAD,
               p_phi2=F.coalesce(_num(c, "lat_2"), _num(c, "lat_1")) * _RAD,
               p_phi0=F.coalesce(_num(c, "lat_0"), F.lit(0.0)) * _RAD,
               p_lam0=F.coalesce(_num(c, "lon_0"), F.lit(0.0)) * _RAD,
               p_x0=F.coalesce(_num(c, "x_0"), F.lit(0.0)),
               p_y0=F.coalesce(_num(c, "y_0"), F.lit(0.0)))
    d = _stage(d, p_f=F.when(F.col("p_b").isNotNull(), (F.col("p_a") - F.col("p_b")) / F.col("p_a"))
               .otherwise(1.0 / F.col("p_rf")))
    d = _stage(d, p_e2=2 * F.col("p_f") - F.col("p_f") * F.col("p_f"))
    d = _stage(d, p_e=F.sqrt("p_e2"))

    def m(phi: str) -> Column:
        return F.cos(phi) / F.sqrt(1 - F.col("p_e2") * F.sin(phi) ** 2)

    def t(phi: str) -> Column:
        es = F.col("p_e") * F.sin(phi)
        return F.tan(F.lit(math.pi / 4) - F.col(phi) / 2) / F.pow((1 - es) / (1 + es), F.col("p_e") / 2)

    d = _stage(d, p_m1=m("p_phi1"), p_m2=m("p_phi2"), p_t1=t("p_phi1"), p_t2=t("p_phi2"), p_t0=t("p_phi0"))
    d = _stage(d, p_n=F.when(F.abs(F.col("p_phi1") - F.col("p_phi2")) < 1e-12, F.sin("p_phi1"))
               .otherwise((F.log("p_m1") - F.log("p_m2")) / (F.log("p_t1") - F.log("p_t2"))))
    d = _stage(d, p_af=F.col("p_a") * F.col("p_m1") / (F.col("p_n") * F.pow("p_t1", "p_n")))
    d = _stage(d, p_rho0=F.col("p_af") * F.pow("p_t0", "p_n"))
    return d.select(crs, "kind", "p_a", "p_e", "p_e2", "p_n", "p_af", "p_rho0", "p_lam0",
                    "p_x0", "p_y0", "p_unit")


def to_lonlat(points: DataFrame, x: str, y: str, crs: str, lon: str = "lon", lat: str = "lat",
              systems: DataFrame | None = None) -> DataFrame:
    """Add ``lon`` and ``lat`` (degrees) for projected points ``x``, ``y``.

    Geographic points pass through unchanged.  A definition that is neither
    Lambert conformal conic nor geographic fails the job rather than giving
    wrong coordinates.  Null coordinates give null results.  ``systems`` is a
    table whose column ``crs`` holds every definition of the points; it saves
    computing the points twice.
    """
    params = lcc_parameters(points if systems is None else systems, crs)
    d = points.join(params, crs, "left")
    sgn = F.signum("p_n")
    d = _stage(d, _xs=F.col(x) * F.col("p_unit") - F.col("p_x0"),
               _ys=F.col(y) * F.col("p_unit") - F.col("p_y0"))
    d = _stage(d, _dy=F.col("p_rho0") - F.col("_ys"))
    d = _stage(d, _rho=sgn * F.sqrt(F.col("_xs") * F.col("_xs") + F.col("_dy") * F.col("_dy")),
               _theta=F.atan2(sgn * F.col("_xs"), sgn * F.col("_dy")))
    d = _stage(d, _t=F.pow(F.col("_rho") / F.col("p_af"), 1 / F.col("p_n")))
    d = _stage(d, _chi=F.lit(math.pi / 2) - 2 * F.atan(F.col("_t")))
    e2 = F.col("p_e2")
    e4, e6, e8 = e2 * e2, e2 * e2 * e2, e2 * e2 * e2 * e2
    chi = F.col("_chi")
    d = _stage(d, _phi=(chi
                        + (e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360) * F.sin(2 * chi)
                        + (7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520) * F.sin(4 * chi)
                        + (7 * e6 / 120 + 81 * e8 / 1120) * F.sin(6 * chi)
                        + (4279 * e8 / 161280) * F.sin(8 * chi)))
    # two steps of Snyder's fixed-point iteration (his equation 7-9) take the series to full precision
    for _ in range(2):
        es = F.col("p_e") * F.sin("_phi")
        d = _stage(d, _phi=F.lit(math.pi / 2) - 2 * F.atan(F.col("_t") * F.pow((1 - es) / (1 + es), F.col("p_e") / 2)))
    phi = F.col("_phi")
    unknown = F.raise_error(F.concat(F.lit("unsupported coordinate system: "), F.coalesce(F.col(crs), F.lit("<null>"))))
    d = _stage(d, **{
        lon: F.when(F.col("kind") == "geo", F.col(x))
              .when(F.col("kind") == "lcc", (F.col("_theta") / F.col("p_n") + F.col("p_lam0")) / _RAD)
              .when(F.col(x).isNull(), F.lit(None).cast("double")).otherwise(unknown),
        lat: F.when(F.col("kind") == "geo", F.col(y))
              .when(F.col("kind") == "lcc", phi / _RAD)
              .when(F.col(y).isNull(), F.lit(None).cast("double")).otherwise(unknown),
    })
    return d.drop(*[c for c in d.columns if c.startswith("p_") or c.startswith("_")], "kind")
