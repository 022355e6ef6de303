"""Zone archives made up for the test: shapefiles written here, byte by byte, and decoded."""

from __future__ import annotations

import io
import struct
import zipfile

import pytest

from citypulse.functions.projection import definition_from_wkt
from citypulse.sources.shapes import decode_zone_archives

SQUARE = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)]
HOLE = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 1.0)]
CONIC = ('PROJCS["Harbor",GEOGCS["G",DATUM["D",SPHEROID["GRS_1980",6378137.0,298.257222101]],PRIMEM["Greenwich",0.0],'
         'UNIT["Degree",0.0174532925199433]],PROJECTION["Lambert_Conformal_Conic"],PARAMETER["False_Easting",300000.0],'
         'PARAMETER["False_Northing",0.0],PARAMETER["Central_Meridian",-74.0],PARAMETER["Standard_Parallel_1",40.5],'
         'PARAMETER["Standard_Parallel_2",41.0],PARAMETER["Latitude_Of_Origin",40.0],UNIT["Foot_US",0.3048006096012192]]')


def _archive(features, fields=(("zone", 12), ("LocationID", 6), ("borough", 10)), kind=5) -> bytes:
    """``features``: deleted, rings or None, and a text per field."""
    shapes, rows = b"", b""
    for i, (deleted, rings, *texts) in enumerate(features, start=1):
        body = struct.pack("<i", 0)
        if rings is not None:
            points = [p for ring in rings for p in ring]
            starts = [sum(map(len, rings[:k])) for k in range(len(rings))]
            body = (struct.pack("<i4d2i", kind, 0, 0, 4, 4, len(rings), len(points))
                    + struct.pack(f"<{len(starts)}i", *starts) + b"".join(struct.pack("<2d", *p) for p in points))
        shapes += struct.pack(">2i", i, len(body) // 2) + body
        rows += b"*" if deleted else b" "
        for text, (name, width) in zip(texts, fields):
            raw = text.encode()
            rows += raw.rjust(width) if name == "LocationID" else raw.ljust(width)
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(shapes)) // 2) + struct.pack("<2i8d", 1000, kind, *[0] * 8)
    table = struct.pack("<4BI2H20x", 3, 124, 1, 1, len(features), 33 + 32 * len(fields), 1 + sum(w for _, w in fields))
    for name, width in fields:
        table += struct.pack("<11sc4xB15x", name.encode(), b"C", width)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("a.dbf", table + b"\r" + rows + b"\x1a")
        z.writestr("a.prj", CONIC)
        z.writestr("a.shp", header + shapes)
    return out.getvalue()


def _decode(spark, *contents):
    return decode_zone_archives(spark.createDataFrame(
        [(i, bytearray(c)) for i, c in enumerate(contents)], "archive_id long, content binary"))


def test_features_keep_their_place_rings_and_text(spark):
    content = _archive([(False, [SQUARE, HOLE], " Niño Park", "7", "Queens "), (True, [SQUARE], "gone", "8", "Bronx"),
                        (False, None, "", "", ""), (False, [HOLE], "Niño Park", "7", "queens")])
    rows = sorted(_decode(spark, content, _archive([])).collect())
    assert [tuple(r)[:5] for r in rows] == [(0, 1, 7, " Niño Park", "Queens"), (0, 3, None, None, None),
                                            (0, 4, 7, "Niño Park", "queens")]
    assert [r.rings and [[tuple(p) for p in ring] for ring in r.rings] for r in rows] == [[SQUARE, HOLE], None, [HOLE]]
    assert {r.crs for r in rows} == {CONIC}


@pytest.mark.parametrize("content, message", [
    (b"no zip", "zip"),
    (_archive([(False, [SQUARE], "a", "1", "b")], kind=3), "not a polygon"),
    (_archive([(False, [SQUARE], "a")], fields=(("zone", 5),)), "attributes are missing"),
])
def test_other_content_is_an_error(spark, content, message):
    with pytest.raises(Exception, match=message):
        _decode(spark, content).collect()


def test_coordinate_system_as_definition(spark):
    systems = spark.createDataFrame([(CONIC,), ('GEOGCS["G",DATUM["D",SPHEROID["W",6378137.0,298.25]]]',), ("other",)], "w string")
    assert [r[0] for r in systems.select(definition_from_wkt(systems.w)).collect()] == [
        "+proj=lcc +lat_1=40.5 +lat_2=41.0 +lat_0=40.0 +lon_0=-74.0 +x_0=300000.0 +y_0=0.0 +a=6378137.0 +rf=298.257222101 +units=us-ft",
        "+proj=longlat +a=6378137.0 +rf=298.25", "other"]
