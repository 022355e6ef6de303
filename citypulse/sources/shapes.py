"""Zone shape archives: zipped polygon shapefiles read as one row per feature.

Each archive is unpacked inside a task, straight into Arrow arrays; a zip
file cannot be split, so the work spreads over archives.  The layout is that
of the *ESRI Shapefile Technical Description* (1998) and of dBase III tables.
Spark drops deleted records and turns the padded text into values.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ATTRIBUTES = ("LocationID", "zone", "borough")
_STORED = ("archive_id long, record long, deleted boolean, LocationID string, zone string, borough string, "
           "rings array<array<struct<x:double,y:double>>>, crs string")
_NULL_SHAPE = 0
_POLYGONS = (5, 15, 25)  # plain, with heights, with measures; all store their plane points alike


def decode_zone_archives(archives: DataFrame) -> DataFrame:
    """One row per feature of every archive in ``archives`` (``archive_id``, ``content``).

    Returns ``archive_id``, ``record`` (position in the file from 1, deleted
    records counted), ``LocationID``, ``zone``, ``borough``, ``rings`` as
    stored (null for a null shape) and ``crs``, the coordinate system as the
    archive words it.  Deleted records have no row.  Text loses the padding at
    its end; blank text and numbers are null.  Content that is not a zipped
    polygon shapefile fails the job.
    """
    stored = archives.select(F.col("archive_id").cast("long"), "content").mapInArrow(_unpack, _STORED)
    text = {name: F.nullif(F.rtrim(name), F.lit("")) for name in _ATTRIBUTES}
    return stored.filter(~F.col("deleted")).select(
        "archive_id", "record", F.trim(text["LocationID"]).cast("decimal(30,8)").cast("long").alias("LocationID"),
        text["zone"].alias("zone"), text["borough"].alias("borough"), "rings", "crs")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive_id, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            with zipfile.ZipFile(io.BytesIO(content.as_py() or b"")) as archive:
                parts = {name.rsplit(".", 1)[-1].lower(): name for name in archive.namelist()}
                if not {"shp", "dbf", "prj"} <= parts.keys():
                    raise ValueError(f"archive {archive_id} holds no complete shapefile: {sorted(parts.values())}")
                shp, dbf, prj = (archive.read(parts[kind]) for kind in ("shp", "dbf", "prj"))
            rings, (deleted, *texts) = _rings(shp), _attributes(dbf)
            n = len(rings)
            if len(deleted) != n:
                raise ValueError(f"archive {archive_id} has {n} shapes but {len(deleted)} attribute records")
            yield pa.RecordBatch.from_arrays(
                [pa.array([archive_id] * n, pa.int64()), pa.array(range(1, n + 1), pa.int64()),
                 pa.array(deleted, pa.bool_()), *(pa.array(t, pa.string()) for t in texts), rings,
                 pa.array([prj.decode("utf-8")] * n, pa.string())],
                names=["archive_id", "record", "deleted", *_ATTRIBUTES, "rings", "crs"])


def _rings(shp: bytes) -> pa.ListArray:
    """Rings of every record, null for null shapes."""
    if int.from_bytes(shp[:4], "big") != 9994:
        raise ValueError("not a shapefile")
    at, end = 100, 2 * int.from_bytes(shp[24:28], "big")
    points, ring_sizes, ring_counts = [np.zeros(0)], [np.zeros(0, np.int32)], []
    while at < end:
        body = at + 8
        kind = int.from_bytes(shp[body:body + 4], "little")
        if kind in _POLYGONS:
            n_rings, n_points = np.frombuffer(shp, "<i4", 2, body + 36).tolist()
            starts = np.frombuffer(shp, "<i4", n_rings, body + 44)
            points.append(np.frombuffer(shp, "<f8", 2 * n_points, body + 44 + 4 * n_rings))
            ring_sizes.append(np.diff(starts, append=n_points))
            ring_counts.append(n_rings)
        elif kind == _NULL_SHAPE:
            ring_counts.append(None)
        else:
            raise ValueError(f"shape type {kind} is not a polygon")
        at = body + 2 * int.from_bytes(shp[at + 4:at + 8], "big")
    xy = np.concatenate(points)
    corners = pa.StructArray.from_arrays([pa.array(xy[0::2]), pa.array(xy[1::2])], names=["x", "y"])
    rings = pa.ListArray.from_arrays(_offsets(np.concatenate(ring_sizes)), corners)
    return pa.ListArray.from_arrays(_offsets([c or 0 for c in ring_counts]), rings,
                                    mask=pa.array([c is None for c in ring_counts], pa.bool_()))


def _offsets(sizes) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))


def _attributes(dbf: bytes) -> tuple[list, ...]:
    """Deletion marks, then the padded text of each wanted attribute, for every record."""
    n_records = int.from_bytes(dbf[4:8], "little")
    header, width = np.frombuffer(dbf, "<u2", 2, 8).tolist()
    places, at = {}, 1
    for field in range(32, header - 1, 32):
        if dbf[field] == 0x0D:  # end of the field list
            break
        places[dbf[field:field + 11].split(b"\0")[0].decode("ascii")] = (at, at + dbf[field + 16])
        at += dbf[field + 16]
    missing = [name for name in _ATTRIBUTES if name not in places]
    if missing:
        raise ValueError(f"zone attributes are missing: {missing}")
    records = [dbf[header + i * width:header + (i + 1) * width] for i in range(n_records)]
    return ([r[:1] == b"*" for r in records],
            *([r[slice(*places[name])].decode("utf-8") for r in records] for name in _ATTRIBUTES))
