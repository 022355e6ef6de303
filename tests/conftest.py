"""Shared fixtures: one local Spark session and DuckDB over the landed tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

TABLES = ("trips", "trip_feed", "trip_files", "taxi_zones", "weather_series")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("citypulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="citypulse-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="citypulse-test-")


def duck(sql: str, folder: str) -> list[tuple]:
    """Run DuckDB SQL with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0 or math.isinf(v):
            return v
        return round(v, digits - 1 - int(math.floor(math.log10(abs(v)))))
    if isinstance(v, datetime) and v.tzinfo is not None:
        return (v - _EPOCH) // timedelta(microseconds=1)
    if isinstance(v, (datetime, date, str, int, bool)):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    """Collect with zoned timestamps as epoch microseconds (no local-zone conversion)."""
    cols = [F.unix_micros(F.col(f"`{n}`")).alias(n) if t == "timestamp" else F.col(f"`{n}`")
            for n, t in df.dtypes]
    return [tuple(r) for r in df.select(*cols).collect()]


def as_multiset(rows, digits=9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(actual, expected, digits=9):
    a, e = as_multiset(actual, digits), as_multiset(expected, digits)
    if a != e:
        extra = list((a - e).elements())[:5]
        missing = list((e - a).elements())[:5]
        raise AssertionError(f"rows differ: {sum(a.values())} vs {sum(e.values())}; "
                             f"unexpected {extra}; missing {missing}")
