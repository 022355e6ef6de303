"""Time helpers give the same naive values in any session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from citypulse.functions.timecols import (calendar_date, epoch_seconds_to_utc_wall, floor_to_hour,
                                          instant_to_local_wall, instant_to_utc_wall, wall_to_utc_instant)

T = dt.datetime


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_helpers_ignore_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        walls = spark.createDataFrame([(T(2023, 3, 12, 2, 30, 15, 7),), (T(2023, 11, 5, 1, 59, 59, 999999),),
                                       (T(2022, 12, 31, 23, 0),)], "ts timestamp_ntz")
        got = walls.select(floor_to_hour(F.col("ts")).alias("h"), calendar_date(F.col("ts")).alias("d"),
                           F.unix_micros(wall_to_utc_instant(F.col("ts"))).alias("us")).collect()
        assert [r.h for r in got] == [T(2023, 3, 12, 2), T(2023, 11, 5, 1), T(2022, 12, 31, 23)]
        assert [r.d for r in got] == [dt.date(2023, 3, 12), dt.date(2023, 11, 5), dt.date(2022, 12, 31)]
        epoch = T(1970, 1, 1)
        assert [r.us for r in got] == [(w - epoch) // dt.timedelta(microseconds=1)
                                      for w in (T(2023, 3, 12, 2, 30, 15, 7), T(2023, 11, 5, 1, 59, 59, 999999),
                                                T(2022, 12, 31, 23, 0))]
        # instants around both DST changes: 2023-03-12 06:00 and 07:00 UTC, 2023-11-05 05:00 and 06:00 UTC
        secs = spark.createDataFrame([(1678600800,), (1678604400,), (1699160400,), (1699164000,)], "s long")
        out = secs.select(epoch_seconds_to_utc_wall(F.col("s")).alias("u"),
                          instant_to_utc_wall(F.timestamp_seconds("s")).alias("u2"),
                          instant_to_local_wall(F.timestamp_seconds("s"), "America/New_York").alias("l")).collect()
        assert [r.u for r in out] == [T(2023, 3, 12, 6), T(2023, 3, 12, 7), T(2023, 11, 5, 5), T(2023, 11, 5, 6)]
        assert [r.u2 for r in out] == [r.u for r in out]
        assert [r.l for r in out] == [T(2023, 3, 12, 1), T(2023, 3, 12, 3), T(2023, 11, 5, 1), T(2023, 11, 5, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
