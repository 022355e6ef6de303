"""Hourly weather from landed weather responses.

A response covers ticks ``t0 + i*step`` for ``i < floor((t1 - t0) / step)``
(end exclusive, a partial last step dropped) and carries one value array per
variable.  Each response row is checked and expanded to one row per tick
with ``posexplode`` inside the task that holds it; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.config import LOCAL_TIME_ZONE, WEATHER_VARIABLES
from citypulse.functions.timecols import (epoch_seconds_to_instant, instant_to_local_wall)


def tick_count(t0: Column, t1: Column, step: Column) -> Column:
    """floor((t1 - t0) / step), or 0 when negative."""
    return F.greatest(F.floor((t1 - t0) / step).cast("bigint"), F.lit(0).cast("bigint"))


def validate_series(series: DataFrame, variables=WEATHER_VARIABLES) -> DataFrame:
    """One row per response: tick count, partial last step, array lengths and a verdict."""
    ticks = tick_count(F.col("t0"), F.col("t1"), F.col("step"))
    sizes = [F.size(F.col(v)) for v in variables]
    span = F.col("t1") - F.col("t0")
    ok = None
    for size in sizes:
        c = size == ticks
        ok = c if ok is None else ok & c
    return series.select(
        "borough", "t0", "t1", "step",
        ticks.alias("ticks"),
        ((span > 0) & (span % F.col("step") != 0)).alias("partial_step"),
        F.least(*sizes).alias("min_length"),
        F.greatest(*sizes).alias("max_length"),
        ok.alias("ok"),
    )


def distinct_responses(series: DataFrame, variables=WEATHER_VARIABLES, carry=()) -> DataFrame:
    """Responses with exact repeats removed; rows differing in any column are different responses."""
    return series.distinct().select("borough", "t0", "t1", "step", *variables, *carry)


def require_series(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join locations to their responses, failing for a location with none.

    The failure is part of the plan (``raise_error``), so it fires in the
    same pass that uses the data instead of in an extra job.
    """
    joined = locations.join(responses, "borough", "left")
    guard = F.when(F.col("t0").isNull() & F.col("t1").isNull() & F.col("step").isNull(),
                   F.raise_error(F.concat(F.lit("no weather response for borough "),
                                          F.coalesce(F.col("borough"), F.lit("<null>")))))
    return joined.withColumn("_guard", guard).filter(F.col("_guard").isNull()).drop("_guard")


def expand_series(responses: DataFrame, variables=WEATHER_VARIABLES, carry=()) -> DataFrame:
    """One row per response and tick: borough, timestamp_hour (an instant), the values and the ``carry`` columns.

    An array whose length differs from the tick count fails the job.
    """
    ticks = tick_count(F.col("t0"), F.col("t1"), F.col("step"))
    mismatch = None
    for v in variables:
        c = F.size(F.col(v)) != F.col("_n")
        mismatch = c if mismatch is None else mismatch | c
    checked = (responses
               .withColumn("_n", ticks)
               .withColumn("_z", F.when(
                   mismatch,
                   F.raise_error(F.concat(F.lit("weather value arrays do not match the tick count for "),
                                          F.coalesce(F.col("borough"), F.lit("<null>")))))
                   .otherwise(F.arrays_zip(*[F.col(v) for v in variables]))))
    exploded = checked.select("borough", "t0", "step", *carry, F.posexplode("_z").alias("_i", "_v"))
    return exploded.select(
        "borough",
        epoch_seconds_to_instant(F.col("t0") + F.col("_i") * F.col("step")).alias("timestamp_hour"),
        *[F.col(f"_v.{v}").cast("float").alias(v) for v in variables],
        *carry,
    )


def hourly_weather(series: DataFrame, boroughs: DataFrame, variables=WEATHER_VARIABLES, carry=()) -> DataFrame:
    """Hourly weather rows for every borough in ``boroughs``.

    ``boroughs`` holds one ``borough`` column.  Responses of other boroughs
    are ignored, exact repeats count once, and a borough with no response
    fails the job.  Distinct responses covering the same tick each give a row,
    with the response's own ``carry`` columns after the values.
    """
    responses = distinct_responses(series, variables, carry)
    located = require_series(boroughs.select("borough").distinct(), responses)
    return expand_series(located, variables, carry)


def local_clock_weather(weather: DataFrame, tz: str = LOCAL_TIME_ZONE,
                        variables=WEATHER_VARIABLES) -> DataFrame:
    """Weather keyed by the naive wall-clock hour in ``tz``.

    Where two instants of one borough share a wall-clock hour (the hour
    repeated in autumn), only rows with the earliest instant are kept.  The
    hour skipped in spring never appears.  The window is partitioned by
    borough and local hour, so each group holds a handful of rows.
    """
    local = weather.withColumn("_local", instant_to_local_wall(F.col("timestamp_hour"), tz))
    first = F.min("timestamp_hour").over(Window.partitionBy("borough", "_local"))
    return (local.withColumn("_first", first)
            .filter(F.col("timestamp_hour") == F.col("_first"))
            .select("borough", F.col("_local").alias("timestamp_hour"), *variables))


def weather_preview(weather: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows in borough (binary string order) and time order.

    ``orderBy().limit()`` plans a top-k: each task keeps its best ``n`` rows
    and one task merges them, so no full sort takes place.
    """
    return weather.orderBy("borough", "timestamp_hour").limit(n)


def attach_location_series(centroids: DataFrame, series: DataFrame) -> DataFrame:
    """Each centroid borough with its distinct responses and their tick counts."""
    responses = series.dropDuplicates().select("borough", "t0", "t1", "step")
    located = require_series(centroids.select("borough", "lon", "lat"), responses)
    return located.select("borough", "lon", "lat", "t0", "t1", "step",
                          tick_count(F.col("t0"), F.col("t1"), F.col("step")).alias("ticks"))
