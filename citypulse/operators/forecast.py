"""Hourly demand forecasts from the weekly rhythm and the weather."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.operators.weather_effect import REGRESSORS, demand_weather_regression

_SLOT = ["borough", "weekday", "hour"]


def _hours(boroughs: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Every whole hour of a period for each borough, with its weekday and hour of day."""
    first, end = (F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in (since, until))
    hours = F.explode(F.sequence(first, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR")))
    return _with_slot(boroughs.withColumn("timestamp_hour", hours))


def _with_slot(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"weekday": F.dayofweek("timestamp_hour"), "hour": F.hour("timestamp_hour")})


def hourly_demand_forecast(demand: DataFrame, weather: DataFrame, history: datetime, start: datetime,
                           end: datetime) -> DataFrame:
    """Forecast rides of every borough and hour from ``start`` to ``end`` from demand between ``history`` and ``start``.

    The forecast is the mean of the same weekday and hour of day, plus the
    effect of the weather's difference from what is usual then.  Effects come
    from a regression per borough over the history; missing weather counts as
    the usual weather.  ``weather`` is keyed by local wall-clock hour.
    ``ride_count`` is the actual count, 0 without trips.
    """
    past = demand.filter((F.col("timestamp_hour") >= F.lit(history.isoformat(" ")).cast("timestamp_ntz"))
                         & (F.col("timestamp_hour") < F.lit(start.isoformat(" ")).cast("timestamp_ntz")))
    boroughs = past.select("borough").distinct()
    rides = ["borough", "timestamp_hour", "ride_count"]
    usual = (_hours(boroughs, history, start).join(past.select(*rides), rides[:2], "left")
             .groupBy(*_SLOT).agg(F.avg(F.coalesce("ride_count", F.lit(0))).alias("usual")))

    names = list(REGRESSORS)
    known = {c: F.when(~F.isnan(c) & (F.abs(F.col(c)) < float("inf")), F.col(c).cast("double")) for c in names}
    by_hour = (weather.groupBy("borough", "timestamp_hour").agg(*(F.avg(known[c]).alias(c) for c in names))
               .join(boroughs, "borough", "left_semi"))
    past_weather = by_hour.filter((F.col("timestamp_hour") < F.lit(start.isoformat(" ")).cast("timestamp_ntz"))
                                  & (F.col("timestamp_hour") >= F.lit(history.isoformat(" ")).cast("timestamp_ntz")))
    effects = demand_weather_regression(past, past_weather).drop("observations")
    means = _with_slot(past_weather).groupBy(*_SLOT).agg(*(F.avg(c).alias(f"usual_{c}") for c in names))

    moved = sum((F.coalesce(F.col(effect) * (F.col(c) - F.col(f"usual_{c}")), F.lit(0.0)) for c, effect in REGRESSORS.items()),
                F.lit(0.0))
    return (_hours(boroughs, start, end)
            .join(usual, _SLOT, "left").join(means, _SLOT, "left").join(effects, "borough", "left")
            .join(by_hour, rides[:2], "left").join(demand.select(*rides), rides[:2], "left")
            .select("borough", "timestamp_hour", F.coalesce("ride_count", F.lit(0)).cast("long").alias("ride_count"),
                    F.greatest(F.coalesce("usual", F.lit(0.0)) + moved, F.lit(0.0)).alias("forecast")))
