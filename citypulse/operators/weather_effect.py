"""How weather moves hourly demand, apart from the weekly rhythm of each borough.

Both operators take borough-hour demand and weather keyed by local wall-clock
hour.  Hours without trips count as zero rides.  All data is bounded by
boroughs x hours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REGRESSORS = {"temperature_2m": "temperature_effect", "rain": "rain_effect", "snowfall": "snowfall_effect",
              "wind_speed_10m": "wind_effect"}
# Below these the centred regressors count as constant, or as combinations of each other; weather values are
# single-precision, so real variation is far larger.
_CONSTANT, _DEPENDENT = 1e-10, 1e-11


def _some(value: str) -> Column:
    return F.coalesce((F.col(value) > 0) & ~F.isnan(value), F.lit(False))


def hour_conditions(weather: DataFrame) -> DataFrame:
    """``condition`` of each borough and hour: snow if any of its rows has snowfall, else rain if any has, else dry."""
    level = F.max(F.when(_some("snowfall"), 2).when(_some("rain"), 1).otherwise(0))
    return (weather.groupBy("borough", "timestamp_hour").agg(level.alias("level"))
            .select("borough", "timestamp_hour",
                    F.when(F.col("level") == 2, "snow").when(F.col("level") == 1, "rain").otherwise("dry")
                    .alias("condition")))


def _with_rides(hours: DataFrame, demand: DataFrame) -> DataFrame:
    return (hours.join(demand.select("borough", "timestamp_hour", "ride_count"), ["borough", "timestamp_hour"], "left")
            .withColumn("rides", F.coalesce("ride_count", F.lit(0))).drop("ride_count"))


def _hour_of_week() -> list[Column]:
    return [F.col("borough"), F.dayofweek("timestamp_hour"), F.hour("timestamp_hour")]


def weather_effect_on_demand(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Rides per borough and condition beside those usual in dry hours of the same weekday and hour of day.

    Hours whose weekday and hour of day never were dry are left out.
    ``ratio`` is null where no rides are usual.
    """
    usual = F.avg(F.when(F.col("condition") == "dry", F.col("rides"))).over(Window.partitionBy(*_hour_of_week()))
    return (_with_rides(hour_conditions(weather), demand)
            .withColumn("usual", usual).filter(F.col("usual").isNotNull())
            .groupBy("borough", "condition")
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("rides").alias("rides"), F.sum("usual").alias("usual_rides"))
            .withColumn("ratio", F.when(F.col("usual_rides") != 0, F.col("rides") / F.col("usual_rides"))))


def demand_weather_regression(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Least-squares effect of each weather variable on hourly rides, per borough.

    Every weekday and hour of day has a constant of its own, which centring
    rides and weather within those hours takes out.  Spark adds up the
    products of the centred values; only one small system per borough is left
    to solve.  Rows with a missing or infinite value are left out.  The four
    effects are null where the data does not determine them.
    """
    names = list(REGRESSORS)
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < float("inf")) for c in names]
    rows = weather.select("borough", "timestamp_hour", *(F.col(c).cast("double").alias(c) for c in names))
    for known in finite:
        rows = rows.filter(known)
    week = Window.partitionBy(*_hour_of_week())
    centred = _with_rides(rows, demand).select(
        "borough", *(F.abs(F.col(c)).alias(f"size_{c}") for c in names),
        *((F.col(c) - F.avg(c).over(week)).alias(c) for c in [*names, "rides"]))
    products = [F.sum(F.col(a) * F.col(b)) for a in names for b in [*names, "rides"]]
    sums = centred.groupBy("borough").agg(F.count(F.lit(1)).alias("observations"), F.array(*products).alias("products"),
                                          F.array(*(F.max(f"size_{c}") for c in names)).alias("sizes"))
    effects = ", ".join(f"{c} double" for c in REGRESSORS.values())
    return sums.mapInPandas(_solve, f"borough string, observations bigint, {effects}")


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One system of equations per row."""
    n = len(REGRESSORS)
    for batch in batches:
        effects = np.full((len(batch), n), np.nan)
        for i, (count, products, sizes) in enumerate(zip(batch["observations"], batch["products"], batch["sizes"])):
            system = np.array(products, dtype=float).reshape(n, n + 1)
            spread = np.sqrt(np.diag(system))
            if (spread <= _CONSTANT * np.sqrt(count) * np.array(sizes)).any():
                continue
            correlation = system[:, :n] / np.outer(spread, spread)
            if np.linalg.eigvalsh(correlation)[0] > _DEPENDENT:
                effects[i] = np.linalg.solve(correlation, system[:, n] / spread) / spread
        out = batch[["borough", "observations"]].copy()
        for k, name in enumerate(REGRESSORS.values()):
            out[name] = pd.Series(effects[:, k], index=batch.index).astype(object).where(~np.isnan(effects[:, k]), None)
        yield out
