"""Trip-time quantiles of any period from stored hourly summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.timecols import floor_to_hour

# Entries of one summary.  A quantile is off by at most one part in so many of all trips asked for.
SUMMARY_SIZE = 200


def trip_time_summaries(trips: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """One summary per borough and request hour: ``trip_times``, an array of values with the trips each stands for.

    Trips are sorted by time and cut into at most ``size`` stretches; each is
    kept as its longest time and its number of trips.  Up to ``size``
    different times are kept as they are where the hour has no more trips.
    Trips are first counted by equal times, so an hour's rows are moved as counts.
    """
    hour = ["borough", "timestamp_hour"]
    counts = (trips.groupBy("borough", floor_to_hour(F.col("request_datetime")).alias("timestamp_hour"), "trip_time")
              .agg(F.count(F.lit(1)).alias("n")))
    below = F.sum("n").over(Window.partitionBy(*hour).orderBy("trip_time")) - F.col("n")
    total = F.sum("n").over(Window.partitionBy(*hour))
    return (counts.withColumn("stretch", F.floor(below * size / F.greatest(total, F.lit(size))))
            .groupBy(*hour, "stretch").agg(F.max("trip_time").alias("trip_time"), F.sum("n").alias("trips"))
            .groupBy(*hour).agg(F.collect_list(F.struct("trip_time", "trips")).alias("trip_times")))


def trip_time_quantiles(summaries: DataFrame, period: Column, quantiles: dict[str, float]) -> DataFrame:
    """``trips`` and the named quantiles per borough and ``period``, an expression on ``timestamp_hour``.

    Summaries are only added up, never summarised again, so the error stays the
    same for periods of any length.
    """
    counts = (summaries.select("borough", period.alias("period"), F.explode("trip_times").alias("t"))
              .groupBy("borough", "period", "t.trip_time").agg(F.sum("t.trips").alias("n")))
    group = Window.partitionBy("borough", "period")
    ranked = counts.withColumns({"reached": F.sum("n").over(group.orderBy("trip_time")), "total": F.sum("n").over(group)})
    return ranked.groupBy("borough", "period").agg(
        F.max("total").alias("trips"),
        *(F.min(F.when(F.col("reached") >= F.col("total") * q, F.col("trip_time"))).cast("double").alias(name)
          for name, q in quantiles.items()))
