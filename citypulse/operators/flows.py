"""Trips between boroughs, by the weather of the hour they were requested in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.timecols import floor_to_hour
from citypulse.operators.broadcast import broadcast_if_small
from citypulse.operators.validation import is_valid
from citypulse.operators.weather_effect import hour_conditions


def borough_flows_by_weather(trips: DataFrame, lookup: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips, share and mean trip time per pickup borough, drop-off borough and condition.

    ``weather`` is keyed by local wall-clock hour.  An hour is ``snow`` if any
    of its rows has snowfall, else ``rain`` if any has rain, else ``dry``, and
    ``unknown`` without weather.  ``share`` is among all trips of that pickup
    borough and condition.  Trips meet the broadcast lookup first and are then
    counted per pair of boroughs and hour, so only those counts are moved and a
    busy zone causes no skew.
    """
    pairs = broadcast_if_small(lookup)
    pickup = pairs.select(F.col("LocationID").alias("PULocationID"), F.col("borough").alias("pickup_borough"))
    dropoff = pairs.select(F.col("LocationID").alias("DOLocationID"), F.col("borough").alias("dropoff_borough"))
    counts = (trips.filter(is_valid() & F.col("DOLocationID").isNotNull())
              .join(pickup, "PULocationID").join(dropoff, "DOLocationID")
              .groupBy("pickup_borough", "dropoff_borough", floor_to_hour(F.col("request_datetime")).alias("timestamp_hour"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("trip_time").cast("double")).alias("seconds")))
    hours = hour_conditions(weather).withColumnRenamed("borough", "pickup_borough")
    flows = (counts.join(hours, ["pickup_borough", "timestamp_hour"], "left")
             .groupBy("pickup_borough", "dropoff_borough", F.coalesce("condition", F.lit("unknown")).alias("condition"))
             .agg(F.sum("n").alias("trips"), F.sum("seconds").alias("seconds")))
    all_trips = F.sum("trips").over(Window.partitionBy("pickup_borough", "condition"))
    return flows.select("pickup_borough", "dropoff_borough", "condition", "trips", (F.col("trips") / all_trips).alias("share"),
                        (F.col("seconds") / F.col("trips")).alias("mean_trip_time"))
