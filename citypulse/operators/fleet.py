"""How many trips are under way at once, to size a fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.timecols import floor_to_hour


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Pickups and the most trips under way at one moment, per borough and hour with a pickup.

    ``trips`` needs ``borough``, ``pickup_datetime`` and ``dropoff_datetime``.
    A trip is under way from its pickup until just before its drop-off; trips
    that lack a time or end no later than they begin are left out.

    Every pickup adds one and every drop-off takes one away.  These steps are
    added up inside each hour, and an hour begins with the balance of all
    hours before it, so a busy borough is spread over its hours.
    """
    steps = (trips.filter("dropoff_datetime > pickup_datetime")
             .select("borough", F.explode(F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("step")),
                                                  F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("step"))))
                     .alias("s"))
             .groupBy("borough", "s.at").agg(F.sum("s.step").alias("step"), F.count_if(F.col("s.step") > 0).alias("pickups"))
             .withColumn("timestamp_hour", floor_to_hour(F.col("at"))))
    balance = F.sum("step").over(Window.partitionBy("borough", "timestamp_hour").orderBy("at"))
    hours = (steps.withColumn("balance", balance).groupBy("borough", "timestamp_hour")
             .agg(F.sum("pickups").alias("pickups"), F.sum("step").alias("change"), F.max("balance").alias("most"),
                  F.min("at").alias("first")))
    before = F.coalesce(F.sum("change").over(
        Window.partitionBy("borough").orderBy("timestamp_hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # until the first step of an hour, its opening balance holds
    opening = F.when(F.col("first") > F.col("timestamp_hour"), F.greatest("most", F.lit(0))).otherwise(F.col("most"))
    return (hours.withColumn("peak", before + opening).filter("pickups > 0")
            .select("borough", "timestamp_hour", "pickups", "peak"))
