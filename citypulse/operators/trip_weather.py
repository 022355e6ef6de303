"""The weather at the moment of each trip request, for weather data of any time step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.config import LOCAL_TIME_ZONE
from citypulse.functions.timecols import instant_to_local_wall, wall_seconds
from citypulse.operators.broadcast import broadcast_if_small

_HOUR = 3600


def weather_periods(weather: DataFrame, tz: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Cut each borough's wall-clock time into periods with the weather rows that hold in them.

    ``weather`` has ``borough``, ``timestamp_hour`` (an instant) and ``step``,
    the seconds that the row holds from its wall-clock time on.  Where several
    rows hold, the one with the latest wall-clock time counts, and of these the
    one with the earliest instant; rows that tie all count.  Adds ``since`` and
    ``until`` (wall-clock seconds, end excluded).
    """
    rows = weather.filter("step > 0").withColumn("since", wall_seconds(instant_to_local_wall(F.col("timestamp_hour"), tz)))
    # the rows in force can only change where one begins or ends
    moments = rows.select("borough", F.explode(F.array("since", F.col("since") + F.col("step"))).alias("at")).distinct()
    moments = moments.withColumn("until", F.lead("at").over(Window.partitionBy("borough").orderBy("at"))).filter("until IS NOT NULL")
    # a row that holds at a moment began in the same stretch of its own step's length, or in the one before
    stretch = F.floor(F.col("at") / F.col("step"))
    asked = (moments.join(rows.select("borough", "step").distinct(), "borough")
             .withColumn("stretch", F.explode(F.array(stretch, stretch - 1))))
    held = (asked.join(rows.withColumn("stretch", F.floor(F.col("since") / F.col("step"))), ["borough", "step", "stretch"])
            .filter((F.col("since") <= F.col("at")) & (F.col("at") < F.col("since") + F.col("step"))))
    order = Window.partitionBy("borough", "at").orderBy(F.desc("since"), "timestamp_hour")
    return (held.withColumn("place", F.rank().over(order)).filter("place = 1")
            .drop("place", "stretch", "since", "step").withColumnRenamed("at", "since"))


def trips_with_weather_at_request(trips: DataFrame, weather: DataFrame, tz: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Trips with the weather of their borough that holds at ``request_datetime``, null where none does.

    The instant of the weather row becomes ``weather_time``.  Periods do not
    overlap, so a trip finds its own by hour and range; the periods are sent to
    all tasks if they are few, and trips then stay where they are.
    """
    periods = weather_periods(weather, tz)
    hour = F.explode(F.sequence(F.floor(F.col("since") / _HOUR), F.floor((F.col("until") - 1) / _HOUR)))
    periods = broadcast_if_small(periods.withColumn("__hour", hour).withColumnsRenamed(
        {"borough": "__borough", "since": "__since", "until": "__until", "timestamp_hour": "weather_time"}))
    asked = trips.withColumn("__at", wall_seconds(F.col("request_datetime")))
    return (asked.join(periods, (F.col("borough") == F.col("__borough")) & (F.floor(F.col("__at") / _HOUR) == F.col("__hour"))
                       & (F.col("__at") >= F.col("__since")) & (F.col("__at") < F.col("__until")), "left")
            .drop("__at", "__hour", "__borough", "__since", "__until"))
