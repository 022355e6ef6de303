"""Borough-hour demand: valid trips counted per borough, date and request hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.config import TRIP_COLUMNS
from citypulse.functions.timecols import calendar_date, floor_to_hour
from citypulse.operators.lookup import attach_borough
from citypulse.operators.validation import is_valid

DEMAND_SCHEMA = "borough string, date date, timestamp_hour timestamp_ntz, ride_count bigint"


def hourly_demand(trips: DataFrame, lookup: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Count valid trips per (borough, date, timestamp_hour).

    Trips are projected to the four needed columns (so the Parquet scan
    reads only those), filtered, joined to the broadcast lookup and counted
    with a partial aggregate before the shuffle; only one partial count per
    borough-hour and task crosses the network.  Times are naive wall clock
    and are never shifted; trips outside the calendar year are kept.
    Trips are also counted apart by the columns named in ``keep``.
    """
    valid = trips.select(*TRIP_COLUMNS, *keep).filter(is_valid())
    with_borough = attach_borough(valid, lookup)
    return (with_borough
            .select("borough", *keep,
                    calendar_date(F.col("request_datetime")).alias("date"),
                    floor_to_hour(F.col("request_datetime")).alias("timestamp_hour"))
            .groupBy("borough", "date", "timestamp_hour", *keep)
            .agg(F.count(F.lit(1)).alias("ride_count")))
