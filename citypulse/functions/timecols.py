"""Time handling that does not depend on the session time zone.

Trip times are naive wall-clock values (``timestamp_ntz``).  Spark's
``date_trunc`` returns a zoned ``timestamp`` for them and so shifts values
with the session zone; the helpers here keep everything naive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a naive timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def floor_to_hour(ts: Column) -> Column:
    """Floor a naive timestamp to the whole hour, staying naive.

    Works for every wall-clock value, including those in the hour skipped
    by daylight saving, because no time zone takes part.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def wall_seconds(ts: Column) -> Column:
    """Whole seconds of a naive timestamp since 1970-01-01 00:00 on the same wall clock."""
    day = F.unix_date(ts.cast("date")).cast("bigint")
    return day * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def calendar_date(ts: Column) -> Column:
    """Calendar date of a naive timestamp."""
    return ts.cast("date")


def epoch_seconds_to_instant(secs: Column) -> Column:
    """Epoch seconds to a zoned ``timestamp`` (an instant)."""
    return F.timestamp_seconds(secs)


def epoch_seconds_to_utc_wall(secs: Column) -> Column:
    """Epoch seconds to the naive UTC wall clock of that instant."""
    return F.timestamp_add("SECOND", secs, epoch_ntz())


def instant_to_utc_wall(ts: Column) -> Column:
    """Drop the zone of an instant, keeping its UTC wall clock.

    A plain cast to ``timestamp_ntz`` would use the session zone instead.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch_ntz())


def instant_to_local_wall(ts: Column, tz: str) -> Column:
    """Naive wall-clock time of an instant in the named zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), instant_to_utc_wall(ts))


def wall_to_utc_instant(ts: Column) -> Column:
    """The instant whose UTC wall clock equals the naive ``ts`` (microseconds kept).

    Needed where Spark requires a zoned timestamp, such as event-time
    watermarks; hour windows over it align with wall-clock hours.
    """
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                            F.date_part(F.lit("SECOND"), ts), F.lit("UTC"))
