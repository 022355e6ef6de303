"""Zone-to-borough lookup and its join to trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.config import BOROUGH_ALLOW_LIST
from citypulse.functions.parsing import strict_long
from citypulse.operators.broadcast import broadcast_if_small


def zone_lookup(zones: DataFrame, allow_list=BOROUGH_ALLOW_LIST) -> DataFrame:
    """Distinct (LocationID, borough) pairs of features on the borough allow-list.

    The comparison is exact, so ``'queens'`` or ``'Queens '`` are dropped.
    The id is converted strictly: a non-integer id fails the job instead of
    silently becoming null, whatever the session's ANSI setting.  The same id under two boroughs gives two rows.
    """
    return (zones
            .filter(F.col("borough").isin(*allow_list))
            .select(strict_long(F.col("LocationID"), "zone id").alias("LocationID"), F.col("borough"))
            .distinct())


def attach_borough(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join of trips to the lookup on the pickup zone.

    The lookup is bounded by the number of zones, so after a size check it
    is broadcast: the trip side is never shuffled, and a pickup zone holding
    a large share of all trips causes no skew.
    """
    right = broadcast_if_small(lookup.select("LocationID", "borough"))
    return (trips.join(right, trips["PULocationID"] == right["LocationID"], "inner")
            .drop(right["LocationID"]))
