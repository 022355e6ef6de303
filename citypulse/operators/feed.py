"""Trip feed messages: parsing text payloads and checking them.

Every payload field of a feed message is text.  Parsing is strict (see
``citypulse.functions.parsing``); a field that does not parse becomes
null, and the checks below name the first field that failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.parsing import parse_double, parse_long, parse_timestamp_ntz

# Checked fields in checking order.
FEED_CHECKS = ("request_datetime", "trip_miles", "trip_time", "PULocationID")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed fields of each message; works on batch and streaming frames."""
    return feed.select(
        "feed_offset", "received_at", "message_id", "hvfhs_license_num",
        parse_timestamp_ntz(F.col("request_datetime")).alias("request_datetime"),
        parse_long(F.col("PULocationID")).alias("PULocationID"),
        parse_double(F.col("trip_miles")).alias("trip_miles"),
        parse_long(F.col("trip_time")).alias("trip_time"),
    )


def _first_failure() -> Column:
    ok = {
        "request_datetime": F.col("p_request_datetime").isNotNull(),
        "trip_miles": F.coalesce(F.col("p_trip_miles") >= 0, F.lit(False)),
        "trip_time": F.coalesce(F.col("p_trip_time") >= 0, F.lit(False)),
        "PULocationID": F.col("p_PULocationID").isNotNull(),
    }
    expr = None
    for name in FEED_CHECKS:
        expr = (F.when(~ok[name], F.lit(name)) if expr is None else expr.when(~ok[name], F.lit(name)))
    return expr


def check_feed(feed: DataFrame) -> DataFrame:
    """Raw messages with parsed fields (``p_*``) and ``reason``, the first failed check or null."""
    parsed = feed.select(
        "*",
        parse_timestamp_ntz(F.col("request_datetime")).alias("p_request_datetime"),
        parse_long(F.col("PULocationID")).alias("p_PULocationID"),
        parse_double(F.col("trip_miles")).alias("p_trip_miles"),
        parse_long(F.col("trip_time")).alias("p_trip_time"),
    )
    return parsed.withColumn("reason", _first_failure())


def quarantined(checked: DataFrame) -> DataFrame:
    """Failed messages: offset, id, reason and the failing field's original text."""
    raw = F.when(F.col("reason") == "request_datetime", F.col("request_datetime"))
    for name in FEED_CHECKS[1:]:
        raw = raw.when(F.col("reason") == name, F.col(name))
    return (checked.filter(F.col("reason").isNotNull())
            .select("feed_offset", "message_id", "reason", raw.alias("raw")))


def passed(checked: DataFrame) -> DataFrame:
    """Messages passing every check, with typed fields under their plain names."""
    return (checked.filter(F.col("reason").isNull())
            .select("feed_offset", "received_at", "message_id", "hvfhs_license_num",
                    F.col("p_request_datetime").alias("request_datetime"),
                    F.col("p_PULocationID").alias("PULocationID"),
                    F.col("p_trip_miles").alias("trip_miles"),
                    F.col("p_trip_time").alias("trip_time")))
