"""Streaming borough-hour demand from the trip feed and from landed trip files.

Feed messages are parsed and checked exactly as in batch
(``citypulse.operators.feed``); trip files go through the batch validation
rules.  Valid trips join the static zone lookup (broadcast after a size
check) and are counted per borough, date and hour with a streaming
aggregation in update mode: every micro-batch emits the new count of each
hour it touched, and the upsert sink replaces that hour's row.  No row is
dropped for arriving late, so a late row updates its earlier hour.

The lateness-bounded variant instead uses an event-time watermark: an hour
is emitted once, when the watermark passes its end plus the allowance, and
messages older than the watermark are dropped.  That keeps state bounded
at the price of ignoring very late messages.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from citypulse.config import TRIP_COLUMNS, WEATHER_VARIABLES
from citypulse.functions.timecols import (calendar_date, floor_to_hour, instant_to_utc_wall,
                                          wall_to_utc_instant)
from citypulse.operators.broadcast import broadcast_if_small
from citypulse.operators.enrich import weather_on_clock
from citypulse.operators.feed import check_feed, passed, quarantined
from citypulse.operators.validation import is_valid
from citypulse.sources.trips import refuse_missing_columns
from citypulse.streaming.sinks import AppendTable, UpsertTable

DEMAND_KEYS = ["borough", "timestamp_hour"]
# Column determined by the demand key that partitions upsert tables, grouped by month (see UpsertTable).
DEMAND_PRUNE_BY = "date"
DEMAND_PRUNE_FORMAT = "yyyy-MM"
# Partitions of the running counts of trip files, which have one row per borough and hour however many trips arrive.
# Every batch writes files for each partition, so more of them cost time in every batch.
HOUR_PARTITIONS = 4
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Trip batch files by the last character of their name: each name matches exactly one pattern.
INGEST_SHARES = {f"digit_{d}": f"fhv_trips_*{d}.parquet" for d in range(10)} | {
    "other": "fhv_trips_{*[^0-9],}.parquet"}

FEED_SCHEMA = ("feed_offset bigint, received_at timestamp_ntz, message_id string, hvfhs_license_num string, "
               "request_datetime string, PULocationID string, trip_miles string, trip_time string")


def read_feed_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed messages landed as Parquet files, read as a stream in arrival order."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_trip_file_stream(spark: SparkSession, folder: str, schema: str | StructType,
                          pattern: str = "fhv_trips_*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Trip batch files landing in ``folder`` (names matching ``pattern``), as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _with_file_check(trips: DataFrame, required: Iterable[str]) -> DataFrame:
    """Rows of a trip file stream with their ``file_name``; a file lacking a required column fails the stream.

    Under a declared schema such a column would read as nulls, and all trips
    of the file would be lost as invalid.  The check reads footers only: one
    row stands for each file, and none of its columns are read.
    """
    rows = trips.withColumn("file_name", F.col("_metadata.file_name"))
    files = trips.filter(F.col("_metadata.row_index") == 0).select(F.col("_metadata.file_path").alias("path"))
    return rows.unionByName(files.mapInPandas(refuse_missing_columns(required), rows.schema))


def _count_valid(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    return _count_by_hour(valid, broadcast_if_small(lookup.select("LocationID", "borough")))


def _count_by_hour(valid: DataFrame, pairs: DataFrame) -> DataFrame:
    joined = valid.join(pairs, valid["PULocationID"] == pairs["LocationID"]).drop(pairs["LocationID"])
    return (joined
            .select("borough", calendar_date(F.col("request_datetime")).alias("date"),
                    floor_to_hour(F.col("request_datetime")).alias("timestamp_hour"))
            .groupBy("borough", "date", "timestamp_hour")
            .agg(F.count(F.lit(1)).alias("ride_count")))


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Per message id: what counts of its lowest-offset delivery, and when the first and last delivery arrived.

    A streaming aggregation keyed by ``message_id``.  The state keeps a few
    short values per id, never the raw text.  The time of arrival is that of
    the micro-batch, which Spark fixes before it runs and repeats in a replay.
    """
    checked = check_feed(feed).withColumn("arrived", F.current_timestamp())
    counted = F.struct(F.col("reason").isNull().alias("valid"),
                       floor_to_hour(F.col("p_request_datetime")).alias("request_datetime"),
                       F.col("p_PULocationID").alias("PULocationID"))
    return checked.groupBy("message_id").agg(F.min_by(counted, F.col("feed_offset")).alias("first"),
                                             F.min("arrived").alias("first_arrival"),
                                             F.max("arrived").alias("last_arrival"))


class _FeedDemandWriter:
    """Micro-batch writer counting messages first delivered in the batch.

    A message is new in a batch exactly when its first and last delivery
    arrived together, whatever its offset; so messages of several writers or
    late files count too.  New messages are counted per borough-hour and added
    to the counts stored before the batch; the sum is written as the batch's
    version.  A replayed batch sees the same arrivals and earlier counts, so it
    writes the same rows.
    """

    def __init__(self, lookup: DataFrame, table: UpsertTable):
        self.pairs = broadcast_if_small(lookup.select("LocationID", "borough"))
        self.table = table

    def write_batch(self, touched: DataFrame, batch_id: int) -> None:
        spark = touched.sparkSession
        fresh = touched.filter((F.col("first_arrival") == F.col("last_arrival")) & F.col("first.valid")).select("first.*")
        delta = _count_by_hour(fresh, self.pairs).persist()
        try:
            stored = self.table.read_before(spark, batch_id, delta)
            merged = delta if stored is None else (
                delta.withColumnRenamed("ride_count", "new_count")
                .join(stored.withColumnRenamed("ride_count", "old_count"), ["borough", "date", "timestamp_hour"], "left")
                .select("borough", "date", "timestamp_hour",
                        (F.col("new_count") + F.coalesce("old_count", F.lit(0))).alias("ride_count")))
            self.table.write_batch(merged, batch_id)
        finally:
            delta.unpersist()


def file_demand_counts(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Running counts from trip rows; repeated rows count each time."""
    return _count_valid(trips.select(*TRIP_COLUMNS).filter(is_valid()), lookup)


def _start_update(counts: DataFrame, sink, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink.write_batch).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _start_hourly_update(counts: DataFrame, sink, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    """Start a query that keeps few rows; Spark fixes its partitions when it starts for the first time."""
    conf = counts.sparkSession.conf
    before = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, min(int(before), HOUR_PARTITIONS))
    try:
        return _start_update(counts, sink, checkpoint, available_now, name)
    finally:
        conf.set(_SHUFFLE_PARTITIONS, before)


def start_feed_demand(feed: DataFrame, lookup: DataFrame, table: UpsertTable, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` (keyed by borough and hour) current from the feed stream.

    Each message id counts once, in the batch that first delivers it; of
    several payloads in that batch the one with the lowest offset counts.
    """
    return _start_update(first_deliveries(feed), _FeedDemandWriter(lookup, table), checkpoint, available_now, "feed_demand")


def start_file_demand(trips: DataFrame, lookup: DataFrame, table: UpsertTable, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` current from a stream of landed trip files."""
    counts = file_demand_counts(_with_file_check(trips, TRIP_COLUMNS), lookup)
    return _start_hourly_update(counts, table, checkpoint, available_now, "file_demand")


class _WithWeather:
    """Micro-batch writer joining updated counts to static hourly weather."""

    def __init__(self, weather: DataFrame, table: UpsertTable, clock: str):
        self.weather = weather_on_clock(weather, clock)
        self.table = table

    def write_batch(self, counts: DataFrame, batch_id: int) -> None:
        rows = (counts.join(self.weather, ["borough", "timestamp_hour"], "left")
                .select("borough", "date", "timestamp_hour", "ride_count", *WEATHER_VARIABLES))
        self.table.write_batch(rows, batch_id)


def start_file_demand_with_weather(trips: DataFrame, lookup: DataFrame, weather: DataFrame,
                                   table: UpsertTable, checkpoint: str, clock: str = "utc",
                                   available_now: bool = True) -> StreamingQuery:
    """Keep the nine-column result current: each changed hour is re-joined to the weather.

    The weather side is static and bounded by boroughs x hours; the join
    runs on each micro-batch's changed hours only.
    """
    sink = _WithWeather(weather, table, clock)
    counts = file_demand_counts(_with_file_check(trips, TRIP_COLUMNS), lookup)
    return _start_hourly_update(counts, sink, checkpoint, available_now, "file_demand_weather")


class _FeedSplit:
    """Micro-batch writer sending failed messages to quarantine and the rest on."""

    def __init__(self, quarantine: AppendTable, accepted: AppendTable):
        self.quarantine = quarantine
        self.accepted = accepted

    def write_batch(self, checked: DataFrame, batch_id: int) -> None:
        checked = checked.persist()
        try:
            self.quarantine.write_batch(quarantined(checked), batch_id)
            self.accepted.write_batch(passed(checked), batch_id)
        finally:
            checked.unpersist()


def start_feed_quarantine(feed: DataFrame, quarantine: AppendTable, accepted: AppendTable, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Divert messages failing a check (with reason and raw text) to ``quarantine``."""
    writer = (check_feed(feed).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(_FeedSplit(quarantine, accepted).write_batch).queryName("feed_quarantine"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def lateness_bounded_counts(feed: DataFrame, lookup: DataFrame, allowance: str = "2 hours") -> DataFrame:
    """Borough-hour counts closed ``allowance`` after the hour ends; later messages are dropped.

    Request times are naive wall clock; they are read as UTC instants for
    the watermark (which needs a zoned timestamp), so hour windows align
    with wall-clock hours and no zone shifts them.  Requests dated more than a
    day after they were received are left out.  Duplicates of a message
    id are dropped while the watermark keeps them in state.
    """
    valid = passed(check_feed(feed))
    # a request dated after its arrival must not move the watermark past the messages still to come
    timed = valid.withColumn("event_time", wall_to_utc_instant(F.col("request_datetime"))).filter(
        F.col("received_at").isNull()
        | (F.col("request_datetime") <= F.col("received_at") + F.expr("INTERVAL 1 DAY")))
    deduped = (timed.withWatermark("event_time", allowance)
               .dropDuplicatesWithinWatermark(["message_id"]))
    pairs = broadcast_if_small(lookup.select("LocationID", "borough"))
    joined = deduped.join(pairs, deduped["PULocationID"] == pairs["LocationID"]).drop(pairs["LocationID"])
    counted = (joined.groupBy("borough", F.window("event_time", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("ride_count")))
    hour = instant_to_utc_wall(F.col("w.start"))
    return counted.select("borough", hour.cast("date").alias("date"), hour.alias("timestamp_hour"), "ride_count")


def start_lateness_bounded_demand(feed: DataFrame, lookup: DataFrame, table: AppendTable, checkpoint: str,
                                  allowance: str = "2 hours", available_now: bool = True) -> StreamingQuery:
    """Append each borough-hour once it closes."""
    writer = (lateness_bounded_counts(feed, lookup, allowance).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(table.write_batch)
              .queryName("feed_demand_lateness"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_trip_file_ingest(trips: DataFrame, table: str, checkpoint: str,
                           available_now: bool = True, name: str = "trip_file_ingest") -> StreamingQuery:
    """Append every landed file's rows to the trip table, partitioned by file name.

    The file sink records committed files in its own log, so together with
    the checkpoint each landed file is appended exactly once across restarts,
    and readers of ``table`` see only committed batches.
    """
    rows = _with_file_check(trips, trips.columns)
    writer = (rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .partitionBy("file_name").queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table)


def start_shared_trip_file_ingest(spark: SparkSession, folder: str, schema: StructType, table: str, checkpoint: str,
                                  files_per_batch: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Ingest the trip files landing in ``folder`` with several queries at once, shared out by ``INGEST_SHARES``.

    A batch of one file keeps a single core busy, so one query needs time for
    every file in turn; these run side by side.  Each has its own checkpoint
    and its own part of the table, so each file is still appended exactly once
    across restarts.  Read the table with :func:`read_ingested_trips`.
    """
    return [start_trip_file_ingest(read_trip_file_stream(spark, folder, schema, pattern, files_per_batch),
                                   f"{table}/{share}", f"{checkpoint}/{share}", available_now, f"trip_file_ingest_{share}")
            for share, pattern in INGEST_SHARES.items()]


def read_ingested_trips(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Committed rows of all parts of a table written by :func:`start_shared_trip_file_ingest`, with ``file_name``."""
    stored = StructType(schema.fields[:]).add("file_name", "string")
    return reduce(DataFrame.unionByName, [spark.read.schema(stored).parquet(f"{table}/{share}") for share in INGEST_SHARES])
