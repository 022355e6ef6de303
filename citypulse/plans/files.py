"""Jobs that write and read files: round trips and the trip file load.

Each takes ``(spark, data_dir)`` and writes under a fresh folder inside the
session's shared checkpoint folder (see ``citypulse.session.work_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.plans import batch
from citypulse.session import checkpointed, work_root
from citypulse.sources.files import RESULT_SCHEMA, round_trip_csv, round_trip_parquet
from citypulse.sources.ingest import ingest_trip_files as load_files
from citypulse.sources.tables import TRIP_FILES, TRIPS, read_table


def parquet_round_trip_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand written as Parquet (replacing earlier output) and read back."""
    path = work_root(spark, "demand-parquet") + "/hourly_demand"
    return round_trip_parquet(spark, batch.hourly_demand(spark, data_dir), path)


def csv_round_trip_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-column result written as CSV with a header and read back by header name."""
    path = work_root(spark, "result-csv") + "/demand_with_weather"
    return round_trip_csv(spark, batch.demand_with_weather(spark, data_dir), path, RESULT_SCHEMA)


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every current manifest file into a new trip table; one row per file loaded."""
    table = work_root(spark, "trip-table") + "/trips"
    return checkpointed(load_files(spark, read_table(spark, data_dir, TRIP_FILES), read_table(spark, data_dir, TRIPS),
                                   table))
