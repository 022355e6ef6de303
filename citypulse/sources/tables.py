"""Access to the landed tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS = "trips"
TRIP_FEED = "trip_feed"
TRIP_FILES = "trip_files"
TAXI_ZONES = "taxi_zones"
WEATHER_SERIES = "weather_series"
ZONE_ARCHIVES = "zone_archives"

INPUT_TABLES = (TRIPS, TRIP_FEED, TRIP_FILES, TAXI_ZONES, WEATHER_SERIES)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; Parquet footers give the schema."""
    return spark.read.parquet(table_path(data_dir, name))
