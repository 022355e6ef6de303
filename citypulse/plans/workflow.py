"""The whole workflow, step by step through files.

Each step is a function that reads saved outputs of earlier steps and writes
one output to the path it is given:

* ``load_trips``: published trip files into the trip table, each exactly once;
* ``map_zones``: zone features into a CSV of zone ids and boroughs;
* ``locate_boroughs``: zone features into a CSV of borough centroids;
* ``expand_weather``: weather responses of those boroughs into hourly Parquet;
* ``count_demand``: trips, once their load is complete, into hourly counts;
* ``set_aside_rejected``: trips that fail validation, with the reason;
* ``join_weather``: counts and weather into one CSV, the nine-column dataset.

:func:`run_workflow` puts every output in a folder named after its step.
Every write replaces its output, so a rerun on unchanged inputs or a restart
after a stop gives the same files as one clean run; the trip load skips files
already committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.operators import enrich, lookup, validation, weather, zones
from citypulse.operators.demand import hourly_demand
from citypulse.sources.files import RESULT_SCHEMA, read_csv, write_csv, write_parquet
from citypulse.sources.ingest import has_completion_marker, ingest_trip_files, loaded_trips
from citypulse.sources.trips import scan_trip_files

# The columns that steps read of every trip.
TRIP_COLUMNS = {"source_file": "string", "request_datetime": "timestamp_ntz", "PULocationID": "bigint",
                "trip_miles": "double", "trip_time": "bigint"}

LOOKUP_SCHEMA = T.StructType([T.StructField("LocationID", T.LongType()), T.StructField("borough", T.StringType())])
CENTROID_SCHEMA = T.StructType([T.StructField("borough", T.StringType()), T.StructField("lon", T.DoubleType()),
                                T.StructField("lat", T.DoubleType())])


def step_path(root: str, step: Callable) -> str:
    """Where a step writes under ``root`` when its caller names no other place."""
    return f"{root.rstrip('/')}/{step.__name__}"


def landed_manifest(contents: DataFrame) -> DataFrame:
    """A manifest of the files that ``contents`` names, each published once."""
    return contents.select(F.col("source_file").alias("url"), F.lit(None).cast("string").alias("month"),
                           F.lit("1970-01-01").cast("timestamp_ntz").alias("published_at")).distinct()


def load_trips(spark: SparkSession, manifest: DataFrame, contents: DataFrame, out: str) -> DataFrame:
    """Load new and republished files into the trip table; returns one row per file loaded now."""
    return ingest_trip_files(spark, manifest, contents, out)


def map_zones(zone_features: DataFrame, out: str) -> int:
    """Write zone ids with their boroughs; like all steps that return a number, returns the rows written."""
    return write_csv(lookup.zone_lookup(zone_features), out, single_file=True)


def locate_boroughs(zone_features: DataFrame, out: str) -> int:
    return write_csv(zones.region_centroids(zone_features), out, single_file=True)


def expand_weather(spark: SparkSession, series: DataFrame, located: str, out: str) -> DataFrame:
    """Write hourly weather of the boroughs in ``located``, sorted; returns the ten-row preview."""
    boroughs = read_csv(spark, located, CENTROID_SCHEMA).select("borough")
    write_parquet(weather.hourly_weather(series, boroughs), out, sort_by=["borough", "timestamp_hour"])
    return weather.weather_preview(spark.read.parquet(out))


def _complete_trips(spark: SparkSession, trips: str, batch_files: bool) -> DataFrame:
    """Trips of a loaded trip table, or of a folder of batch files, once all of them are there."""
    if not has_completion_marker(spark, trips):
        raise FileNotFoundError(f"trip load not complete: no marker in {trips}")
    if batch_files:
        return scan_trip_files(spark, trips, TRIP_COLUMNS)
    return loaded_trips(spark, trips, ", ".join(f"{name} {kind}" for name, kind in TRIP_COLUMNS.items()))


def count_demand(spark: SparkSession, trips: str, zone_map: str, out: str, batch_files: bool = False) -> int:
    """Write valid trips per borough and hour, sorted.

    ``trips`` is the table of :func:`load_trips` or, with ``batch_files``, a
    folder of batch files.  An unfinished load, a folder without batch files or
    a file without a required column fails the step.
    """
    demand = hourly_demand(_complete_trips(spark, trips, batch_files), read_csv(spark, zone_map, LOOKUP_SCHEMA))
    return write_parquet(demand, out, sort_by=["borough", "date", "timestamp_hour"])


def set_aside_rejected(spark: SparkSession, trips: str, out: str, batch_files: bool = False) -> int:
    """Write the trips failing validation, each with the first rule broken."""
    return write_parquet(validation.quarantine_invalid_trips(_complete_trips(spark, trips, batch_files)), out)


def join_weather(spark: SparkSession, demand: str, hourly: str, out: str, clock: str = "utc") -> int:
    """Write demand with the weather of its hour as one CSV."""
    joined = enrich.demand_with_weather(spark.read.parquet(demand), spark.read.parquet(hourly), clock)
    return write_csv(joined, out, single_file=True)


def steps(spark: SparkSession, manifest: DataFrame, contents: DataFrame, zone_features: DataFrame, series: DataFrame,
          root: str, clock: str = "utc") -> dict[str, Callable]:
    """Every step by name, in order, with inputs and outputs under ``root``."""
    trips, zone_map, located, hourly, demand, rejected, result = (
        step_path(root, step) for step in (load_trips, map_zones, locate_boroughs, expand_weather, count_demand,
                                           set_aside_rejected, join_weather))
    return {
        "load_trips": lambda: load_trips(spark, manifest, contents, trips),
        "map_zones": lambda: map_zones(zone_features, zone_map),
        "locate_boroughs": lambda: locate_boroughs(zone_features, located),
        "expand_weather": lambda: expand_weather(spark, series, located, hourly),
        "count_demand": lambda: count_demand(spark, trips, zone_map, demand),
        "set_aside_rejected": lambda: set_aside_rejected(spark, trips, rejected),
        "join_weather": lambda: join_weather(spark, demand, hourly, result, clock),
    }


def run_workflow(spark: SparkSession, manifest: DataFrame, contents: DataFrame, zone_features: DataFrame,
                 series: DataFrame, root: str, clock: str = "utc") -> DataFrame:
    """Run all steps under ``root`` and return the final dataset as read from its CSV."""
    for step in steps(spark, manifest, contents, zone_features, series, root, clock).values():
        step()
    return read_csv(spark, step_path(root, join_weather), RESULT_SCHEMA)


def citywide_hourly_dataset(spark: SparkSession, data_dir: str, clock: str = "utc") -> DataFrame:
    """The whole workflow on the landed tables of ``data_dir``, written under a fresh folder."""
    from citypulse.session import work_root
    from citypulse.sources.tables import TAXI_ZONES, TRIPS, WEATHER_SERIES, read_table

    out_dir = work_root(spark, "citywide")
    trips = read_table(spark, data_dir, TRIPS).select(*TRIP_COLUMNS)  # all that later steps read
    return run_workflow(spark, landed_manifest(trips), trips,
                        read_table(spark, data_dir, TAXI_ZONES), read_table(spark, data_dir, WEATHER_SERIES),
                        out_dir, clock)
