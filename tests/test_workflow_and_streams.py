"""The workflow through files, the lateness-bounded stream and location series.

Rows are made up for the tests, except where the sf0.01 tables are read.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from citypulse.operators.lookup import zone_lookup
from citypulse.operators.weather import attach_location_series
from citypulse.plans import batch, workflow
from citypulse.sources.tables import TAXI_ZONES, TRIP_FILES, TRIPS, WEATHER_SERIES, read_table
from citypulse.streaming import demand as sd
from tests.conftest import assert_same_rows, data_dir, spark_rows

T = dt.datetime


def _csv_text(folder):
    return "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.endswith(".csv"))


def test_workflow_rerun_gives_identical_outputs_and_steps_run_alone(spark, scratch):
    d = data_dir("sf0.001")
    tables = {n: read_table(spark, d, n) for n in (TRIP_FILES, TRIPS, TAXI_ZONES, WEATHER_SERIES)}
    out = os.path.join(scratch, "run")
    first = workflow.run_workflow(spark, tables[TRIP_FILES], tables[TRIPS], tables[TAXI_ZONES],
                                  tables[WEATHER_SERIES], out)
    assert_same_rows(spark_rows(first), spark_rows(batch.demand_with_weather(spark, d)))
    result = workflow.step_path(out, workflow.join_weather)
    text = _csv_text(result)
    assert text.startswith("borough,date,timestamp_hour,ride_count,temperature_2m,")
    # a rerun on unchanged inputs, and single steps from earlier outputs, give the same files
    workflow.run_workflow(spark, tables[TRIP_FILES], tables[TRIPS], tables[TAXI_ZONES],
                          tables[WEATHER_SERIES], out)
    assert _csv_text(result) == text
    steps = workflow.steps(spark, tables[TRIP_FILES], tables[TRIPS], tables[TAXI_ZONES], tables[WEATHER_SERIES], out)
    steps["count_demand"]()
    steps["join_weather"]()
    assert _csv_text(result) == text
    assert _csv_text(workflow.step_path(out, workflow.map_zones)).startswith("LocationID,borough\n")


def test_demand_step_waits_for_the_completion_marker(spark, scratch):
    with pytest.raises(FileNotFoundError, match="not complete"):
        workflow.count_demand(spark, f"{scratch}/trips", f"{scratch}/zones", f"{scratch}/demand")


def test_workflow_without_trips_gives_an_empty_dataset(spark, scratch):
    d = data_dir("sf0.001")
    trips = read_table(spark, d, TRIPS).limit(0)
    rows = workflow.run_workflow(spark, workflow.landed_manifest(trips), trips, read_table(spark, d, TAXI_ZONES),
                                 read_table(spark, d, WEATHER_SERIES), os.path.join(scratch, "run"))
    assert rows.count() == 0 and len(rows.columns) == 9


def _feed(spark, rows):
    return (spark.createDataFrame(rows, "feed_offset long, message_id string, request_datetime string, "
                                        "PULocationID string, trip_miles string, trip_time string")
            .withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
            .withColumn("hvfhs_license_num", F.lit("HV0000")))


def test_attach_location_series(spark):
    cents = spark.createDataFrame([("Bronx", -73.9, 40.8), ("EWR", -74.2, 40.7)], "borough string, lon double, lat double")
    series = spark.createDataFrame(
        [("Bronx", 0, 7200, 3600, 1.0), ("Bronx", 0, 7200, 3600, 1.0), ("Bronx", 7200, 9000, 3600, 1.0),
         ("EWR", 10, 0, 3600, 1.0), ("Queens", 0, 3600, 3600, 1.0)],
        "borough string, t0 long, t1 long, step long, elevation double")
    got = sorted(map(tuple, attach_location_series(cents, series).collect()))
    assert got == [("Bronx", -73.9, 40.8, 0, 7200, 3600, 2), ("Bronx", -73.9, 40.8, 7200, 9000, 3600, 0),
                   ("EWR", -74.2, 40.7, 10, 0, 3600, 0)]
    missing = cents.union(spark.createDataFrame([("Unknown", None, None)], cents.schema))
    with pytest.raises(Exception, match="no weather response"):
        attach_location_series(missing, series).collect()


def test_demand_step_reads_raw_batch_files_by_pattern(spark, scratch):
    d = data_dir("sf0.001")
    trips = read_table(spark, d, TRIPS)
    folder = os.path.join(scratch, "rides")
    os.makedirs(folder)
    for name in sorted(r.source_file for r in trips.select("source_file").distinct().collect())[:3]:
        part = os.path.join(scratch, "staging", name)
        trips.filter(F.col("source_file") == name).coalesce(1).write.parquet(part)
        f = [x for x in os.listdir(part) if x.endswith(".parquet")][0]
        os.rename(os.path.join(part, f), os.path.join(folder, name))
    zone_map, counted, rejected = (os.path.join(scratch, name) for name in ("zones", "demand", "rejected"))
    workflow.map_zones(read_table(spark, d, TAXI_ZONES), zone_map)
    with pytest.raises(FileNotFoundError, match="not complete"):
        workflow.count_demand(spark, folder, zone_map, counted, batch_files=True)
    open(os.path.join(folder, "_SUCCESS"), "w").close()
    rows = workflow.count_demand(spark, folder, zone_map, counted, batch_files=True)
    demand = spark.read.parquet(counted)
    assert demand.count() == rows and rows > 0
    kept = trips.join(spark.read.parquet(folder).select("source_file").distinct(), "source_file")
    pairs = batch.zone_lookup(spark, d)
    from citypulse.operators.demand import hourly_demand

    assert sorted(map(tuple, demand.collect())) == sorted(map(tuple, hourly_demand(kept, pairs).collect()))
    assert workflow.set_aside_rejected(spark, folder, rejected, batch_files=True) == spark.read.parquet(rejected).count()


def _land_trip_files(spark, rows, folder):
    df = spark.createDataFrame(rows, "source_file string, hvfhs_license_num string, request_datetime timestamp_ntz, "
                                     "PULocationID long, trip_miles double, trip_time long")
    for name in sorted({r[0] for r in rows}):
        part = os.path.join(folder + "-staging", name)
        df.filter(F.col("source_file") == name).coalesce(1).write.parquet(part)
        f = [x for x in os.listdir(part) if x.endswith(".parquet")][0]
        os.rename(os.path.join(part, f), os.path.join(folder, name))


def test_shared_ingest_takes_every_file_once_and_runs_files_side_by_side(spark, scratch):
    # made-up trip files landing in two groups; names end in digits, in a letter or right after the prefix
    groups = [[f"fhv_trips_2023-01_{i:05d}.parquet" for i in range(4)] + ["fhv_trips_.parquet"],
              ["fhv_trips_2023-02_00000.parquet", "fhv_trips_2023-02_00009.parquet", "fhv_trips_extra.parquet"]]
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "trips")
    os.makedirs(landing)
    expected = {}
    for names in groups:
        expected |= {n: i + 1 for i, n in enumerate(names)}
        _land_trip_files(spark, [(n, "HV1", T(2023, 1, 1, 5, 10), 4, 1.0, 60) for n in names for _ in range(expected[n])],
                         landing)
        open(os.path.join(landing, "other_trips_1.parquet"), "w").write("not a batch file")
        schema = spark.read.option("pathGlobFilter", "fhv_*").parquet(landing).schema
        queries = sd.start_shared_trip_file_ingest(spark, landing, schema, table, os.path.join(scratch, "ckpt"),
                                                   files_per_batch=1)
        for q in queries:
            q.awaitTermination()
        taken = [sum(p.numInputRows > 0 for p in q.recentProgress) for q in queries]
        assert sum(taken) == len(names) and max(taken) < len(names)
        trips = sd.read_ingested_trips(spark, table, schema)
        assert trips.columns == [*schema.names, "file_name"]
        assert {r.file_name: r["count"] for r in trips.groupBy("file_name").count().collect()} == expected


def test_fetch_location_series_feeds_hourly_weather(spark):
    from citypulse.operators.weather import hourly_weather
    from citypulse.sources.weather import fetch_location_series

    def fake_service(borough, lat, lon):
        # made-up responses: two hourly ticks whose values encode the location
        base = round(lat + lon, 3)
        return {"t0": 1672549200, "t1": 1672556400, "step": 3600,
                **{v: [base, base + 1] for v in ("temperature_2m", "precipitation", "snowfall", "rain",
                                                 "wind_speed_10m")}}

    cents = spark.createDataFrame([("Bronx", -73.9, 40.8), ("EWR", -74.2, 40.7)], "borough string, lon double, lat double")
    series = fetch_location_series(cents, fake_service, partitions=2)
    rows = hourly_weather(series, cents.select("borough")).collect()
    assert len(rows) == 4
    got = sorted((r.borough, r.temperature_2m) for r in rows)
    assert [b for b, _ in got] == ["Bronx", "Bronx", "EWR", "EWR"]
    assert abs(got[0][1] - (40.8 - 73.9)) < 1e-4 and abs(got[3][1] - (40.7 - 74.2 + 1)) < 1e-4

    def failing(borough, lat, lon):
        raise RuntimeError(f"weather service refused {borough}")

    with pytest.raises(Exception, match="refused"):
        fetch_location_series(cents, failing).collect()
