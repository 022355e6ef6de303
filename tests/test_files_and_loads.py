"""Sinks, scans of batch files, exactly-once loads, incremental refresh and streams.

Every row here is made up for the tests; files go to fresh temporary folders.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from citypulse.operators.lookup import zone_lookup
from citypulse.plans import refresh
from citypulse.plans.refresh import refresh_hourly_demand, stored_demand
from citypulse.operators.demand import hourly_demand
from citypulse.sources.files import RESULT_SCHEMA, read_csv, round_trip_csv, round_trip_parquet, write_csv
from citypulse.sources.ingest import has_completion_marker, ingest_trip_files, table_file_counts

T = dt.datetime


def _result_rows(spark):
    rows = [
        ("Queens ", dt.date(2023, 1, 1), T(2023, 1, 1, 5, 0, 0, 123456), 3, 1.5, float("nan"), None, 0.1, 1e-4),
        ("queens", dt.date(2023, 1, 1), T(2023, 1, 1, 6), 1, None, None, None, None, None),
        ("", dt.date(2022, 12, 31), T(2022, 12, 31, 23), 9, -0.5, 2.0, 0.0, 1.0, 3.25),
        (None, dt.date(2023, 3, 12), T(2023, 3, 12, 2, 30), 2, float("inf"), 1.0, 1.0, 1.0, 1.0),
    ]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_csv_round_trip_keeps_values(spark, scratch):
    df = _result_rows(spark)
    back = round_trip_csv(spark, df, os.path.join(scratch, "out"), RESULT_SCHEMA)
    want = sorted((tuple(r) for r in df.collect()), key=str)
    got = sorted((tuple(r) for r in back.collect()), key=str)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
    out = os.path.join(scratch, "out")
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert text.startswith("borough,date,timestamp_hour,ride_count,")
    assert "2023-01-01T05:00:00.123456" in text and "2023-01-01T06:00:00.000000" in text


def test_csv_reader_binds_columns_by_header_name(spark, scratch):
    df = _result_rows(spark)
    path = os.path.join(scratch, "swapped")
    write_csv(df.select(*reversed(df.columns)), path)
    back = read_csv(spark, path, RESULT_SCHEMA)
    assert back.columns == df.columns
    assert sorted(r.ride_count for r in back.collect()) == [1, 2, 3, 9]


def test_parquet_round_trip_twice_leaves_one_copy(spark, scratch):
    df = _result_rows(spark).select("borough", "date", "timestamp_hour", "ride_count")
    path = os.path.join(scratch, "demand")
    round_trip_parquet(spark, df, path)
    back = round_trip_parquet(spark, df, path)
    assert back.dtypes == df.dtypes
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def _trip_rows(spark, n_per_file=5, months=(1, 2, 3)):
    rows = []
    for m in months:
        for i in range(n_per_file):
            rows.append((f"fhv_trips_2023-{m:02d}_00000.parquet", T(2023, m, 1 + i, i), 4 + i % 2, float(i), 60 * i))
    return spark.createDataFrame(rows, "source_file string, request_datetime timestamp_ntz, PULocationID long, "
                                       "trip_miles double, trip_time long")


def _land(df, folder):
    for name in sorted(r.source_file for r in df.select("source_file").distinct().collect()):
        part = os.path.join(folder, "_staging_" + name)
        df.filter(F.col("source_file") == name).coalesce(1).write.parquet(part)
        f = [x for x in os.listdir(part) if x.endswith(".parquet")][0]
        os.rename(os.path.join(part, f), os.path.join(folder, name))


def _manifest(spark, rows):
    return spark.createDataFrame(
        [(f"https://example.invalid/trip-data/{name}", name[10:17], T(*when), 1) for name, when in rows],
        "url string, month string, published_at timestamp_ntz, byte_size long")


def test_ingest_loads_once_and_reloads_republished_files(spark, scratch):
    trips = _trip_rows(spark)
    table = os.path.join(scratch, "trips")
    manifest = _manifest(spark, [("fhv_trips_2023-01_00000.parquet", (2023, 2, 1)),
                                 ("fhv_trips_2023-02_00000.parquet", (2023, 3, 1))])
    first = ingest_trip_files(spark, manifest, trips, table).collect()
    assert sorted((r.file_name, r.rows_loaded) for r in first) == [
        ("fhv_trips_2023-01_00000.parquet", 5), ("fhv_trips_2023-02_00000.parquet", 5)]
    assert has_completion_marker(spark, table)
    os.remove(os.path.join(table, "_SUCCESS"))  # as if the load stopped right after its commit
    assert ingest_trip_files(spark, manifest, trips, table).count() == 0
    assert has_completion_marker(spark, table)
    republished = manifest.union(_manifest(spark, [("fhv_trips_2023-02_00000.parquet", (2023, 6, 1)),
                                                   ("fhv_trips_2023-03_00000.parquet", (2023, 4, 1))]))
    smaller = trips.filter(~((F.col("source_file").contains("-02_")) & (F.col("trip_time") > 100)))
    second = {r.file_name: r.rows_loaded for r in ingest_trip_files(spark, republished, smaller, table).collect()}
    assert second == {"fhv_trips_2023-02_00000.parquet": 2, "fhv_trips_2023-03_00000.parquet": 5}
    counts = {r.file_name: r.rows for r in table_file_counts(spark, table).collect()}
    assert counts == {"fhv_trips_2023-01_00000.parquet": 5, "fhv_trips_2023-02_00000.parquet": 2,
                      "fhv_trips_2023-03_00000.parquet": 5}


def test_refresh_equals_full_recount_and_is_idempotent(spark, scratch):
    zones = spark.createDataFrame([(4, "Manhattan"), (5, "Queens")], "LocationID long, borough string")
    pairs = zone_lookup(zones)
    trips = _trip_rows(spark).withColumn("file_name", F.col("source_file"))
    late = spark.createDataFrame([("fhv_trips_2023-03_00000.parquet", T(2023, 1, 1, 0, 30), 4, 1.0, 10)],
                                 trips.drop("file_name").schema).withColumn("file_name", F.col("source_file"))
    trips = trips.unionByName(late)
    table = os.path.join(scratch, "demand")
    files = _publications(trips)
    refresh_hourly_demand(spark, trips, files.filter(~F.col("file_name").contains("-03_")), pairs, table)
    refresh_hourly_demand(spark, trips, files, pairs, table)
    assert refresh_hourly_demand(spark, trips, files, pairs, table).count() == 0
    full = sorted(map(tuple, hourly_demand(trips, pairs).collect()))
    assert sorted(map(tuple, stored_demand(spark, table).collect())) == full


def _publications(trips, day=1):
    return trips.select("file_name").distinct().withColumn("published_at", F.lit(T(2024, 1, day)).cast("timestamp_ntz"))


@pytest.mark.parametrize("first_build", [True, False])
def test_refresh_rerun_after_stop_adds_nothing_twice(spark, scratch, first_build):
    pairs = zone_lookup(spark.createDataFrame([(4, "Manhattan"), (5, "Queens")], "LocationID long, borough string"))
    trips = _trip_rows(spark).withColumn("file_name", F.col("source_file"))
    table, files = os.path.join(scratch, "demand"), _publications(trips)
    if not first_build:
        refresh_hourly_demand(spark, trips, files.filter(F.col("file_name").contains("-01_")), pairs, table)
    before = sorted(map(tuple, stored_demand(spark, table).collect()))
    # a refresh of the February file stops after writing its counts, before logging them
    refresh._append_counts(trips, ["fhv_trips_2023-02_00000.parquet"], pairs, table, "stopped")
    assert sorted(map(tuple, stored_demand(spark, table).collect())) == before
    # the March file lands before the rerun
    refresh_hourly_demand(spark, trips, files, pairs, table)
    assert sorted(map(tuple, stored_demand(spark, table).collect())) == sorted(
        map(tuple, hourly_demand(trips, pairs).collect()))


def test_refresh_takes_back_counts_of_republished_files(spark, scratch):
    pairs = zone_lookup(spark.createDataFrame([(4, "Manhattan"), (5, "Queens")], "LocationID long, borough string"))
    old = _trip_rows(spark).withColumn("file_name", F.col("source_file"))
    table = os.path.join(scratch, "demand")
    refresh_hourly_demand(spark, old, _publications(old), pairs, table)
    # February is published again with one trip, March without any
    new = old.filter(F.col("file_name").contains("-01_") | (F.col("request_datetime") == F.lit(T(2023, 2, 1, 0))))
    again = _publications(old.filter(~F.col("file_name").contains("-01_")), day=2)
    assert refresh_hourly_demand(spark, new, again, pairs, table).count() == 2
    assert sorted(map(tuple, stored_demand(spark, table).collect())) == sorted(
        map(tuple, hourly_demand(new, pairs).collect()))


def test_refresh_reads_only_partitions_of_new_files(spark, scratch):
    trips = _trip_rows(spark).withColumn("file_name", F.col("source_file"))
    folder = os.path.join(scratch, "trips")
    trips.write.partitionBy("file_name").parquet(folder)
    new = spark.read.parquet(folder).filter(F.col("file_name").isin(["fhv_trips_2023-02_00000.parquet"]))
    plan = hourly_demand(new, spark.createDataFrame([(4, "Queens")], "LocationID long, borough string"),
                         keep=["file_name"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(file_name" in plan or "PartitionFilters: [(file_name" in plan


def test_empty_publications_replace_rows_and_load_once(spark, scratch):
    trips, table = _trip_rows(spark), os.path.join(scratch, "trips")
    name = "fhv_trips_2023-01_00000.parquet"
    ingest_trip_files(spark, _manifest(spark, [(name, (2023, 2, 1))]), trips, table)
    later = _manifest(spark, [(name, (2023, 3, 1))])
    assert [r.rows_loaded for r in ingest_trip_files(spark, later, trips.limit(0), table).collect()] == [0]
    assert table_file_counts(spark, table).count() == 0
    assert ingest_trip_files(spark, later, trips.limit(0), table).count() == 0


def test_a_failed_load_leaves_the_table_marked_unfinished(spark, scratch):
    trips, table = _trip_rows(spark), os.path.join(scratch, "trips")
    ingest_trip_files(spark, _manifest(spark, [("fhv_trips_2023-01_00000.parquet", (2023, 2, 1))]), trips, table)
    assert has_completion_marker(spark, table)
    broken = trips.withColumn("trip_miles", F.raise_error(F.lit("stopped")).cast("double"))
    both = _manifest(spark, [(f"fhv_trips_2023-0{m}_00000.parquet", (2023, 4, 1)) for m in (1, 2)])
    with pytest.raises(Exception, match="stopped"):
        ingest_trip_files(spark, both, broken, table)
    assert not has_completion_marker(spark, table)
    ingest_trip_files(spark, both, trips, table)
    assert has_completion_marker(spark, table)
    assert {r.rows for r in table_file_counts(spark, table).collect()} == {5}


def test_text_with_a_trailing_newline_is_no_value(spark):
    from citypulse.functions.parsing import parse_double, parse_long, parse_timestamp_ntz

    row = spark.createDataFrame([("12\n", "1.5\n", "2023-01-01T05:00:00\n")], "a string, b string, c string").select(
        parse_long(F.col("a")), parse_double(F.col("b")), parse_timestamp_ntz(F.col("c"))).first()
    assert tuple(row) == (None, None, None)
