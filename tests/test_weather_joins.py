"""Demand, flows and weather joined on small hand-made tables whose results can be read off.

All trips, zones and weather values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from citypulse.operators.flows import borough_flows_by_weather
from citypulse.operators.weather_effect import weather_effect_on_demand

T = dt.datetime
NOON = T(2023, 3, 1, 12)
PAIRS = [(1, "Bronx"), (2, "Queens"), (2, "EWR")]


def _demand(spark):
    return spark.createDataFrame([("Bronx", NOON.date(), NOON, 7), ("Queens", NOON.date(), NOON, 3)],
                                 "borough string, date date, timestamp_hour timestamp_ntz, ride_count long")


def _trips(spark, rows):
    return spark.createDataFrame([(*r[:3], 1.0, r[3]) for r in rows], "request_datetime timestamp_ntz, PULocationID long, "
                                 "DOLocationID long, trip_miles double, trip_time long")


def _weather(spark):
    rows = [("Bronx", NOON, 0.0, 0.2), ("Bronx", NOON, float("nan"), 0.0), ("Queens", NOON, 0.1, 0.5), ("EWR", NOON, None, 0.0)]
    return spark.createDataFrame(rows, "borough string, timestamp_hour timestamp_ntz, snowfall double, rain double")


def test_flows_between_boroughs(spark):
    later = NOON + dt.timedelta(hours=1)
    trips = _trips(spark, [(NOON, 1, 1, 100), (NOON, 1, 1, 300), (NOON, 1, 2, 50), (NOON, 2, 1, 10), (later, 1, 1, 70),
                           (NOON, 1, None, 5), (NOON, 1, 9, 5), (NOON, 1, 1, None), (None, 1, 1, 5)])
    pairs = spark.createDataFrame(PAIRS, "LocationID long, borough string")
    flows = borough_flows_by_weather(trips, pairs, _weather(spark))
    got = {tuple(r[:3]): (r.trips, round(r.share, 6), r.mean_trip_time) for r in flows.collect()}
    assert got == {
        ("Bronx", "Bronx", "rain"): (2, 0.5, 200.0), ("Bronx", "Queens", "rain"): (1, 0.25, 50.0),
        ("Bronx", "EWR", "rain"): (1, 0.25, 50.0), ("Bronx", "Bronx", "unknown"): (1, 1.0, 70.0),
        ("Queens", "Bronx", "snow"): (1, 1.0, 10.0), ("EWR", "Bronx", "dry"): (1, 1.0, 10.0)}


def test_trips_are_mapped_to_boroughs_before_anything_is_moved(spark, scratch):
    _trips(spark, [(NOON, 1, 1, 100)]).write.parquet(scratch + "/trips")
    pairs = spark.createDataFrame(PAIRS, "LocationID long, borough string")
    flows = borough_flows_by_weather(spark.read.parquet(scratch + "/trips"), pairs, _weather(spark))
    plan = flows._jdf.queryExecution().sparkPlan().toString()
    below = plan.splitlines()
    scan = next(i for i, line in enumerate(below) if "FileScan parquet" in line or "BatchScan" in line)
    counted = max(i for i, line in enumerate(below[:scan]) if "HashAggregate" in line)
    assert sum("BroadcastHashJoin" in line for line in below[counted:scan]) == 2


def test_weather_effect_compares_with_dry_hours_of_the_same_weekday_and_hour(spark):
    weeks = [NOON + dt.timedelta(days=7 * k) for k in range(4)]
    demand = spark.createDataFrame([("Bronx", w.date(), w, n) for w, n in zip(weeks, (10, 20, 45))],
                                   "borough string, date date, timestamp_hour timestamp_ntz, ride_count long")
    weather = spark.createDataFrame(
        [("Bronx", w, 0.0, rain) for w, rain in zip(weeks, (0.0, 0.0, 1.0, 2.0))] + [("Bronx", NOON + dt.timedelta(hours=1), 0.0, 1.0)],
        "borough string, timestamp_hour timestamp_ntz, snowfall double, rain double")
    got = {r.condition: (r.hours, r.rides, r.usual_rides, r.ratio) for r in weather_effect_on_demand(demand, weather).collect()}
    assert got == {"dry": (2, 30, 30.0, 1.0), "rain": (2, 45, 30.0, 1.5)}
