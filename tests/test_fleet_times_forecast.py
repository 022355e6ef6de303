"""Fleet peaks, weather at request, trip-time summaries, file changes and forecasts on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from citypulse.operators.fleet import peak_trips_under_way
from citypulse.operators.forecast import hourly_demand_forecast
from citypulse.operators.publications import record_changes
from citypulse.operators.trip_times import trip_time_quantiles, trip_time_summaries
from citypulse.operators.trip_weather import trips_with_weather_at_request
from citypulse.plans import batch
from tests.conftest import data_dir

T = dt.datetime


def test_peaks_count_trips_from_earlier_hours(spark):
    rows = [("Bronx", T(2023, 1, 1, 5, 50), T(2023, 1, 1, 7, 30)), ("Bronx", T(2023, 1, 1, 6, 0), T(2023, 1, 1, 6, 10)),
            ("Bronx", T(2023, 1, 1, 6, 10), T(2023, 1, 1, 6, 20)), ("Bronx", T(2023, 1, 1, 7, 40), T(2023, 1, 1, 7, 41)),
            ("Bronx", T(2023, 1, 1, 8), T(2023, 1, 1, 8)), ("Bronx", None, T(2023, 1, 1, 8)), ("Bronx", T(2023, 1, 1, 8), None)]
    trips = spark.createDataFrame(rows, "borough string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {r.timestamp_hour.hour: (r.pickups, r.peak) for r in peak_trips_under_way(trips).collect()}
    assert got == {5: (1, 1), 6: (2, 2), 7: (1, 1)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_the_latest_weather_that_still_holds_counts(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [("Bronx", "2023-07-01 04:00:00Z", 86400, 1.0), ("Bronx", "2023-07-01 16:00:00Z", 600, 2.0),
                ("Bronx", "2023-07-01 16:05:00Z", 60, 3.0), ("Bronx", "2023-07-01 16:05:00Z", 60, 4.0),
                # the hour that autumn repeats: the earlier instant counts
                ("Bronx", "2023-11-05 05:00:00Z", 3600, 5.0), ("Bronx", "2023-11-05 06:00:00Z", 3600, 6.0)]
        weather = spark.createDataFrame(rows, "borough string, at string, step long, rain double").select(
            "borough", F.col("at").cast("timestamp").alias("timestamp_hour"), "step", "rain")
        asked = [T(2023, 7, 1, 11, 59), T(2023, 7, 1, 12, 4, 59, 999999), T(2023, 7, 1, 12, 5), T(2023, 7, 1, 12, 6),
                 T(2023, 7, 1, 12, 10), T(2023, 7, 2), T(2023, 11, 5, 1, 30), T(2023, 3, 12, 2, 30)]
        trips = spark.createDataFrame([("Bronx", t) for t in [*asked, asked[0]]] + [("bronx", asked[0])],
                                      "borough string, request_datetime timestamp_ntz")
        got = sorted((r.borough, r.request_datetime, r.rain) for r in trips_with_weather_at_request(trips, weather).collect()
                     if r.rain)
        assert [r[2] for r in got] == [1.0, 1.0, 2.0, 3.0, 4.0, 2.0, 1.0, 5.0]
        assert trips_with_weather_at_request(trips, weather).count() == 11
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_quantiles_from_small_summaries_keep_their_rank(spark):
    rng = random.Random(2)
    rows = []
    for hour in range(30):
        kind = hour % 3  # one time for most trips; few trips; many different times
        for _ in range((900, 7, 2500)[kind]):
            seconds = 600 if kind == 0 and rng.random() < 0.4 else int(rng.lognormvariate(6, 1))
            rows.append(("Bronx", T(2023, 1, 1 + hour // 24, hour % 24, 5), seconds))
    trips = spark.createDataFrame(rows, "borough string, request_datetime timestamp_ntz, trip_time long")
    summaries = trip_time_summaries(trips)
    assert summaries.agg(F.max(F.size("trip_times"))).first()[0] <= 200
    wanted = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    for period in (F.lit(1), F.hour("timestamp_hour") % 5):
        for r in trip_time_quantiles(summaries, period, wanted).collect():
            times = [s for _, at, s in rows if str(period) == str(F.lit(1)) or at.hour % 5 == r.period]
            assert r.trips == len(times)
            for name, q in wanted.items():
                assert sum(s <= r[name] for s in times) >= q * len(times)
                assert sum(s < r[name] for s in times) <= (q + 0.006) * len(times)


def test_changed_records_are_counted_with_their_copies(spark):
    schema = "source_file string, trip_miles double, trip_time long"
    before = spark.createDataFrame([("a", float("nan"), 1), ("a", float("nan"), 1), ("a", 0.0, None), ("b", 1.0, 1)], schema)
    after = spark.createDataFrame([("a", float("nan"), 1), ("a", -0.0, None), ("c", 1.0, 1), ("c", 1.0, 1)], schema)
    columns = ["source_file", "trip_miles", "trip_time"]
    there, back = ({r.source_file: (r.copies_before, r.copies_after) for r in record_changes(x, y, columns).collect()}
                   for x, y in ((before, after), (after, before)))
    assert there == {"a": (2, 1), "b": (1, 0), "c": (0, 2)}
    assert back == {k: v[::-1] for k, v in there.items()}


def test_forecasts_follow_rain_and_ignore_later_demand(spark):
    begin, start, end = T(2023, 1, 2), T(2023, 3, 6), T(2023, 3, 13)
    hours = [begin + dt.timedelta(hours=h) for h in range(int((end - begin).total_seconds()) // 3600)]
    rng = random.Random(5)
    rain = {h: rng.choice([0.0, 0.0, 2.0]) for h in hours}
    demand = [("Bronx", h, 10 + h.hour + int(5 * rain[h])) for h in hours]
    weather = spark.createDataFrame([("Bronx", h, rng.random(), r, rng.random(), rng.random()) for h, r in rain.items()
                                     if h != start],
                                    "borough string, timestamp_hour timestamp_ntz, temperature_2m double, rain double, "
                                    "snowfall double, wind_speed_10m double")

    def forecast(rows):
        table = spark.createDataFrame(rows, "borough string, timestamp_hour timestamp_ntz, ride_count long")
        return {r.timestamp_hour: (r.ride_count, r.forecast) for r in
                hourly_demand_forecast(table, weather, begin, start, end).collect()}

    got = forecast(demand)
    assert len(got) == 7 * 24
    assert all(abs(actual - guess) < 1.5 for h, (actual, guess) in got.items() if h != start)
    later = forecast([r for r in demand if r[1] < start])
    assert all(later[h][0] == 0 and abs(later[h][1] - got[h][1]) < 1e-9 for h in got)


def test_forecast_is_no_worse_than_the_weekly_pattern(spark):
    folder = data_dir("sf0.01")
    rows = batch.hourly_demand_forecast(spark, folder).collect()
    assert len(rows) == 31 * 24 * len({r.borough for r in rows})
    past = {}
    for r in batch.hourly_demand(spark, folder).filter("timestamp_hour >= '2023-01-01' AND timestamp_hour < '2023-12-01'").collect():
        slot = (r.borough, r.timestamp_hour.weekday(), r.timestamp_hour.hour)
        past[slot] = past.get(slot, 0) + r.ride_count
    weeks = [sum((dt.date(2023, 1, 1) + dt.timedelta(d)).weekday() == w for d in range(334)) for w in range(7)]

    def usual(r):
        day = r.timestamp_hour.weekday()
        return past.get((r.borough, day, r.timestamp_hour.hour), 0) / weeks[day]

    error = sum((r.forecast - r.ride_count) ** 2 for r in rows)
    assert error <= 1.1 ** 2 * sum((usual(r) - r.ride_count) ** 2 for r in rows)
