"""Batch jobs over a folder of landed tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (one Parquet dataset per table) and returns a lazy DataFrame;
nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.config import WEATHER_VARIABLES
from citypulse.operators import demand as demand_ops
from citypulse.operators import (enrich, fleet, flows, forecast, lookup, trip_times, trip_weather, validation, weather,
                                 weather_effect, zones)
from citypulse.operators.feed import parse_feed
from citypulse.session import work_root
from citypulse.sources import shapes
from citypulse.sources.tables import (INPUT_TABLES, TAXI_ZONES, TRIP_FEED, TRIPS, WEATHER_SERIES, ZONE_ARCHIVES,
                                      read_table)
from citypulse.sources.trips import scan_trip_columns as project_trip_columns


def _zones(spark, data_dir):
    return read_table(spark, data_dir, TAXI_ZONES)


def _trips(spark, data_dir):
    return read_table(spark, data_dir, TRIPS)


# Reference SQL (DuckDB, tables as views under their names) for the projection.
SCAN_TRIP_COLUMNS_SQL = """
SELECT request_datetime, PULocationID, trip_miles, trip_time FROM trips
"""


def scan_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four required trip columns, under declared types, every row kept."""
    return project_trip_columns(_trips(spark, data_dir))


# Reference SQL for the rows passing every rule; NaN miles compare above zero.
VALID_TRIPS_SQL = """
SELECT source_file, request_datetime, PULocationID, trip_miles, trip_time
FROM trips
WHERE request_datetime IS NOT NULL AND PULocationID IS NOT NULL
  AND trip_miles >= 0 AND trip_time >= 0
"""


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records passing every validation rule."""
    return validation.valid_trips(_trips(spark, data_dir))


# Reference SQL for rejected rows tagged with the first rule broken.
QUARANTINE_INVALID_TRIPS_SQL = """
SELECT * FROM (
  SELECT source_file, request_datetime, PULocationID, trip_miles, trip_time,
         CASE WHEN request_datetime IS NULL THEN 'request_datetime'
              WHEN NOT coalesce(trip_miles >= 0, false) THEN 'trip_miles'
              WHEN NOT coalesce(trip_time >= 0, false) THEN 'trip_time'
              WHEN PULocationID IS NULL THEN 'PULocationID' END AS reason
  FROM trips)
WHERE reason IS NOT NULL
"""


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records failing validation, tagged with the first rule broken."""
    return validation.quarantine_invalid_trips(_trips(spark, data_dir))


# Reference SQL for the per-rule rejection counts.
TRIP_RULE_REJECTIONS_SQL = """
SELECT 'request_datetime' AS rule, count(*) FILTER (WHERE request_datetime IS NULL) AS failed, count(*) AS checked FROM trips
UNION ALL
SELECT 'trip_miles', count(*) FILTER (WHERE NOT coalesce(trip_miles >= 0, false)), count(*) FROM trips
UNION ALL
SELECT 'trip_time', count(*) FILTER (WHERE NOT coalesce(trip_time >= 0, false)), count(*) FROM trips
UNION ALL
SELECT 'PULocationID', count(*) FILTER (WHERE PULocationID IS NULL), count(*) FROM trips
"""


def trip_rule_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each validation rule, and rows checked."""
    return validation.trip_rule_rejections(_trips(spark, data_dir))


# Reference SQL for the zone lookup pairs.
ZONE_LOOKUP_SQL = """
SELECT DISTINCT CAST(LocationID AS BIGINT) AS LocationID, borough
FROM taxi_zones
WHERE borough IN ('Bronx', 'Brooklyn', 'Manhattan', 'Queens', 'Staten Island', 'EWR')
"""


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (LocationID, borough) pairs on the borough allow-list."""
    return lookup.zone_lookup(_zones(spark, data_dir))


# Reference SQL for valid trips with their pickup borough.
TRIPS_WITH_BOROUGH_SQL = f"""
WITH lookup AS ({ZONE_LOOKUP_SQL}), valid AS ({VALID_TRIPS_SQL})
SELECT v.source_file, v.request_datetime, v.PULocationID, v.trip_miles, v.trip_time, l.borough
FROM valid v JOIN lookup l ON v.PULocationID = l.LocationID
"""


def trips_with_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with their pickup borough."""
    return lookup.attach_borough(validation.valid_trips(_trips(spark, data_dir)),
                                 lookup.zone_lookup(_zones(spark, data_dir)))


# Reference SQL for the borough-hour demand counts.
HOURLY_DEMAND_SQL = f"""
WITH twb AS ({TRIPS_WITH_BOROUGH_SQL})
SELECT borough, CAST(request_datetime AS DATE) AS date,
       date_trunc('hour', request_datetime) AS timestamp_hour, count(*) AS ride_count
FROM twb GROUP BY ALL
"""


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per borough, date and request hour."""
    return demand_ops.hourly_demand(_trips(spark, data_dir), lookup.zone_lookup(_zones(spark, data_dir)))


def borough_area_and_centroid_planar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and planar centroid of each borough's dissolved region."""
    return zones.borough_area_and_centroid(_zones(spark, data_dir))


def region_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude of each borough region's centroid."""
    return zones.region_centroids(_zones(spark, data_dir))


# Reference SQL for the per-response checks.
WEATHER_SERIES_VALIDATION_SQL = """
SELECT borough, t0, t1, step,
       greatest((t1 - t0) // step, 0) AS ticks,
       (t1 - t0) > 0 AND (t1 - t0) % step <> 0 AS partial_step,
       CAST(least(len(temperature_2m), len(precipitation), len(snowfall), len(rain), len(wind_speed_10m)) AS INTEGER) AS min_length,
       CAST(greatest(len(temperature_2m), len(precipitation), len(snowfall), len(rain), len(wind_speed_10m)) AS INTEGER) AS max_length,
       len(temperature_2m) = greatest((t1 - t0) // step, 0) AND len(precipitation) = greatest((t1 - t0) // step, 0)
         AND len(snowfall) = greatest((t1 - t0) // step, 0) AND len(rain) = greatest((t1 - t0) // step, 0)
         AND len(wind_speed_10m) = greatest((t1 - t0) // step, 0) AS ok
FROM weather_series
"""


def weather_series_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick count and array-length check of every landed weather response."""
    return weather.validate_series(read_table(spark, data_dir, WEATHER_SERIES))


# Reference SQL for the expanded hourly weather (instants as TIMESTAMPTZ).
HOURLY_WEATHER_SQL = """
WITH responses AS (
  SELECT DISTINCT * FROM weather_series
  WHERE borough IN (SELECT borough FROM taxi_zones WHERE borough IS NOT NULL)),
ticks AS (
  SELECT *, unnest(generate_series(0, greatest((t1 - t0) // step, 0) - 1)) AS i FROM responses)
SELECT borough, to_timestamp(t0 + i * step) AS timestamp_hour,
       temperature_2m[i + 1] AS temperature_2m, precipitation[i + 1] AS precipitation,
       snowfall[i + 1] AS snowfall, rain[i + 1] AS rain, wind_speed_10m[i + 1] AS wind_speed_10m
FROM ticks
"""


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per borough, response and hour with the five weather values."""
    return weather.hourly_weather(read_table(spark, data_dir, WEATHER_SERIES),
                                  zones.distinct_boroughs(_zones(spark, data_dir)))


# Reference SQL for weather on New York wall clock, earliest instant per local hour.
HOURLY_WEATHER_LOCAL_CLOCK_SQL = f"""
WITH w AS ({HOURLY_WEATHER_SQL}),
l AS (SELECT *, timezone('America/New_York', timestamp_hour) AS local_hour FROM w),
m AS (SELECT *, min(timestamp_hour) OVER (PARTITION BY borough, local_hour) AS first_instant FROM l)
SELECT borough, local_hour AS timestamp_hour, temperature_2m, precipitation, snowfall, rain, wind_speed_10m
FROM m WHERE timestamp_hour = first_instant
"""


def hourly_weather_local_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather keyed by New York wall-clock hour."""
    return weather.local_clock_weather(hourly_weather(spark, data_dir))


# Reference SQL for the ten-row preview.
WEATHER_PREVIEW_SQL = f"""
SELECT * FROM ({HOURLY_WEATHER_SQL}) ORDER BY borough, timestamp_hour LIMIT 10
"""


def weather_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten hourly weather rows in borough and time order."""
    return weather.weather_preview(hourly_weather(spark, data_dir))


def attach_location_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borough centroid with its distinct weather responses and tick counts."""
    return weather.attach_location_series(region_centroids(spark, data_dir),
                                          read_table(spark, data_dir, WEATHER_SERIES))


# Reference SQL for the flagship join: weather instants read as UTC wall clock.
DEMAND_WITH_WEATHER_SQL = f"""
WITH d AS ({HOURLY_DEMAND_SQL}),
w AS (SELECT * REPLACE (timezone('UTC', timestamp_hour) AS timestamp_hour) FROM ({HOURLY_WEATHER_SQL}))
SELECT d.borough, d.date, d.timestamp_hour, d.ride_count,
       w.temperature_2m, w.precipitation, w.snowfall, w.rain, w.wind_speed_10m
FROM d LEFT JOIN w ON d.borough = w.borough AND d.timestamp_hour = w.timestamp_hour
"""


def demand_with_weather(spark: SparkSession, data_dir: str, clock: str = "utc") -> DataFrame:
    """Borough-hour demand with the weather of the matching hour.

    ``clock="utc"`` matches local trip hours to weather hours read as UTC
    wall clock, the convention of the published dataset; ``clock="local"`` converts
    weather to New York wall clock first.
    """
    return enrich.demand_with_weather(hourly_demand(spark, data_dir), hourly_weather(spark, data_dir), clock)


# Reference SQL for the join on New York wall clock.
DEMAND_WITH_WEATHER_LOCAL_CLOCK_SQL = f"""
WITH d AS ({HOURLY_DEMAND_SQL}), w AS ({HOURLY_WEATHER_LOCAL_CLOCK_SQL})
SELECT d.borough, d.date, d.timestamp_hour, d.ride_count,
       w.temperature_2m, w.precipitation, w.snowfall, w.rain, w.wind_speed_10m
FROM d LEFT JOIN w ON d.borough = w.borough AND d.timestamp_hour = w.timestamp_hour
"""


def demand_with_weather_local_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough-hour demand with weather matched on New York wall clock."""
    return demand_with_weather(spark, data_dir, clock="local")


# Reference SQL for the input row counts.
TABLE_ROW_COUNTS_SQL = """
SELECT 'trips' AS table_name, count(*) AS row_count FROM trips
UNION ALL SELECT 'trip_feed', count(*) FROM trip_feed
UNION ALL SELECT 'trip_files', count(*) FROM trip_files
UNION ALL SELECT 'taxi_zones', count(*) FROM taxi_zones
UNION ALL SELECT 'weather_series', count(*) FROM weather_series
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table, for the run log.

    Each count is answered from Parquet footers where possible; the five
    one-row results are stacked.
    """
    parts = [read_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
             for name in INPUT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL for the strict feed parsing.
PARSE_TRIP_FEED_SQL = r"""
SELECT feed_offset, received_at, message_id, hvfhs_license_num,
  CASE WHEN regexp_full_match(trim(request_datetime),
                              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
       THEN TRY_CAST(trim(request_datetime) AS TIMESTAMP) END AS request_datetime,
  CASE WHEN regexp_full_match(trim(PULocationID), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(PULocationID) AS BIGINT) END AS PULocationID,
  CASE WHEN regexp_full_match(trim(trip_miles), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')
       THEN TRY_CAST(trim(trip_miles) AS DOUBLE) END AS trip_miles,
  CASE WHEN regexp_full_match(trim(trip_time), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(trip_time) AS BIGINT) END AS trip_time
FROM trip_feed
"""


def parse_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every feed message, unparsable values null."""
    return parse_feed(read_table(spark, data_dir, TRIP_FEED))


# Reference SQL for rejected trips per batch file and first rule broken.
REJECTED_TRIPS_BY_FILE_SQL = f"""
SELECT source_file, reason, count(*) AS rejected FROM ({QUARANTINE_INVALID_TRIPS_SQL}) GROUP BY ALL
"""


def rejected_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected trips per batch file and first rule broken: which files bring bad records."""
    return (validation.quarantine_invalid_trips(_trips(spark, data_dir))
            .groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rejected")))


# Reference SQL for demand hours without weather, per borough and clock.
WEATHER_COVERAGE_GAPS_SQL = f"""
WITH d AS ({HOURLY_DEMAND_SQL}),
w AS (SELECT 'utc' AS clock, * REPLACE (timezone('UTC', timestamp_hour) AS timestamp_hour) FROM ({HOURLY_WEATHER_SQL})
      UNION ALL SELECT 'local', * FROM ({HOURLY_WEATHER_LOCAL_CLOCK_SQL})),
known AS (SELECT DISTINCT clock, borough, timestamp_hour FROM w
          WHERE coalesce(temperature_2m, precipitation, snowfall, rain, wind_speed_10m) IS NOT NULL)
SELECT d.borough, c.clock, count(*) AS demand_hours,
       count(*) FILTER (WHERE known.clock IS NULL) AS hours_without_weather
FROM d CROSS JOIN (VALUES ('utc'), ('local')) c(clock)
LEFT JOIN known ON known.clock = c.clock AND known.borough = d.borough AND known.timestamp_hour = d.timestamp_hour
GROUP BY ALL
"""


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and weather clock: hours with demand, and those with no weather value at all.

    Shows what the UTC wall-clock join costs: trips before 05:00 on the
    first day, and boroughs whose weather is missing, get no weather.  Trips
    are counted once for both clocks.
    """
    hourly = hourly_weather(spark, data_dir)
    known = None
    for clock in enrich.WEATHER_CLOCKS:
        hours = (enrich.weather_on_clock(hourly, clock).filter(F.coalesce(*WEATHER_VARIABLES).isNotNull())
                 .select("borough", "timestamp_hour", F.lit(clock).alias("clock")).distinct())
        known = hours if known is None else known.unionByName(hours)
    demand = hourly_demand(spark, data_dir).withColumn(
        "clock", F.explode(F.array(*(F.lit(c) for c in enrich.WEATHER_CLOCKS))))
    joined = demand.join(known.withColumn("has_weather", F.lit(1)), ["borough", "timestamp_hour", "clock"], "left")
    return joined.groupBy("borough", "clock").agg(
        F.count(F.lit(1)).alias("demand_hours"),
        F.count_if(F.col("has_weather").isNull()).alias("hours_without_weather"))


# Reference SQL for demand with the values and the place of every weather response.
DEMAND_WITH_ALL_WEATHER_COLUMNS_SQL = f"""
WITH d AS ({HOURLY_DEMAND_SQL}),
w AS (SELECT borough, timezone('UTC', to_timestamp(t0 + i * step)) AS timestamp_hour,
             temperature_2m[i + 1] AS temperature_2m, precipitation[i + 1] AS precipitation, snowfall[i + 1] AS snowfall,
             rain[i + 1] AS rain, wind_speed_10m[i + 1] AS wind_speed_10m, latitude, longitude, elevation, timezone
      FROM (SELECT *, unnest(generate_series(0, greatest((t1 - t0) // step, 0) - 1)) AS i
            FROM (SELECT DISTINCT * FROM weather_series)))
SELECT d.borough, d.date, d.timestamp_hour, d.ride_count, w.* EXCLUDE (borough, timestamp_hour)
FROM d LEFT JOIN w ON d.borough = w.borough AND d.timestamp_hour = w.timestamp_hour
"""


def demand_with_all_weather_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough-hour demand with every weather column, here also the place each response answered for.

    The join is told no names, so a column added to the weather reaches the result.
    """
    place = ["latitude", "longitude", "elevation", "timezone"]
    hourly = weather.hourly_weather(read_table(spark, data_dir, WEATHER_SERIES),
                                    zones.distinct_boroughs(_zones(spark, data_dir)), carry=place)
    return enrich.demand_with_weather(hourly_demand(spark, data_dir), hourly)


# Reference SQL for trips between boroughs by the weather of their hour.
BOROUGH_FLOWS_BY_WEATHER_SQL = f"""
WITH p AS ({ZONE_LOOKUP_SQL}),
w AS (SELECT borough, timestamp_hour,
             max(CASE WHEN snowfall > 0 AND NOT isnan(snowfall) THEN 2
                      WHEN rain > 0 AND NOT isnan(rain) THEN 1 ELSE 0 END) AS level
      FROM ({HOURLY_WEATHER_LOCAL_CLOCK_SQL}) GROUP BY ALL),
f AS (SELECT a.borough AS pickup_borough, b.borough AS dropoff_borough,
             CASE w.level WHEN 2 THEN 'snow' WHEN 1 THEN 'rain' WHEN 0 THEN 'dry' ELSE 'unknown' END AS condition,
             count(*) AS trips, avg(t.trip_time) AS mean_trip_time
      FROM (SELECT * FROM trips WHERE request_datetime IS NOT NULL AND trip_miles >= 0 AND trip_time >= 0) t
      JOIN p a ON a.LocationID = t.PULocationID JOIN p b ON b.LocationID = t.DOLocationID
      LEFT JOIN w ON w.borough = a.borough AND w.timestamp_hour = date_trunc('hour', t.request_datetime) GROUP BY ALL)
SELECT pickup_borough, dropoff_borough, condition, trips,
       trips / sum(trips) OVER (PARTITION BY pickup_borough, condition) AS share, mean_trip_time FROM f
"""


def borough_flows_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """How trips move between pickup and drop-off boroughs in dry, rainy and snowy hours."""
    return flows.borough_flows_by_weather(read_table(spark, data_dir, TRIPS), zone_lookup(spark, data_dir),
                                          hourly_weather_local_clock(spark, data_dir))


WEATHER_EFFECT_ON_DEMAND_SQL = f"""
WITH w AS (SELECT borough, timestamp_hour,
                  max(CASE WHEN snowfall > 0 AND NOT isnan(snowfall) THEN 2
                           WHEN rain > 0 AND NOT isnan(rain) THEN 1 ELSE 0 END) AS level
           FROM ({HOURLY_WEATHER_LOCAL_CLOCK_SQL})
           WHERE borough IN (SELECT borough FROM ({ZONE_LOOKUP_SQL})) GROUP BY ALL),
h AS (SELECT w.*, coalesce(d.ride_count, 0) AS rides
      FROM w LEFT JOIN ({HOURLY_DEMAND_SQL}) d USING (borough, timestamp_hour)),
u AS (SELECT *, avg(rides) FILTER (level = 0) OVER (
          PARTITION BY borough, dayofweek(timestamp_hour), hour(timestamp_hour)) AS usual FROM h)
SELECT borough, CASE level WHEN 2 THEN 'snow' WHEN 1 THEN 'rain' ELSE 'dry' END AS condition, count(*) AS hours,
       sum(rides)::BIGINT AS rides, sum(usual) AS usual_rides, sum(rides) / nullif(sum(usual), 0) AS ratio
FROM u WHERE usual IS NOT NULL GROUP BY borough, level
"""


def _lookup_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local-clock weather of the boroughs that zones map to."""
    boroughs = zone_lookup(spark, data_dir).select("borough")
    return hourly_weather_local_clock(spark, data_dir).join(boroughs, "borough", "left_semi")


def weather_effect_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand in rainy and snowy hours beside the usual dry-weather demand of the same weekday and hour."""
    return weather_effect.weather_effect_on_demand(hourly_demand(spark, data_dir), _lookup_weather(spark, data_dir))


def demand_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides gained or lost per unit of temperature, rain, snowfall and wind, per borough."""
    return weather_effect.demand_weather_regression(hourly_demand(spark, data_dir), _lookup_weather(spark, data_dir))


def decode_zone_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone features of every landed shape archive: attributes, polygon rings and coordinate system."""
    return shapes.decode_zone_archives(read_table(spark, data_dir, ZONE_ARCHIVES))


# Reference SQL: the balance of pickups and drop-offs after every moment at which it changes or an hour begins.
PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (SELECT l.borough, pickup_datetime AS a, dropoff_datetime AS b
           FROM trips JOIN ({ZONE_LOOKUP_SQL}) l ON PULocationID = l.LocationID
           WHERE request_datetime IS NOT NULL AND trip_miles >= 0 AND trip_time >= 0 AND dropoff_datetime > pickup_datetime),
h AS (SELECT borough, date_trunc('hour', a) AS timestamp_hour, count(*) AS pickups FROM t GROUP BY ALL),
e AS (SELECT borough, moment, sum(step) AS step FROM (
        SELECT borough, a AS moment, 1 AS step FROM t UNION ALL SELECT borough, b, -1 FROM t
        UNION ALL SELECT borough, timestamp_hour, 0 FROM h) GROUP BY ALL),
s AS (SELECT borough, moment, sum(step) OVER (PARTITION BY borough ORDER BY moment) AS under_way FROM e)
SELECT h.borough, h.timestamp_hour, h.pickups, max(under_way)::BIGINT AS peak
FROM h JOIN s ON s.borough = h.borough AND date_trunc('hour', s.moment) = h.timestamp_hour GROUP BY ALL
"""


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that each borough has under way at once at the peak of every hour."""
    trips = validation.valid_trips(_trips(spark, data_dir), (*validation.RULE_NAMES, "pickup_datetime", "dropoff_datetime"))
    return fleet.peak_trips_under_way(lookup.attach_borough(trips, zone_lookup(spark, data_dir)))


# Reference SQL: every weather row that holds at the request, of which the best are kept.
TRIPS_WITH_WEATHER_AT_REQUEST_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS row, * FROM ({TRIPS_WITH_BOROUGH_SQL})),
w AS (SELECT borough, to_timestamp(t0 + i * step) AS weather_time, step, temperature_2m[i + 1] AS temperature_2m,
             precipitation[i + 1] AS precipitation, snowfall[i + 1] AS snowfall, rain[i + 1] AS rain,
             wind_speed_10m[i + 1] AS wind_speed_10m
      FROM (SELECT *, unnest(generate_series(0, greatest((t1 - t0) // step, 0) - 1)) AS i
            FROM (SELECT DISTINCT * FROM weather_series))),
l AS (SELECT *, timezone('America/New_York', weather_time) AS since FROM w)
SELECT source_file, request_datetime, PULocationID, trip_miles, trip_time, t.borough, weather_time,
       temperature_2m, precipitation, snowfall, rain, wind_speed_10m
FROM t LEFT JOIN l ON l.borough = t.borough AND request_datetime >= since AND request_datetime < since + to_seconds(step)
QUALIFY rank() OVER (PARTITION BY row ORDER BY since DESC, weather_time) = 1
"""


def trips_with_weather_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with the weather of their pickup borough at the moment of request."""
    series = read_table(spark, data_dir, WEATHER_SERIES).withColumn("holds", F.col("step"))
    hourly = weather.hourly_weather(series, zones.distinct_boroughs(_zones(spark, data_dir)), carry=["holds"])
    return trip_weather.trips_with_weather_at_request(
        trips_with_borough(spark, data_dir), hourly.withColumnRenamed("holds", "step"))


# Reference SQL: exact quantiles, which summaries of hours with few trips give too.
TRIP_TIME_QUANTILES_SQL = f"""
WITH t AS (SELECT borough, date_trunc('month', request_datetime)::DATE AS month, trip_time FROM ({TRIPS_WITH_BOROUGH_SQL})),
r AS (SELECT *, count(*) OVER (PARTITION BY borough, month) AS trips,
             count(*) OVER (PARTITION BY borough, month ORDER BY trip_time) AS reached FROM t)
SELECT borough, month, any_value(trips) AS trips, (min(trip_time) FILTER (WHERE reached >= 0.5 * trips))::DOUBLE AS p50,
       (min(trip_time) FILTER (WHERE reached >= 0.95 * trips))::DOUBLE AS p95 FROM r GROUP BY ALL
"""


def trip_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of trip times per borough and month, from summaries stored by hour."""
    stored = work_root(spark, "trip-times") + "/summaries"
    trip_times.trip_time_summaries(trips_with_borough(spark, data_dir)).write.parquet(stored)
    month = F.trunc(F.col("timestamp_hour").cast("date"), "month")
    return (trip_times.trip_time_quantiles(spark.read.parquet(stored), month, {"p50": 0.5, "p95": 0.95})
            .withColumnRenamed("period", "month"))


def hourly_demand_forecast(spark: SparkSession, data_dir: str, start: datetime = datetime(2023, 12, 1)) -> DataFrame:
    """Trips forecast for every borough and hour from ``start`` to the end of 2023, beside the actual ones."""
    return forecast.hourly_demand_forecast(hourly_demand(spark, data_dir), hourly_weather_local_clock(spark, data_dir),
                                           datetime(2023, 1, 1), start, datetime(2024, 1, 1))
