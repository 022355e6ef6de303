"""Fixed names and values the workflow depends on."""

# Boroughs kept by the zone lookup, compared exactly (case and spaces matter).
BOROUGH_ALLOW_LIST = ("Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island", "EWR")

# The four trip columns the demand job needs, with their declared Spark types.
TRIP_COLUMNS = {
    "request_datetime": "timestamp_ntz",
    "PULocationID": "bigint",
    "trip_miles": "double",
    "trip_time": "bigint",
}

# Hourly weather variables, in the order the weather service is asked for them.
WEATHER_VARIABLES = ("temperature_2m", "precipitation", "snowfall", "rain", "wind_speed_10m")

# Wall clock of the trip records.
LOCAL_TIME_ZONE = "America/New_York"

# Keys of the demand table and of the final result.
DEMAND_KEYS = ("borough", "date", "timestamp_hour")
RESULT_COLUMNS = ("borough", "date", "timestamp_hour", "ride_count") + WEATHER_VARIABLES

# Name pattern of monthly trip batch files.
TRIP_FILE_GLOB = "fhv_trips_*.parquet"
