"""Batch jobs against their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from citypulse.plans import batch
from tests.conftest import assert_same_rows, data_dir, duck, spark_rows

CASES = {
    "scan_trip_columns": batch.SCAN_TRIP_COLUMNS_SQL,
    "valid_trips": batch.VALID_TRIPS_SQL,
    "quarantine_invalid_trips": batch.QUARANTINE_INVALID_TRIPS_SQL,
    "trip_rule_rejections": batch.TRIP_RULE_REJECTIONS_SQL,
    "zone_lookup": batch.ZONE_LOOKUP_SQL,
    "trips_with_borough": batch.TRIPS_WITH_BOROUGH_SQL,
    "hourly_demand": batch.HOURLY_DEMAND_SQL,
    "weather_series_validation": batch.WEATHER_SERIES_VALIDATION_SQL,
    "hourly_weather": batch.HOURLY_WEATHER_SQL,
    "hourly_weather_local_clock": batch.HOURLY_WEATHER_LOCAL_CLOCK_SQL,
    "weather_preview": batch.WEATHER_PREVIEW_SQL,
    "demand_with_weather": batch.DEMAND_WITH_WEATHER_SQL,
    "demand_with_weather_local_clock": batch.DEMAND_WITH_WEATHER_LOCAL_CLOCK_SQL,
    "table_row_counts": batch.TABLE_ROW_COUNTS_SQL,
    "parse_trip_feed": batch.PARSE_TRIP_FEED_SQL,
    "rejected_trips_by_file": batch.REJECTED_TRIPS_BY_FILE_SQL,
    "weather_coverage_gaps": batch.WEATHER_COVERAGE_GAPS_SQL,
    "borough_flows_by_weather": batch.BOROUGH_FLOWS_BY_WEATHER_SQL,
    "weather_effect_on_demand": batch.WEATHER_EFFECT_ON_DEMAND_SQL,
    "peak_trips_under_way": batch.PEAK_TRIPS_UNDER_WAY_SQL,
    "trips_with_weather_at_request": batch.TRIPS_WITH_WEATHER_AT_REQUEST_SQL,
    "trip_time_quantiles": batch.TRIP_TIME_QUANTILES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    d = data_dir(folder)
    df = getattr(batch, name)(spark, d)
    assert_same_rows(spark_rows(df), duck(CASES[name], d))
