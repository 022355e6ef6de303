"""Demand regression on weather against a direct fit with one dummy variable per hour of the week."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from citypulse.operators.weather_effect import REGRESSORS, demand_weather_regression

WEATHER = "borough string, timestamp_hour timestamp_ntz, " + ", ".join(f"{c} float" for c in REGRESSORS)
DEMAND = "borough string, timestamp_hour timestamp_ntz, ride_count bigint"


def _hours(n, seed=5):
    rng = np.random.default_rng(seed)
    start = dt.datetime(2023, 1, 1)
    values = rng.normal(size=(n, 4)).astype(np.float32)
    return [start + dt.timedelta(hours=i) for i in range(n)], values, rng.integers(0, 50, n)


@pytest.mark.parametrize("shift", [0, 1000])
def test_regression_equals_fit_with_dummies(spark, shift):
    times, x, rides = _hours(24 * 7 * 5)
    x = x + np.float32(shift)
    rides[:20] = 0  # hours without demand rows
    weather = [("Queens", t, *map(float, v)) for t, v in zip(times, x)]
    weather += [("Queens", times[0], float("nan"), 0.0, 0.0, 0.0), ("Queens", times[1], 1.0, None, 0.0, 0.0),
                ("Queens", times[2], 1.0, float("inf"), 0.0, 0.0)]
    demand = [("Queens", t, int(r)) for t, r in zip(times[20:], rides[20:])]
    [got] = demand_weather_regression(spark.createDataFrame(demand, DEMAND), spark.createDataFrame(weather, WEATHER)).collect()
    dummies = np.eye(168)[np.arange(len(times)) % 168]
    centred = x.astype(float) - shift
    expected = np.linalg.lstsq(np.hstack([centred, dummies]), rides.astype(float), rcond=None)[0][:4]
    assert got.observations == len(times)
    np.testing.assert_allclose([got[c] for c in REGRESSORS.values()], expected, rtol=1e-6)


def test_undetermined_effects_are_null(spark):
    times, x, rides = _hours(24 * 7 * 3)
    constant, doubled = x.copy(), x.copy()
    constant[:, 2] = 0.1
    doubled[:, 3] = 2 * doubled[:, 1]
    rows = [(b, t, *map(float, v)) for b, values in (("Bronx", constant), ("Queens", doubled), ("Brooklyn", x[:5]))
            for t, v in zip(times, values)]
    demand = [("Queens", t, int(r)) for t, r in zip(times, rides)]
    got = demand_weather_regression(spark.createDataFrame(demand, DEMAND), spark.createDataFrame(rows, WEATHER)).collect()
    assert {(r.borough, r.observations) for r in got} == {("Bronx", 504), ("Queens", 504), ("Brooklyn", 5)}
    assert all(r[c] is None for r in got for c in REGRESSORS.values())
