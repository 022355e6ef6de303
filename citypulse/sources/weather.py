"""Hourly weather responses obtained per location from a live service.

The workflow normally reads landed responses (the ``weather_series``
table).  Where responses must be fetched, ``fetch_location_series`` runs a
caller-supplied function once per location inside ``mapInPandas``: the
locations are spread over tasks, each task calls the service for its own
rows, and the responses come back as rows shaped like ``weather_series``,
ready for ``operators.weather.hourly_weather``.  Calls are independent, so
a lost task is simply retried.  The function receives
``(borough, latitude, longitude)`` and returns a mapping with ``t0``, ``t1``
and ``step`` (epoch seconds) and one value sequence per weather variable;
any exception fails the job, as a failed request should.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from citypulse.config import WEATHER_VARIABLES

Fetch = Callable[[str, float, float], Mapping]


def series_schema(variables: Sequence[str] = WEATHER_VARIABLES) -> str:
    arrays = ", ".join(f"{v} array<float>" for v in variables)
    return f"borough string, latitude double, longitude double, t0 bigint, t1 bigint, step bigint, {arrays}"


def fetch_location_series(locations: DataFrame, fetch: Fetch, variables: Sequence[str] = WEATHER_VARIABLES,
                          partitions: int | None = None) -> DataFrame:
    """One response row per location row (``borough``, ``lat``, ``lon``), fetched on the executors."""
    names = list(variables)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for borough, lat, lon in zip(pdf["borough"], pdf["lat"], pdf["lon"]):
                got = fetch(borough, float(lat), float(lon))
                row = {"borough": borough, "latitude": float(lat), "longitude": float(lon),
                       "t0": int(got["t0"]), "t1": int(got["t1"]), "step": int(got["step"])}
                for v in names:
                    row[v] = [float(x) for x in got[v]]
                rows.append(row)
            yield pd.DataFrame(rows, columns=["borough", "latitude", "longitude", "t0", "t1", "step", *names])

    spread = locations.select("borough", "lat", "lon")
    if partitions:
        spread = spread.repartition(partitions)
    return spread.mapInPandas(run, series_schema(names))
