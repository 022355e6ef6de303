"""citypulse: borough-hour trip demand and weather analytics on Apache Spark.

The package turns raw for-hire trip records, zone shapes and hourly weather
responses into one table of trips per borough and hour with the weather of
that hour.  Every step is a DataFrame-in, DataFrame-out function so that the
steps compose into one Catalyst plan, and each step can also run alone from
files written by the step before it.

Sub-packages:

* ``functions``  column expressions (time handling, strict text parsing,
  map projection).
* ``operators``  table-level transformations (validation, zone lookup,
  demand counts, weather expansion, enrichment, dissolve and centroid).
* ``sources``    readers and writers (trip files, zone archives, CSV and
  Parquet sinks, incremental ingest of published files).
* ``plans``      whole jobs wired from the operators, taking a data folder.
* ``streaming``  Structured Streaming forms of the demand jobs.
"""

__all__ = ["config", "functions", "operators", "sources", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python tasks (pandas and Arrow batch functions)
# are shipped by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
