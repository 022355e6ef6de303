"""Validation rules for trip records.

A trip is valid when its request time and pickup zone are known and its
miles and duration are not negative.  Null miles or time fail; NaN miles
pass (NaN sorts above every number, so ``NaN >= 0`` holds in Spark); zero
passes.  Rules are checked in a fixed order so that a rejected row can be
tagged with the first rule it breaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule names in checking order; each names the column it checks.
RULE_NAMES = ("request_datetime", "trip_miles", "trip_time", "PULocationID")


def rules() -> dict[str, Column]:
    """Rule name -> predicate that holds for a passing row.

    The miles and time checks are wrapped in ``coalesce`` so that null fails
    them; this also keeps them out of Parquet row-group pruning, whose
    min/max statistics leave NaN out and could skip groups holding NaN
    miles, which must pass.  The null checks are still pushed to the scan.
    """
    return {
        "request_datetime": F.col("request_datetime").isNotNull(),
        "trip_miles": F.coalesce(F.col("trip_miles") >= 0, F.lit(False)),
        "trip_time": F.coalesce(F.col("trip_time") >= 0, F.lit(False)),
        "PULocationID": F.col("PULocationID").isNotNull(),
    }

OUTPUT_COLUMNS = ("source_file", "request_datetime", "PULocationID", "trip_miles", "trip_time")


def is_valid() -> Column:
    """True when every rule holds."""
    return reduce(lambda a, b: a & b, rules().values())


def first_failed_rule() -> Column:
    """Name of the first rule a row breaks, or null for a valid row."""
    expr = None
    for name, ok in rules().items():
        expr = F.when(~ok, F.lit(name)) if expr is None else expr.when(~ok, F.lit(name))
    return expr


def valid_trips(trips: DataFrame, columns=OUTPUT_COLUMNS) -> DataFrame:
    """Rows passing every rule, repeated rows kept, values unchanged."""
    return trips.select(*columns).filter(is_valid())


def quarantine_invalid_trips(trips: DataFrame, columns=OUTPUT_COLUMNS) -> DataFrame:
    """Rows failing at least one rule, tagged with the first rule broken."""
    return (trips.select(*columns)
            .withColumn("reason", first_failed_rule())
            .filter(F.col("reason").isNotNull()))


def split_valid_and_rejected(trips: DataFrame, columns=OUTPUT_COLUMNS):
    """Both halves from one tagged projection: (valid, rejected)."""
    tagged = trips.select(*columns).withColumn("reason", first_failed_rule())
    return (tagged.filter(F.col("reason").isNull()).drop("reason"),
            tagged.filter(F.col("reason").isNotNull()))


def trip_rule_rejections(trips: DataFrame) -> DataFrame:
    """Per rule, rows breaking it (whether or not they break others) and rows checked.

    One pass with a single global aggregate: partial counts per task, then
    one tiny final merge, so the cost is a scan of four columns.
    """
    aggs = [F.count(F.lit(1)).alias("checked")]
    aggs += [F.sum(F.when(~ok, 1).otherwise(0)).cast("bigint").alias(name) for name, ok in rules().items()]
    totals = trips.select(*RULE_NAMES).agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}`" for name in RULE_NAMES)
    return totals.select(
        F.expr(f"stack({len(RULE_NAMES)}, {stack}) as (rule, failed)"),
        F.col("checked"),
    ).select(F.col("rule"), F.coalesce(F.col("failed"), F.lit(0)).cast("bigint").alias("failed"),
             F.col("checked").cast("bigint").alias("checked"))
