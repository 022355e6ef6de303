"""Incremental refresh of the stored borough-hour demand table.

The stored table holds, for every load, the borough-hour counts of each file
counted in it.  Beside it, a log lists which publication of which file each
load has counted.  Demand is the sum over the current publication of every
file, so

* a new file only adds its own counts;
* a file published again replaces its earlier counts, whether hours rise,
  fall or disappear;
* nothing stored is ever rewritten: a load appends its counts and is logged
  once they are committed.  Counts of a load that stopped before that are
  never read, and the next run counts its files again.

Counts are bounded by files x boroughs x hours, far below the number of trips,
and are partitioned by date so that a reader of some days reads only those.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.broadcast import broadcast_if_small
from citypulse.operators.demand import hourly_demand
from citypulse.session import checkpointed
from citypulse.sources.ingest import _exists, newer_publications

LOG_SCHEMA = "file_name string, published_at timestamp_ntz, load_id string"
COUNTS_SCHEMA = ("borough string, timestamp_hour timestamp_ntz, ride_count bigint, file_name string, "
                 "load_id string, date date")


def _log_path(table: str) -> str:
    return f"{table.rstrip('/')}_counted"


def counted_files(spark: SparkSession, table: str) -> DataFrame:
    """The counted publication of every file, and the load that counted it."""
    if not _exists(spark, _log_path(table)):
        return spark.createDataFrame([], LOG_SCHEMA)
    latest = F.max(F.struct("published_at", "load_id")).alias("latest")
    return (spark.read.schema(LOG_SCHEMA).parquet(_log_path(table))
            .groupBy("file_name").agg(latest).select("file_name", "latest.*"))


def stored_demand(spark: SparkSession, table: str) -> DataFrame:
    """Current demand: borough, date, timestamp_hour and ride_count."""
    current = broadcast_if_small(counted_files(spark, table).select("file_name", "load_id"))  # one row per file
    counts = (spark.read.schema(COUNTS_SCHEMA).parquet(table) if _exists(spark, table)
              else spark.createDataFrame([], COUNTS_SCHEMA))
    return (counts.join(current, ["file_name", "load_id"], "left_semi")
            .groupBy("borough", "date", "timestamp_hour").agg(F.sum("ride_count").alias("ride_count")))


def _append_counts(trips: DataFrame, files: list[str], lookup: DataFrame, table: str, load_id: str) -> None:
    """Append the counts of ``files``; they count only once the load is logged."""
    # a plain filter on the file names, so a table partitioned by file reads no other partition
    counts = hourly_demand(trips.filter(F.col("file_name").isin(files)), lookup, keep=["file_name"])
    (counts.withColumn("load_id", F.lit(load_id)).hint("rebalance", "date")
     .write.mode("append").partitionBy("date").parquet(table))


def refresh_hourly_demand(spark: SparkSession, trips: DataFrame, publications: DataFrame, lookup: DataFrame,
                          table: str) -> DataFrame:
    """Count the files of ``publications`` that are new or published again since they were counted.

    ``publications`` has the current ``file_name`` and ``published_at`` of
    every landed file, also of files without trips; ``trips`` holds the trips
    of those publications with their ``file_name``.  Returns the publications
    counted now (none when nothing was new).
    """
    todo = checkpointed(newer_publications(publications, counted_files(spark, table))
                        .select("file_name", "published_at"))
    names = sorted(r.file_name for r in todo.select("file_name").collect())  # files of this refresh only
    if names:
        load_id = uuid.uuid4().hex
        _append_counts(trips, names, lookup, table, load_id)
        todo.withColumn("load_id", F.lit(load_id)).coalesce(1).write.mode("append").parquet(_log_path(table))
    return todo
