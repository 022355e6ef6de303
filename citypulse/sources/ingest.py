"""Exactly-once loading of published trip batch files into the trip table.

The manifest lists every publication of every batch file (a file may be
published again later with new content).  A file is keyed by the last path
segment of its URL, and its current publication is the one with the latest
``published_at``.

The trip table is Parquet partitioned by ``file_name`` and carries each
row's ``published_at``.  Beside it, a log of loads lists every publication that
has been loaded, empty ones included:

* a load writes all selected files in one Spark job with dynamic partition
  overwrite, so a file's rows become visible only when the job commits, and a
  reload replaces them;
* the log is written after that commit.  A load stopped in between is repeated
  and replaces the same partitions;
* :func:`loaded_trips` reads the rows of logged publications only, so rows of a
  file that was published again without any do not count;
* the ``_SUCCESS`` marker at the table root says ``ok`` only while no load is
  unfinished; a load first marks the table as loading.

Output of a stopped, uncommitted job lies under hidden folders, which no
reader sees.  The library deletes nothing that another run has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.broadcast import broadcast_if_small
from citypulse.session import checkpointed

# What the marker says; their lengths differ, and an empty marker of another writer counts as complete.
_COMPLETE, _LOADING = b"ok\n", b"loading\n"
LOADED_SCHEMA = "file_name string, published_at timestamp_ntz"


def current_publications(manifest: DataFrame) -> DataFrame:
    """One row per file key: file_name, month, published_at of its latest publication."""
    keyed = manifest.withColumn("file_name", F.substring_index(F.col("url"), "/", -1))
    latest = F.max_by(F.struct("month", "published_at"), F.col("published_at"))
    return (keyed.groupBy("file_name").agg(latest.alias("cur"))
            .select("file_name", F.col("cur.month").alias("month"), F.col("cur.published_at").alias("published_at")))


def files_to_load(manifest: DataFrame, loaded: DataFrame) -> DataFrame:
    """Current publications absent from ``loaded`` or newer than the loaded one."""
    return newer_publications(current_publications(manifest), loaded)


def newer_publications(current: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``current`` whose file is not in ``known`` or has a later ``published_at``."""
    have = known.groupBy("file_name").agg(F.max("published_at").alias("loaded_at"))
    return (current.join(have, "file_name", "left")
            .filter(F.col("loaded_at").isNull() | (F.col("published_at") > F.col("loaded_at")))
            .drop("loaded_at"))


def _load_log(table: str) -> str:
    return f"{table.rstrip('/')}_loads"


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """(file_name, published_at) of the current publication of every loaded file; empty if none."""
    if not _exists(spark, _load_log(table)):
        return spark.createDataFrame([], LOADED_SCHEMA)
    return (spark.read.schema(LOADED_SCHEMA).parquet(_load_log(table))
            .groupBy("file_name").agg(F.max("published_at").alias("published_at")))


def loaded_trips(spark: SparkSession, table: str, columns: str | None = None) -> DataFrame:
    """Trips of the current publication of every loaded file.

    ``columns`` names the wanted trip columns with their types ("" for none);
    it is needed where the table may hold no file yet.
    """
    current = broadcast_if_small(loaded_files(spark, table))  # one row per file
    reader = spark.read if columns is None else spark.read.schema(", ".join(filter(None, (columns, LOADED_SCHEMA))))
    return reader.parquet(table).join(current, ["file_name", "published_at"], "left_semi")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hpath))


def ingest_trip_files(spark: SparkSession, manifest: DataFrame, contents: DataFrame, table: str,
                      loaded: DataFrame | None = None) -> DataFrame:
    """Load new and republished files from ``contents`` into the trip table at ``table``.

    ``contents`` holds the rows of every available file with a
    ``source_file`` column naming the file.  ``loaded`` defaults to what the
    table already holds.  Returns one row per file loaded in this run:
    file_name, month, published_at, rows_loaded.
    """
    if loaded is None:
        loaded = loaded_files(spark, table)
    todo = checkpointed(files_to_load(manifest, loaded))
    if todo.limit(1).count() == 0:
        # nothing new: the table already holds every current file, perhaps none, so it is complete (this
        # also restores the marker when a load stopped between its commit and the marker)
        if not has_completion_marker(spark, table):
            _mark(spark, table, _COMPLETE)
        return todo.withColumn("rows_loaded", F.lit(0).cast("bigint")).limit(0)
    # one row per file to load: bounded by the manifest, and checked before broadcasting
    selected = broadcast_if_small(todo.select(F.col("file_name").alias("source_file"), "published_at"))
    rows = contents.join(selected, "source_file", "inner").withColumn("file_name", F.col("source_file"))
    _mark(spark, table, _LOADING)
    # few files per name, and several tasks for a large one
    (rows.hint("rebalance", "file_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy("file_name").parquet(table))
    todo.select("file_name", "published_at").coalesce(1).write.mode("append").parquet(_load_log(table))
    _mark(spark, table, _COMPLETE)
    written = (spark.read.schema(rows.select("published_at", "file_name").schema).parquet(table)
               .join(broadcast_if_small(todo.select("file_name", "published_at")), ["file_name", "published_at"], "left_semi")
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded")))
    return (todo.join(written, "file_name", "left")
            .select("file_name", "month", "published_at",
                    F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded")))


def table_file_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows per file in the trip table: file_name, rows."""
    return (loaded_trips(spark, table, "").groupBy("file_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def completion_marker(table: str) -> str:
    return os.path.join(table, "_SUCCESS") if "://" not in table else f"{table.rstrip('/')}/_SUCCESS"


def _mark(spark: SparkSession, table: str, state: bytes) -> None:
    """Write the table's ``_SUCCESS`` marker, replacing what it said."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(completion_marker(table))
    out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    out.write(bytearray(state))
    out.close()


def has_completion_marker(spark: SparkSession, table: str) -> bool:
    """Whether a marker exists that does not announce an unfinished load."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(completion_marker(table))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).getLen() != len(_LOADING)


# Reference SQL (DuckDB) for a first load into an empty table: every current publication.
INGEST_TRIP_FILES_SQL = """
WITH keyed AS (SELECT regexp_extract(url, '[^/]*$') AS file_name, month, published_at FROM trip_files),
cur AS (SELECT file_name, arg_max(month, published_at) AS month, max(published_at) AS published_at
        FROM keyed GROUP BY file_name)
SELECT c.file_name, c.month, c.published_at, count(t.source_file) AS rows_loaded
FROM cur c LEFT JOIN trips t ON t.source_file = c.file_name
GROUP BY ALL
"""
