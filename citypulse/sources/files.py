"""CSV and Parquet sinks and their readers.

Writers run on the executors and commit through Spark's output committer:
files appear under their final names only when the job succeeds, and a
``_SUCCESS`` marker is written last.  ``mode("overwrite")`` replaces
earlier output.  Nothing is gathered on the driver; a single output file is
produced only on request, through a one-partition write of an already
aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Naive timestamps are written with all six fraction digits.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

RESULT_SCHEMA = T.StructType([
    T.StructField("borough", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("timestamp_hour", T.TimestampNTZType()),
    T.StructField("ride_count", T.LongType()),
    T.StructField("temperature_2m", T.FloatType()),
    T.StructField("precipitation", T.FloatType()),
    T.StructField("snowfall", T.FloatType()),
    T.StructField("rain", T.FloatType()),
    T.StructField("wind_speed_10m", T.FloatType()),
])

# A quoted empty field is read as this mark and turned back into "", so that
# it stays apart from an unquoted empty field, which is null.
_EMPTY_MARK = "\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write CSV with a header line, replacing earlier output; returns the rows written.

    Text keeps its leading and trailing spaces, nulls are empty fields and
    empty strings are quoted, so both read back as they were.  The row count
    is observed during the write itself, so it costs no second pass.
    ``single_file`` moves the rows to one task for the write (a shuffle, so
    the stages computing them keep their parallelism); use it only for
    results already reduced to a bounded size.
    """
    seen = Observation("csv_rows")
    # tasks finish in any order, so one file is sorted to read the same after every run
    out = (df.repartition(1).sortWithinPartitions(*df.columns) if single_file else df).observe(seen, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return int(seen.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header, binding the declared columns by header name.

    The header is read first; the declared schema is then laid out in the
    file's column order, so swapped columns are read correctly, and Spark
    checks the header against it.  A declared column absent from the file
    is an error.
    """
    header = spark.read.options(header="true", inferSchema="false").csv(path).columns
    by_name = {f.name: f for f in schema.fields}
    missing = [n for n in by_name if n not in header]
    if missing:
        raise ValueError(f"columns missing from {path}: {missing}")
    ordered = T.StructType([by_name.get(n, T.StructField(n, T.StringType())) for n in header])
    df = (spark.read.schema(ordered).options(**_CSV_OPTIONS).option("enforceSchema", "false")
          .option("emptyValue", _EMPTY_MARK).option("mode", "FAILFAST").csv(path))
    return df.select(*[F.when(F.col(n) == _EMPTY_MARK, F.lit("")).otherwise(F.col(n)).alias(n)
                       if isinstance(by_name[n].dataType, T.StringType) else F.col(n) for n in by_name])


def write_parquet(df: DataFrame, path: str, sort_by: list[str] | None = None) -> int:
    """Write Parquet, replacing earlier output, optionally globally sorted; returns the rows written.

    A global sort range-partitions the rows, so files are written in key
    order by many tasks at once.
    """
    seen = Observation("parquet_rows")
    out = (df.orderBy(*sort_by) if sort_by else df).observe(seen, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def round_trip_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (replacing it) and read it back."""
    write_parquet(df, path)
    return read_parquet(spark, path)


def round_trip_csv(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as CSV to ``path`` (replacing it) and read it back under ``schema``."""
    write_csv(df, path)
    return read_csv(spark, path, schema)
