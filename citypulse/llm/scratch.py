"""Intermediate tables of one run, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citypulse.session import work_root


class ScratchTables:
    """Parquet tables that one run writes, reads again and may drop.

    Writing cuts the lineage: a lost executor never makes Spark repeat the
    steps before the table.  Only tables saved through the same object can be
    dropped.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_root(spark, job)
        self._saved: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        df.write.option("compression", compression).parquet(self.path(name))
        self._saved[name] = df.schema
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """A saved table; each reading has columns of its own, so tables can be joined with themselves."""
        return self.spark.read.schema(self._saved[name]).parquet(self.path(name))

    def drop(self, name: str) -> None:
        if name not in self._saved:
            raise ValueError(f"{name} was not saved by this run")
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(self.path(name))
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        del self._saved[name]
