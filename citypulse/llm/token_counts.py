"""Token totals of a corpus, kept current by signed changes.

Totals per source, language and tokenizer version are sums, so a batch of
changes is reduced to the differences it makes: inserted documents add, deleted
ones subtract, revised ones do both.  A batch is one folder of differences
that appears when its job commits; committing it again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.tokens import process_encoder

GROUPS = ["source", "lang", "tokenizer_version"]
TOTALS = ["documents", "tokens"]


def count_tokens(documents: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer_version`` and ``tokens`` of every whole text (null: 0)."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(tokenizer)
        for batch in batches:
            tokens = [len(ids) // 4 for ids in encoder.encode_all(batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())],
                                             names=["doc_id", "source", "lang", "tokens"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                             F.col("lang").cast("string"), F.col("text").cast("string"))
            .mapInArrow(counts, "doc_id long, source string, lang string, tokens long")
            .select("doc_id", "source", "lang", F.lit(version).alias("tokenizer_version"), "tokens"))


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add every counted document."""
    return counts.select(*GROUPS, F.lit(1).cast("long").alias("documents"), "tokens")


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take every counted document back."""
    return counts.select(*GROUPS, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes from one set of counts to another: what was counted goes, what is counted now comes."""
    return deletes(before).union(inserts(after))


class TokenTotals:
    """Totals stored under ``path``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _exists(self, path: str) -> bool:
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(target)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply a batch once; returns False when it was committed before.

        The totals of a stopped commit never count, and its batch can be
        committed again.  Null sources and languages are groups of their own.
        """
        folder = f"{self.path}/batch={batch}"
        if self._exists(f"{folder}/_SUCCESS"):
            return False
        (changes.groupBy(*GROUPS).agg(*(F.sum(c).alias(c) for c in TOTALS))
         .filter(" OR ".join(f"{c} <> 0" for c in TOTALS))
         .coalesce(1)  # one small row per group
         .write.mode("overwrite").parquet(folder))
        return True

    def read(self) -> DataFrame:
        """Current totals; groups without documents are left out."""
        schema = "source string, lang string, tokenizer_version string, documents long, tokens long"
        return (self.spark.read.schema(schema).option("basePath", self.path).parquet(f"{self.path}/batch=*")
                .groupBy(*GROUPS).agg(*(F.sum(c).alias(c) for c in TOTALS)).filter("documents <> 0"))
