"""Shards by weighted rendezvous hashing of stable record keys, in DataFrame expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.ranks import number_rows


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard whose score for the key is highest, each shard drawing keys in proportion to its weight.

    Scores depend on the key, the shard's number and its weight only.  So a
    shard added at the end takes keys into itself and moves none between
    others.  Null keys share one shard.
    """
    scores = []
    for shard, weight in enumerate(weights):
        if not weight > 0:
            raise ValueError("weights must be positive")
        # uniform in (0, 1): 52 bits of the hash and a half
        chance = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 12).cast("double") + 0.5) / float(1 << 52)
        scores.append(F.struct((-F.lit(float(weight)) / F.ln(chance)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"] if len(scores) > 1 else F.lit(0)


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Give every document a shard and a gapless slot in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16; a null text
    has none), ``text_crc32``, ``law`` (``key``: the id and the number of
    shards decide), ``shard``, ``slot`` and ``grown_shard``, the shard after
    adding one more.  Only ``doc_id`` (unique) and ``text`` are read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.col("doc_id")
    rows = (documents.select(key.cast("long"), "text")
            .select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                    F.lit("key").alias("law"), shard_of(key, [1.0] * shards).alias("shard"),
                    shard_of(key, [1.0] * (shards + 1)).alias("grown_shard")))
    return number_rows(rows, "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(documents: DataFrame, path: str, weights: list[float], key: str = "doc_id") -> None:
    """Write whole records into one folder per shard; large shards get several files."""
    sharded = documents.withColumn("shard", shard_of(F.col(key), weights))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
