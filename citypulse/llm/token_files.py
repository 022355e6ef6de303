"""Token ids of a corpus in packed files, in document order.

A file is a Parquet table of blocks.  A block holds the ids of consecutive
documents, packed by :mod:`citypulse.llm.simple8b`, with the length of each
document, so a reader decodes a block at once and cuts it at the offsets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.llm.simple8b import pack, unpack
from citypulse.llm.tokens import process_encoder

# Ids gathered before a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 17
_BLOCK = ("part int, block int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "words binary, oversized binary")


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole ``text`` and write the ids, each followed by ``end_id``, in ascending ``doc_id`` order.

    A null or empty text has the end id only.  Only ``doc_id`` and ``text``
    are read.  Files are committed when the job ends, so a lost task leaves
    nothing behind.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = process_encoder(tokenizer), TaskContext.get().partitionId()
        end, number, before = np.array([end_id], "<u4").tobytes(), 0, 0
        ids, encoded, held = [], [], 0
        for batch in batches:
            for doc_id, text_ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                encoded.append(text_ids + end)
                ids.append(doc_id)
                held += len(encoded[-1]) // 4
                if held >= BLOCK_IDS:
                    yield _block(part, number, before, ids, encoded)
                    number, before, ids, encoded, held = number + 1, before + held, [], [], 0
        if ids:
            yield _block(part, number, before, ids, encoded)

    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, _BLOCK)
     .write.option("compression", "none").parquet(path))


def _block(part: int, number: int, before: int, ids: list[int], encoded: list[bytes]) -> pa.RecordBatch:
    lengths = [len(e) // 4 for e in encoded]
    words, oversized = pack(np.frombuffer(b"".join(encoded), "<u4").astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([before], pa.int64()),
         pa.array([sum(lengths)], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
         pa.array([lengths], pa.list_(pa.int64())), pa.array([words.tobytes()], pa.binary()),
         pa.array([oversized.tobytes()], pa.binary())],
        names=["part", "block", "ids_before", "n_ids", "doc_ids", "lengths", "words", "oversized"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of packed files: ``doc_id``, ``start`` (ids before it in the corpus) and ``ids`` (32-bit, as bytes)."""
    return _decoded(spark, path, lambda ids: ids, "ids binary", pa.binary())


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, computed from the decoded ids."""
    return (_decoded(spark, path, zlib.crc32, "ids_crc32 long", pa.int64())
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def _decoded(spark: SparkSession, path: str, value, column: str, kind: pa.DataType) -> DataFrame:
    name = column.split()[0]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["oversized"], np.uint64),
                             row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts + row["ids_before"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                     pa.array([value(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], kind)],
                    names=["part", "doc_id", "within", "n_tokens", name])

    blocks = spark.read.schema(_BLOCK).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")))
    return (blocks.mapInArrow(documents, f"part int, doc_id long, within long, n_tokens long, {column}")
            .join(parts, "part")
            .select("doc_id", (F.col("part_start") + F.col("within")).alias("start"), "n_tokens", name))
