"""A bitmap of fixed size that tells tasks which hashed values may be worth a look.

It never misses a value that was put in.  The more values it holds, the more
others pass too, which costs time but changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 16 MB.
SLOT_BITS = 27


def slots(hashes: np.ndarray) -> np.ndarray:
    """Slot of each 64-bit hash: its first bits."""
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def slot_bitmap(rows: DataFrame) -> np.ndarray:
    """The bitmap of all values of column ``slot``; at most 2 ** SLOT_BITS bits reach Spark's driver."""
    slot = F.col("slot").cast("long") + 1  # the functions number buckets of 4096 bytes, and values, from 1
    parts = (rows.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bits = np.zeros(1 << (SLOT_BITS - 3), np.uint8)
    for part in parts:
        start = (part.bucket - 1) * len(part.bits)
        bits[start:start + len(part.bits)] = np.frombuffer(part.bits, np.uint8)
    return bits


def may_hold(bitmap: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """Whether each slot is set."""
    return bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1
