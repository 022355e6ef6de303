"""Interleave sources so that every stretch of the corpus follows target weights.

Each source is a queue of equal blocks.  By Pfair scheduling, a source with
weight w of a total W may start its block j at slot floor(j * W / w) and must
have it placed by slot ceil((j + 1) * W / w); the released block with the
earliest deadline goes next.  At any slot a source is then less than one
block from its share.  With whole-number weights the schedule repeats after W
slots, so one period is enough for any number of blocks.  When a source runs
out, the others go on with their weights.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.ranks import number_rows
from citypulse.llm.scratch import ScratchTables

BLOCK_DOCUMENTS = 16
WEIGHT_UNITS = 1000


def pfair_period(weights: dict[str, int]) -> list[str]:
    """One period of the schedule: a source for each slot, by earliest deadline among released blocks."""
    total = sum(weights.values())
    waiting = [(0, -(-total // w), source, 0) for source, w in sorted(weights.items()) if w > 0]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots = []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, block))
        _, source, block = heapq.heappop(ready)
        slots.append(source)
        block, w = block + 1, weights[source]
        if block < w:
            heapq.heappush(waiting, (block * total // w, -(-(block + 1) * total // w), source, block))
    return slots


def schedule(blocks: dict[str, int], weights: dict[str, int]) -> list[tuple[str, int, int, int, list[int]]]:
    """Stretches of the mix: source, its first block, how many, the slot where the stretch begins, and the period.

    Inside a stretch, block ``first + i`` stands at ``slot + (i // n) * period
    + places[i % n]``.  There are at most two stretches per source and
    exhausted source, whatever the number of blocks.
    """
    left, used = {s: n for s, n in blocks.items() if n}, dict.fromkeys(blocks, 0)
    out, slot = [], 0
    while left:
        order = pfair_period({s: weights[s] for s in left})
        places: dict[str, list[int]] = {s: [] for s in left}
        for i, source in enumerate(order):
            places[source].append(i)
        whole = min(left[s] // weights[s] for s in left)
        if whole:
            for s in left:
                out.append((s, used[s], whole * weights[s], slot, len(order), places[s]))
                used[s] += whole * weights[s]
                left[s] -= whole * weights[s]
            slot += whole * len(order)
        if all(left.values()):  # part of a period, until the first source runs out
            end = min(places[s][left[s] - 1] + 1 for s in left if left[s] <= len(places[s]))
            for s in left:
                n = sum(p < end for p in places[s])
                if n:
                    out.append((s, used[s], n, slot, len(order), places[s][:n]))
                    used[s] += n
                    left[s] -= n
            slot += end
        left = {s: n for s, n in left.items() if n}
    return out


def target_weights(sizes: dict[str, int], power: float = 0.5) -> dict[str, int]:
    """Whole-number weights in proportion to a power of each source's size: below 1, small sources gain."""
    total = sum(n ** power for n in sizes.values()) or 1
    return {s: max(1, round(WEIGHT_UNITS * n ** power / total)) for s, n in sizes.items()}


def mix_sources(documents: DataFrame, scratch: ScratchTables, weights: dict[str, int] | None = None,
                block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Order all documents so that sources follow their target weights.

    Returns ``doc_id``, ``source``, ``block`` (of its source), ``slot`` (of
    that block in the mix) and ``position``, which orders documents and may
    have gaps.  Every document appears once.  A null source is a source of its
    own, weighted under the name "".  Sources missing from ``weights`` get 1;
    without ``weights``, :func:`target_weights` sets them.
    """
    keys = scratch.save(documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string")), "keys")
    return add_places(keys, ["doc_id"], weights, block_documents)


def add_places(rows: DataFrame, unique: list[str], weights: dict[str, int] | None = None,
               block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Add ``block``, ``slot`` and ``position`` of :func:`mix_sources` to rows that have a ``source``.

    The ``unique`` columns tell rows apart and alone decide the order inside a
    source, so the places are repeatable.  ``rows`` is evaluated three times.
    """
    queued = rows.withColumn("__queue", F.coalesce(F.col("source").cast("string"), F.lit("")))
    sizes = {r["__queue"]: r["count"] for r in queued.groupBy("__queue").count().collect()}  # one row per source
    weights = {s: weights.get(s, 1) for s in sizes} if weights else target_weights(sizes)
    stretches: dict[str, list] = {}
    for source, *rest in schedule({s: -(-n // block_documents) for s, n in sizes.items()}, weights):
        stretches.setdefault(source, []).append(rest)

    def slots(queues: pa.Array, blocks: pa.Array) -> pa.Array:
        queue, block = np.array(queues.to_pylist(), dtype=object), blocks.to_numpy(zero_copy_only=False)
        slot = np.zeros(len(block), dtype=np.int64)
        for source in set(queue):
            mine = queue == source
            firsts = np.array([s[0] for s in stretches[source]])
            which = np.searchsorted(firsts, block, "right") - 1
            for k in np.unique(which[mine]):
                first, _, start, period, places = stretches[source][k]
                here = mine & (which == k)
                i = block[here] - first
                slot[here] = start + i // len(places) * period + np.array(places)[i % len(places)]
        return pa.array(slot)

    slot_of = F.arrow_udf(slots, "long")
    return (number_rows(queued, "__queue", unique, "__rank")
            .withColumn("block", F.floor(F.col("__rank") / block_documents))
            .withColumn("slot", slot_of("__queue", "block"))
            .withColumn("position", F.col("slot") * block_documents + F.col("__rank") % block_documents)
            .drop("__queue", "__rank"))
