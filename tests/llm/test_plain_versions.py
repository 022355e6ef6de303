"""Shards and source mixes against plain Python loops that follow their definitions."""

from __future__ import annotations

import math
import random
import struct

import xxhash
from pyspark.sql import functions as F

from citypulse.llm import mixing, sharding


def test_each_key_goes_to_the_shard_with_the_highest_score(spark):
    weights = [1.0, 2.5, 0.5, 1.0]

    def best(key):
        scores = []
        for shard, weight in enumerate(weights):
            seed = xxhash.xxh64_intdigest(struct.pack("<i", shard), 42)
            chance = ((xxhash.xxh64_intdigest(struct.pack("<q", key), seed) >> 12) + 0.5) / 2 ** 52
            scores.append((-weight / math.log(chance), shard))
        return max(scores)[1]

    rows = spark.range(-500, 1500).select("id", sharding.shard_of(F.col("id"), weights).alias("shard")).collect()
    assert {r.id: r.shard for r in rows} == {key: best(key) for key in range(-500, 1500)}


def slot_by_slot(blocks, weights):
    """The released block with the earliest deadline goes next; when a source runs out, the others begin anew.

    A source that ends with a whole period lets the others finish that period.
    """
    order, left, used = [], {s: n for s, n in blocks.items() if n}, dict.fromkeys(blocks, 0)
    while left:
        total, placed, slot = sum(weights[s] for s in left), dict.fromkeys(left, 0), 0
        while not any(n == 0 and (placed[s] % weights[s] or slot % total == 0) for s, n in left.items()):
            _, source = min((-(-(placed[s] + 1) * total // weights[s]), s) for s in left
                            if left[s] and placed[s] * total // weights[s] <= slot)
            order.append((source, used[source]))
            placed[source], used[source], left[source], slot = placed[source] + 1, used[source] + 1, left[source] - 1, slot + 1
        left = {s: n for s, n in left.items() if n}
    return order


def test_schedules_equal_a_choice_slot_by_slot():
    rng = random.Random(7)
    for _ in range(60):
        sources = "abcde"[:rng.randrange(1, 6)]
        weights = {s: rng.randrange(1, 12) for s in sources}
        blocks = {s: rng.randrange(0, 90) for s in sources}
        got = {}
        for source, first, n, slot, period, places in mixing.schedule(blocks, weights):
            for i in range(n):
                got[slot + i // len(places) * period + places[i % len(places)]] = (source, first + i)
        assert [got[k] for k in sorted(got)] == slot_by_slot(blocks, weights)
        assert sorted(got) == list(range(sum(blocks.values())))
