"""Exact similarity links between texts that may be alike, compared in tiles.

Texts with a key in common are cut into blocks of bounded size, and a task
compares two blocks at a time.  A group of any number of near copies is thus
spread over tasks, and its pairs are never written as rows; only a forest of
links leaves a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.scratch import ScratchTables
from citypulse.llm.skew import add_by_key
from citypulse.llm.tokens import release_encoder
from citypulse.llm.words import SHINGLE_WORDS, WordHasher, mix
from citypulse.operators.broadcast import broadcast_if_small

# Shingles and documents of one block, on average.  A tile holds two blocks in memory, and matrices of its documents.
BLOCK_SHINGLES = 1 << 18
BLOCK_DOCUMENTS = 1000
# Rounds of spreading the smallest neighbour, which only place candidates in the same block.
_GATHER_ROUNDS = 3
_MATRIX_COLUMNS = 2048


def misses(n, percent: int):
    """Shingles that a text of ``n`` can have beyond those of a similar text."""
    return n - (percent * n + 99) // 100


def signature(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(mix(shingles + np.uint64(7)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def all_members(members: DataFrame, same: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``members`` has a ``signature`` for each document, and ``same``, for each
    signature, how many ``times`` it occurs and its ``first_id`` (null for
    empty texts).  ``groups`` has ``node`` and ``component`` of first ids.
    """
    joined = (same.join(groups, F.col("first_id") == F.col("node"), "left").filter("times > 1 OR component IS NOT NULL")
              .select("signature", "times", F.coalesce("component", "first_id").alias("component_id")))
    return add_by_key(members, joined, "signature", members.count()).select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def links_among(texts: DataFrame, shared: DataFrame, percent: int, scratch: ScratchTables,
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """A forest of links (``a``, ``b``) that joins all similar texts having a key in common.

    ``texts`` has ``doc_id`` and ``text``; ``shared`` has ``shingle`` (the
    key), ``doc_id`` and ``n``, the number of the text's shingles.
    """
    tiles = scratch.save(tile_members(shared, scratch), "tiles")
    return (tiles.join(shingle_sets(texts, tiles, shingle_words), "doc_id")
            .repartition("block", "other")
            .sortWithinPartitions("block", "other")
            .mapInArrow(lambda batches: _link_tiles(batches, percent), "a long, b long"))


def shingle_sets(texts: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the whole set (``shingles``, sorted 64-bit hashes as bytes) of each text whose id is in ``wanted``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                found = [s.tobytes() for s in hasher.shingle_sets(some.column(1), shingle_words)]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    ids = broadcast_if_small(wanted.select("doc_id").distinct(), 1_000_000)
    return texts.join(ids, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles binary")


def tile_members(shared: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Pairs of blocks to compare: ``block``, ``other`` and the documents of either that may have a partner there."""
    several = shared.groupBy("shingle").agg(F.count("*").alias("c")).filter("c > 1").select("shingle")
    shared = scratch.save(shared.join(several, "shingle"), "candidates")
    near = shared.select("doc_id", F.col("doc_id").alias("near")).distinct()
    for _ in range(_GATHER_ROUNDS):
        least = shared.join(near, "doc_id").groupBy("shingle").agg(F.min("near").alias("near"))
        near = shared.join(least, "shingle").groupBy("doc_id").agg(F.min("near").alias("near"))
    near = scratch.save(near, "near")
    placed = shared.select("doc_id", "n").distinct().join(near, "doc_id")
    cuts = placed.groupBy("near").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).alias("cuts"))
    blocks = (placed.join(cuts, "near")
              .select("doc_id", F.struct("near", F.pmod(F.xxhash64("doc_id"), F.col("cuts")).alias("cut")).alias("block")))
    held = shared.select("shingle", "doc_id").join(blocks, "doc_id")
    others = held.select("shingle", F.col("block").alias("with")).distinct()
    return (held.join(others, "shingle")
            .select(F.least("block", "with").alias("block"), F.greatest("block", "with").alias("other"),
                    (F.col("block") <= F.col("with")).alias("left"), "doc_id")
            .distinct())


def _link_tiles(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by tile; compare the texts of each tile and return its forest of links."""
    release_encoder()
    key, rows, out = None, [], []
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(c)) for c in ("block", "other", "left", "doc_id", "shingles")]
        blocks, others, left, ids = (c.to_pylist() for c in columns[:4])
        for i, tile in enumerate(zip(blocks, others)):
            if tile != key:
                out += _forest(rows, key, percent)
                key, rows = tile, []
            rows.append((ids[i], left[i], np.frombuffer(columns[4][i].as_py(), np.uint64)))
        if len(out) > 10_000:
            yield _edges(out)
            out = []
    yield _edges(out + _forest(rows, key, percent))


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shared values for every pair of sets."""
    m = len(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.empty(len(values), dtype=bool)
    fresh[:1], fresh[1:] = True, values[1:] != values[:-1]
    column = np.cumsum(fresh) - 1
    common = np.bincount(column)[column] > 1
    column, owner = column[common], owner[common]
    total = np.zeros((m, m), dtype=np.float32)
    if len(column):
        column = np.cumsum(np.concatenate([[0], np.diff(column) != 0]))
        for low in range(0, int(column[-1]) + 1, _MATRIX_COLUMNS):
            part = slice(*np.searchsorted(column, [low, low + _MATRIX_COLUMNS]))
            held = np.zeros((m, min(_MATRIX_COLUMNS, int(column[-1]) + 1 - low)), dtype=np.float32)
            held[owner[part], column[part] - low] = 1
            total += held @ held.T
    return total


def _forest(rows: list[tuple[int, bool, np.ndarray]], tile: tuple | None, percent: int) -> list[tuple[int, int]]:
    if len(rows) < 2:
        return []
    ids = np.array([r[0] for r in rows])
    sets = [r[2] for r in rows]
    n = np.array([len(s) for s in sets], dtype=np.int64)
    long_enough = n[:, None] >= (n - misses(n, percent))[None, :]
    open_pairs = long_enough & long_enough.T
    np.fill_diagonal(open_pairs, False)
    if tile[0] != tile[1]:
        left = np.array([r[1] for r in rows])
        open_pairs &= left[:, None] != left[None, :]
    for order in (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)):  # two more orders of all shingles
        if not open_pairs.any():
            return []
        first = [np.sort(mix(s * order))[:misses(len(s), percent) + 1] for s in sets]
        open_pairs &= _overlaps(first) > 0
    live = np.flatnonzero(open_pairs.any(axis=0))
    if not len(live):
        return []
    shared = _overlaps([sets[i] for i in live])
    size = n[live]
    linked = open_pairs[np.ix_(live, live)]
    for i, row in enumerate(shared):  # a row at a time: whole matrices of wide numbers take too much memory
        both = row.astype(np.int64)
        linked[i] &= 100 * both >= percent * (size[i] + size - both)
    label, seen = np.full(len(live), -1), []
    for root in np.argsort(ids[live]):
        if label[root] >= 0:
            continue
        front = np.array([root])
        label[root] = root
        while len(front):
            reached = np.flatnonzero(linked[front].any(axis=0) & (label < 0))
            label[reached] = root
            front = reached
        seen += [(int(ids[live[i]]), int(ids[live[root]])) for i in np.flatnonzero(label == root) if i != root]
    return seen
