"""Exact nearest vectors by inner product, through distances to pivots.

Every vector is keyed by its nearest pivot and its distance to it, and each
pivot's vectors form annuli of similar distance.  By the triangle inequality,
no vector of an annulus can score higher than a bound that follows from the
query's distance to the pivot.  A query opens its most promising annuli first,
just enough to hold a full result, and then works outward in steps.  Annuli
whose bound is below the scores found so far stay closed.  Pivots come from a
bounded sample; they decide the speed, never the result.

Queries and vectors are kept in that order and cut into groups and tiles of
bounded size.  Only a group and a tile with an open annulus between them meet,
so vectors that no bound excludes cost a plain scan in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.cells import each_cell, exact_products, matrix, scaled, usable_vectors
from citypulse.llm.scratch import ScratchTables

SCALE = 64
PIVOTS, ANNULI = 48, 8
SAMPLE = 4096
# Numbers in the vectors of one group or tile: 16 MB.
TILE_VALUES = 1 << 21
# The second step ends at this part of all vectors, the third opens the rest.
SECOND_STEP = 1 / 16
# Queries and points whose scores are computed at a time.
_QUERIES, _POINTS = 256, 2048
_MOST_TASKS = 100_000


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, scratch: ScratchTables) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding``; ``is_query`` is a
    condition on ``vec_id``.  A component x counts as floor(64 * x), and
    missing trailing components as 0.  Vectors that are null or hold a null or
    non-finite component take no part.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores go to the smaller ``vec_id``, and a
    query has fewer rows when there are fewer candidates.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    pivots = spread_out(np.array([scaled(r.embedding, SCALE, width) for r in sample]).reshape(len(sample), width), PIVOTS)

    keyed = scratch.save(usable.mapInArrow(lambda batches: _keyed(batches, pivots),
                                           "vec_id long, pivot int, away double, square double, point binary"), "keyed")
    edges = keyed.groupBy("pivot").agg(
        F.percentile_approx("away", [i / ANNULI for i in range(1, ANNULI)], 1000).alias("edges"))
    in_annuli = keyed.join(F.broadcast(edges), "pivot").withColumn(  # one row per pivot
        "annulus", F.col("pivot") * ANNULI + F.size(F.filter("edges", lambda e: e < F.col("away"))))
    sizes = in_annuli.groupBy("annulus").agg(  # one row per annulus, a fixed number
        F.min("away").alias("low"), F.max("away").alias("high"), F.max("square").alias("square"),
        F.count("*").alias("n"), F.count_if(is_query).alias("asked")).orderBy("annulus").collect()
    annuli = Annuli(*(np.array([row[c] for row in sizes], dtype=t) for c, t in (
        ("annulus", int), ("low", float), ("high", float), ("square", float), ("n", int))))
    n_points = sum(row.n for row in sizes)
    group_rows = max(1, TILE_VALUES // width)
    tile_rows = min(group_rows, n_points // (2 * spark.sparkContext.defaultParallelism) + 1)

    layout, before, asked_before = [], 0, 0
    for place, row in enumerate(sizes):
        layout.append((row.annulus, place, before, row.n, asked_before, max(1, row.asked)))
        before, asked_before = before + row.n, asked_before + row.asked
    layout = spark.createDataFrame(layout, "annulus int, place int, before long, n long, asked_before long, asked long")
    any_place = F.xxhash64("vec_id")
    points = scratch.save(in_annuli.join(F.broadcast(layout), "annulus").select(
        "vec_id", "place", "square", "point",
        F.floor((F.col("before") + F.pmod(any_place, "n")) / tile_rows).alias("tile"),
        F.floor((F.col("asked_before") + F.pmod(any_place, "asked")) / group_rows).alias("group")), "points")
    queries = scratch.save(points.filter(is_query).drop("tile").repartition("group").sortWithinPartitions("group").mapInArrow(
        lambda batches: _with_distances(batches, pivots),
        "vec_id long, place int, square double, point binary, group long, aways binary"), "queries")
    tiles = annuli.tiles(tile_rows)

    found = spark.createDataFrame([], "query_id long, vec_id long, score long, rank int")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    steps = [0, k + 1, max(k + 1, int(n_points * SECOND_STEP)), n_points]
    for step, (first, last) in enumerate(zip(steps, steps[1:])):
        floors = found.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
        asking = scratch.read("queries").join(floors, "vec_id", "left").withColumn(
            "floor", F.coalesce(F.col("reached").cast("double"), F.lit(float("-inf")))).drop("reached")
        cells = scratch.save(asking.repartition("group").sortWithinPartitions("group").mapInArrow(
            lambda batches: _open_cells(batches, annuli, tiles, first, last), "group long, tile long").distinct(),
            f"cells-{step}")
        n_cells = cells.count()
        if n_cells:
            rows = (asking.join(cells, "group").withColumn("is_point", F.lit(False))
                    .unionByName(scratch.read("points").select("vec_id", "place", "point", "tile")
                                 .join(scratch.read(f"cells-{step}"), "tile").withColumn("is_point", F.lit(True)),
                                 allowMissingColumns=True)
                    .withColumn("cell", F.col("group") * int(tiles.max() + 1) + F.col("tile")))
            scores = (rows.repartition(min(n_cells, _MOST_TASKS), "cell").sortWithinPartitions("cell", "is_point", "place")
                      .mapInArrow(lambda batches: each_cell(
                          batches, lambda held, stream: _scan(held, stream, annuli, k, first, last)),
                          "query_id long, vec_id long, score long"))
            found = scratch.save(found.drop("rank").unionByName(scores).withColumn("rank", F.row_number().over(best_first))
                                 .filter(F.col("rank") <= k), f"found-{step}")
    return found.select("query_id", "rank", "vec_id", "score")


def spread_out(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` sample points, each the farthest from those chosen before."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    chosen = [0]
    away = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < n and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (points ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * points @ pivots.T))


class Annuli:
    """Ranges of distance around pivots, with the size and the longest vector of each."""

    def __init__(self, annulus: np.ndarray, low: np.ndarray, high: np.ndarray, square: np.ndarray, n: np.ndarray):
        self.pivot, self.low, self.high, self.square, self.n = annulus // ANNULI, low, high, square, n
        self.rounding = 1e-6 * (1 + np.sqrt(square.max(initial=0)))

    def tiles(self, rows: int) -> np.ndarray:
        """First and last tile of every annulus when each tile takes ``rows`` vectors."""
        end = np.cumsum(self.n)
        return np.stack([(end - self.n) // rows, (end - 1) // rows], axis=1)

    def bounds(self, aways: np.ndarray, square: np.ndarray, some=slice(None)) -> np.ndarray:
        """The highest score that each query could reach in each annulus."""
        away = aways[:, self.pivot[some]]
        gap = np.maximum(0, np.maximum(away - self.high[some], self.low[some] - away) - self.rounding)
        squares = square[:, None] + self.square[some]
        return (squares - gap ** 2) / 2 + 1e-9 * squares + 1e-3

    def opened(self, aways: np.ndarray, square: np.ndarray, floor: np.ndarray, first: int, last: int) -> np.ndarray:
        """Whether each query opens each annulus in the step from ``first`` to ``last``.

        An annulus belongs to the step in which the number of vectors in more
        promising ones lies.  It stays closed if it cannot reach the floor.
        """
        out = np.zeros((len(aways), len(self.n)), dtype=bool)
        for at in range(0, len(aways), 1024):
            some = slice(at, at + 1024)
            bounds = self.bounds(aways[some], square[some])
            order = np.argsort(-bounds, axis=1, kind="stable")
            ahead = np.cumsum(self.n[order], axis=1) - self.n[order]
            np.put_along_axis(out[some], order, (ahead >= first) & (ahead < last), axis=1)
            out[some] &= bounds >= floor[some, None]
        return out


def _keyed(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Scaled vectors with their nearest pivot, their distance to it and their squared length."""
    width = pivots.shape[1]
    for batch in batches:
        points = np.array([scaled(v, SCALE, width) for v in batch.column(1).to_pylist()]).reshape(-1, width)
        away = distances(points, pivots)
        near = away.argmin(axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(near.astype(np.int32)), pa.array(away[np.arange(len(near)), near]),
             pa.array((points ** 2).sum(axis=1)), pa.array([p.tobytes() for p in points], pa.binary())],
            names=["vec_id", "pivot", "away", "square", "point"])


def _with_distances(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Distances to all pivots are stored once, so that all steps see the same bounds to the last bit."""
    for batch in batches:
        if batch.num_rows:
            aways = distances(matrix(batch.column("point")), pivots)
            yield batch.append_column("aways", pa.array([a.tobytes() for a in aways], pa.binary()))


def _open_cells(batches: Iterator[pa.RecordBatch], annuli: Annuli, tiles: np.ndarray, first: int,
                last: int) -> Iterator[pa.RecordBatch]:
    """Tiles that hold an open annulus of some query of each group; rows come in order of the groups."""
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column("group").to_numpy()
        opened = annuli.opened(matrix(batch.column("aways")), batch.column("square").to_numpy(),
                               batch.column("floor").to_numpy(), first, last)
        for group in np.unique(groups):
            ranges = tiles[opened[groups == group].any(axis=0)]
            wanted = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in ranges])) if len(ranges) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(wanted), group)), pa.array(wanted)], names=["group", "tile"])


def _scan(held: pa.Table, stream: Iterator[pa.RecordBatch], annuli: Annuli, k: int, first: int,
          last: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best points of a tile for each query of a group, from annuli that are open in this step."""
    ids, square, floor = (held[c].to_numpy() for c in ("vec_id", "square", "floor"))
    floor = floor.copy()
    queries, aways = matrix(held["point"]), matrix(held["aways"])
    opened = annuli.opened(aways, square, floor, first, last)
    kept, new, n_new = np.zeros((0, 3), dtype=np.int64), [], 0  # query, score, point

    for batch in stream:
        places, point_ids = batch.column("place").to_numpy(), batch.column("vec_id").to_numpy()
        left, right = exact_products(queries, matrix(batch.column("point")))
        starts = np.union1d(np.flatnonzero(np.diff(places, prepend=-1)), np.arange(0, len(places), _POINTS))
        for a, b in zip(starts, [*starts[1:], len(places)]):
            place = places[a]
            asking = np.flatnonzero(opened[:, place])
            asking = asking[annuli.bounds(aways[asking], square[asking], [place])[:, 0] >= floor[asking]]
            for at in range(0, len(asking), _QUERIES):
                some = asking[at:at + _QUERIES]
                scores = left[some] @ right[a:b].T
                if b - a > k + 1:  # one more than k: the query itself may be among them
                    floor[some] = np.maximum(floor[some], np.partition(scores, -k - 1, axis=1)[:, -k - 1])
                x, y = np.nonzero((scores >= floor[some, None]) & (ids[some, None] != point_ids[a:b]))
                new.append(np.stack([some[x], scores[x, y].astype(np.int64), point_ids[a + y]], axis=1))
                n_new += len(x)
            if n_new > 2 * k * len(ids):
                kept, new, n_new = _highest(np.concatenate([kept, *new]), k, floor), [], 0
    kept = _highest(np.concatenate([kept, *new]), k, floor)
    yield pa.RecordBatch.from_arrays([pa.array(ids[kept[:, 0]]), pa.array(kept[:, 2]), pa.array(kept[:, 1])],
                                     names=["query_id", "vec_id", "score"])


def _highest(rows: np.ndarray, k: int, floor: np.ndarray) -> np.ndarray:
    """The ``k`` best rows of each query; raises the floor of queries that have as many."""
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
    full = rows[rank == k - 1]
    floor[full[:, 0]] = np.maximum(floor[full[:, 0]], full[:, 1])
    return rows[rank < k]
