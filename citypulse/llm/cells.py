"""A set of queries against all points, in cells of bounded size.

Queries and points are both cut into groups.  A cell is one group of queries
and one of points; its queries are held in memory while its points stream by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Queries and points of one cell, on average: about equally many copies of both are moved for 1 query in 100 points.
QUERY_ROWS = POINT_ROWS = 1 << 15


def usable_vectors(vectors: DataFrame, *others: str) -> DataFrame:
    """Rows whose ``embedding`` is neither null nor holds a null or non-finite component."""
    return vectors.select(F.col("vec_id").cast("long"), *others, F.col("embedding").cast("array<double>")).filter(
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def scaled(vector: list[float], scale: int, width: int) -> np.ndarray:
    """Components as floor(scale * x), with 0 for missing ones."""
    out = np.zeros(width)
    out[:len(vector)] = np.floor(scale * np.array(vector, dtype=np.float64))
    return out


def matrix(rows: pa.Array) -> np.ndarray:
    """Vectors that were saved as bytes of doubles."""
    return np.frombuffer(b"".join(rows.to_pylist())).reshape(len(rows), -1)


def exact_products(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices as doubles, or as 64-bit integers where doubles would round their products."""
    if max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1) * a.shape[1] >= 2 ** 53:
        return a.astype(np.int64), b.astype(np.int64)
    return a, b


def compare_in_cells(queries: DataFrame, points: DataFrame, n_queries: int, n_points: int,
                     compare: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                     schema: str) -> DataFrame:
    """Call ``compare`` with the queries of every cell and a stream of its points.

    Both tables need ``vec_id``, which deals them out, and no columns named
    alike but of different types.
    """
    spread = points.sparkSession.sparkContext.defaultParallelism
    query_groups, point_groups = ceil(n_queries / QUERY_ROWS) or 1, max(ceil(n_points / POINT_ROWS), spread)

    def cells(own: Column, many: int, factor: int, own_factor: int) -> Column:
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(many - 1)), lambda g: g * factor + own * own_factor))

    def group(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    rows = (queries.withColumn("cell", cells(group(query_groups), point_groups, 1, point_groups))
            .withColumn("is_point", F.lit(False))
            .unionByName(points.withColumn("cell", cells(group(point_groups), query_groups, point_groups, 1))
                         .withColumn("is_point", F.lit(True)), allowMissingColumns=True))
    return (rows.repartition(query_groups * point_groups, "cell").sortWithinPartitions("cell", "is_point")
            .mapInArrow(lambda batches: each_cell(batches, compare), schema))


def each_cell(batches: Iterator[pa.RecordBatch], compare) -> Iterator[pa.RecordBatch]:
    parts = _split(batches)
    held, ahead = None, next(parts, None)
    while ahead is not None:
        cell, is_point, _ = ahead
        rows = []
        while ahead is not None and ahead[:2] == (cell, False):
            rows.append(ahead[2])
            ahead = next(parts, None)
        held = pa.Table.from_batches(rows).combine_chunks() if rows else None

        def stream() -> Iterator[pa.RecordBatch]:
            nonlocal ahead
            while ahead is not None and ahead[:2] == (cell, True):
                yield ahead[2]
                ahead = next(parts, None)

        points = stream()
        if held is not None:
            yield from compare(held, points)
        for _ in points:  # a cell without queries
            pass


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Batches that hold one kind of rows of one cell each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column(batch.schema.get_field_index("cell")).to_numpy()
        point = batch.column(batch.schema.get_field_index("is_point")).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((cell[1:] != cell[:-1]) | (point[1:] != point[:-1])) + 1
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            yield int(cell[a]), bool(point[a]), batch.slice(a, b - a)
