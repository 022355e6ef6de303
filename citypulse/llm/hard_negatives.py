"""Hard negatives: rows of another class that score almost as high as an anchor's positives.

Every vector is rotated and reduced to the signs of its components.  Stored
beside this code is its alignment, the vector's projection on the code.  The
part of a score that lies along the code follows from bit counts between the
code and the anchor's components in a few bits each.  The rest is bounded by
the Cauchy-Schwarz inequality, so each score has an interval that it cannot
leave.  Only pairs whose interval reaches into a wanted range are scored, with
whole numbers; the rotation and the codes never change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.cells import compare_in_cells, exact_products, matrix, scaled, usable_vectors
from citypulse.llm.scratch import ScratchTables

SCALE = 256
# Bits that each rotated component of an anchor is rounded to.
ANCHOR_BITS = 4
# Anchors and points compared at a time.
_ANCHORS, _POINTS = 256, 2048
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def hard_negatives(vectors: DataFrame, is_anchor: Column, scratch: ScratchTables, positives: int = 5, negatives: int = 10,
                   range_percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """The highest-scoring rows of other labels within a range below each positive of each anchor.

    ``vectors`` needs ``vec_id`` (unique), ``label`` and ``embedding``;
    ``is_anchor`` is a condition on ``vec_id``.  A component x counts as
    floor(256 * x), missing trailing ones as 0, and a score is the inner
    product.  Rows with a null label or vector, or a null or non-finite
    component, take no part.  An anchor's positives are its ``positives``
    highest-scoring other rows of the same label; a negative's score must lie
    between both percentages of the positive's.  Equal scores go to the smaller
    ``vec_id``.  Where there are fewer rows, fewer are returned; a positive
    with a score below 0 has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    usable = usable_vectors(vectors, F.col("label").cast("long").alias("label")).filter("label IS NOT NULL")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    turn = np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0]
    points = scratch.save(usable.mapInArrow(
        lambda batches: _coded(batches, turn), "vec_id long, label long, code binary, along double, rest double, point binary"),
        "points")
    anchors = points.filter(is_anchor).select("vec_id", "label", "point")
    n_anchors, n_points = anchors.count(), points.count()

    def highest(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        found = compare_in_cells(queries, scratch.read("points"), n_anchors, n_points,
                                 lambda held, stream: _best(held, stream, turn, k, same_label),
                                 "anchor_id long, place int, other_id long, score long")
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    everything = anchors.select("*", F.array(F.lit(_LOWEST)).alias("low"), F.array(F.lit(_HIGHEST)).alias("high"))
    nearest = scratch.save(highest(everything, positives, True), "positives")
    low, high = range_percent
    ranges = (nearest.filter("score >= 0").groupBy("anchor_id")
              .agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found")).select(  # a few positives each
                  F.col("anchor_id").alias("vec_id"),
                  F.transform("found", lambda p: F.ceil(p["score"] * low / F.lit(100).cast("decimal(3,0)")).cast("long")).alias("low"),
                  F.transform("found", lambda p: F.floor(p["score"] * high / F.lit(100).cast("decimal(3,0)")).cast("long")).alias("high")))
    found = highest(anchors.join(ranges, "vec_id"), negatives, False)
    return (found.withColumnsRenamed({"other_id": "negative_id", "score": "negative_score"})
            .join(nearest.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("other_id").alias("positive_id"),
                                 F.col("score").alias("positive_score")), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _coded(batches: Iterator[pa.RecordBatch], turn: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = np.array([scaled(v, SCALE, len(turn)) for v in batch.column(2).to_pylist()]).reshape(-1, len(turn))
        code, along, rest = sign_codes(points @ turn)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(along),
             pa.array(rest), pa.array([p.tobytes() for p in points], pa.binary())],
            names=["vec_id", "label", "code", "along", "rest", "point"])


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def sign_codes(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signs as words of bits, the alignment (mean size of a component) and the length of what the code leaves over."""
    along = np.abs(turned).mean(axis=1)
    rest = np.sqrt(np.maximum(0, (turned ** 2).sum(axis=1) - turned.shape[1] * along ** 2))
    return _words(turned > 0), along, rest


class AnchorBits:
    """Rotated anchors in a few bits per component, one plane of words for each bit."""

    def __init__(self, turned: np.ndarray):
        self.width = turned.shape[1]
        self.base = turned.min(axis=1, initial=0)
        self.step = np.maximum(turned.max(axis=1, initial=0) - self.base, 1e-9) / ((1 << ANCHOR_BITS) - 1)
        levels = np.rint((turned - self.base[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = [_words(levels >> b & 1) for b in range(ANCHOR_BITS)]
        self.total = self.base * self.width + self.step * levels.sum(axis=1)
        rounded = self.base[:, None] + self.step[:, None] * levels
        self.error = np.abs(turned - rounded).sum(axis=1)
        self.square = (turned ** 2).sum(axis=1)

    def intervals(self, some: slice, code: np.ndarray, along: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of some anchors with every coded point."""
        shared = np.zeros((len(self.base[some]), len(code)), dtype=np.int32)
        for b, plane in enumerate(self.planes):
            for w in range(code.shape[1]):
                shared += np.bitwise_count(plane[some, w, None] & code[None, :, w]).astype(np.int32) << b
        ones = np.bitwise_count(code).sum(axis=1)
        # inner product with signs: twice the sum over positive places minus the sum over all
        product = 2 * (self.step[some, None] * shared + self.base[some, None] * ones) - self.total[some, None]
        error = self.error[some, None]
        across = self.square[some, None] - np.maximum(np.abs(product) - error, 0) ** 2 / self.width
        reach = along * error + rest * np.sqrt(np.maximum(across, 0))
        reach += 1e-9 * (self.square[some, None] + (along ** 2 * self.width + rest ** 2)) + 1e-3  # rounding of doubles
        return along * product - reach, along * product + reach


def _best(held: pa.Table, stream: Iterator[pa.RecordBatch], turn: np.ndarray, k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The ``k`` best points in each range of each anchor of a cell."""
    ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
    anchors = matrix(held["point"])
    bits = AnchorBits(anchors @ turn)
    places = max(map(len, held["low"].to_pylist()))
    low, high = (np.array([r + [fill] * (places - len(r)) for r in held[c].to_pylist()], dtype=np.int64)
                 for c, fill in (("low", _HIGHEST), ("high", _LOWEST)))  # a range that is missing is empty
    best = np.zeros((0, 3), dtype=np.int64)  # range, score, point

    for batch in stream:
        for start in range(0, batch.num_rows, _POINTS):
            rows = dict(zip(batch.schema.names, batch.slice(start, _POINTS).columns))
            point_ids, point_labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            code = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(point_ids), -1)
            along, rest = rows["along"].to_numpy(), rows["rest"].to_numpy()
            left, right = exact_products(anchors, matrix(rows["point"]))
            found = [best]
            for first in range(0, len(ids), _ANCHORS):
                some = slice(first, first + _ANCHORS)
                least, most = bits.intervals(some, code, along, rest)
                wanted = np.zeros(least.shape, dtype=bool)
                for p in range(places):
                    wanted |= (most >= low[some, p, None]) & (least <= high[some, p, None])
                wanted &= (labels[some, None] == point_labels) == same_label
                wanted &= ids[some, None] != point_ids
                a, b = np.nonzero(wanted)
                for at in range(0, len(a), 1 << 15):
                    x, y = a[at:at + (1 << 15)] + first, b[at:at + (1 << 15)]
                    score = np.einsum("ij,ij->i", left[x], right[y]).astype(np.int64)
                    for p in range(places):
                        inside = (score >= low[x, p]) & (score <= high[x, p])
                        found.append(np.stack([x[inside] * places + p, score[inside], point_ids[y[inside]]], axis=1))
            best = np.concatenate(found)
            best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
            starts = np.searchsorted(best[:, 0], best[:, 0])
            rank = np.arange(len(best)) - starts
            best = best[rank < k]
            last = best[(rank[rank < k] == k - 1)]
            low[last[:, 0] // places, last[:, 0] % places] = last[:, 1]  # lower scores are no longer of use
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[best[:, 0] // places]), pa.array((best[:, 0] % places).astype(np.int32)), pa.array(best[:, 2]),
         pa.array(best[:, 1])], names=["anchor_id", "place", "other_id", "score"])
