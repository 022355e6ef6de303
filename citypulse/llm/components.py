"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.scratch import ScratchTables


def connected_components(edges: DataFrame, scratch: ScratchTables, name: str = "components") -> DataFrame:
    """Smallest node reachable from every node of ``edges`` (columns ``a``, ``b``).

    Returns ``node`` and ``component`` for each node that is not itself the
    smallest of its component.  Edges alternate between two kinds of stars: all
    larger neighbours of a node move to its smallest neighbour, then all
    smaller ones do.  Rounds grow with the logarithm of the component size and
    each is saved, so a lost executor costs one round at most.  Edges never
    leave the executors; the loop only learns whether anything is unsettled.
    """
    stars = scratch.save(_toward_smallest(edges.filter("a <> b")), f"{name}-0")
    step = 0
    while _unsettled(stars):
        both = stars.union(stars.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        stars = scratch.save(_toward_smallest(large), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Turn edges to point from the larger node down, then join each node's smaller neighbours to the smallest."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).union(moved).distinct()


def _unsettled(stars: DataFrame) -> bool:
    """Whether some node has two parents, or a parent that has a parent itself."""
    several = stars.groupBy("a").count().filter("count > 1").limit(1)
    if several.count():
        return True
    parents = stars.select(F.col("b").alias("a")).distinct()
    return parents.join(stars, "a", "left_semi").limit(1).count() > 0
