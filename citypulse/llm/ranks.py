"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, unique: list[str], name: str, slices: int = 256,
                cut: Column | None = None) -> DataFrame:
    """Number the rows of every ``group`` from 0 without gaps.

    A group may hold most of the table, so it is cut into ``slices`` by a hash
    of its ``unique`` columns.  Rows are numbered inside their slice, and each
    slice starts where the ones before it end.  The order is arbitrary but
    repeatable.  With ``cut``, a slice number that never falls as ``unique``
    rises, it is the order of ``unique``.  ``rows`` is evaluated twice; pass a
    saved table when it is costly.  Null groups form one group.
    """
    cut = rows.withColumn("__slice", (F.pmod(F.xxhash64(*unique), F.lit(slices)) if cut is None else cut).cast("int"))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "__slice").count()
              .select(F.col(group).alias("__group"), F.col("__slice").alias("__of"),
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy(group, "__slice").orderBy(*unique)
    numbered = cut.withColumn("__row", F.row_number().over(inside) - 1)
    joined = numbered.join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__slice") == F.col("__of")))
    return (joined.withColumn(name, (F.col("__start") + F.col("__row")).cast("long"))
            .drop("__slice", "__group", "__of", "__start", "__row"))
