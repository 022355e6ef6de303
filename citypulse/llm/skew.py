"""Joins where single keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_by_key(rows: DataFrame, values: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Left-join ``values``, one row for each ``key``, to the ``n_rows`` rows of a saved table.

    The column ``times`` of ``values`` says how many rows have the key and is
    not added.  At most a thousand keys have more than a thousandth of all rows
    each; those are sent to every task, and only the others are dealt by key.
    """
    often = F.col("times") > max(1, n_rows // 1000)
    few = F.broadcast(values.filter(often).drop("times"))
    others = values.filter(~often).drop("times")
    return rows.join(few, key).unionByName(
        rows.join(few.select(key), key, "left_anti").join(others, key, "left"))
