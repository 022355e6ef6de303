"""Differences between two publications of trip files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.operators.validation import OUTPUT_COLUMNS


def record_changes(before: DataFrame, after: DataFrame, columns: Sequence[str] = OUTPUT_COLUMNS) -> DataFrame:
    """Records whose number of copies differs, with ``copies_before`` and ``copies_after``.

    Records are compared on ``columns``; nulls are equal to each other, and so
    are NaNs.  Both sides are counted in one pass, with equal records counted
    before they are moved.
    """
    both = (before.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new"))
            .union(after.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new"))))
    return (both.groupBy(*columns).agg(F.sum("old").alias("copies_before"), F.sum("new").alias("copies_after"))
            .filter("copies_before <> copies_after"))
