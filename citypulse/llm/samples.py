"""Bounded samples of labelled documents, for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: tuple[int, int]) -> list[tuple[str, int]]:
    """Whole texts of label 0 and of label 1, up to ``per_class`` of each.

    ``usable`` is a condition on ``doc_id``; rows that fail it are never seen.
    Rows are chosen by a hash of their id, so the sample is repeatable.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1) & usable)
    chosen = None
    for value, limit in enumerate(per_class):
        some = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        chosen = some if chosen is None else chosen.union(some)
    texts = documents.select("doc_id", F.col("text").cast("string")).filter("text IS NOT NULL")
    rows = (texts.join(F.broadcast(chosen), "doc_id")  # as many rows as per_class allows
            .collect())
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: r.doc_id)]
