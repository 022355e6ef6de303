"""Exact near-duplicate groups by Jaccard similarity of word shingles.

Two texts that are similar enough must share shingles among the first few of
both under *any* fixed order of all shingles.  The join uses four orders:

1. Hash order.  Only a text's first shingles by hash leave its task.
2. Rare-first order among those, from their counts over all texts.  Long
   passages that many documents share come last there and raise no
   candidates unless they make up most of a document.
3. Two more hash orders, tested for each pair of texts that meet.

Pairs passing every filter are verified on their whole shingle sets.  Texts
meet in tiles: documents with candidates in common are cut into blocks of
bounded size, and a task compares two blocks at a time, so a group of any
number of near copies is spread over tasks and its pairs are never written as
rows.  Only a forest of links leaves a tile; connected components join them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.components import connected_components
from citypulse.llm.scratch import ScratchTables
from citypulse.llm.set_tiles import all_members, links_among, misses, signature
from citypulse.llm.tokens import release_encoder
from citypulse.llm.words import WordHasher

SIMILARITY_PERCENT = 80
# A text sends one more shingle for each so many it has: more of them avoid common passages, fewer move less data.
SPARE_PART = 10
# Texts whose prefixes are held at a time.
_TEXTS = 1000


def _spare(n):
    """Shingles sent beyond the needed prefix, so that rare ones can be preferred."""
    return max(1, n // SPARE_PART)


def near_duplicate_groups(documents: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Group documents linked by similarity, directly or through others.

    ``documents`` needs ``doc_id`` (unique, never null) and ``text``; other
    columns are ignored.  Returns one row per document: ``doc_id``,
    ``n_shingles`` (distinct shingles) and ``component_id`` (smallest document
    id reachable through links).  Two documents are linked when the shared
    shingles are at least 80 percent of all their shingles.  Texts that are
    null or have no words have no shingles and stay alone; equal texts with
    words are always linked.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = scratch.save(texts.mapInArrow(_prefixes, "doc_id long, n_shingles int, signature long, prefix array<long>"),
                        "prefixes")
    members = scratch.save(sets.select("doc_id", "n_shingles", "signature"), "members")
    same = scratch.save(members.groupBy("signature").agg(
        F.count("*").alias("times"), F.min(F.when(F.col("n_shingles") > 0, F.col("doc_id"))).alias("first_id")), "same")

    shared = scratch.save(_rare_prefixes(sets, same.select(F.col("first_id").alias("doc_id"))), "shared")
    scratch.drop("prefixes")
    links = links_among(texts, shared, SIMILARITY_PERCENT, scratch)
    groups = connected_components(scratch.save(links, "links"), scratch)
    return all_members(members, same, groups)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_encoder()
    hasher = WordHasher()
    for batch in (whole.slice(at, _TEXTS) for whole in batches for at in range(0, whole.num_rows, _TEXTS)):
        sizes, signatures, prefixes = [], [], []
        for shingles in hasher.shingle_sets(batch.column(1)):
            n = len(shingles)
            sizes.append(n)
            signatures.append(signature(shingles))
            sent = shingles[:min(n, misses(n, SIMILARITY_PERCENT) + _spare(n))]
            prefixes.append(sent.astype(np.int64))  # a copy: a view would keep the whole set in memory
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
        values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int32()), pa.array(signatures, pa.int64()),
             pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))],
            names=["doc_id", "n_shingles", "signature", "prefix"])


def _rare_prefixes(sets: DataFrame, different: DataFrame) -> DataFrame:
    """Of the ``different`` texts (``doc_id``), shingles (``shingle``, ``doc_id``, ``n``) that can lead one of several different texts to a similar one.

    A similar text shares at least ``spare`` of the shingles sent, or as many
    as the smaller text's spare.  So one of those shared is among the rarest
    ``extra + 1`` plus the difference of the spares.  Shingles counted once
    rank first and need no row.
    """
    sent = sets.select("doc_id", F.col("n_shingles").alias("n"), F.explode("prefix").alias("shingle"))
    counts = sent.groupBy("shingle").count().filter("count > 1")
    n = F.col("n")
    extra = n - F.floor((SIMILARITY_PERCENT * n + 99) / 100)
    spare = F.greatest(F.lit(1), F.floor(n / SPARE_PART))
    least = F.greatest(F.lit(1), F.floor(F.floor((SIMILARITY_PERCENT * n + 99) / 100) / SPARE_PART))
    sent_count = F.least(n, extra + spare)
    repeated = sent.join(counts, "shingle").join(different, "doc_id", "left_semi")
    in_text = Window.partitionBy("doc_id")
    return (repeated
            .withColumn("place", F.row_number().over(in_text.orderBy("count", "shingle"))
                        + sent_count - F.count("*").over(in_text))
            .filter(F.col("place") <= extra + 1 + spare - least)
            .select("shingle", "doc_id", "n"))
