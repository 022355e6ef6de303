"""Near-duplicate groups through one-permutation MinHash.

One hash of each shingle serves all signature values: its first bits choose a
bin, and a bin keeps its smallest hash.  An empty bin borrows from a full one
that hashing its number picks, the same in every text, so short texts have
whole signatures that agree as often as their sets overlap.

Bands of a few bins form buckets.  The texts of a bucket are compared with one
of them only, its centre, so a bucket of any size raises no more candidates
than it has texts.  Links are confirmed on whole shingle sets.  Where texts of
a bucket are still in different groups afterwards, two that are both unlike
the centre might be alike, and those are compared with each other in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.components import connected_components
from citypulse.llm.scratch import ScratchTables
from citypulse.llm.set_tiles import all_members, links_among, shingle_sets, signature
from citypulse.llm.skew import add_by_key
from citypulse.llm.slots import SLOT_BITS, may_hold, slot_bitmap, slots
from citypulse.llm.words import WordHasher, mix
from citypulse.operators.broadcast import broadcast_if_small

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 85
# At 85 % similarity, two texts share no bucket once in 10 ** 10 times.
BANDS, ROWS = 32, 4
_BINS = BANDS * ROWS
# The texts of one centre are dealt over so many tasks.
_PARTS = 1024


def minhash_groups(documents: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Group documents linked by similarity, directly or through others, and keep the first of each group.

    ``documents`` needs ``doc_id`` (unique, never null) and ``text``; other
    columns are ignored.  Returns one row per document: ``doc_id``,
    ``n_shingles`` (distinct shingles of three words), ``component_id``
    (smallest document id reachable through links) and ``kept``, whether that
    is the document itself.  Two documents are linked when the shared shingles
    are at least 85 percent of all their shingles.  Texts that are null or have
    no words have no shingles and stay alone.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = scratch.save(texts.mapInArrow(_signed, "doc_id long, n_shingles int, signature long, bands array<long>"), "signed")
    members = scratch.save(signed.select("doc_id", "n_shingles", "signature"), "members")
    same = scratch.save(members.groupBy("signature").agg(
        F.count("*").alias("times"), F.min(F.when(F.col("n_shingles") > 0, F.col("doc_id"))).alias("first_id")), "same")
    different = scratch.save(signed.select("doc_id", F.col("n_shingles").alias("n"), "bands")
                             .join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"), "different")
    scratch.drop("signed")
    buckets = scratch.save(_buckets(different, scratch), "buckets")
    scratch.drop("different")

    centres = members.select(F.col("doc_id").alias("centre"), F.col("n_shingles").alias("centre_n"))
    least = F.least("n", "centre_n") * 100 >= F.greatest("n", "centre_n") * SIMILARITY_PERCENT  # or the sizes alone tell them apart
    stars = (buckets.filter("doc_id <> centre").select("centre", "doc_id", "n").distinct()
             .join(centres, "centre").filter(least).select("centre", "doc_id"))
    links = scratch.save(_confirmed(texts, scratch.save(stars, "stars"), scratch), "star-links")
    groups = scratch.save(connected_components(links, scratch, "stars"), "star-groups")
    unclear = scratch.save(_unsettled(buckets, groups), "unclear")
    if not unclear.isEmpty():
        more = links_among(texts, unclear, SIMILARITY_PERCENT, scratch, SHINGLE_WORDS)
        joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
        groups = connected_components(scratch.save(joined, "links"), scratch)
    return all_members(members, same, groups).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            part = batch.slice(low, 1000)
            sets = list(hasher.shingle_sets(part.column(1), SHINGLE_WORDS))
            filled = np.flatnonzero([len(s) for s in sets])
            bands = band_hashes(bin_minima([sets[i] for i in filled])).view(np.int64)
            sizes = np.zeros(len(sets) + 1, dtype=np.int32)
            sizes[filled + 1] = BANDS
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int32()),
                 pa.array([signature(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(bands.ravel()))],
                names=["doc_id", "n_shingles", "signature", "bands"])


def bin_minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hash in every bin of each set, a row for each; sets are sorted and not empty."""
    out = np.zeros((len(sets), _BINS), np.uint64)
    full = np.zeros(out.shape, dtype=bool)
    if not len(sets):
        return out
    values = np.concatenate(sets)
    cell = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * _BINS + (values >> np.uint64(64 - 7)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    out.ravel()[cell[first]], full.ravel()[cell[first]] = values[first], True
    row, bin_ = np.nonzero(~full)
    attempt = 0
    while len(row):
        attempt += 1
        pick = (mix(bin_.astype(np.uint64) + np.uint64(attempt * _BINS)) % np.uint64(_BINS)).astype(np.int64)
        found = full[row, pick]
        out[row[found], bin_[found]] = out[row[found], pick[found]]
        row, bin_ = row[~found], bin_[~found]
    return out


def band_hashes(minima: np.ndarray) -> np.ndarray:
    """One hash for every band of bins, different between bands."""
    bands = minima.reshape(len(minima), BANDS, ROWS)
    total = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(ROWS):
        total = mix(total + bands[:, :, k])
    return total


def _buckets(different: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Every text in a bucket with others: ``bucket``, ``doc_id``, ``n`` and ``centre``, the smallest id of the bucket."""
    centres = scratch.save(different.select("doc_id", F.explode("bands").alias("bucket")).groupBy("bucket").agg(
        F.count("*").alias("times"), F.min("doc_id").alias("centre")).filter("times > 1"), "centres")
    shared = slot_bitmap(centres.select(F.shiftrightunsigned("bucket", 64 - SLOT_BITS).alias("slot")))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # most buckets hold one text, and their rows need not be moved
            bucket = batch.column(2).flatten().to_numpy()
            place = np.flatnonzero(may_hold(shared, slots(bucket.view(np.uint64))))
            row = pa.array(place // BANDS)  # every text here has all its bands
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), pa.array(bucket[place])],
                                             names=["doc_id", "n", "bucket"])

    placed = scratch.save(different.mapInArrow(likely, "doc_id long, n int, bucket long"), "placed")
    return add_by_key(placed, centres, "bucket", placed.count()).filter("centre IS NOT NULL")


def _confirmed(texts: DataFrame, stars: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Links (``a``, ``b``) between centres and texts that are alike."""
    ids = stars.select("doc_id").union(stars.select("centre"))
    sets = scratch.save(shingle_sets(texts, ids, SHINGLE_WORDS), "sets")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS))
    spokes = stars.withColumn("part", part)
    hubs = spokes.select("centre", "part").distinct()
    # sets are far larger than pairs of ids: where those are few, sets are moved to their centre only
    rows = (sets.join(broadcast_if_small(spokes), "doc_id").select("centre", "part", "doc_id", "shingles")
            .union(sets.withColumnRenamed("doc_id", "centre").join(broadcast_if_small(hubs), "centre")
                   .select("centre", "part", F.lit(None).cast("long").alias("doc_id"), "shingles")))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for centre, doc_id, shingles in zip(*(batch.column(i) for i in (0, 2, 3))):
                own = np.frombuffer(shingles.as_py(), np.uint64)
                if not doc_id.is_valid:  # nulls sort first, so each centre comes before its texts
                    hub = own
                    continue
                small, large = sorted((len(hub), len(own)))
                if 100 * small < SIMILARITY_PERCENT * large:
                    continue
                both = len(np.intersect1d(hub, own, assume_unique=True))
                if 100 * both >= SIMILARITY_PERCENT * (small + large - both):
                    found.append((centre.as_py(), doc_id.as_py()))
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (rows.repartition("centre", "part").sortWithinPartitions("centre", "part", F.asc_nulls_first("doc_id"))
            .mapInArrow(linked, "a long, b long"))


def _unsettled(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts (``shingle``, ``doc_id``, ``n``) of buckets that have several groups besides the centre."""
    placed = (buckets.filter("doc_id <> centre").join(groups, F.col("doc_id") == F.col("node"), "left")
              .select("bucket", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")))
    several = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter(
        "least <> most").select("bucket")
    return placed.join(several, "bucket").select(F.col("bucket").alias("shingle"), "doc_id", "n")
