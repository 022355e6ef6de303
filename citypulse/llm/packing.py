"""Pack documents into as few training sequences as possible.

Lengths are what matters, and there are at most as many as a sequence has
tokens.  So the plan is made from a count per length, whatever the number of
documents, and Spark then hands each piece its place by its rank among the
pieces of its length.

The plan starts with Martello and Toth's dominance reduction: for a length,
it looks for a set of partners that is at least as good as any other set that
could share a sequence with it, and fixes that set for good.  Best fit
decreasing packs what remains.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.ranks import number_rows
from citypulse.llm.scratch import ScratchTables
from citypulse.llm.tokens import process_encoder

SEQUENCE_TOKENS = 1024
# Parts of an order that sequences are to follow; each part gets its share of every set of lengths.
STRETCHES = 32
_SLICES = 256
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
Plan = list[tuple[tuple[int, ...], int]]  # lengths that share a sequence, and how many sequences hold such a set


def pack_documents(documents: DataFrame, tokenizer: str, scratch: ScratchTables, end_id: int = 2,
                   capacity: int = SEQUENCE_TOKENS, order: str | None = None) -> DataFrame:
    """Place every document, each ended by ``end_id``, in sequences of at most ``capacity`` tokens.

    Only longer documents are cut; all their pieces but perhaps the first are
    full.  A null or empty text is its end id.  Returns per piece ``doc_id``,
    ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  Only ``doc_id`` (unique)
    and ``text`` are read.

    ``order`` names a column of different whole numbers from 0, which then
    tells documents apart.  Sequences are as many as without it, but each takes
    documents from one part of the order where lengths allow, and they are
    numbered by the mean place of their tokens in it.
    """
    place = F.col("doc_id" if order is None else order)
    pieces = scratch.save(token_pieces(documents, place, tokenizer, end_id, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = plan_sequences(counts, capacity)
    if order is None:
        return place_pieces(number_rows(pieces, "length", ["doc_id", "piece"], "rank"), plan).drop("place")
    end = (pieces.agg(F.max("place")).first()[0] or 0) + 1
    part = F.floor(F.col("place") * _SLICES / end)
    ranked = number_rows(pieces, "length", ["place", "piece"], "rank", cut=part)
    tokens = F.sum("length")
    sequences = scratch.save(
        place_pieces(ranked, in_stretches(plan)).groupBy("sequence_id")
        .agg(F.collect_list(F.struct(*PIECE_COLUMNS, "offset")).alias("pieces"),  # at most `capacity` pieces
             (F.sum(F.col("length") * F.col("place")) / tokens).alias("place"))
        .withColumn("all", F.lit(0)), "sequences")
    return (number_rows(sequences, "all", ["place", "sequence_id"], "number", cut=part)
            .select("number", F.inline("pieces"))
            .select(*PIECE_COLUMNS, F.col("number").alias("sequence_id"), "offset"))


def token_pieces(documents: DataFrame, place: Column, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Cut the ids of every whole text into pieces of at most ``capacity``, each with its document's ``place``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = process_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            texts = encoder.encode_all(batch.column(1))
            for doc_id, ids, at_place in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist()):
                ids += end
                total, at, piece = len(ids) // 4, 0, 0
                stop = total % capacity or capacity
                while at < total:
                    rows.append((doc_id, piece, at, stop - at, zlib.crc32(ids[4 * at:4 * stop]), at_place))
                    at, stop, piece = stop, stop + capacity, piece + 1
            columns = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(columns)],
                names=[*PIECE_COLUMNS, "place"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), place.cast("long").alias("place"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, place long"))


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Sets of lengths to put together so that all counted pieces are used."""
    left = {length: n for length, n in counts.items() if n}
    fixed = fix_dominating_sets(left, capacity)
    return fixed + best_fit(left, capacity)


def in_stretches(plan: Plan) -> Plan:
    """The same sequences, with those of every set spread evenly over successive stretches."""
    out = []
    for stretch in range(STRETCHES):
        for k, (chosen, times) in enumerate(plan):
            shift = k * 13 % STRETCHES  # sets used once or twice fall in different stretches
            part = (times * (stretch + 1) + shift) // STRETCHES - (times * stretch + shift) // STRETCHES
            if part:
                out.append((chosen, part))
    return out


def fix_dominating_sets(left: dict[int, int], capacity: int) -> Plan:
    """Fix provably best sets for each length, largest first, taking them out of ``left``."""
    fixed: Plan = []
    for length in sorted(left, reverse=True):
        while left.get(length):
            _take(left, (length,), 1)
            partners = _dominating_partners(left, capacity - length)
            _take(left, (length,), -1)
            if partners is None:
                break
            chosen = (length, *partners)
            times = min(left[x] // chosen.count(x) for x in chosen)
            _take(left, chosen, times)
            fixed.append((chosen, times))
    return fixed


def _take(left: dict[int, int], lengths: tuple[int, ...], times: int) -> None:
    for x in lengths:
        left[x] = left.get(x, 0) - times
        if not left[x]:
            del left[x]


def _dominating_partners(left: dict[int, int], room: int) -> tuple[int, ...] | None:
    """Partners for a piece leaving ``room`` that can replace any others, or None if no such set of up to two is found.

    A set can replace another when the other's pieces can be dealt to its own
    so that none receives more than its length.
    """
    sizes = sorted(x for x in left if x <= room)
    if not sizes:
        return ()
    best = sizes[-1]
    if best == room:
        return (best,)
    smallest = [x for size in sizes[:3] for x in [size] * min(left[size], 3)][:3]
    if len(smallest) < 2 or sum(smallest[:2]) > room:  # one partner at most
        return (best,)
    if len(smallest) > 2 and sum(smallest) <= room:  # three partners could fit: no proof attempted
        return None
    def companion(x: int) -> int:
        """Longest piece that fits beside ``x``."""
        k = bisect_right(sizes, room - x) - 1
        if k >= 0 and sizes[k] == x and left[x] < 2:
            k -= 1
        return sizes[k] if k >= 0 else 0
    pairs = [(x, companion(x)) for x in sizes]
    if max(x + y for x, y in pairs if y) <= best:
        return (best,)
    second = companion(best)
    if second and all(min(x, y) <= second for x, y in pairs if y):
        return best, second
    return None


def best_fit(left: dict[int, int], capacity: int) -> Plan:
    """Best fit decreasing for counted lengths: equal sequences are handled together."""
    rooms: list[int] = []  # free space of open sequences, ascending
    held: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def keep(chosen: tuple[int, ...], room: int, times: int) -> None:
        if times:
            if room not in held:
                rooms.insert(bisect_left(rooms, room), room)
            held.setdefault(room, []).append((chosen, times))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                chosen, times = held[room].pop()
                if not held[room]:
                    del held[room], rooms[k]
            else:
                chosen, room, times = (), capacity, n
            each = room // length  # the fullest sequence that has room stays the best fit until it is full
            full = min(times, n // each)
            keep(chosen + (length,) * each, room - each * length, full)
            n -= full * each
            if full < times:
                if n and chosen == ():
                    keep((length,) * n, room - n * length, 1)
                    n = 0
                elif n:
                    keep(chosen + (length,) * n, room - n * length, 1)
                    keep(chosen, room, times - full - 1)
                    n = 0
                elif chosen:
                    keep(chosen, room, times - full)
    return [group for groups in held.values() for group in groups]


def place_pieces(ranked: DataFrame, plan: Plan) -> DataFrame:
    """Turn each piece's ``rank`` among those of its ``length`` into a ``sequence_id`` and an ``offset``."""
    used: dict[int, int] = {}
    slots, sequence = [], 0
    for chosen, times in plan:
        offset = 0
        for length in chosen:
            slots.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 44) + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False)
                            for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            columns = [batch.column(batch.schema.get_field_index(c)) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(table[at, 2] + rank - table[at, 1]), pa.array(table[at, 3])],
                names=[*names, "sequence_id", "offset"])

    names = [*PIECE_COLUMNS, "place"]
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, place long, "
                                    "sequence_id long, offset long")
