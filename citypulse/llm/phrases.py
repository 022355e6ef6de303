"""Collocations: phrases whose words keep company more often than apart.

Texts are parsed into chunks by their content.  A chunk begins where a piece
of text begins or at a trigger word, chosen by its hash, and runs on for a few
words into the next chunk.  A passage is cut alike wherever it stands, so the
distinct chunks and their frequencies form a dictionary that is smaller than
the corpus and holds every short phrase whole.

Phrases are counted inside the dictionary, each occurrence weighted by its
chunk's frequency and counted only in the chunk that owns its first word.
Longer phrases are counted only where both phrases of one word less, at their
start and at their end, are frequent.  A bitmap of fixed size tells which
those are; where it errs, a rare phrase is counted in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.scratch import ScratchTables
from citypulse.llm.slots import may_hold, slot_bitmap, slots
from citypulse.llm.words import WordHasher, mix, text_slices

LONGEST = 4
# One word in so many begins a chunk.
TRIGGER_EVERY = 16
# A phrase inside a longer one that makes up this percentage of its occurrences is dropped.
COVERED_PERCENT = 80
_SCORE_SCALE = 2_000_000
_SPACE, _BREAK = 32, 10
# A to Z in lower case, tabs as spaces, and the marks and line ends that separate pieces as line breaks.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9] = _SPACE
_PLAIN[[*b".,;:!?", *range(10, 14)]] = _BREAK


def collocations(documents: DataFrame, scratch: ScratchTables, min_count: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of every language, by how tightly their words belong together.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored, null
    texts have no words and null languages form the language ``und``.  Words
    are compared with A to Z in lower case.  A phrase lies between two marks of
    ``. , ; : ! ?`` or line ends and must occur ``min_count`` times.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its count), ``l`` and
    ``r`` (counts of both parts at its weakest cut, the first of equal ones),
    ``n`` (words of the language) and ``score``, the floor of
    2,000,000 * a / (l + r).  Phrases that mostly occur inside a longer frequent
    phrase are left out.  Equal scores are ordered by count, then by phrase.
    """
    chunks = scratch.save(chunk_dictionary(documents), "chunks")
    levels: list[DataFrame] = []
    for n in range(1, LONGEST + 1):
        counts = phrase_counts(chunks, n, slot_bitmap(levels[-1]) if levels else None)
        levels.append(scratch.save(counts.filter(F.col("a") >= min_count), f"phrases-{n}"))
    counts = reduce(DataFrame.union, (c.select("lang", "phrase", "a") for c in levels))
    phrases = reduce(DataFrame.union, (c.select("lang", "phrase", "a", F.lit(n).alias("words"))
                                       for n, c in enumerate(levels[1:], 2)))
    scored = scratch.save(_scored(_uncovered(phrases), counts), "scored")
    words = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # a language may have most phrases, so its best are first sought in parts
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    return (scored.withColumn("rank", F.row_number().over(parts)).filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
            .filter(F.col("rank") <= top).join(words, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def chunk_dictionary(documents: DataFrame) -> DataFrame:
    """Distinct chunks of all texts: ``lang``, ``chunk``, ``own`` (words before the next chunk) and ``times``."""
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.col("text").cast("string").alias("text"))
    return (texts.mapInArrow(_chunks, "lang string, own int, chunk string")
            .groupBy("lang", "own", "chunk").agg(F.count("*").alias("times")))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        row = 0
        for data, offsets in text_slices(batch.column(1)):
            text_of, own, chunks = _parse(hasher, data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text_of + row)), pa.array(own.astype(np.int32)), chunks],
                names=["lang", "own", "chunk"])
            row += len(offsets) - 1


def _parse(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text number, own words and content of every chunk of some texts."""
    data = _PLAIN[data]
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
    data = data[kept]
    starts, hashes = hasher.placed_words(data, offsets)
    n = len(starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], pa.string())
    ends = _word_ends(data, offsets, starts)
    text_of = np.searchsorted(offsets, starts, "right") - 1
    piece = np.cumsum(data == _BREAK)[starts] + text_of  # grows at every break and every new text
    opens = np.ones(n, dtype=bool)
    opens[1:] = piece[1:] != piece[:-1]
    first = np.flatnonzero(opens | (mix(hashes) % np.uint64(TRIGGER_EVERY) == 0))
    after = np.append(first[1:], n)
    piece_ends = np.append(np.flatnonzero(opens)[1:], n)[np.cumsum(opens)[first] - 1]
    last = np.minimum(after + LONGEST - 1, piece_ends) - 1
    return text_of[first], after - first, _strings(data, starts[first], ends[last])


def _word_ends(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Byte after each word."""
    stop = np.ones(len(data) + 1, dtype=bool)
    stop[:-1] = (data == _SPACE) | (data == _BREAK)
    stop[offsets] = True
    stops = np.flatnonzero(stop)
    return stops[np.searchsorted(stops, starts, "right")]


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """UTF-8 strings from byte ranges, which may overlap."""
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    content = data[np.arange(places[-1]) + np.repeat(starts - places[:-1], ends - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(places.astype(np.int32)), pa.py_buffer(content))


def phrase_counts(chunks: DataFrame, n: int, frequent: np.ndarray | None) -> DataFrame:
    """Count phrases of ``n`` words in a chunk dictionary: ``lang``, ``phrase``, ``a`` and ``slot`` in the bitmap.

    With a bitmap of phrases of one word less, only phrases that begin and end with a frequent one are counted.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            row = 0
            for data, offsets in text_slices(batch.column(3)):
                part = batch.slice(row, len(offsets) - 1)
                row += len(offsets) - 1
                yield _count(hasher, data, offsets, part, n, frequent)

    return (chunks.select("lang", "own", "times", "chunk")
            .mapInArrow(counted, "lang string, slot int, phrase string, a long")
            .groupBy("lang", "slot", "phrase").agg(F.sum("a").alias("a")))


def _count(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray, part: pa.RecordBatch, n: int,
           frequent: np.ndarray | None) -> pa.RecordBatch:
    """Weighted counts of the phrases of some chunks; exact, as only words are told apart by their hash."""
    langs = part.column(0).dictionary_encode()
    starts, hashes = hasher.placed_words(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    lang_of = langs.indices.to_numpy()[row]
    names = [int.from_bytes(name.encode()[-8:].rjust(8), "little") for name in langs.dictionary.to_pylist()]
    salt = mix(np.array(names, dtype=np.uint64))[lang_of]

    def slots_of(at: np.ndarray, words: int) -> np.ndarray:
        total = salt[at]
        for k in range(words):
            total = mix(total + hashes[at + k])
        return slots(total)

    place = np.arange(len(starts)) - bounds[row]
    at = np.flatnonzero((place < part.column(1).to_numpy()[row]) & (place + n <= np.diff(bounds)[row]))
    if frequent is not None:
        for begin in (0, 1):
            at = at[may_hold(frequent, slots_of(at + begin, n - 1))]
    if not len(at):
        return pa.RecordBatch.from_arrays(
            [pa.array([], t) for t in (pa.string(), pa.int32(), pa.string(), pa.int64())],
            names=["lang", "slot", "phrase", "a"])
    words = np.unique(hashes, return_inverse=True)[1]
    key, wide = lang_of[at].astype(np.int64), int(words.max()) + 1
    for k in range(n):
        _, first, key = np.unique(key * wide + words[at + k], return_index=True, return_inverse=True)
    counts = np.bincount(key, part.column(2).to_numpy()[row[at]])  # exact up to 2 ** 53
    some = at[first]
    ends = _word_ends(data, offsets, starts[some + n - 1])
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(lang_of[some])), pa.array(slots_of(some, n)), _strings(data, starts[some], ends),
         pa.array(counts.astype(np.int64))], names=["lang", "slot", "phrase", "a"])


def _uncovered(phrases: DataFrame) -> DataFrame:
    """Phrases that do not mostly occur inside one longer phrase."""
    words = F.split("phrase", " ")
    inner = None
    for size in range(2, LONGEST):
        for begin in range(1, LONGEST - size + 2):
            part = phrases.filter(F.col("words") >= F.lit(max(size + 1, begin + size - 1))).select(
                "lang", F.array_join(F.slice(words, begin, size), " ").alias("phrase"), F.col("a").alias("longer"))
            inner = part if inner is None else inner.union(part)
    most = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    wide = F.col("a").cast("decimal(20,0)")
    return (phrases.join(most, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < wide * COVERED_PERCENT))
            .drop("longer"))


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the weakest cut."""
    words = F.split("phrase", " ")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    whole = cut.withColumn("score", F.expr(
        f"cast(a as decimal(20,0)) * {_SCORE_SCALE} div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return (whole.groupBy("lang", "phrase", "a").agg(weakest)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
