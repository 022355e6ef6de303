"""Winnowed fingerprints of documents, in DataFrame expressions alone.

A text is split into words (long ones into bits of twelve characters, and
scripts written without spaces into single characters), every run of ``GRAM`` words is hashed, and from each window of ``WINDOW`` successive
hashes the smallest is kept with its position, the rightmost one of equals.
Any passage of ``WINDOW + GRAM - 1`` words that two texts share therefore leaves the
same hash in both, and the positions say where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
_WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,12}}"
GRAM = 3
WINDOW = 6
# Bits of a value that hold the position, counted from the end so that later positions are smaller.
_PLACE_BITS = 24
_PLACES = (1 << _PLACE_BITS) - 1


def word_hashes(text: Column) -> Column:
    """A hash for every word; null texts have none."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0)),
                       lambda w: F.xxhash64(w))


def grams(words: Column) -> Column:
    """Hash and position of every run of words, packed in a long; fewer words than a run count as one.

    The upper 40 bits are the hash, the lower 24 count down from the position.
    """
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (GRAM - 1), F.least(F.size(words), F.lit(1)))),
        lambda w, i: F.shiftleft(F.shiftrightunsigned(
            F.xxhash64(w, *(F.get(words, i + k) for k in range(1, GRAM))), _PLACE_BITS), _PLACE_BITS)
        .bitwiseOR(F.lit(_PLACES) - F.pmod(i, F.lit(_PLACES)).cast("long")))


def selected(grams: Column) -> Column:
    """The smallest value of every window, once each."""
    windows = F.slice(grams, 1, F.greatest(F.size(grams) - (WINDOW - 1), F.least(F.size(grams), F.lit(1))))
    return F.array_distinct(F.transform(
        windows, lambda g, i: F.least(g, *(F.coalesce(F.get(grams, i + k), g) for k in range(1, WINDOW)))))


def hashes(fingerprint: Column) -> Column:
    """Distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda m: F.shiftrightunsigned(m, _PLACE_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of hashes; 1 for two empty ones."""
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - shared
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / total)


def as_text(fingerprint: Column) -> Column:
    """Hashes in hexadecimal, each with its position: ``hash@position`` separated by spaces."""
    return F.array_join(F.transform(fingerprint, lambda m: F.concat(
        F.lower(F.hex(F.shiftrightunsigned(m, _PLACE_BITS))), F.lit("@"),
        (F.lit(_PLACES) - m.bitwiseAND(F.lit(_PLACES))).cast("string"))), " ")


def fingerprint(documents: DataFrame, text: str = "text", name: str = "marks") -> DataFrame:
    """Add the fingerprint of ``text`` as a column of packed longs; null counts as empty."""
    # a column each: an expression used inside a lambda would be computed anew for every word
    return (documents.withColumn("__words", word_hashes(F.col(text)))
            .withColumn("__grams", grams(F.col("__words")))
            .withColumn(name, selected(F.col("__grams"))).drop("__words", "__grams"))


def with_next(rows: DataFrame, key: str, columns: list[str], slices: int) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``key``; the smallest key continues at the largest.

    Rows are cut into ranges of the key, and each range also gets the first
    row of the one after it, so no task sees more than its range.
    """
    edges = sorted(set(rows.approxQuantile(key, [i / slices for i in range(1, slices)], 0.2 / slices)))
    slice_of = F.size(F.filter(F.array(*(F.lit(int(e)).cast("long") for e in edges)).cast("array<long>"),
                               lambda e: e < F.col(key)))
    cut = rows.withColumn("__slice", slice_of)
    tops = sorted((r[0], r[1]) for r in cut.select(key, "__slice").groupBy("__slice").agg(F.max(key)).collect())
    above = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}  # one entry per range
    borrowed = F.when(F.lit(False), F.lit(0))
    for top, receiver in above.items():
        borrowed = borrowed.when(F.col(key) == top, F.lit(receiver))
    shared = (cut.withColumn("__to", F.filter(F.array("__slice", borrowed), lambda s: s.isNotNull()))
              .select("*", F.posexplode("__to").alias("__borrowed", "__at")))
    order = Window.partitionBy("__at").orderBy("__borrowed", F.desc(key))
    return (shared.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .filter("__borrowed = 0").drop("__slice", "__to", "__borrowed", "__at"))


def edited_fingerprints(documents: DataFrame, slices: int) -> DataFrame:
    """Compare each document's fingerprint with that of an edited text and of the next document.

    The edited text has its last third replaced by the start of the next
    document in descending ``doc_id`` order, in code points.  Only ``doc_id``
    (unique) and ``text`` are read; a null text counts as empty.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = with_next(fingerprint(rows), "doc_id", ["text", "marks"], slices)
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = fingerprint(
        rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - third),
                                           F.substring("next_text", F.lit(1), third))), "edited", "edited_marks")
    own = hashes(F.col("marks"))
    return edited.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("marks")).alias("fingerprint"), as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(own, hashes(F.col("edited_marks"))).alias("near_edited"),
        likeness(own, hashes(F.col("next_marks"))).alias("near_next"))
