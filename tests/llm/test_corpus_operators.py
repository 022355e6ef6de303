"""Corpus operators against brute-force versions and round trips, on small made-up rows.

All texts, labels and vectors here are invented for the tests, misspelt and
abusive words included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from citypulse.llm import (
    fingerprints, minhash_dedup, mixing, packing, quality, set_tiles, sharding, simple8b, toxicity, vector_search,
)
from citypulse.llm.components import connected_components
from citypulse.llm.jaccard_join import near_duplicate_groups
from citypulse.llm.ranks import number_rows
from citypulse.llm.scratch import ScratchTables
from citypulse.llm.token_counts import TokenTotals, count_tokens, deletes, inserts, revisions
from citypulse.llm.token_files import read_token_files, token_file_digests, write_token_files
from citypulse.llm.tokens import WordEncoder, tokenizer_path
from citypulse.llm.vector_search import top_inner_products

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, marks string, length int"


def documents(spark, texts):
    """Rows with columns whose names clash with those that operators use."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", None, "x", None, 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(120)]
    texts = [None, "", "   ", "one", "One", "a b c", "\n\t", "x" * 5000, "  two  spaces \n here", "it's 12,5 <|endoftext|> é ü　ß"]
    texts += [" ".join(base)] * 4
    for edits in (1, 1, 2, 3, 5, 8, 12):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 90))) for _ in range(30)]
    return texts + [" ".join(rng.choice(words) for _ in range(6000))]


@pytest.fixture()
def scratch_tables(spark):
    return ScratchTables(spark, "test")


# Near duplicates

def shingle_set(text):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(table))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicate_groups_equal_all_pairs(spark, scratch_tables):
    texts = odd_texts()
    got = near_duplicate_groups(documents(spark, texts), scratch_tables).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(texts)


def test_many_near_copies_are_compared_across_blocks(spark, scratch_tables, monkeypatch):
    rng = random.Random(5)
    base = [f"v{i}" for i in range(60)]
    texts = []
    for _ in range(80):
        copy = list(base)
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(60)] = f"n{rng.randrange(10 ** 6)}"
        texts.append(" ".join(copy))
    monkeypatch.setattr("citypulse.llm.set_tiles.BLOCK_SHINGLES", 500)
    got = near_duplicate_groups(documents(spark, texts), scratch_tables).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(texts)


def test_tiles_of_many_short_texts_stay_small(spark, scratch_tables):
    shared = spark.range(9000).select(F.lit(1).cast("long").alias("shingle"), F.col("id").alias("doc_id"), F.lit(10).alias("n"))
    tiles = set_tiles.tile_members(shared, scratch_tables).groupBy("block", "other").count()
    assert tiles.agg(F.max("count")).first()[0] < 2.2 * set_tiles.BLOCK_DOCUMENTS
    assert tiles.count() == 9 * 10 // 2  # each of nine blocks with itself and every other


def test_near_duplicates_of_an_empty_table(spark, scratch_tables):
    assert near_duplicate_groups(documents(spark, []), scratch_tables).count() == 0


def test_components_of_long_chains(spark, scratch_tables):
    order = list(range(60))
    random.Random(1).shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(59) if i != 29]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), scratch_tables).collect()
    least = {n: min(part) for part in (order[:30], order[30:]) for n in part}
    assert {r.node: r.component for r in got} == {n: m for n, m in least.items() if n != m}


# Tokens

def test_word_wise_ids_equal_whole_text_ids():
    encoder, rng = WordEncoder(tokenizer_path()), random.Random(2)
    plain = Tokenizer.from_file(tokenizer_path())
    plain.encode_special_tokens = True
    bits = [" ", " ", "  ", "\n", "\t", "ab", "The", "é", "12", "!", "'s", "_", "　", "\x1c", "<|endoftext|>", "🙂", "ß.", "x,\ny"]
    for text in [*filter(None, odd_texts()), *("".join(rng.choices(bits, k=rng.randrange(1, 14))) for _ in range(4000))]:
        want = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode(text) == want, repr(text[:80])


def test_ids_of_many_texts_at_once_equal_whole_text_ids(monkeypatch):
    monkeypatch.setattr("citypulse.llm.tokens._CHUNK_BYTES", 3000)
    spaces = [c for c in map(chr, range(0x3001)) if c.isspace()]
    texts = [None, "", " ", " a", "\r\n", *odd_texts(), *(f"été,{c} b{c}.x{c}{c}'sy, don't{c}\n  c {c}" for c in spaces), "東京 。" * 50, None, ""]
    got = list(WordEncoder(tokenizer_path()).encode_all(pa.array([*texts, "last"]).slice(1, len(texts) - 1)))
    assert got == [ids[:-1].tobytes() for ids in encoded(texts[1:], 0)]


def test_each_part_of_many_texts_is_encoded_once_and_long_ones_are_not_kept(monkeypatch):
    encoder, parts = WordEncoder(tokenizer_path()), []
    encode = encoder._part
    encoder._part = encoder.known.compute = lambda part: parts.append(part) or encode(part)
    texts = ["so alpha, beta. alpha!", "so alpha? beta; alpha", "z" * 5000] * 20
    assert list(encoder.encode_all(pa.array(texts))) == [ids[:-1].tobytes() for ids in encoded(texts, 0)]
    assert sorted(parts) == sorted(["so", " alpha", ",", " beta", ".", "!", "?", ";", "z" * 5000])
    assert max(map(len, encoder.known)) < 5000


@pytest.mark.parametrize("values", [
    [], [0], [0] * 500, [1] * 61, list(range(3000)), [2 ** 60, 2 ** 64 - 1, 3, 2 ** 60 - 1, 0], [7, 70000] * 40])
def test_packed_words_decode_to_the_same_values(values):
    values = np.array(values, dtype=np.uint64)
    words, oversized = simple8b.pack(values)
    assert simple8b.unpack(words, oversized, len(values)).tolist() == values.tolist()
    if len(values) == 500:
        assert len(words) == 5


def encoded(texts, end):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for t in texts]


def test_token_files_round_trip(spark, scratch_tables):
    texts = odd_texts()
    write_token_files(documents(spark, texts), scratch_tables.path("ids"), tokenizer_path())
    want = encoded(texts, 0)
    starts = np.cumsum([0, *map(len, want)])
    got = {r.doc_id: r for r in read_token_files(spark, scratch_tables.path("ids")).collect()}
    assert len(got) == len(texts)
    for i, ids in enumerate(want):
        assert (got[i].start, bytes(got[i].ids)) == (starts[i], ids.tobytes())
    digests = {(r.doc_id, r.n_tokens, r.ids_crc32) for r in token_file_digests(spark, scratch_tables.path("ids")).collect()}
    assert digests == {(i, len(ids), zlib.crc32(ids.tobytes())) for i, ids in enumerate(want)}


def test_token_files_of_an_empty_table(spark, scratch_tables):
    write_token_files(documents(spark, []), scratch_tables.path("none"), tokenizer_path())
    assert token_file_digests(spark, scratch_tables.path("none")).count() == 0


def test_token_totals_follow_changes_and_repeated_commits(spark, scratch_tables):
    totals = TokenTotals(spark, scratch_tables.path("totals"))
    first = count_tokens(documents(spark, ["one two", "three", None, "four", "five"]), tokenizer_path(), "v1")
    changed = first.filter("doc_id = 1").withColumn("tokens", F.lit(50).cast("long"))
    assert totals.commit("a", inserts(first)) and not totals.commit("a", inserts(first))
    assert totals.commit("b", revisions(first.filter("doc_id = 1"), changed))
    assert totals.commit("c", deletes(first.filter("doc_id = 4")))
    want: dict = {}
    for r in first.filter("doc_id <> 4").collect():
        n, t = want.get((r.source, r.lang), (0, 0))
        want[r.source, r.lang] = (n + 1, t + (50 if r.doc_id == 1 else r.tokens))
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in totals.read().collect()} == want


# Packing

def test_documents_fill_sequences_without_gaps(spark, scratch_tables):
    texts = odd_texts() + ["same text again"] * 40
    rows = packing.pack_documents(documents(spark, texts), tokenizer_path(), scratch_tables, capacity=64).collect()
    want, by_document, by_sequence = encoded(texts, 2), {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert sorted(by_document) == list(range(len(texts)))
    for i, pieces in by_document.items():
        at = 0
        for k, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == 64)
            assert r.ids_crc32 == zlib.crc32(want[i][at:at + r.length].tobytes())
            at += r.length
        assert at == len(want[i])
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def fewest_bins(lengths, capacity):
    """Smallest number of bins by trying every placement."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest[rest.index(room)] -= lengths[i]
            place(i + 1, rest)
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_dominating_sets_keep_the_optimum():
    rng = random.Random(4)
    for _ in range(150):
        lengths = sorted((rng.randrange(1, 21) for _ in range(rng.randrange(1, 9))), reverse=True)
        counts = {x: lengths.count(x) for x in lengths}
        left = dict(counts)
        fixed = packing.fix_dominating_sets(left, 20)
        rest = [x for x, n in sorted(left.items(), reverse=True) for _ in range(n)]
        assert sum(n for _, n in fixed) + fewest_bins(rest, 20) == fewest_bins(lengths, 20), lengths
        used: dict = {}
        for chosen, times in packing.plan_sequences(counts, 20):
            assert sum(chosen) <= 20
            for x in chosen:
                used[x] = used.get(x, 0) + times
        assert used == counts


# Vectors

def test_vector_search_equals_brute_force(spark, scratch_tables):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in rng.normal(size=4)] for _ in range(120)] + [[0.5, 0.5, 0.5, 0.5]] * 40
    vectors += [None, [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]
    table = spark.createDataFrame([(i, v, 0, 1) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>, pivot int, score int")
    whole = {i: np.floor(64 * np.array(v, dtype=np.float32).astype(float)).astype(int)
             for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()}
    want = {(q, k + 1, i, s) for q in whole if q % 20 == 0
            for k, (s, i) in enumerate(sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q),
                                              key=lambda p: (-p[0], p[1]))[:20])}
    got = top_inner_products(table, F.col("vec_id") % 20 == 0, 20, scratch_tables).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == want


def test_vector_search_in_many_tiles_and_steps(spark, scratch_tables, monkeypatch):
    """Clusters of unequal size, one vector a third of all times, and single far vectors with an annulus of their own."""
    monkeypatch.setattr(vector_search, "TILE_VALUES", 6 * 50)
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(n, 6)) * 0.05 + rng.normal(size=6) * 3 for n in (300, 200, 90, 9, 1, 1)]
                            + [np.full((300, 6), 0.25)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    whole = np.floor(64 * points).astype(int)
    scores = whole @ whole.T
    want = {(q, rank + 1, i, scores[q, i]) for q in range(0, len(whole), 3)
            for rank, i in enumerate([i for i in np.lexsort((np.arange(len(whole)), -scores[q])) if i != q][:7])}
    got = top_inner_products(table, F.col("vec_id") % 3 == 0, 7, scratch_tables).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_bounds_keep_most_annuli_of_clustered_vectors_closed():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    centres *= 64 / np.linalg.norm(centres, axis=1)[:, None]
    points = np.rint(np.repeat(centres, 100, axis=0) + rng.normal(size=(1200, 16)))
    pivots = vector_search.spread_out(points, 12)
    away = vector_search.distances(points, pivots)
    annulus = away.argmin(axis=1) * vector_search.ANNULI
    nearest, square = away.min(axis=1), (points ** 2).sum(axis=1)
    keys = np.unique(annulus)
    annuli = vector_search.Annuli(keys, *(np.array([f(v[annulus == key]) for key in keys]) for f, v in (
        (min, nearest), (max, nearest), (max, square), (len, square))))
    scores = points @ points.T
    first = annuli.opened(away, square, np.full(1200, -np.inf), 0, 11)
    rest = annuli.opened(away, square, np.sort(scores, axis=1)[:, -11], 11, 1200)
    assert (first.sum(axis=1) >= 1).all() and not (first & rest).any()
    assert (first | rest).mean() < 0.2
    needed = scores >= np.sort(scores, axis=1)[:, -11:-10]
    assert all((first | rest)[q, np.searchsorted(keys, annulus[i])] for q, i in zip(*np.nonzero(needed)))


def test_vector_search_of_an_empty_table(spark, scratch_tables):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_inner_products(table, F.lit(True), 5, scratch_tables).count() == 0


# Fingerprints

def plain_fingerprint(spark, text):
    """Winnowing in plain Python, over hashes that Spark computes."""
    words = re.findall(r"\S{1,12}", text, re.ASCII)
    if not words:
        return ""
    runs = [words[i:i + fingerprints.GRAM] for i in range(max(1, len(words) - fingerprints.GRAM + 1))]
    hashed = spark.createDataFrame([(i, r) for i, r in enumerate(runs)], "i int, r array<string>").select(
        "i", F.transform("r", lambda w: F.xxhash64(w)).alias("h")).select(
        "i", F.xxhash64(*(F.get("h", F.lit(k)) for k in range(fingerprints.GRAM))).alias("h")).collect()
    values = [h - (1 << 64) if h >= 1 << 63 else h for h in
              ((r.h & (2 ** 64 - 1)) >> 24 << 24 for r in sorted(hashed, key=lambda r: r.i))]
    kept = []
    for low in range(max(1, len(values) - fingerprints.WINDOW + 1)):
        window = values[low:low + fingerprints.WINDOW]
        place = low + max(i for i, v in enumerate(window) if v == min(window))
        if place not in kept:
            kept.append(place)
    return " ".join(f"{(values[p] & (2 ** 64 - 1)) >> 24:x}@{p}" for p in kept)


def test_fingerprints_equal_plain_winnowing_and_edits(spark):
    texts = odd_texts()
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(documents(spark, texts), 5).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own, following = text or "", texts[i - 1] or ""
        third = len(own) // 3
        edited = own[:len(own) - third] + following[:third]
        assert rows[i].n_chars == len(own)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[10].fingerprint == rows[11].fingerprint and rows[11].near_next == 1
    for i in (3, 5, 8, 10, 14, 30):
        assert rows[i].fingerprint == plain_fingerprint(spark, texts[i])


# Sharding and ranks

def test_an_added_shard_only_takes_rows(spark):
    texts = odd_texts() * 5
    rows = sharding.shard_documents(documents(spark, texts), 7).collect()
    assert len(rows) == len(texts)
    assert all(r.grown_shard in (r.shard, 7) for r in rows) and any(r.grown_shard == 7 for r in rows)
    for shard in range(7):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))


def test_weighted_shards_follow_their_weights(spark):
    counts = dict(spark.range(20_000).select(sharding.shard_of(F.col("id"), [1.0, 3.0]).alias("s"))
                  .groupBy("s").count().collect())
    assert 0.72 < counts[1] / 20_000 < 0.78


def test_written_shards_hold_whole_records(spark, scratch_tables):
    sharding.write_shards(documents(spark, odd_texts()).drop("shard"), scratch_tables.path("shards"), [1.0] * 3)
    assert spark.read.parquet(scratch_tables.path("shards")).count() == len(odd_texts())


def test_rows_are_numbered_without_gaps_even_for_null_groups(spark):
    rows = spark.range(500).withColumn("g", F.when(F.col("id") % 3 > 0, F.col("id") % 3))
    got = number_rows(rows, "g", ["id"], "n", slices=7).collect()
    for g in (None, 1, 2):
        mine = sorted(r.n for r in got if r.g == g)
        assert mine == list(range(len(mine))) and mine


# Mixing

def test_every_source_stays_within_a_block_of_its_share():
    weights = {"a": 5, "b": 3, "c": 1, "d": 8}
    order = mixing.pfair_period(weights)
    for source, w in weights.items():
        assert order.count(source) == w
        placed = np.cumsum([s == source for s in order])
        assert np.abs(placed - w / 17 * np.arange(1, 18)).max() < 1


def test_mix_places_every_document_once(spark, scratch_tables):
    texts = ["x"] * 301
    rows = mixing.mix_sources(documents(spark, texts), scratch_tables, {"s0": 2, "s1": 5}, block_documents=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(301)) and len({r.position for r in rows}) == 301
    slots: dict = {}
    for r in rows:
        slots.setdefault(r.slot, set()).add((r.source, r.block))
    assert sorted(slots) == list(range(len(slots))) and all(len(s) == 1 for s in slots.values())


def test_packed_sequences_follow_the_mix(spark):
    rng = random.Random(6)
    rows = [(i, "a b c d e f g h i j k l m n o p q r s t"[:rng.randrange(1, 40)], "few" if i % 10 == 0 else "many")
            for i in range(4000)]
    source = {i: s for i, _, s in rows}
    packed = corpus_pipeline.pack(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert sorted(r.doc_id for r in packed) == list(range(4000))
    last = max(r.sequence_id for r in packed)
    assert {r.sequence_id for r in packed} == set(range(last + 1))

    def share(low, high):
        part = [source[r.doc_id] == "few" for r in packed if low * last <= r.sequence_id < high * last]
        return sum(part) / len(part)

    # a tenth of the documents has a quarter of the weight, until it runs out after two fifths of the mix
    assert 0.2 < share(0, 0.15) < 0.3 and 0.2 < share(0.15, 0.35) < 0.3 and share(0.5, 1) < 0.02


# Classifiers

def labelled_texts(seed, n=260):
    """Made-up sentences; label 1 holds an invented abusive word, sometimes misspelt."""
    rng, out = random.Random(seed), []
    letters = "abcdefghijklmnopqrstuvwxyz"
    for i in range(n):
        words = ["".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(40)]
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["grumblefoot", "snarkwit", "dolterhead"])
        out.append((" ".join(words), int(i % 4 == 0)))
    return out


def test_lexicon_finds_misspelt_words_and_spares_quotations():
    scanner = toxicity.LexiconScanner(toxicity.learn_lexicon(labelled_texts(1)))
    assert set(scanner.lexicon.words) == {"grumblefoot", "snarkwit", "dolterhead"}
    cases = {"you Snarkwit!": True, "you snarkwlt": True, "you snrkwit": True, "snarkkwit": True, "snkwit": False,
             'the sign reads "snarkwit" in red': False, "": False, "a plain line": False}
    for text, toxic in cases.items():
        assert (scanner.score(next(scanner.hits([text]))) >= toxicity.THRESHOLD) == toxic, text


def test_terms_are_learned_from_whole_texts_and_words():
    """Made-up abuse that comes late in long texts, in one long word."""
    word, rng = "unbelievablegrumblefootedness", random.Random(3)
    texts = [(" ".join(f"w{rng.randrange(900)}" for _ in range(2500)) + (f" {word}" if i % 3 == 0 else ""), int(i % 3 == 0))
             for i in range(60)]
    assert min(t.find(word) for t, y in texts if y) > 10_000
    lexicon = toxicity.learn_lexicon([*texts, ("z" * 200_000, 1)])
    assert list(lexicon.words) == [word]


def test_learning_terms_takes_little_more_memory_than_the_texts():
    """Made-up texts that share most of their words."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(4, 9))) for _ in range(1500)]
    texts = [(" ".join(rng.choices(words, k=400)) + (" grumblefoot" if i % 2 else ""), i % 2) for i in range(500)]
    tracemalloc.start()
    try:
        assert list(toxicity.learn_lexicon(texts).words) == ["grumblefoot"]
        assert tracemalloc.get_traced_memory()[1] < 30 * sum(len(t) for t, _ in texts)
    finally:
        tracemalloc.stop()


def test_masked_swapped_and_short_terms_are_found():
    lexicon = toxicity.Lexicon(words={"snarkwit": 0.9, "blug": 0.9}, stems={"dolter": 0.9}, spared=frozenset({"plug"}))
    scanner = toxicity.LexiconScanner(lexicon)
    cases = {"you sn4rkwit": 1, "sn*rkwit!": 1, "snrakwit": 1, "bl*g": 1, "blgu": 1, "a plug": 0, "d0lterhead": 1, "dotlerhead": 1,
             "snarkwit-like": 1, "sn4rkw1t": 0, "b g": 0, "snarkwit": 1, "blug blug": 2}
    for text, n in cases.items():
        assert len(next(scanner.hits([text]))) == n, text
    strict = toxicity.LexiconScanner(toxicity.Lexicon(words={"blug": 0.9}, exact=frozenset({"blug"})))
    assert [len(h) for h in strict.hits(["blag", "bl4g", "blug"])] == [0, 1, 1]


def test_automaton_accepts_exactly_one_edit():
    scanner = toxicity.LexiconScanner(toxicity.Lexicon(words={"abcab": 1.0}))
    rng = random.Random(9)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = next_row(row, i, x, b)
        return row[-1]

    def next_row(row, i, x, b):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        return new

    swapped = {"bacab", "acbab", "abacb", "abcba"}  # two neighbours changed places: one edit as well
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randrange(1, 8)))
        assert bool(next(scanner.hits([word]))) == (edits(word, "abcab") <= 1 or word in swapped), word


def test_toxicity_scores_every_row(spark):
    lexicon = toxicity.learn_lexicon(labelled_texts(1))
    texts = [t for t, _ in labelled_texts(2)] + odd_texts()
    rows = toxicity.score_toxicity(documents(spark, texts), lexicon).collect()
    predicted = {r.doc_id: int(r.score >= toxicity.THRESHOLD) for r in rows}
    assert len(predicted) == len(texts)
    assert [predicted[i] for i in range(260)] == [y for _, y in labelled_texts(2)]
    assert not any(predicted[i] for i in range(260, len(texts)))
    empty = toxicity.score_toxicity(documents(spark, texts[:3]), toxicity.learn_lexicon([]))
    assert all(0 <= r.score <= 1 for r in empty.collect())


def test_stages_keep_documents_with_null_or_repeated_ids(spark, scratch):
    texts = labelled_texts(1)
    spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    clean = [t for t, y in labelled_texts(2) if not y]
    rows = [(i, t, "a", 7) for i, (t, _) in enumerate(texts)]
    odd = [(None, clean[0], "a", 7), (None, clean[1], None, 7), (None, clean[1], None, 7), (None, texts[1][0], "b", 7),
           *[(500, clean[2], "b", 7)] * 5, (500, clean[3], "b", 7)]
    toxic = [(None, "you snarkwit", "a", 7), (500, "you dolterhead", "b", 7)]
    docs = spark.createDataFrame(rows + odd + toxic, "doc_id long, text string, source string, position int")

    def counted(rows):
        return Counter(map(tuple, rows))

    harmless = [r for r, (_, y) in zip(rows, texts) if not y]
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert counted(kept.collect()) == counted(harmless + odd)
    mixed = corpus_pipeline.mix(spark, kept, scratch)
    assert mixed.columns == docs.columns and counted(mixed.collect()) == counted(harmless + odd)
    different = corpus_pipeline.drop_near_duplicates(spark, kept, scratch)
    assert counted(different.collect()) == counted(harmless + [odd[0], odd[1], odd[4], odd[9]])
    packed = corpus_pipeline.pack(spark, different, scratch).collect()
    assert Counter(r.doc_id for r in packed) == Counter(r.doc_id for r in different.collect())


def test_stages_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_the_quality_stage_drops_bad_rows_only(spark, scratch):
    texts = quality_texts(1)
    spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id long, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(i if i % 5 else None, t, y) for i, (t, y) in enumerate(texts)], "doc_id long, text string, score int")
    kept = corpus_pipeline.drop_low_quality(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert abs(kept.count() - sum(y for _, y in texts)) <= 4 and kept.filter("score = 0").count() <= 4


def quality_texts(seed, n=240):
    """Made-up good lines, and bad ones that repeat a word or are full of marks."""
    rng, out = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(8, 200))]
        if i % 3 == 0:
            words = [words[k // 12 * 12] for k in range(len(words))] if i % 2 else [w + "##" for w in words]
        out.append((" ".join(words), int(i % 3 > 0)))
    return out


def test_quality_network_separates_held_out_texts(spark):
    network = quality.fit_network(quality_texts(1))
    held_out = quality_texts(2)
    scores = network.score(pa.array([t for t, _ in held_out]))
    assert np.mean((scores >= 0.5) == [y for _, y in held_out]) > 0.97
    texts = odd_texts() + ["ab cd " * 300_000]
    rows = quality.score_quality(documents(spark, texts), network).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    alone = network.score(pa.array(texts[20:21]))[0]
    assert abs({r.doc_id: r.score for r in rows}[20] - alone) < 1e-6


def test_quality_without_labels_is_undecided(spark):
    rows = quality.score_quality(documents(spark, ["a", None]), quality.fit_network([])).collect()
    assert [r.score for r in rows] == [0.5, 0.5]


def test_unspaced_texts_share_hashes_after_an_insertion(spark):
    rng = random.Random(4)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(600))
    rows = fingerprints.fingerprint(spark.createDataFrame([(0, text), (1, "字" + text)], "doc_id long, text string"))
    one, other = (set(r.h) for r in rows.select(fingerprints.hashes(F.col("marks")).alias("h")).collect())
    assert len(one & other) > 0.9 * len(one | other)


# Whole tables

@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_cover_every_document(spark, folder):
    from citypulse.llm import queries
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    n = spark.read.parquet(f"{path}/documents.parquet").count()
    for query in (queries.toxicity_scores, queries.quality_scores, queries.packed_token_ids, queries.near_duplicates,
                  queries.document_fingerprints, queries.source_mix, queries.document_shards):
        rows = query(spark, path)
        assert rows.select("doc_id").distinct().count() == rows.count() == n, query.__name__
    assert queries.packed_sequences(spark, path).select("doc_id").distinct().count() == n
