"""MinHash groups, phrase collocations and hard negatives against plain versions, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from citypulse.llm import hard_negatives as negatives
from citypulse.llm import minhash_dedup, set_tiles, skew
from citypulse.llm.phrases import chunk_dictionary, collocations
from citypulse.llm.scratch import ScratchTables

DOCUMENTS = "doc_id long, text string, lang string, times long, bucket string, component string, a string, own string"


def documents(spark, texts, langs=("en",)):
    """Rows with columns whose names clash with those that the operators use."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], None, "b", None, "a", None) for i, t in enumerate(texts)],
                                 DOCUMENTS)


@pytest.fixture()
def scratch_tables(spark):
    return ScratchTables(spark, "test")


# MinHash groups

def brute_groups(texts, size=3, percent=85):
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}


def edited(rng, base, edits):
    copy = list(base)
    for _ in range(edits):
        copy[rng.randrange(len(copy))] = f"n{rng.randrange(10 ** 6)}"
    return " ".join(copy)


def test_minhash_groups_equal_all_pairs(spark, scratch_tables):
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "One", "one two", "a b c", "a b c a b c", "é É", "x" * 9000]
    for length in (8, 30, 200):
        base = [f"w{rng.randrange(500)}" for _ in range(length)]
        texts += [edited(rng, base, rng.randrange(1 + length // 15)) for _ in range(40)]
        texts += [" ".join(base)] * 5 + [" ".join(base[: length - 1])]
    texts.append(" ".join(f"w{rng.randrange(500)}" for _ in range(20000)))
    got = minhash_dedup.minhash_groups(documents(spark, texts), scratch_tables).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_groups(texts)


def test_texts_unlike_their_centre_are_still_linked(spark, scratch_tables):
    """The first text shares a bucket with two others that are like each other only."""
    base = [f"v{i}" for i in range(100)]
    far = base[:80] + [f"u{i}" for i in range(20)]
    texts = [" ".join(base), " ".join(far), " ".join([*far, "end"])]
    assert brute_groups(texts)[2][1] == 1
    got = minhash_dedup.minhash_groups(documents(spark, texts), scratch_tables).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_groups(texts)


def test_minhash_groups_of_an_empty_table(spark, scratch_tables):
    assert minhash_dedup.minhash_groups(documents(spark, []), scratch_tables).count() == 0


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    for size in (7, 40, 400):
        shared = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        extra = rng.integers(0, 1 << 63, (2, 300, size // 5 + 1), dtype=np.uint64) * np.uint64(2)
        one, other = ([np.unique(np.concatenate([shared, e])) for e in side] for side in extra)
        same = (minhash_dedup.bin_minima(one) == minhash_dedup.bin_minima(other)).mean()
        assert abs(same - size / (size + 2 * (size // 5 + 1))) < 0.06


def test_frequent_keys_join_like_others(spark):
    rows = spark.createDataFrame([(i, 1 if i % 3 else i) for i in range(3000)], "id long, key long")
    values = rows.groupBy("key").agg(F.count("*").alias("times"), F.min("id").alias("first")).filter("key % 2 = 1")
    got = skew.add_by_key(rows, values, "key", 3000).collect()
    assert len(got) == 3000
    assert all(r["first"] == (None if r.key % 2 == 0 else 1 if r.key == 1 else r.key) for r in got)


def test_tiles_hold_a_bounded_number_of_documents():
    assert set_tiles.BLOCK_DOCUMENTS ** 2 * 4 * 4 <= 16e6  # one matrix of floats for two blocks


# Phrases

def brute_collocations(rows, min_count, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = [w.decode() for w in re.findall(rb"[^\x20\x09]+", piece)]
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    inside = {(p[0], *p[i:i + k]) for p, a in often.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)
              if 100 * a >= 80 * counts[(p[0], *p[i:i + k])]}
    found = defaultdict(list)
    for (lang, *words), a in often.items():
        if (lang, *words) not in inside:
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k in range(1, len(words)) for l, r in
                                 [(counts[(lang, *words[:k])], counts[(lang, *words[k:])])])
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, total[lang], -score) for lang, phrases in found.items()
                  for rank, (score, a, p, l, r) in enumerate(sorted(phrases)[:top], 1))


def phrase_texts():
    rng = random.Random(8)
    words = ["the", "New", "york", "city", "é", "of", "a", "tax", "zone", "x" * 300, "#1", "日本"]
    texts = [None, "", "  ", ". , ;", "one", "\tNew\t york  CITY hall.of", "a " * 3000]
    for _ in range(120):
        texts.append("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n ", "\x0b"])
                             for _ in range(rng.randrange(1, 120))))
    return texts + [" ".join(rng.choice(words) for _ in range(9000))] + [texts[20]] * 15


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_a_plain_count(spark, scratch_tables, top):
    texts, langs = phrase_texts(), ("en", "en", None, "de")
    got = collocations(documents(spark, texts, langs), scratch_tables, 12, top).collect()
    want = brute_collocations([(langs[i % 4], t) for i, t in enumerate(texts)], 12, top)
    assert len(want) >= 3 * min(top, 20)
    assert sorted(map(tuple, got)) == want


def test_chunks_of_repeated_passages_are_shared(spark):
    rng = random.Random(2)
    passage = " ".join(f"p{i}" for i in range(400))
    texts = [f"n{rng.randrange(10 ** 9)} {passage} n{rng.randrange(10 ** 9)}" for _ in range(50)]
    chunks = chunk_dictionary(documents(spark, texts)).agg(F.count("*"), F.sum(F.col("own") * F.col("times"))).first()
    assert chunks[1] == 50 * 402
    assert chunks[0] < 50 * 5


def test_collocations_of_an_empty_table(spark, scratch_tables):
    assert collocations(documents(spark, []), scratch_tables).count() == 0


# Hard negatives

VECTORS = "vec_id long, label int, embedding array<float>, code string, point string, cell string"


def brute_negatives(rows, every, positives, negatives_):
    usable = {i: (label, np.floor(256 * np.array(v, dtype=np.float64)).astype(int)) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for anchor in (i for i in usable if i % every == 0):
        label, own = usable[anchor]
        order = sorted((-int(own @ v), i) for i, (_, v) in usable.items() if i != anchor)
        for minus, positive in [x for x in order if usable[x[1]][0] == label][:positives]:
            fit = [(i, -s) for s, i in order if usable[i][0] != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            out += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(fit[:negatives_], 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [5, 64, 70])
def test_hard_negatives_equal_a_full_comparison(spark, scratch_tables, monkeypatch, width):
    monkeypatch.setattr(negatives, "_ANCHORS", 7)
    monkeypatch.setattr(negatives, "_POINTS", 50)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(4, width))
    vectors = (centres[rng.integers(0, 4, 500)] + rng.normal(size=(500, width)) * 0.7).round(2).tolist()
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(vectors)]
    rows[3], rows[10], rows[20] = (3, None, vectors[3]), (10, 1, None), (20, 1, [float("nan")] + vectors[20][1:])
    rows[30], rows[31] = (30, 2, [None] + vectors[30][1:]), (31, 2, [float("inf")] + vectors[31][1:])
    rows[41], rows[42] = (41, 1, vectors[40]), (42, 2, vectors[40])  # repeated vectors tie
    rows[50], rows[60] = (50, 0, [0.0] * width), (60, 9, vectors[60])  # no direction; a label of its own
    table = spark.createDataFrame([(*r, "c", None, "x") for r in rows], VECTORS)
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, scratch_tables)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows, 10, 5, 10)


def test_scores_stay_within_their_intervals():
    rng = np.random.default_rng(6)
    points = np.floor(256 * rng.normal(size=(300, 64)) * rng.random((300, 1)))
    turn = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    least, most = negatives.AnchorBits(points @ turn).intervals(slice(0, 300), *negatives.sign_codes(points @ turn))
    scores = points @ points.T
    assert (least <= scores).all() and (scores <= most).all()
    assert ((most - least) < 2 * np.outer(*[np.linalg.norm(points, axis=1)] * 2)).mean() > 0.95


def test_hard_negatives_of_an_empty_table(spark, scratch_tables):
    table = spark.createDataFrame([], VECTORS)
    assert negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, scratch_tables).count() == 0
