"""Similarity join, hard negatives and ranked search against brute force.  All rows are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from melodia.llm import best, hard_negatives, jobs, ranked_search, shingle_join

ODD = [None, "", " \t\n", "one", "One", "a b c d", "A B c d", "x " * 3000, "é »a« Ü ü", "日本語 テスト", "don't stop"]


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def shingle_sets(rows, size=5):
    out = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        out[i] = {" ".join(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    return out


def groups(sets, percent=80):
    group = {i: i for i in sets}
    for i, x in sets.items():
        for j, y in sets.items():
            if j < i and x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {(i, len(x), group[i]) for i, x in sets.items()}


@pytest.mark.parametrize("cell", [shingle_join.CELL, 900])  # whole buckets, split buckets
def test_similar_groups(spark, cell):
    rnd = random.Random(5)
    word = lambda: f"w{rnd.randrange(3000)}"
    shared = [word() for _ in range(60)]
    texts = list(ODD)
    for _ in range(12):  # chains of copies with more and more changes, most with a common passage
        words = [word() for _ in range(rnd.choice([6, 40, 300]))] + shared * rnd.randrange(2)
        for _ in range(12):
            texts.append(" ".join(words))
            words = [word() if rnd.random() < 0.012 else w for w in words]
    rows = list(enumerate(texts))
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows + rows[:5] + [(None, "one")], "doc_id long, text string").withColumn("component_id", F.lit("x"))
    got = [tuple(r) for r in shingle_join.similar_groups(docs, cell=cell).collect()]
    assert len(got) == len(rows) + 6
    assert set(got) == groups(shingle_sets(rows)) | {(None, 1, None)}


def test_tree_prunes_only_dissimilar_sets():
    rnd = np.random.default_rng(3)
    pool = rnd.integers(0, 2**63, 400).astype(np.uint64)
    sets = [np.unique(rnd.choice(pool, rnd.integers(300, 390), replace=False)) for _ in range(90)]
    maps = shingle_join._same_width([shingle_join.bitmap(s) for s in sets])
    tree = shingle_join.SignatureTree(np.array(list(map(len, sets))), maps, 80, sets)
    assert len(tree.join()) < len(sets)
    expected = groups({i: set(s.tolist()) for i, s in enumerate(sets)})
    same = {(i, j) for i, _, g in expected for j, _, h in expected if g == h}
    assert same == {(i, j) for i, g in enumerate(tree.groups) for j, h in enumerate(tree.groups) if g == h}


def test_similar_groups_of_nothing(spark):
    assert shingle_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3)):
        points = np.array(np.meshgrid(*[range(1 << bits)] * dims)).reshape(dims, -1)
        order = sorted(range(points.shape[1]), key=hard_negatives.hilbert_keys(points, bits).__getitem__)
        assert (np.abs(np.diff(points[:, order], axis=1)).sum(0) == 1).all()


def negatives(rows):
    ok = [(i, n, [math.floor(256 * x) for x in v]) for i, n, v in rows
          if None not in (i, n, v) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for i, label, v in ok:
        if i % 5:
            continue
        for s, p in sorted((-score(v, w), j) for j, n, w in ok if n == label and j != i)[:5]:
            far = sorted((-t, j) for j, n, w in ok if n != label and 30 * -s <= 100 * (t := score(v, w)) <= 90 * -s)[:10]
            out |= {(i, p, k + 1, j, -s, -t) for k, (t, j) in enumerate(far)}
    return out


@pytest.mark.parametrize("parts", [{}, {"BLOCK": 16, "ANCHORS": 9}])
def test_hard_negatives(spark, monkeypatch, parts):
    for name, value in parts.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rnd = random.Random(1)
    rows = [(i, rnd.randrange(4), [rnd.gauss(0, 0.2) for _ in range(6)]) for i in range(200)]
    rows += [(i, rnd.randrange(4), rows[7][2]) for i in range(200, 260)]  # equal vectors
    rows += [(300, None, [0.1]), (305, 1, None), (310, 1, [0.1, None]), (315, 1, [math.nan]), (320, 1, [math.inf]), (325, 2, []), (330, 1, [0.5]), (None, 1, [0.5])]
    table = spark.createDataFrame(rows + rows[:9], "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("x"))
    expected = negatives([tuple(r)[:3] for r in table.distinct().collect()])
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 5 == 0).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def ranking(docs, items, k=10):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    docs = [(i, Counter(w), len(w)) for i, t in docs if (w := terms(t))]
    total, df = sum(n for *_, n in docs), Counter(t for _, c, _ in docs for t in c)
    out = set()
    for i, text in items:
        found = []
        for d, c, n in docs:
            m = 25 + 75 * n * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            found += [(-score, d)] if score else []
        out |= {(i, r + 1, d, -s) for r, (s, d) in enumerate(sorted(found)[:k])}
    return out


@pytest.mark.parametrize("chars", [ranked_search.QUERY_CHARS, 300])
def test_ranked_search(spark, chars):
    rnd = random.Random(2)
    text = lambda n: " ".join(f"w{min(rnd.randrange(1, 60), rnd.randrange(1, 60))}" for _ in range(n))
    docs = list(enumerate([*ODD, *(text(rnd.randrange(1, 90)) for _ in range(300)), *["same w3 w58 words"] * 40]))
    items = [(i, text(20)) for i in range(40)] + [(50, "words Same"), (51, None), (52, "."), (53, "日本語 " * 5000), (None, "one")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit(1)).repartition(5)
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string")
    got = [tuple(r) for r in ranked_search.search(frame, asked, query_chars=chars).collect()]
    expected = ranking(docs, items)
    assert len(got) == len(expected) and set(got) == expected
    assert ranked_search.search(frame.limit(0), asked).count() == ranked_search.search(frame, asked.limit(0)).count() == 0


def test_very_large_weights_stay_exact():
    tiles = ranked_search.Tiles([Counter({0: 10**6, 1: 3})], np.array([21_000, 7]))
    assert tiles.scores(1, np.array([0, 0]), np.array([0, 1]), np.array([999_999, 12_345]))[0, 0] == 21 * 10**9 * 999_999 + 21 * 12_345


def test_best_rows_keep_small_ids_of_ties():
    import pyarrow as pa

    kept = best.Best(1, 3)
    for ids in ([5, 6, 9], [1, 2, 3, 4], [0, 7]):
        kept.add(np.full((1, len(ids)), 4), pa.array(ids))
    assert kept.table()["id"].to_pylist() == [0, 1, 2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_on_whole_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{path}/benchmark.parquet").select("item_id", "text").collect()]
    assert {tuple(r) for r in jobs.benchmark_neighbours(spark, path).collect()} == ranking(docs, items)
    assert {tuple(r) for r in jobs.similar_documents(spark, path).collect()} == groups(shingle_sets(docs))
