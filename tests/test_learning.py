"""Learned jobs: hold-out accuracy, the segment law, and recommendation properties."""

import os
import random

import pytest
from pyspark.sql import functions as F

from melodia.catalog import read_catalog
from melodia.plans import learning as L
from melodia.plans.analytics import listener_genre_profile


@pytest.fixture(scope="module")
def cat(spark, data_root):
    return read_catalog(spark, os.path.join(data_root, "sf0.01"))


def test_genre_prediction_beats_majority_by_ten_points(cat):
    model, majority = L.holdout_accuracy(cat, fraction=0.2)
    assert model >= majority + 0.10


def test_genre_prediction_covers_unlabelled_songs(cat):
    got = L.predict_song_genre(cat).collect()
    targets = {r.song_id for r in L.unlabelled_songs(cat).collect()}
    genres = {r.id for r in cat.ids("genre").collect()}
    assert {r.song_id for r in got} == targets and len(got) == len(targets)
    assert all(r.predicted_genre_id in genres and 0.0 <= r.confidence <= 1.0 for r in got)


def test_segments_are_a_fixed_point(cat):
    k = 8
    seg = {r.person_id: r.segment for r in L.listener_segments(cat, k=k).collect()}
    profiles = listener_genre_profile(cat).collect()
    genres = sorted({r.genre_id for r in profiles})
    vec = {}
    for r in profiles:
        vec.setdefault(r.person_id, [0.0] * len(genres))[genres.index(r.genre_id)] = r.share
    assert set(seg) == set(vec) and len(set(seg.values())) <= k
    centres = {}
    for p, s in seg.items():
        centres.setdefault(s, []).append(vec[p])
    centres = {s: [sum(col) / len(rows) for col in zip(*rows)] for s, rows in centres.items()}

    def d(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    for p, s in seg.items():
        own = d(vec[p], centres[s])
        assert all(own <= d(vec[p], c) + 1e-9 for c in centres.values())


def taste_feedback(spark):
    # Made-up listening data: two taste groups, each with its own 40 songs, plus a
    # popular song everyone has; each person has 12 songs of their group.
    rnd = random.Random(3)
    rows = []
    for person in range(1, 201):
        group = 0 if person <= 100 else 1
        songs = rnd.sample(range(1 + 40 * group, 41 + 40 * group), 12) + [999]
        rows += [(person, s, 1.0) for s in songs]
    return spark.createDataFrame(rows, "person_id bigint, song_id bigint, plays float")


def test_recommendations_structure_and_quality(spark):
    feedback = taste_feedback(spark)
    held = F.pmod(F.xxhash64("person_id", "song_id"), F.lit(10)) == 0
    train, test = feedback.where(~held), feedback.where(held)
    recs = L.recommend_songs(None, k=10, feedback=train).collect()
    seen = {(r.person_id, r.song_id) for r in train.collect()}
    by_person = {}
    for r in recs:
        by_person.setdefault(r.person_id, []).append(r)
    for rows in by_person.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, 11))
        assert len({r.song_id for r in rows}) == 10
        assert all((r.person_id, r.song_id) not in seen for r in rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    truth = {(r.person_id, r.song_id) for r in test.collect()}
    persons = {p for p, _ in truth}
    hits = sum(any((p, r.song_id) in truth for r in by_person.get(p, [])) for p in persons)
    popular = [r.song_id for r in train.groupBy("song_id").count().orderBy(F.desc("count"), "song_id").collect()]
    pop_hits = 0
    for p in persons:
        unseen = [s for s in popular if (p, s) not in seen][:10]
        pop_hits += any((p, s) in truth for s in unseen)
    assert hits > pop_hits


def test_top_k_per_group_is_exact(spark):
    rows = [(g, i, float((i * 37) % 101)) for g in range(3) for i in range(500 if g == 0 else 20)]
    df = spark.createDataFrame(rows, "g int, i int, s double")
    got = {(r.g, r.i) for r in L.top_k_per_group(df, "g", [F.desc("s"), F.asc("i")], 5, buckets=7).collect()}
    exp = set()
    for g in range(3):
        mine = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        exp |= {(r[0], r[1]) for r in mine}
    assert got == exp
