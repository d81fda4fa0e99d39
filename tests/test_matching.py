"""Matching misspelt deliveries against the catalog; all names are made up for the test."""

import random

import pytest

from melodia.plans import matching
from tests.conftest import links, make_catalog
from tests.test_discovery import distance

DELIVERY = "record_id long, artist_name string, album_name string"


def without_one(rnd, text):
    at = rnd.randrange(len(text))
    return text[:at] + text[at + 1 :]


@pytest.fixture(scope="module")
def catalog(spark):
    """90 artists of whom three each share a name, with three albums each; every artist has a "Live"."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdeéжз ") for _ in range(9)) + "x"
    names, titles = [word() for _ in range(30)], [word() for _ in range(180)]
    rows = {
        "artist": [{"id": i, "artist_name": names[i % 30]} for i in range(90)],
        "album": [{"id": i, "album_name": "Live" if i < 90 else titles[i - 90]} for i in range(270)],
        "album_artist": links([(i + k, i) for i in range(90) for k in (0, 90, 180)], "album_id", "artist_id"),
    }
    return make_catalog(spark, rows), rows


def delivered(rows, rnd):
    title = {r["id"]: r["album_name"] for r in rows["album"]}
    name = {r["id"]: r["artist_name"] for r in rows["artist"]}
    return [
        (1000 + r["artist_id"], without_one(random.Random(r["artist_id"]), name[r["artist_id"]]).upper(),
         f" {without_one(rnd, title[r['album_id']])}")
        for r in rows["album_artist"]
    ]


def test_finds_the_right_namesake(spark, catalog):
    cat, rows = catalog
    records = delivered(rows, random.Random(7))
    records += [(1, "nobody at all", "Live"), (2, None, "Live"), (3, rows["artist"][0]["artist_name"], None)]
    # Only the title that all artists have: any of the three namesakes may be meant.
    records += [(4, rows["artist"][0]["artist_name"], "Live")]
    found = matching.match_artists(cat, spark.createDataFrame(records * 2, DELIVERY)).collect()
    assert all(0.5 <= r.probability <= 1 for r in found)
    assert sum(r.record_id == 1000 + r.artist_id for r in found) >= 0.95 * len(found)
    assert len({r.record_id for r in found if r.record_id == 1000 + r.artist_id}) >= 0.9 * 90
    assert not {1, 2, 3, 4} & {r.record_id for r in found}


def test_empty_delivery_and_catalog(spark, catalog):
    cat, rows = catalog
    records = spark.createDataFrame(delivered(rows, random.Random(7)), DELIVERY)
    assert matching.match_artists(cat, records.limit(0)).count() == 0
    nothing = cat.replace(album_artist=cat.raw("album_artist").limit(0))
    assert matching.match_artists(nothing, records).count() == 0


def test_near_texts_equal_brute_force(spark):
    rnd = random.Random(1)
    texts = lambda: ["", *("".join(rnd.choice("abé") for _ in range(rnd.randrange(1, 6))) for _ in range(60))]
    long = "ab" * 40
    mine, known = [*texts(), long, long[:-1]], [*texts(), long + "c", long[1:]]
    frame = lambda t: spark.createDataFrame([(x,) for x in t], "name string")
    got = [tuple(r) for r in matching._near(frame(mine), frame(known), "name").collect()]
    want = {(a, b, distance(a, b)) for a in set(mine) for b in set(known) if distance(a, b) <= 1}
    assert len(got) == len(set(got)) and set(got) == want


def test_learned_odds_follow_agreement():
    counts = {(1, 2, 2): 500, (1, 2, 1): 60, (1, 0, 0): 900, (0, 0, 0): 300, (0, 2, 2): 20}
    odds = matching.fit_agreement(counts)
    assert odds[1, 2, 2] > 10 and odds[1, 0, 0] < 0.1 and odds[0, 0, 0] < 0.1
