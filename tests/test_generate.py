"""Properties of the generators: ranges, uniqueness, dense ids and layout independence."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from melodia import schema
from melodia.catalog import MusicCatalog
from melodia.plans import generate as G
from melodia.plans.integrity import integrity_report


@pytest.fixture(scope="module")
def small(spark):
    cfg = G.SeedConfig(scale=0.5, seed=7)
    genre = spark.createDataFrame([(i + 1, n) for i, n in enumerate(schema.GENRES)], "id bigint, genre_name string")
    return {k: v.cache() for k, v in G.generate_catalog(spark, cfg, genre).items()}


def test_sizes_and_dense_ids(small):
    assert small["artist"].count() == 20 and small["person"].count() == 500
    for name in ("album", "song", "song_artist", "album_artist", "person_album", "playlist", "song_playlist"):
        ids = sorted(r.id for r in small[name].select("id").collect())
        assert ids == list(range(1, len(ids) + 1)), name


def test_ranges(small):
    owned = G.gen_albums(small["artist"], small["genre"], seed=7)
    per_artist = Counter(r.artist_id for r in owned.select("artist_id").collect())
    assert set(per_artist.values()) <= set(range(5, 11)) and len(per_artist) == 20
    per_album = Counter(r.album_id for r in small["song"].select("album_id").collect())
    assert set(per_album.values()) <= set(range(1, 16))
    albums = small["album"].collect()
    assert all(1900 <= a.drop_date.year <= 2022 and a.drop_date.day <= 28 for a in albums)
    assert all(100 <= len(a.image) <= 149 for a in albums)
    plays = [r.number_of_auditions for r in small["artist"].collect()]
    assert all(1 <= p <= 9_999_999 for p in plays)
    people = small["person"].collect()
    assert all(8 <= len(p.password) <= 29 for p in people)
    for col in ("full_name", "phone_number", "email"):
        assert len({getattr(p, col) for p in people}) == len(people)
    playlists = small["playlist"].collect()
    assert all(2020 <= p.creation_date.year <= 2022 for p in playlists)


def test_podcast_rule_as_written(small):
    songs = small["song"].collect()
    assert len({s.is_podcast for s in songs}) == 1
    for s in songs:
        secs = s.duration_us // 1_000_000
        if s.is_podcast:
            assert 100 <= secs <= 399 and s.genre_id is not None
        else:
            assert 1000 <= secs <= 3999 and s.genre_id is None


def test_corrected_podcasts(spark, small):
    owned = G.gen_albums(small["artist"], small["genre"], seed=3)
    songs = G.gen_songs(owned, small["genre"], seed=3, podcast_mode="corrected").collect()
    assert len({s.is_podcast for s in songs}) == 2
    for s in songs:
        secs = s.duration_us // 1_000_000
        assert (1000 <= secs <= 3999 and s.genre_id is None) if s.is_podcast else (100 <= secs <= 399 and s.genre_id)


def test_links_are_distinct_and_resolve(small):
    cat = MusicCatalog(small)
    assert integrity_report(cat).count() == 0
    fav = Counter(r.person_id for r in small["person_album"].collect())
    assert max(fav.values()) <= 3
    pairs = [(r.playlist_id, r.song_id) for r in small["song_playlist"].collect()]
    assert len(pairs) == len(set(pairs))
    per_list = Counter(p for p, _ in pairs)
    assert set(per_list.values()) <= set(range(1, 10))
    credits = Counter(r.song_id for r in small["song_artist"].collect())
    assert set(credits.values()) <= {1, 2} and len(credits) == small["song"].count()
    first = small["playlist"].join(small["person_playlist"].select(F.col("playlist_id").alias("id"), "person_id"), "id")
    names = Counter(r.person_id for r in first.where("playlist_name = 'favourite songs'").collect())
    assert set(names.values()) == {1} and len(names) == 500


def test_same_rows_on_any_layout(spark):
    people = spark.range(1, 301).select(F.col("id").cast("bigint"))
    albums = spark.range(1, 41).select(F.col("id").cast("bigint"))
    a = G.gen_favourite_albums(people.repartition(1), albums.repartition(1), seed=5).collect()
    b = G.gen_favourite_albums(people.repartition(7), albums.repartition(3), seed=5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_floyd_sample_distinct_and_bounded(spark):
    df = spark.range(0, 500).select(F.col("id").alias("key"))
    out = df.select("key", G.floyd_sample(1, "t", F.lit(9), F.lit(12), "key").alias("s")).collect()
    assert all(len(r.s) == 9 and len(set(r.s)) == 9 and all(0 <= v < 12 for v in r.s) for r in out)
    tiny = df.select(G.floyd_sample(1, "t", F.lit(9), F.lit(3), "key").alias("s")).collect()
    assert all(sorted(r.s) == [0, 1, 2] for r in tiny)
    counts = Counter(v for r in out for v in r.s)
    assert min(counts.values()) > 0.6 * max(counts.values())  # roughly uniform


def test_more_generators_ignore_layout(spark, small):
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    lists = small["playlist"].select("id")
    songs = small["song"].select("id")
    a = G.gen_playlist_songs(lists.repartition(1), songs.repartition(1), seed=9)
    b = G.gen_playlist_songs(lists.repartition(5), songs.repartition(3), seed=9)
    assert rows(a) == rows(b)
    owned = G.gen_albums(small["artist"], small["genre"], seed=9)
    s1 = G.gen_songs(owned.repartition(1), small["genre"].repartition(1), seed=9)
    s2 = G.gen_songs(owned.repartition(6), small["genre"].repartition(2), seed=9)
    assert rows(s1) == rows(s2)
    assert rows(G.gen_persons(spark, 50, seed=9)) == rows(G.gen_persons(spark, 50, seed=9).repartition(4))


@pytest.mark.parametrize("at_once, join", [(10**6, "BroadcastHashJoin"), (5, "ShuffledHashJoin")])
def test_draws_are_never_sent_to_all_tasks(spark, monkeypatch, at_once, join):
    plans, assign = [], G.assign_dense_ids

    def watched(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return assign(df, *args, **options)

    people, albums = (spark.range(1, n).select("id") for n in (10, 3000))
    expected = sorted(map(tuple, G.gen_favourite_albums(people, albums, seed=5).collect()))
    monkeypatch.setattr(G, "assign_dense_ids", watched)
    monkeypatch.setattr(G, "ROWS_AT_ONCE", at_once)
    assert sorted(map(tuple, G.gen_favourite_albums(people, albums, seed=5).collect())) == expected
    assert join in plans[-1] and "BuildRight" in plans[-1] and "BuildLeft" not in plans[-1]
