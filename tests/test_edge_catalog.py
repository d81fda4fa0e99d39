"""Golden results on the small edge-case catalog built in conftest."""

import pytest

from melodia.plans import analytics as A

S = 1_000_000


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_artists_below_song_count_merges_namesakes(edge):
    assert rows(A.artists_below_song_count(edge, max_songs=3)) == [("Ann", 2)]
    assert rows(A.artists_below_song_count(edge, max_songs=7)) == [("Ann", 2), ("Bob", 6)]


def test_longest_favourite_genres_null_group_first(edge):
    assert rows(A.longest_favourite_genres(edge)) == [
        (None, None), ("Мелодичный дэт-метал", 360 * S), ("Rock", 280_500_000)
    ]
    assert rows(A.longest_favourite_genres(edge, k=1)) == [(None, None)]


def test_large_albums_after_strict_bounds(edge):
    assert [r.album_name for r in A.large_albums_after(edge, more_than=1).collect()] == ["C"]
    assert sorted(r.album_name for r in A.large_albums_after(edge, after="2000-01-01", more_than=-1).collect()) == [
        "A", "B", "C", "Empty"
    ]


def test_search_songs_substring_and_credit(edge):
    assert sorted(rows(A.search_songs(edge)), key=repr) == sorted(
        [("Hands", "a GLOVE"), ("Love Me", None)], key=repr
    )


def test_listeners_by_contact_case_sensitive(edge):
    assert rows(A.listeners_by_contact(edge)) == [("Сергей Иванов", "a@example.org", "+7001")]


def test_top_artist_in_genre_any_song_qualifies(edge):
    assert rows(A.top_artist_in_genre(edge)) == [("Ann",)]
    assert sorted(rows(A.top_artist_in_genre(edge, k=2))) == [("Ann",), ("Bob",)]


def test_top_song_from_year_pool_before_filter(edge):
    assert rows(A.top_song_from_year(edge)) == [("Love Me",)]
    # Songs 1 and 3 tie with three entries; the lower id (Love Me, 2009) leads the pool.
    # With a pool of one, the 2010 filter runs on that pool alone: empty.
    assert rows(A.top_song_from_year(edge, pool=1, album_year=2010)) == []
    assert rows(A.top_song_from_year(edge, pool=2, album_year=2010)) == [("Echo",)]


def test_playlist_stats_mean_of_means(edge):
    assert rows(A.playlist_stats_by_name(edge)) == [
        ("СЕРГЕЙ Пустов", 1, None), ("Сергей Иванов", 4, 9_617_812_500)
    ]


def test_song_popularity_rank_gaps(edge):
    assert sorted(rows(A.song_popularity_rank(edge)), key=lambda r: (r[2], r[0])) == [
        ("Echo", 4, 1), ("Love Me", 3, 2), ("Marathon", 2, 3),
        ("Hands", 1, 4), ("Lovely Orphan", 1, 4), ("Storm", 1, 4),
    ]


@pytest.mark.parametrize(
    "kwargs, expected",
    [
        ({}, [("Сергей Иванов", 3, 28283 * S), ("Петров Сергей", 1, 13961 * S), ("Сергей Иванов", 1, 361 * S)]),
        ({"wrap_24h": False},
         [("Сергей Иванов", 3, 201083 * S), ("Петров Сергей", 1, 100361 * S), ("Сергей Иванов", 1, 361 * S)]),
        ({"genre_match": "song_genre"},
         [("Петров Сергей", 1, 50361 * S), ("Сергей Иванов", 3, 15083 * S), ("Сергей Иванов", 1, 361 * S)]),
    ],
)
def test_long_song_totals(edge, kwargs, expected):
    assert rows(A.long_song_totals(edge, **kwargs)) == expected


def test_album_size_rank_per_song_and_per_album(edge):
    assert sorted(rows(A.album_size_rank(edge))) == sorted(
        [("C", 3, 1)] * 3 + [("A", 2, 4)] * 2 + [("B", 2, 4)] * 2
    )
    assert sorted(rows(A.album_size_rank_per_album(edge))) == [("A", 2, 2), ("B", 2, 2), ("C", 3, 1)]


def test_repeated_rows_count_once(spark):
    from tests.conftest import edge_rows, make_catalog

    base = edge_rows()
    # Exact copies of an entry and of a song: results must not change.
    cat = make_catalog(spark, extra={"song_playlist": [base["song_playlist"][0]], "song": [base["song"][2]]})
    assert sorted(rows(A.song_popularity_rank(cat)), key=lambda r: (r[2], r[0]))[:2] == [
        ("Echo", 4, 1), ("Love Me", 3, 2)
    ]
    assert sorted(rows(A.album_size_rank_per_album(cat))) == [("A", 2, 2), ("B", 2, 2), ("C", 3, 1)]


def test_genre_duration_stats(edge):
    got = {r.genre_id: r for r in A.genre_duration_stats(edge).collect()}
    assert got[1].songs == 3 and got[1].min_duration_us == 200 * S and got[1].max_duration_us == 361 * S
    assert got[1].mean_duration_us == 307_333_333  # (200 + 361 + 361) / 3 s, rounded half up
    assert got[None].songs == 1 and got[None].genre_name is None
    assert 4 not in got


def test_playlist_size_histogram_includes_empty(edge):
    assert sorted(rows(A.playlist_size_histogram(edge))) == [(0, 1), (2, 1), (3, 2), (4, 1)]


def test_listener_genre_profile_shares_sum_to_one(edge):
    got = A.listener_genre_profile(edge).collect()
    by_person = {}
    for r in got:
        by_person.setdefault(r.person_id, 0.0)
        by_person[r.person_id] += r.share
    assert all(abs(v - 1.0) < 1e-9 for v in by_person.values())
    # Person 1 owns playlists 1, 2 and 5: Rock entries 1, 3, 4 (pl 1), 3, 1, 1 (pl 5).
    p1 = {r.genre_id: r.entries for r in got if r.person_id == 1}
    assert p1 == {1: 6, 2: 2, 3: 1}


def test_favourite_album_popularity(edge):
    assert sorted(rows(A.favourite_album_popularity(edge))) == [(1, "A", 1, 1), (3, "C", 1, 1)]


def test_duplicate_genre_names(spark):
    from tests.conftest import edge_rows, make_catalog

    cat = make_catalog(spark, extra={"genre": [{"id": 9, "genre_name": " rock "}, {"id": 10, "genre_name": "ТРАНС"}]})
    assert sorted(rows(A.duplicate_genre_names(cat))) == [("rock", [1, 9], 2), ("транс", [2, 10], 2)]
