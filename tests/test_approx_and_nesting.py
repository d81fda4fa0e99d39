"""Sketch-based jobs against exact versions, and nest / flatten round trips."""

import os

import duckdb
import pytest

from melodia import schema
from melodia.catalog import read_catalog
from melodia.plans import nesting


@pytest.fixture(scope="module")
def real(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for t in schema.TABLE_NAMES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return read_catalog(spark, folder), con


def test_nest_album_songs(edge):
    got = {r.album_id: r for r in nesting.nest_album_songs(edge).collect()}
    assert [s.id for s in got[3].songs] == [5, 6, 8]
    assert got[4].songs == []
    assert sum(len(r.songs) for r in got.values()) == 7  # the album-less song appears nowhere


def test_nest_person_library_keeps_link_repeats(spark):
    from tests.conftest import make_catalog

    cat = make_catalog(spark, extra={"person_playlist": [{"id": 7, "person_id": 1, "playlist_id": 1},
                                                         {"id": 8, "person_id": 1, "playlist_id": 99}]})
    got = {r.person_id: r for r in nesting.nest_person_library(cat).collect()}
    assert [p.id for p in got[1].playlists] == [1, 1, 2, 5]
    assert [a.id for a in got[1].albums] == [1]
    assert got[2].albums == [] and got[5].playlists == []


def test_nest_song_credits(edge):
    got = {r.song_id: r for r in nesting.nest_song_credits(edge).collect()}
    assert [(a.id, a.artist_name) for a in got[1].artists] == [(1, "Ann"), (3, "Bob")]
    assert got[7].artists == [] and got[7].genre is None and got[7].album is None
    assert got[5].genre.genre_name == "Транс" and got[5].album.album_name == "C"


def bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_flatten_albums_round_trip(spark):
    from tests.conftest import make_catalog

    # A repeated credit under a new link id and a credit with no artist.
    cat = make_catalog(spark, extra={"song_artist": [{"id": 9, "song_id": 1, "artist_id": 1},
                                                     {"id": 10, "song_id": 2, "artist_id": None}]})
    tables = nesting.flatten_nested_albums(nesting.nest_albums_with_credits(cat))
    expected = cat.raw("song_artist").join(
        cat.raw("song").where("album_id IS NOT NULL").selectExpr("id AS song_id"), "song_id", "left_semi"
    )
    assert bag(tables["song_artist"], ["id", "song_id", "artist_id"]) == bag(expected, ["id", "song_id", "artist_id"])
    assert bag(tables["song"], schema.column_names("song")) == bag(
        cat.raw("song").where("album_id IS NOT NULL"), schema.column_names("song"))
    assert tables["album"].count() == 4
    assert sorted(tuple(r) for r in tables["album_artist"].select("album_id", "artist_id").collect()) == [
        (1, 1), (1, 2), (1, 3), (2, 2), (3, 1), (3, 2), (3, 3)]


def test_flatten_persons_round_trip(edge):
    tables = nesting.flatten_nested_persons(nesting.nest_persons_with_playlists(edge))
    assert bag(tables["person_playlist"], ["id", "person_id", "playlist_id"]) == bag(
        edge.raw("person_playlist"), ["id", "person_id", "playlist_id"])
    assert tables["playlist"].count() == 5  # playlist 5 has two owners and is written once
    assert bag(tables["song_playlist"], ["id", "song_id", "playlist_id"]) == bag(
        edge.raw("song_playlist"), ["id", "song_id", "playlist_id"])
    assert bag(tables["person_album"], ["id", "person_id", "album_id"]) == bag(
        edge.raw("person_album"), ["id", "person_id", "album_id"])


def test_nest_related_every_relationship(spark, edge):
    from melodia import schema as S

    for rel in S.RELATIONSHIPS:
        rows = {r.id: r[rel.name] for r in nesting.nest_related(edge, rel.table, rel.name).collect()}
        assert set(rows) == {r.id for r in edge.raw(rel.table).select("id").collect()}, rel.name
    person_lists = {r.id: [p.id for p in r.playlists] for r in nesting.nest_related(edge, "person", "playlists").collect()}
    assert person_lists == {1: [1, 2, 5], 2: [3], 3: [5], 4: [4], 5: []}
    playlist_songs = {r.id: [s.id for s in r.songs] for r in nesting.nest_related(edge, "playlist", "songs").collect()}
    assert playlist_songs[5] == [1, 1, 3, 5] and playlist_songs[4] == []
    genre_songs = {r.id: [s.id for s in r.songs] for r in nesting.nest_related(edge, "genre", "songs").collect()}
    assert genre_songs == {1: [1, 3, 4], 2: [5], 3: [2, 6, 8], 4: []}
    song_genre = {r.id: r.genre for r in nesting.nest_related(edge, "song", "genre").collect()}
    assert song_genre[7] is None and song_genre[5].genre_name == "Транс"
    artist_albums = {r.id: [a.id for a in r.albums] for r in nesting.nest_related(edge, "artist", "albums").collect()}
    assert artist_albums == {1: [1, 3], 2: [2, 3], 3: [2], 4: []}
