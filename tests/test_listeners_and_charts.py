"""Charts, release news, the word index, account merging and pseudonyms."""

import datetime as dt
import hashlib
import hmac
import os
import re

import duckdb
import pytest

from melodia import jobs, schema
from melodia.catalog import read_catalog
from melodia.plans import charts, listeners, search_index
from melodia.sources.parquet import read_snapshot
from tests.conftest import links, make_catalog


def as_bag(rows):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def run_sql(folder, sql):
    con = duckdb.connect()
    for t in schema.TABLE_NAMES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("name, sql", [
    ("monthly_song_chart", charts.MONTHLY_SONG_CHART_SQL),
    ("new_releases_for_listeners", charts.NEW_RELEASES_FOR_LISTENERS_SQL),
    ("build_song_search_index", search_index.BUILD_SONG_SEARCH_INDEX_SQL),
    ("merge_duplicate_listeners", listeners.MERGE_DUPLICATE_LISTENERS_SQL),
])
def test_matches_sql(spark, folder, name, sql):
    got = as_bag(getattr(jobs, name)(spark, folder).collect())
    assert got and got == as_bag(run_sql(folder, sql))


def test_merged_catalog_has_nothing_left_to_merge(spark, folder, scratch):
    merged, change = listeners.merge_duplicate_listeners(read_catalog(spark, folder))
    change.apply(scratch, base=folder)
    after = read_snapshot(spark, f"{scratch}/catalog")
    assert listeners.merge_duplicate_listeners(after)[0].isEmpty()
    people = after.raw("person")
    assert people.count() == people.select("id").distinct().count()
    gone = {r.person_id for r in merged.where("person_id != kept_id").collect()}
    for name in ("person_playlist", "person_album"):
        assert after.raw(name).count() == read_catalog(spark, folder).raw(name).count()
        assert not gone & {r[0] for r in after.raw(name).select("person_id").collect()}


def test_pseudonyms(spark, folder, scratch):
    cat = read_catalog(spark, folder)
    got = listeners.pseudonymise_listeners(cat, scratch, "made-up secret")
    assert as_bag(r[1:] for r in got.collect()) == as_bag(run_sql(folder, listeners.PSEUDONYMISE_LISTENERS_SQL))
    expected = {hmac.new(b"made-up secret", str(r.id).encode(), hashlib.sha256).hexdigest() for r in cat.ids("person").collect()}
    assert {r.listener_key for r in got.collect()} == expected
    stored = spark.read.parquet(f"{scratch}/person.parquet")
    assert stored.columns == ["listener_key", "email_domain"]
    links = spark.read.parquet(f"{scratch}/person_album.parquet")
    assert links.columns == ["id", "listener_key", "album_id"]
    assert links.where("listener_key is null").count() == cat.raw("person_album").where("person_id is null").count()


def test_songs_added_count_once_and_only_from_the_newest_album(spark):
    rows = {
        "album": [{"id": 1, "drop_date": dt.date(2001, 1, 1)}, {"id": 2, "drop_date": dt.date(2002, 1, 1)}, {"id": 3}],
        "album_artist": links([(1, 1), (2, 2)], "album_id", "artist_id"),
        "person_album": links([(1, 1), (2, 2), (2, 1)], "person_id", "album_id"),
        "playlist": [{"id": 1}, {"id": 2, "creation_date": dt.date(2001, 6, 1)}, {"id": 3}],
        "person_playlist": links([(1, 1), (2, 1), (2, 2), (3, 3)], "person_id", "playlist_id"),
        "song": [{"id": 1, "album_id": 1}, {"id": 1, "album_id": 1}, {"id": 2, "album_id": 1}, {"id": 3, "album_id": 2},
                 {"id": 4, "album_id": 3}, {"id": 5}],
        # Song 1 is in playlist 1 twice; song 9 does not exist.
        "song_playlist": links([(1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (9, 1), (None, 1), (1, None), (3, 2), (1, 3)],
                               "song_id", "playlist_id"),
    }
    found = charts.newest_release_at_playlist(make_catalog(spark, rows))
    got = {(r.person_id, r.playlist_id, r.album_id, r.songs_added) for r in found.collect()}
    assert got == {(1, 1, 1, 2), (2, 1, 2, 1), (2, 2, 1, 0), (3, 3, None, 0)}
    # Comparing all entries with each other, before most are left out, would shuffle them once more.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[playlist_id#\d+L?, song_id#\d+L?\]", plan)
