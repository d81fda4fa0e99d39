"""Planted faults and referential changes on the edge-case catalog, under both profiles."""

import pytest
from pyspark.sql import functions as F

from melodia import catalog, schema
from melodia.plans import integrity as I
from melodia.plans import mutations as M
from tests.conftest import edge_rows, make_catalog


def findings(df):
    return sorted(tuple(r) for r in df.collect())


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "id bigint")


def test_clean_catalog_has_no_findings(edge):
    for profile in ("migration", "ddl"):
        assert findings(I.integrity_report(edge, profile)) == []


def test_not_null(spark):
    rows = edge_rows()
    rows["song"][0]["song_name"] = None
    cat = make_catalog(spark, rows)
    assert findings(I.audit_not_null(cat)) == [("song", "not_null:song_name", 1)]


def test_primary_keys(spark):
    cat = make_catalog(spark, extra={"genre": [{"id": 4, "genre_name": "Again"}], "album": [{"id": None}]})
    assert findings(I.audit_primary_keys(cat)) == [("album", "null_id", None), ("genre", "repeated_id", 4)]


def test_unique_by_profile(spark):
    # A made-up second person reusing person 1's email.
    cat = make_catalog(spark, extra={"person": [{"id": 6, "phone_number": "+7999", "email": "a@example.org"}]})
    assert findings(I.audit_unique(cat, "migration")) == [("person", "unique:email", 1), ("person", "unique:email", 6)]
    assert findings(I.audit_unique(cat, "ddl")) == []
    pair = make_catalog(spark, extra={"person": [{"id": 6, "phone_number": "+7001", "email": "a@example.org"}]})
    assert findings(I.audit_unique(pair, "ddl")) == [
        ("person", "unique:phone_number,email", 1), ("person", "unique:phone_number,email", 6)
    ]


def test_exact_copy_is_not_a_contact_conflict(spark):
    rows = edge_rows()
    cat = make_catalog(spark, extra={"person": [rows["person"][0]]})
    assert findings(I.audit_unique(cat, "migration")) == []
    assert findings(I.audit_primary_keys(cat)) == [("person", "repeated_id", 1)]


def test_checks(spark):
    rows = edge_rows()
    rows["artist"][0]["number_of_auditions"] = 0
    rows["artist"][1]["number_of_auditions"] = None
    assert findings(I.audit_checks(make_catalog(spark, rows))) == [("artist", "check:number_of_auditions", 1)]


def test_foreign_keys_allow_null(spark):
    cat = make_catalog(spark, extra={"song_playlist": [{"id": 13, "song_id": 99, "playlist_id": 1},
                                                       {"id": 14, "song_id": None, "playlist_id": 1}]})
    assert findings(I.audit_foreign_keys(cat)) == [("song_playlist", "foreign_key:song_id", 13)]
    summary = findings(I.integrity_summary(cat))
    assert summary == [("song_playlist", "foreign_key:song_id", 1)]


def removed(change):
    return sorted(tuple(r) for r in change.changes.collect())


def test_delete_artist_cascades_to_credits(spark, edge):
    change = M.delete_artists_cascade(edge, ids(spark, 3))
    assert removed(change) == [("album_artist", 3, "deleted"), ("artist", 3, "deleted"),
                               ("song_artist", 2, "deleted"), ("song_artist", 7, "deleted")]
    assert change.catalog.raw("song").count() == 8


def test_delete_album_blocked_under_migration(spark, edge):
    change = M.delete_albums_cascade(edge, ids(spark, 2), "migration")
    assert change.blocked
    assert findings(change.blockers) == [("song", "album_id", 3), ("song", "album_id", 4)]


def test_delete_album_cascades_under_ddl(spark, edge):
    change = M.delete_albums_cascade(edge, ids(spark, 2), "ddl")
    got = removed(change)
    counts = {}
    for t, _, _ in got:
        counts[t] = counts.get(t, 0) + 1
    assert counts == {"album": 1, "song": 2, "song_playlist": 4, "song_artist": 2, "album_artist": 2}


def test_delete_genre_sets_null_under_ddl(spark, edge):
    blocked = M.delete_genres_set_null(edge, ids(spark, 1), "migration")
    assert blocked.blocked and findings(blocked.blockers) == [
        ("song", "genre_id", 1), ("song", "genre_id", 3), ("song", "genre_id", 4)]
    change = M.delete_genres_set_null(edge, ids(spark, 1), "ddl")
    assert removed(change) == [("genre", 1, "deleted"), ("song", 1, "set_null"),
                               ("song", 3, "set_null"), ("song", 4, "set_null")]
    songs = {r.id: r.genre_id for r in change.catalog.raw("song").collect()}
    assert songs[1] is None and songs[3] is None and songs[2] == 3 and len(songs) == 8


def test_delete_person(spark, edge):
    blocked = M.delete_persons_cascade(edge, ids(spark, 1), "migration")
    assert blocked.blocked and len(findings(blocked.blockers)) == 3
    change = M.delete_persons_cascade(edge, ids(spark, 1), "ddl")
    counts = {}
    for t, _, _ in removed(change):
        counts[t] = counts.get(t, 0) + 1
    assert counts == {"person": 1, "person_playlist": 3, "person_album": 1}
    assert change.catalog.raw("playlist").count() == 5


def mapping(spark, old, new):
    return spark.createDataFrame([(old, new)], "old_id bigint, new_id bigint")


def test_rekey_genre(spark, edge):
    assert M.rekey_genres_cascade(edge, mapping(spark, 1, 10), "migration").blocked
    change = M.rekey_genres_cascade(edge, mapping(spark, 1, 10), "ddl")
    assert removed(change) == [("genre", 1, "id", 1, 10), ("song", 1, "genre_id", 1, 10),
                               ("song", 3, "genre_id", 1, 10), ("song", 4, "genre_id", 1, 10)]
    assert M.rekey_genres_cascade(edge, mapping(spark, 1, 2), "ddl").blocked  # id 2 is kept by another genre


def test_rekey_album_blocked_by_links(spark, edge):
    for profile in ("migration", "ddl"):
        change = M.rekey_albums_cascade(edge, mapping(spark, 1, 10), profile)
        assert change.blocked
    ddl = M.rekey_albums_cascade(edge, mapping(spark, 1, 10), "ddl")
    assert findings(ddl.blockers) == [("album_artist", "album_id", 1), ("person_album", "album_id", 1)]


def test_purge_orphan_links(spark):
    cat = make_catalog(spark, extra={"song_playlist": [{"id": 13, "song_id": 99, "playlist_id": 1}],
                                     "album_artist": [{"id": 6, "album_id": 4, "artist_id": 77}]})
    change = M.purge_orphan_links(cat)
    assert removed(change) == [("album_artist", 6, "deleted"), ("song_playlist", 13, "deleted")]


def test_apply_writes_snapshot(spark, edge, scratch):
    from melodia.sources.parquet import read_snapshot

    log = M.delete_artists_cascade(edge, ids(spark, 4)).apply(f"{scratch}/change")
    assert sorted(tuple(r) for r in log.collect()) == [("artist", 4, "deleted")]
    snap = read_snapshot(spark, f"{scratch}/change/catalog")
    assert snap.raw("artist").count() == 3


def test_apply_on_base_writes_only_changed_tables(spark, edge, scratch):
    import os

    from melodia.sources.parquet import read_snapshot, write_catalog

    write_catalog(edge, f"{scratch}/base")
    log = M.delete_artists_cascade(edge, ids(spark, 3)).apply(f"{scratch}/next", base=f"{scratch}/base")
    assert log.count() == 4
    written = sorted(n for n in os.listdir(f"{scratch}/next/catalog") if n.endswith(".parquet"))
    assert written == ["album_artist.parquet", "artist.parquet", "song_artist.parquet"]
    snap = read_snapshot(spark, f"{scratch}/next/catalog")
    assert snap.raw("song").count() == 8 and snap.raw("artist").count() == 3 and snap.raw("song_artist").count() == 6


def test_delete_follows_ids_known_only_from_links(spark):
    cat = make_catalog(spark, extra={"song_artist": [{"id": 90, "song_id": 1, "artist_id": 77}]})
    log = M.delete_artists_cascade(cat, ids(spark, 77)).changes.collect()
    assert [tuple(r) for r in log] == [("song_artist", 90, "deleted")]


def test_blocked_changes_report_their_rows(spark, edge, scratch):
    with pytest.warns(UserWarning, match="blocked"):
        log = M.delete_albums_cascade(edge, ids(spark, 1), "migration").apply(f"{scratch}/c")
    assert log.count() == 0
    assert {r.row_id for r in spark.read.parquet(f"{scratch}/c/blockers.parquet").collect()} == {1, 2}


def test_rekey_rejects_several_new_ids_for_one(spark, edge):
    mapping = spark.createDataFrame([(1, 101), (1, 102)], "old_id bigint, new_id bigint")
    assert M.rekey_genres_cascade(edge, mapping).blocked


def test_audits_take_a_bounded_number_of_rows_at_once(spark, monkeypatch):
    more = {"song_playlist": [{"id": 90 + i // 2, "song_id": 900 + i % 3, "playlist_id": 1} for i in range(20)]}
    whole = {tuple(r) for r in I.integrity_report(make_catalog(spark, extra=more)).collect()}
    monkeypatch.setattr(catalog, "ROWS_AT_ONCE", 4)
    cat = make_catalog(spark, extra=more)
    assert cat.dealt("song_playlist", "song_id").rdd.getNumPartitions() == 32 // 4 + 1
    assert {tuple(r) for r in I.integrity_report(cat).collect()} == whole and len(whole) == 20


def test_people_of_a_large_table_are_dealt_over_tasks(spark):
    people = spark.range(250_000).withColumn("email", F.concat(F.lit("made-up-"), "id"))
    assert catalog.MusicCatalog({"person": people}).dealt("person", "email").rdd.getNumPartitions() == 3


def test_orphan_search_holds_no_child_rows(spark, monkeypatch):
    cat = make_catalog(spark, extra={"song_playlist": [{"id": 90 + i, "song_id": 900, "playlist_id": 1} for i in range(9)]})
    key = next(fk for fk in schema.foreign_keys_from("song_playlist") if fk.column == "song_id")
    few = {r.id for r in I.orphans(cat, key).collect()}
    monkeypatch.setattr(catalog, "ROWS_AT_ONCE", 1)
    found = I.orphans(cat, key)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan.replace("SortAggregate", "")
    assert {r.id for r in found.collect()} == few == few | set(range(90, 99))
