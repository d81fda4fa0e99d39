"""Streaming jobs over landing folders that receive files in several rounds, with restarts."""

import os
from collections import Counter

from melodia import schema
from melodia.streaming.batches import FAN, BatchLog
from melodia.streaming.ingest import accepted_rows, classify, ingest_counts, quarantined_rows, run_ingest
from melodia.streaming.orphans import orphan_report, run_orphan_tracking
from melodia.streaming.popularity import current_counts, run_song_popularity
from melodia.streaming.sources import stream_files


def land(spark, folder, name, table, rows):
    """New files arrive in ``folder`` itself (``name`` keeps parent tables apart)."""
    df = spark.createDataFrame(rows, schema.struct_type(table)).coalesce(1)
    if folder.endswith("landing"):
        df.write.mode("append").parquet(folder)
    else:
        df.write.parquet(os.path.join(folder, name))


def test_popularity_survives_restart_and_repeats(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    first = [(1, 10, 1), (2, 10, 2), (3, 11, 1), (3, 11, 1), (4, None, 1), (5, 12, None)]
    land(spark, landing, "a", "song_playlist", first)
    run_song_popularity(stream_files(spark, landing, "song_playlist"), out, ck).awaitTermination()
    assert dict(current_counts(spark, out).collect()) == {10: 2, 11: 1, 12: 0}
    # After a restart: repeats of seen ids, a late row with a lower id, new rows.
    second = [(2, 10, 2), (3, 11, 1), (0, 11, 3), (6, 10, 3), (7, 12, 4)]
    land(spark, landing, "b", "song_playlist", second)
    run_song_popularity(stream_files(spark, landing, "song_playlist"), out, ck).awaitTermination()
    expected = Counter()
    for i, s, p in {r[0]: r for r in first + second}.values():
        if s is not None:
            expected[s] += 0 if p is None else 1
    assert dict(current_counts(spark, out).collect()) == dict(expected)


def test_ingest_quarantines_and_drops_exact_repeats(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, landing, "a", "genre", [(1, "Rock"), (1, "Rock"), (2, None), (None, "x")])
    run_ingest(stream_files(spark, landing, "genre"), "genre", out, f"{scratch}/ck").awaitTermination()
    land(spark, landing, "b", "genre", [(1, "Rock"), (3, "Jazz"), (2, None)])
    run_ingest(stream_files(spark, landing, "genre"), "genre", out, f"{scratch}/ck").awaitTermination()
    counts = {r.table_name: (r.accepted, r.quarantined) for r in ingest_counts(spark, out, ["genre"]).collect()}
    assert counts == {"genre": (2, 2)}
    assert sorted(tuple(r) for r in accepted_rows(spark, out, "genre").collect()) == [(1, "Rock"), (3, "Jazz")]
    rules = {(r.id, *r.rules) for r in quarantined_rows(spark, out, "genre").collect()}
    assert rules == {(2, "not_null:genre_name"), (None, "null_id")}


def test_ingest_knows_links_by_their_ids(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    first = [(1, 10, 1), (1, 10, 1), (1, 10, None), (1, None, 10), (1, None, 10), (None, 10, 1), (None, 10, 1), (0, 10, 1)]
    second = [(1, 10, 1), (1, 1, 10), (1, 10, None), (1, None, None), (1, None, 10), (None, 10, 1)]
    for name, rows in (("a", first), ("b", second)):
        land(spark, landing, name, "song_playlist", rows)
        run_ingest(stream_files(spark, landing, "song_playlist"), "song_playlist", out, f"{scratch}/ck").awaitTermination()
    accepted = Counter(tuple(r) for r in accepted_rows(spark, out, "song_playlist").collect())
    assert accepted == Counter({r for r in first + second if r[0] is not None})
    assert [tuple(r)[:3] for r in quarantined_rows(spark, out, "song_playlist").collect()] == [(None, 10, 1)]
    # A digest would be several times as long as the three ids that it stands for.
    links = classify(spark.createDataFrame(first, schema.struct_type("song_playlist")), "song_playlist")
    assert "sha2" not in links._jdf.queryExecution().optimizedPlan().toString()


def test_orphans_clear_when_parents_arrive(spark, scratch):
    landing, parents_dir, out = f"{scratch}/landing", f"{scratch}/parents", f"{scratch}/out"
    land(spark, parents_dir, "songs1", "song", [(1, "s", 1, None, False, b"x", b"x", None, None)])
    land(spark, parents_dir, "lists1", "playlist", [(1, "p", None, b"x")])

    def parents():
        songs = spark.read.schema(schema.struct_type("song")).parquet(f"{parents_dir}/songs*").select("id")
        lists = spark.read.schema(schema.struct_type("playlist")).parquet(f"{parents_dir}/lists*").select("id")
        return songs, lists

    land(spark, landing, "a", "song_playlist", [(1, 1, 1), (2, 2, 1), (3, 1, 9), (4, None, 1)])
    run_orphan_tracking(stream_files(spark, landing, "song_playlist"), parents, out, f"{scratch}/ck").awaitTermination()
    # Song 2 arrives later; entry 5 points at a song that never arrives.
    land(spark, parents_dir, "songs2", "song", [(2, "t", 1, None, False, b"x", b"x", None, None)])
    land(spark, landing, "b", "song_playlist", [(5, 7, 1), (2, 2, 1)])
    run_orphan_tracking(stream_files(spark, landing, "song_playlist"), parents, out, f"{scratch}/ck").awaitTermination()
    songs, lists = parents()
    got = sorted(tuple(r) for r in orphan_report(spark, out, songs, lists).collect())
    assert got == [("song_playlist", "foreign_key:playlist_id", 3), ("song_playlist", "foreign_key:song_id", 5)]


def test_many_batches_are_read_from_few_folders(spark, scratch):
    log = BatchLog(spark, f"{scratch}/log")
    for batch in range(2 * FAN + 3):
        rows = spark.createDataFrame([(batch, batch % 3)], "id long, v long").coalesce(1)
        assert log.write_once(rows, batch)
        assert not log.write_once(rows, batch)
    assert len(log.committed()) == 2 + 3
    assert not log.write_once(rows, 4)  # merged, and still known
    got = sorted(tuple(r) for r in log.read("id long, v long").collect())
    assert got == [(b, b % 3, b) for b in range(2 * FAN + 3)]
    assert [tuple(r) for r in log.latest("id long, v long").collect()] == [(2 * FAN + 2, (2 * FAN + 2) % 3)]
