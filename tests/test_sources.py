"""Text reader, snapshots and batch appends."""

import os

from pyspark.sql import functions as F

from melodia import catalog, schema
from melodia.catalog import read_catalog
from melodia.plans.snapshots import (
    append_catalog_batch,
    create_catalog_schema,
    seed_genres_if_empty,
    write_catalog_batch,
)
from melodia.sources.parquet import read_snapshot, write_catalog
from melodia.sources.parquet import check_declared_types, read_snapshot, write_catalog
from melodia.sources.text import read_name_pool
from tests.conftest import build_table


def test_read_name_pool(spark, scratch):
    path = os.path.join(scratch, "titles.txt")
    # Made-up titles covering quotes, inner quotes, an empty line and a carriage return.
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('"Song A"\n""Deep" Cut"\n\nPlain\r\n"Ёлка  "\n')
    got = [tuple(r) for r in read_name_pool(spark, path).orderBy("line_no").collect()]
    assert got == [(1, "Song A"), (2, 'Deep" Cut'), (3, ""), (4, "Plain\r"), (5, "Ёлка  ")]


def test_snapshot_round_trip_keeps_types(spark, edge, scratch):
    write_catalog(edge, f"{scratch}/snap")
    check_declared_types(spark, f"{scratch}/snap")
    back = read_snapshot(spark, f"{scratch}/snap")
    for t in schema.TABLE_NAMES:
        assert back.raw(t).schema == schema.struct_type(t)
        assert sorted(map(tuple, back.raw(t).collect()), key=repr) == sorted(map(tuple, edge.raw(t).collect()), key=repr)


def test_create_schema_and_seed_genres(spark, scratch):
    cols = create_catalog_schema(spark, f"{scratch}/empty").collect()
    assert len(cols) == sum(len(c) for c in schema.TABLES.values())
    assert {(r.table_name, r.column_name): r.required for r in cols}[("song", "lyrics")] is False
    genre = read_catalog(spark, f"{scratch}/empty", ["genre"]).raw("genre")
    seeded = seed_genres_if_empty(genre).collect()
    assert [r.genre_name for r in seeded][:2] == list(schema.GENRES[:2]) and seeded[0].id == 1
    again = seed_genres_if_empty(build_table(spark, "genre", [{"id": 5, "genre_name": "Rock"}])).collect()
    assert [tuple(r) for r in again] == [(5, "Rock")]


def test_append_batch_accepts_and_rejects(spark, edge):
    batch = {
        "playlist": build_table(spark, "playlist", [{"id": -1, "playlist_name": "new"}]),
        "person_playlist": build_table(spark, "person_playlist", [{"id": -1, "person_id": 5, "playlist_id": -1}]),
        "song_playlist": build_table(spark, "song_playlist", [{"id": -1, "song_id": 2, "playlist_id": -1},
                                                              {"id": -2, "song_id": 6, "playlist_id": -1}]),
    }
    merged, findings = append_catalog_batch(edge, batch)
    assert merged is not None and findings.count() == 0
    assert merged.raw("playlist").where("playlist_name = 'new'").first().id == 6
    links = sorted(tuple(r) for r in merged.raw("song_playlist").where("id > 12").collect())
    assert links == [(13, 2, 6), (14, 6, 6)]
    bad = dict(batch)
    bad["song_playlist"] = build_table(spark, "song_playlist", [{"id": -1, "song_id": 99, "playlist_id": -1}])
    merged, findings = append_catalog_batch(edge, bad)
    assert merged is None
    assert [tuple(r) for r in findings.collect()] == [("song_playlist", "foreign_key:song_id", 13)]


def test_large_batch_is_appended_in_tasks_of_bounded_size(spark, edge, monkeypatch):
    monkeypatch.setattr(catalog, "ROWS_AT_ONCE", 100)
    ids = spark.range(1, 1001).select((-F.col("id")).alias("id"))
    made_up = build_table(spark, "playlist", [{"id": 0}]).drop("id")
    batch = {
        "playlist": ids.crossJoin(made_up),
        "song_playlist": ids.select("id", F.lit(2).cast("bigint").alias("song_id"), F.col("id").alias("playlist_id")),
    }
    merged, findings = append_catalog_batch(edge, batch)
    assert merged is not None and findings.count() == 0
    new = merged.raw("song_playlist").where("id > 12")
    assert new.where("playlist_id - 5 = id - 12").count() == 1000
    assert max(r["count"] for r in new.groupBy(F.input_file_name()).count().collect()) <= 100
    batch["song_playlist"] = batch["song_playlist"].withColumn("playlist_id", F.col("playlist_id") - 1)  # no playlist -1001
    merged, findings = append_catalog_batch(edge, batch)
    assert merged is None
    assert [tuple(r) for r in findings.collect()] == [("song_playlist", "foreign_key:playlist_id", 1012)]


def test_append_batch_is_stored_or_writes_nothing(spark, edge, scratch):
    write_catalog(edge, f"{scratch}/base")
    batch = {
        "playlist": build_table(spark, "playlist", [{"id": -1, "playlist_name": "new"}]),
        "person_playlist": build_table(spark, "person_playlist", [{"id": -1, "person_id": 5, "playlist_id": -7}]),
    }
    none, findings = write_catalog_batch(edge, batch, f"{scratch}/bad", f"{scratch}/base")  # no playlist -7
    assert none is None and [r.rule for r in findings.collect()] == ["foreign_key:playlist_id"]
    assert not os.path.exists(f"{scratch}/bad")
    batch["person_playlist"] = build_table(spark, "person_playlist", [{"id": -1, "person_id": 5, "playlist_id": -1}])
    write_catalog_batch(edge, batch, f"{scratch}/good", f"{scratch}/base")
    stored = read_snapshot(spark, f"{scratch}/good")
    assert stored.raw("person_playlist").where("playlist_id = 6").first().person_id == 5
    assert stored.raw("song").count() == edge.raw("song").count()


def test_read_name_pool_keeps_file_order_across_splits(spark, scratch):
    path = os.path.join(scratch, "many.txt")
    # Made-up titles, one per line, numbered so the order can be checked.
    with open(path, "w", encoding="utf-8", newline="") as f:
        for i in range(1, 20001):
            f.write(f'"title {i:05d}"\n')
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_name_pool(spark, path)
        rows = df.orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.line_no for r in rows] == list(range(1, 20001))
    assert [r.title for r in rows] == [f"title {i:05d}" for i in range(1, 20001)]


def test_drop_only_what_this_run_created(spark, edge, scratch):
    import pytest

    from melodia.plans.snapshots import drop_catalog_schema, register_catalog_tables

    register_catalog_tables(edge, "catalog_case_db", f"{scratch}/db")
    steps = [tuple(r) for r in drop_catalog_schema(spark, "catalog_case_db").collect()]
    assert steps == [(i + 1, t) for i, t in enumerate(schema.DROP_ORDER)]
    with pytest.raises(PermissionError):
        drop_catalog_schema(spark, "default")
