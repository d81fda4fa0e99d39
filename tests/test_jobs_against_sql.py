"""Registered jobs (targets chosen from the data) against their DuckDB statements."""

import decimal
import os

import duckdb
import pytest

from melodia import jobs, schema
from melodia.plans import analytics, mutations, snapshots

NAMES = [
    "blocking_references", "delete_artists_cascade", "delete_albums_cascade", "delete_persons_cascade",
    "delete_genres_set_null", "purge_orphan_links", "rekey_genres_cascade", "stream_song_popularity",
    "stream_orphan_links", "dedupe_snapshot", "seed_genres_if_empty", "flatten_nested_albums",
    "flatten_nested_persons", "stream_catalog_ingest", "load_catalog_snapshot", "rekey_albums_cascade",
]


def as_bag(rows):
    def norm(v):
        if isinstance(v, decimal.Decimal):
            return int(v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name, sql", [
    ("podcast_share_by_listener", analytics.PODCAST_SHARE_BY_LISTENER_SQL),
    ("merge_duplicate_genres", mutations.MERGE_DUPLICATE_GENRES_SQL),
    ("repair_album_credits", mutations.REPAIR_ALBUM_CREDITS_SQL),
])
def test_analysis_and_repair_match_sql(spark, folder, name, sql):
    con = duckdb.connect()
    for t in schema.TABLE_NAMES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    got = as_bag(getattr(jobs, name)(spark, folder).collect())
    assert got and got == as_bag(con.sql(sql).fetchall())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, folder, name):
    con = duckdb.connect()
    for t in schema.TABLE_NAMES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    got = as_bag(getattr(jobs, name)(spark, folder).collect())
    expected = as_bag(con.sql(getattr(jobs, name.upper() + "_SQL")).fetchall())
    assert got and got == expected


def test_quarantine_matches_sql(spark, folder):
    con = duckdb.connect()
    for t in schema.TABLE_NAMES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    got = as_bag(jobs.quarantine_invalid_rows(spark, folder).collect())
    assert got == as_bag(con.sql(snapshots.QUARANTINE_INVALID_ROWS_SQL).fetchall())
