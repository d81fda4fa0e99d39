"""Each analytical job against its DuckDB statement on the real tables, including the
odd copy with nulls, repeated rows and repeated keys."""

import decimal
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from melodia import schema
from melodia.catalog import read_catalog
from melodia import jobs
from melodia.plans import analytics

JOBS = [
    "artists_below_song_count", "longest_favourite_genres", "large_albums_after", "search_songs",
    "listeners_by_contact", "top_artist_in_genre", "top_song_from_year", "playlist_stats_by_name",
    "song_popularity_rank", "long_song_totals", "long_song_totals_song_genre", "album_size_rank",
    "album_size_rank_per_album", "genre_duration_stats", "listener_genre_profile",
    "favourite_album_popularity", "playlist_size_histogram", "derive_album_credits", "artist_reach",
    "genre_release_trend", "listener_activity_by_year", "artist_genre_mix",
]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def as_bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    con = duckdb.connect()
    for t in schema.TABLE_NAMES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return read_catalog(spark, folder), con


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(tables, name):
    cat, con = tables
    got = as_bag(getattr(analytics, name)(cat).collect())
    expected = as_bag(con.sql(getattr(analytics, name.upper() + "_SQL")).fetchall())
    assert got == expected


def test_dense_ids_match_sql(spark, tables):
    from melodia.operators.ids import assign_dense_ids

    cat, con = tables
    got = assign_dense_ids(cat.raw("song_playlist"), ["playlist_id", "song_id"], start=1).select(
        F.col("id").alias("old_id"), "new_id"
    )
    assert as_bag(got.collect()) == as_bag(con.sql(jobs.ASSIGN_IDS_SQL).fetchall())


def test_ordered_outputs_keep_order(tables):
    cat, _ = tables
    rows = analytics.artists_below_song_count(cat).collect()
    names = [r.artist_name.encode("utf-8") for r in rows]
    assert names == sorted(names)
    totals = [r.total_duration_us for r in analytics.long_song_totals(cat).collect()]
    assert totals == sorted(totals, reverse=True)
