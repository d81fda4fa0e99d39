"""Plan shape of the analytical jobs: what a large cluster would pay for."""

import os
import re

import pytest

from melodia.catalog import read_catalog
from melodia.plans import analytics

JOBS = [
    "artists_below_song_count", "longest_favourite_genres", "large_albums_after", "search_songs",
    "listeners_by_contact", "top_artist_in_genre", "top_song_from_year", "playlist_stats_by_name",
    "song_popularity_rank", "long_song_totals", "album_size_rank", "genre_duration_stats",
    "listener_genre_profile", "favourite_album_popularity", "playlist_size_histogram", "artist_reach",
]


@pytest.fixture(scope="module")
def cat(spark, data_root):
    return read_catalog(spark, os.path.join(data_root, "sf0.01"))


def plan_text(df):
    """The formatted physical plan, with every scan's pushed filters and read schema."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(cat, name):
    df = getattr(analytics, name)(cat)
    plan = plan_text(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert schemas
    for schema in schemas:
        assert "image:" not in schema and "audio:" not in schema, schema


def test_filters_reach_the_scan(cat):
    plan = plan_text(analytics.listeners_by_contact(cat))
    assert "StringEndsWith(email,.org)" in plan and "StringStartsWith(phone_number,+7)" in plan
    assert "GreaterThanOrEqual(creation_date,2022-09-01)" in plan
