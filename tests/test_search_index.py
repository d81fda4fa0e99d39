"""The word index: odd songs, and which rows are moved to learn how rare their words are."""

import math

from pyspark.sql import functions as F

from melodia.catalog import MusicCatalog
from melodia.plans import search_index
from melodia.session import stored
from tests.conftest import build_table


def index_of(spark, songs, scratch):
    cat = MusicCatalog({"song": build_table(spark, "song", songs)})
    return sorted(tuple(r) for r in search_index.build_song_search_index(cat, f"{scratch}/index").collect())


def test_songs_without_words_and_repeated_ids(spark, scratch):
    songs = [
        {"id": 1, "song_name": "Café Love", "lyrics": "love, LOVE"},
        {"id": 1, "song_name": "Café Love", "lyrics": "love, LOVE"},
        {"id": 2, "song_name": "café", "lyrics": None},
        # Two texts under one id, though copies should be alike: both count.
        {"id": 3, "song_name": "love", "lyrics": None},
        {"id": 3, "song_name": "love", "lyrics": "love"},
        {"id": 4, "song_name": "...", "lyrics": ""},
        {"id": None, "song_name": "love", "lyrics": "love"},
    ]
    w = math.log(3 / 2)
    assert index_of(spark, songs, scratch) == [
        ("café", 1, 1, 0, w), ("café", 2, 1, 0, w), ("love", 1, 1, 2, 3 * w), ("love", 3, 2, 1, 3 * w),
    ]


def test_no_songs(spark, scratch):
    assert index_of(spark, [], scratch) == []


def test_rows_of_frequent_words_are_not_shuffled(spark):
    # Made-up words: one that every song has, and one for each song.
    words = F.explode(F.array(F.lit("the"), F.concat(F.lit("w"), "id"))).alias("word")
    index = stored(spark.range(3000).select(F.col("id").alias("song_id"), words))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counted = search_index._with_songs(index)
        plan = counted._jdf.queryExecution().executedPlan().toString()
        found = {tuple(r) for r in counted.groupBy(F.col("word") == "the", "songs").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert found == {(True, 3000, 3000), (False, 1, 3000)}
    frequent, rare = plan.split("\n+- ", 1)
    assert "BroadcastExchange" in frequent and "Exchange hashpartitioning" not in frequent
    assert "Exchange hashpartitioning" in rare
