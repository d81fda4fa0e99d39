"""One song holding a third of all playlist entries, with broadcasts disabled so the
salted join paths run; results must still equal the DuckDB statements."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from melodia import schema
from melodia.catalog import read_catalog, table_path
from melodia.operators.joins import skewed_join
from melodia.plans import analytics
from tests.test_against_sql import as_bag

JOBS = ["playlist_stats_by_name", "long_song_totals", "listener_genre_profile", "album_size_rank",
        "song_popularity_rank", "artist_reach"]


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    src = os.path.join(data_root, "sf0.01")
    folder = str(tmp_path_factory.mktemp("skewed"))
    cat = read_catalog(spark, src)
    entries = cat.raw("song_playlist")
    n = entries.count()
    lists = cat.ids("playlist").count()
    hot = cat.raw("song").where("duration_us > 400000000").agg(F.min("id")).first()[0]
    # Made-up extra entries: the hot song added to playlists until it holds a third of all rows.
    extra = (
        cat.ids("playlist")
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(1 + n // (2 * lists)))))
        .select((F.lit(10**9) + F.monotonically_increasing_id()).alias("id"), F.lit(hot).cast("bigint").alias("song_id"),
                F.col("id").alias("playlist_id"))
    )
    for t in schema.TABLE_NAMES:
        df = cat.raw(t).unionByName(extra) if t == "song_playlist" else cat.raw(t)
        df.write.parquet(table_path(folder, t))
    return folder


def test_hot_song_holds_a_third(spark, skewed):
    sp = read_catalog(spark, skewed, ["song_playlist"]).raw("song_playlist")
    top = sp.groupBy("song_id").count().orderBy(F.desc("count")).first()
    assert top["count"] >= sp.count() / 3 - 1


@pytest.mark.parametrize("name", JOBS)
def test_salted_paths_match_sql(spark, skewed, name):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = as_bag(getattr(analytics, name)(read_catalog(spark, skewed)).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    con = duckdb.connect()
    for t in schema.TABLE_NAMES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{skewed}/{t}.parquet/*.parquet'")
    assert got == as_bag(con.sql(getattr(analytics, name.upper() + "_SQL")).fetchall())


def test_rows_without_a_key_are_spread(spark):
    big = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, F.col("id")).alias("k"))
    small = spark.range(10).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = skewed_join(big, small, "k", "left", row_id="id").withColumn("part", F.spark_partition_id())
        parts = joined.where("k is null").groupBy("part").count().collect()
        assert joined.count() == 20_000 and joined.where("v is not null").count() == 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(r[1] for r in parts) < 10_000 / 2
