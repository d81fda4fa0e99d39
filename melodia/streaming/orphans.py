"""Playlist entries whose song or playlist is missing, tracked as entries stream in.

Each micro-batch adds its new entries (de-duplicated on the link id across the
whole stream) to a pending set and re-checks the pending set against the
parents as they are now, so a row whose parent arrives later drops out.  Only
pending rows are re-checked, so the work per batch follows the batch size plus
the (normally small) number of unresolved rows.  The pending set after each
batch is published exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodia.operators.joins import skewed_join
from melodia.session import checkpoint_dir
from melodia.streaming.batches import BatchLog

PENDING_SCHEMA = "id bigint, song_id bigint, playlist_id bigint"


def unresolved(entries: DataFrame, song_ids: DataFrame, playlist_ids: DataFrame) -> DataFrame:
    """Entries with a non-null song_id or playlist_id that matches no parent."""
    songs = song_ids.select(F.col("id").alias("song_id")).distinct().withColumn("_song", F.lit(True))
    lists = playlist_ids.select(F.col("id").alias("playlist_id")).distinct().withColumn("_list", F.lit(True))
    checked = skewed_join(entries, songs, "song_id", "left").join(lists, "playlist_id", "left")
    missing_song = F.col("song_id").isNotNull() & F.col("_song").isNull()
    missing_list = F.col("playlist_id").isNotNull() & F.col("_list").isNull()
    return checked.where(missing_song | missing_list).select("id", "song_id", "playlist_id")


def run_orphan_tracking(
    entries: DataFrame,
    parents: Callable[[], tuple[DataFrame, DataFrame]],
    out: str,
    checkpoint: str,
):
    """Start tracking; ``parents()`` returns (song ids, playlist ids) as they are now."""
    spark = entries.sparkSession
    log = BatchLog(spark, out, merge=False)  # only the latest pending set counts
    checkpoint_dir(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        previous = log.latest(PENDING_SCHEMA)
        candidates = batch.select("id", "song_id", "playlist_id")
        if previous is not None:
            candidates = candidates.unionByName(previous)
        # Stored, since the batch is read several times and each reading would run its stream again.
        candidates = candidates.dropDuplicates(["id"]).checkpoint()
        log.write_once(unresolved(candidates, *parents()), batch_id)

    return (
        entries.dropDuplicates(["id"])
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def orphan_report(spark: SparkSession, out: str, song_ids: DataFrame, playlist_ids: DataFrame) -> DataFrame:
    """Final findings: the pending rows re-checked against the parents at the end,
    one row per orphaned link and rule."""
    pending = BatchLog(spark, out).latest(PENDING_SCHEMA)
    if pending is None:
        return spark.createDataFrame([], "table_name string, rule string, row_id bigint")
    still = unresolved(pending, song_ids, playlist_ids)
    songs = song_ids.select(F.col("id").alias("song_id")).distinct()
    lists = playlist_ids.select(F.col("id").alias("playlist_id")).distinct()
    by_song = still.where("song_id IS NOT NULL").join(songs, "song_id", "left_anti").select(
        F.lit("song_playlist").alias("table_name"), F.lit("foreign_key:song_id").alias("rule"), F.col("id").alias("row_id")
    )
    by_list = still.where("playlist_id IS NOT NULL").join(lists, "playlist_id", "left_anti").select(
        F.lit("song_playlist").alias("table_name"), F.lit("foreign_key:playlist_id").alias("rule"),
        F.col("id").alias("row_id"),
    )
    return by_song.unionByName(by_list).distinct()
