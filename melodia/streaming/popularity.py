"""Per-song playlist-entry counts kept current while entries arrive as a stream.

The stream is de-duplicated on the link id (state: every id seen, in the state
store, partitioned by id across executors), then counted per song in update
mode; both states live in the checkpoint, so a restart neither loses nor
double-counts rows, and a repeat that arrives after a restart is still dropped.
Each micro-batch publishes the songs whose counts changed; the current count of
a song is its value in the latest batch that published it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodia.streaming.batches import BatchLog

COUNT_SCHEMA = "song_id bigint, entries bigint"


def song_entry_counts(entries: DataFrame) -> DataFrame:
    """Streaming counts: one row per non-null song_id with its distinct link ids that
    have a non-null playlist_id."""
    return (
        entries.dropDuplicates(["id"])
        .where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count("playlist_id").alias("entries"))
    )


def run_song_popularity(entries: DataFrame, out: str, checkpoint: str, trigger_available_now: bool = True):
    """Start the counting query; each batch's changed counts go to ``out`` exactly once.

    With ``trigger_available_now`` the query processes what has arrived and stops.
    """
    spark = entries.sparkSession
    log = BatchLog(spark, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        log.write_once(batch.select("song_id", F.col("entries").cast("bigint")), batch_id)

    writer = (
        song_entry_counts(entries)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest published count of every song."""
    updates = BatchLog(spark, out).read(COUNT_SCHEMA)
    return updates.groupBy("song_id").agg(
        F.max_by("entries", "batch_id").cast("bigint").alias("entries")
    )
