"""Playlist entries per song, kept current from the difference of two exports.

Counting all entries again after every export costs as much as the first time.  Here only
rows that differ between the exports change the stored counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodia.session import stored


def _entries(rows: DataFrame) -> DataFrame:
    return rows.where("song_id is not null and playlist_id is not null").select("id", "song_id")


def count_entries(rows: DataFrame) -> DataFrame:
    """``entries`` per ``song_id`` of ``song_playlist`` rows; a row repeated under one id counts once."""
    return _entries(rows).distinct().groupBy("song_id").agg(F.count(F.lit(1)).alias("entries"))


def update_popularity(older: DataFrame, newer: DataFrame, counts: DataFrame, path: str) -> DataFrame:
    """Write the entry counts of the export ``newer`` to the new folder ``path``.

    ``counts`` holds those of ``older``.  Returns one row per song that gained or lost an
    entry: how many were ``added`` and ``removed``, and its ``entries`` now.  An id that
    moved to another song counts as removed there and added here.
    """
    both = _entries(older).withColumn("newer", F.lit(False)).unionByName(_entries(newer).withColumn("newer", F.lit(True)))
    # Rows in one export only; the others end here, before anything is grouped by song.
    changed = both.groupBy("id", "song_id").agg(F.min("newer").alias("least"), F.max("newer").alias("newer")).where("least = newer")
    changes = stored(changed.groupBy("song_id").agg(F.count_if("newer").alias("added"), F.count_if(~F.col("newer")).alias("removed")))
    updated = counts.join(changes, "song_id", "full").select(
        "song_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("added", "removed")),
        (F.coalesce("entries", F.lit(0)) + F.coalesce("added", F.lit(0)) - F.coalesce("removed", F.lit(0))).alias("entries"),
    )
    updated.where("entries > 0").select("song_id", "entries").write.parquet(path)
    return updated.where("added > 0 or removed > 0")
