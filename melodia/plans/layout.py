"""Storage layouts that let lookups skip most of a table."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodia.catalog import MusicCatalog
from melodia.operators.ids import assign_dense_ids


def cluster_playlist_entries(cat: MusicCatalog, path: str, parts: int = 64) -> DataFrame:
    """Write the playlist entries to ``parts`` folders under the new folder ``path``, equal in size.

    Returns each part's number of ``entries`` and its ranges of song and playlist ids.

    Entries are laid out as tiles: sorted by song and cut into about ``sqrt(parts)``
    strips, each of which is sorted by playlist and cut again.  So a song lies in one
    strip and a playlist in one tile of every strip, or in a few more where an id spans a
    cut.  Cuts go by position, which keeps parts equal even if one song has a large share.
    """
    entries = cat.table("song_playlist", "song_id", "playlist_id")
    by_song = assign_dense_ids(entries, ["song_id", "playlist_id"], start=0, id_col="place")
    total = by_song.count()
    parts = min(parts, max(1, total))
    strips = max(1, isqrt(parts))
    by_song = by_song.select("id", "song_id", "playlist_id", F.expr(f"place * {strips} div {max(1, total)}").alias("strip"))
    tiles = assign_dense_ids(by_song, ["strip", "playlist_id", "song_id"], start=0, id_col="place")
    tiles = tiles.withColumn("part", F.expr(f"place * {parts} div {max(1, total)}").cast("int")).drop("strip", "place")
    tiles.write.partitionBy("part").parquet(path)
    written = entries.sparkSession.read.schema("id long, song_id long, playlist_id long, part int").parquet(path)
    ends = [f(c).alias(f"{n}_{c}") for c in ("song_id", "playlist_id") for n, f in (("min", F.min), ("max", F.max))]
    return written.groupBy("part").agg(F.count(F.lit(1)).alias("entries"), *ends)
