"""Spark-native analytics for a music-streaming catalog.

Artists, albums, songs, genres, listeners and playlists, stored as Parquet
tables, with jobs for popularity rankings, genre and duration statistics, text
search, listener segmentation, integrity audits, referential deletes and
re-keys, snapshots, nested views and reproducible data generation.
"""

from melodia.catalog import MusicCatalog, read_catalog

__all__ = ["MusicCatalog", "read_catalog"]
