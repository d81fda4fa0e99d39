"""A small catalog for development: some listeners with all that their data refers to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodia.catalog import MusicCatalog, read_table
from melodia.functions.draws import unit_interval
from melodia.operators.joins import skewed_join
from melodia.sources.parquet import write_marker, write_table


def sample_catalog(cat: MusicCatalog, path: str, share: float = 0.1, seed: int = 0) -> DataFrame:
    """Write a sample of the catalog to the new folder ``path``; returns ``total`` and ``sampled`` ids per table.

    About ``share`` of all persons are drawn, the same ones for a ``seed`` however rows are
    ordered.  Their links, playlists with all entries, songs, albums, genres and artists
    follow, so a reference finds its row in the sample if it does in the whole catalog.
    Rows are unchanged; each id is written once.
    """
    spark = cat.raw("person").sparkSession
    sample: dict[str, DataFrame] = {}

    def keep(name: str, column: str, ids: DataFrame) -> None:
        """Write the rows of a table whose ``column`` is one of ``ids``."""
        ids = ids.toDF(column).dropna().distinct()
        rows = skewed_join(cat.raw(name), ids, column, "left_semi", row_id="id", keys=cat.raw(name).select(column))
        write_table(rows.dropDuplicates(["id"]), path, name)
        sample[name] = read_table(spark, path, name)

    def used(column: str, *tables: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [sample[t].select(column) for t in tables])

    keep("person", "id", cat.ids("person").where(unit_interval(seed, "sample", "id") < share))
    keep("person_playlist", "person_id", used("id", "person"))
    keep("person_album", "person_id", used("id", "person"))
    keep("playlist", "id", used("playlist_id", "person_playlist"))
    keep("song_playlist", "playlist_id", used("id", "playlist"))
    keep("song", "id", used("song_id", "song_playlist"))
    keep("album", "id", used("album_id", "song", "person_album"))
    keep("genre", "id", used("genre_id", "song"))
    keep("song_artist", "song_id", used("id", "song"))
    keep("album_artist", "album_id", used("id", "album"))
    keep("artist", "id", used("artist_id", "song_artist", "album_artist"))
    write_marker(spark, path)

    ids = [cat.ids(t).select(F.lit(t).alias("table_name"), F.lit(0).alias("drawn")) for t in sample]
    ids += [rows.select(F.lit(t).alias("table_name"), F.lit(1).alias("drawn")) for t, rows in sample.items()]
    return reduce(DataFrame.unionByName, ids).groupBy("table_name").agg(
        F.count_if(F.col("drawn") == 0).alias("total"), F.count_if(F.col("drawn") == 1).alias("sampled")
    )
