"""Nested views of the catalog and their inverses.

Nesting attaches related rows as sorted arrays of structs: children are grouped
by their parent key first (one shuffle on that key), then joined to the parent
table, whose de-duplication already partitioned it on the same key.  A parent
without children gets an empty array, never NULL.  Each array holds exactly one
parent's children, as a nested row must.

Flattening explodes nested rows back into entity and link tables; nesting then
flattening loses and adds nothing (link ids are carried inside the elements).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodia import schema
from melodia.catalog import MusicCatalog
from melodia.operators.ids import assign_dense_ids
from melodia.operators.joins import skewed_join
from melodia.sources.parquet import write_marker, write_table


def _sorted_list(element: Column, present: Column) -> Column:
    """Aggregate: the elements of present rows, sorted by their first field."""
    return F.array_sort(F.collect_list(F.when(present, element)))


def _or_empty(column: str, element_type: str) -> Column:
    return F.coalesce(F.col(column), F.expr(f"CAST(array() AS array<{element_type}>)")).alias(column)


SONG_ELEMENT = "struct<id:bigint,song_name:string,duration_us:bigint>"
PLAYLIST_ELEMENT = "struct<id:bigint,playlist_name:string,creation_date:date>"
ALBUM_ELEMENT = "struct<id:bigint,album_name:string,drop_date:date>"
ARTIST_ELEMENT = "struct<id:bigint,artist_name:string>"


def nest_album_songs(cat: MusicCatalog) -> DataFrame:
    """Each album with the list of its songs (id, song_name, duration_us), sorted by id."""
    songs = (
        cat.table("song", "song_name", "duration_us", "album_id")
        .where("album_id IS NOT NULL")
        .groupBy("album_id")
        .agg(
            _sorted_list(F.struct("id", "song_name", "duration_us"), F.lit(True)).alias("songs")
        )
    )
    albums = cat.table("album", "album_name").select(F.col("id").alias("album_id"), "album_name")
    return albums.join(songs, "album_id", "left").select(
        "album_id", "album_name", _or_empty("songs", SONG_ELEMENT)
    )


def nest_person_library(cat: MusicCatalog) -> DataFrame:
    """Each person with their playlists and favourite albums, one element per link row."""
    playlists = cat.table("playlist", "playlist_name", "creation_date").select(
        F.col("id").alias("playlist_id"), "playlist_name", "creation_date"
    )
    owned = (
        cat.table("person_playlist")
        .where("person_id IS NOT NULL")
        .select("person_id", "playlist_id")
        .join(playlists, "playlist_id")
        .groupBy("person_id")
        .agg(
            _sorted_list(
                F.struct(F.col("playlist_id").alias("id"), "playlist_name", "creation_date"), F.lit(True)
            ).alias("playlists")
        )
    )
    albums = cat.table("album", "album_name", "drop_date").select(
        F.col("id").alias("album_id"), "album_name", "drop_date"
    )
    favourites = (
        cat.table("person_album")
        .where("person_id IS NOT NULL")
        .select("person_id", "album_id")
        .join(albums, "album_id")
        .groupBy("person_id")
        .agg(
            _sorted_list(F.struct(F.col("album_id").alias("id"), "album_name", "drop_date"), F.lit(True)).alias(
                "albums"
            )
        )
    )
    people = cat.table("person", "full_name").select(F.col("id").alias("person_id"), "full_name")
    return (
        people.join(owned, "person_id", "left")
        .join(favourites, "person_id", "left")
        .select(
            "person_id",
            "full_name",
            _or_empty("playlists", PLAYLIST_ELEMENT),
            _or_empty("albums", ALBUM_ELEMENT),
        )
    )


def nest_song_credits(cat: MusicCatalog) -> DataFrame:
    """Each song with its credited artists (sorted by id), its genre and its album."""
    artists = cat.table("artist", "artist_name").select(F.col("id").alias("artist_id"), "artist_name")
    credits = cat.table("song_artist").where("song_id IS NOT NULL").select("song_id", "artist_id")
    per_song = (
        skewed_join(credits, artists, "artist_id")
        .groupBy("song_id")
        .agg(
            _sorted_list(F.struct(F.col("artist_id").alias("id"), "artist_name"), F.lit(True)).alias("artists")
        )
    )
    genres = cat.table("genre", "genre_name").select(
        F.col("id").alias("genre_id"), F.struct("id", "genre_name").alias("genre")
    )
    albums = cat.table("album", "album_name", "drop_date").select(
        F.col("id").alias("album_id"), F.struct("id", "album_name", "drop_date").alias("album")
    )
    songs = cat.table("song", "song_name", "genre_id", "album_id").select(
        F.col("id").alias("song_id"), "song_name", "genre_id", "album_id"
    )
    return (
        songs.join(per_song, "song_id", "left")
        .join(genres, "genre_id", "left")
        .transform(lambda s: skewed_join(s, albums, "album_id", "left", row_id="song_id"))
        .select("song_id", "song_name", _or_empty("artists", ARTIST_ELEMENT), "genre", "album")
    )


# --------------------------------------------------------------------------- nested input and flattening


def nest_albums_with_credits(cat: MusicCatalog) -> DataFrame:
    """One row per album with its full row, and its songs, each carrying every credit row
    (link id and artist id, repeats kept)."""
    credits = (
        cat.table("song_artist")
        .where("song_id IS NOT NULL")
        .groupBy("song_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("id").alias("link_id"), "artist_id"))).alias("credits"))
    )
    song_cols = [c for c in schema.column_names("song")]
    songs = (
        cat.table("song")
        .where("album_id IS NOT NULL")
        .join(credits.withColumnRenamed("song_id", "id"), "id", "left")
        .withColumn("credits", F.coalesce("credits", F.expr("CAST(array() AS array<struct<link_id:bigint,artist_id:bigint>>)")))
        .groupBy("album_id")
        .agg(F.array_sort(F.collect_list(F.struct(*song_cols, "credits"))).alias("songs"))
    )
    albums = cat.table("album")
    return albums.join(songs.withColumnRenamed("album_id", "id"), "id", "left").withColumn(
        "songs", F.coalesce("songs", F.expr("array()").cast(songs.schema["songs"].dataType))
    )


def flatten_nested_albums(nested: DataFrame) -> dict[str, DataFrame]:
    """Album, song, song_artist and album_artist tables from nested albums."""
    album = nested.select(*schema.column_names("album")).dropDuplicates(["id"])
    songs = nested.select(F.explode("songs").alias("s")).select("s.*")
    song = songs.select(*schema.column_names("song")).dropDuplicates(["id"])
    song_artist = (
        songs.select(F.col("id").alias("song_id"), F.explode("credits").alias("c"))
        .select(F.col("c.link_id").alias("id"), "song_id", F.col("c.artist_id").alias("artist_id"))
        .dropDuplicates(["id"])
    )
    pairs = (
        song_artist.join(song.select(F.col("id").alias("song_id"), "album_id"), "song_id")
        .where("artist_id IS NOT NULL")
        .select("album_id", "artist_id")
        .distinct()
    )
    album_artist = assign_dense_ids(pairs, ["album_id", "artist_id"], start=1, id_col="id")
    return {"album": album, "song": song, "song_artist": song_artist, "album_artist": album_artist}


def nest_persons_with_playlists(cat: MusicCatalog) -> DataFrame:
    """One row per person with their full row, their playlists (one element per owner
    link to an existing playlist, each with its entries) and favourite album links."""
    entries = (
        cat.table("song_playlist")
        .where("playlist_id IS NOT NULL")
        .groupBy("playlist_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("id").alias("link_id"), "song_id"))).alias("entries"))
    )
    playlist_cols = schema.column_names("playlist")
    playlists = (
        cat.table("playlist")
        .join(entries.withColumnRenamed("playlist_id", "id"), "id", "left")
        .withColumn("entries", F.coalesce("entries", F.expr("CAST(array() AS array<struct<link_id:bigint,song_id:bigint>>)")))
        .select(F.col("id").alias("playlist_id"), F.struct(*playlist_cols, "entries").alias("playlist"))
    )
    owned = (
        cat.table("person_playlist")
        .where("person_id IS NOT NULL")
        .join(playlists, "playlist_id")
        .groupBy("person_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("id").alias("link_id"), "playlist"))).alias("playlists"))
    )
    favourites = (
        cat.table("person_album")
        .where("person_id IS NOT NULL")
        .groupBy("person_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("id").alias("link_id"), "album_id"))).alias("albums"))
    )
    people = cat.table("person")
    out = people.join(owned.withColumnRenamed("person_id", "id"), "id", "left").join(
        favourites.withColumnRenamed("person_id", "id"), "id", "left"
    )
    return out.withColumn(
        "playlists", F.coalesce("playlists", F.expr("array()").cast(owned.schema["playlists"].dataType))
    ).withColumn("albums", F.coalesce("albums", F.expr("array()").cast(favourites.schema["albums"].dataType)))


def flatten_nested_persons(nested: DataFrame) -> dict[str, DataFrame]:
    """Person, playlist, person_playlist, song_playlist and person_album tables from nested people.

    A playlist owned by two people appears in both rows and is written once.
    """
    person = nested.select(*schema.column_names("person")).dropDuplicates(["id"])
    owned = nested.select(F.col("id").alias("person_id"), F.explode("playlists").alias("o"))
    person_playlist = owned.select(
        F.col("o.link_id").alias("id"), "person_id", F.col("o.playlist.id").alias("playlist_id")
    ).dropDuplicates(["id"])
    playlists = owned.select(F.col("o.playlist").alias("p")).select("p.*").dropDuplicates(["id"])
    playlist = playlists.select(*schema.column_names("playlist"))
    song_playlist = (
        playlists.select(F.col("id").alias("playlist_id"), F.explode("entries").alias("e"))
        .select(F.col("e.link_id").alias("id"), F.col("e.song_id").alias("song_id"), "playlist_id")
        .dropDuplicates(["id"])
    )
    person_album = (
        nested.select(F.col("id").alias("person_id"), F.explode("albums").alias("a"))
        .select(F.col("a.link_id").alias("id"), "person_id", F.col("a.album_id").alias("album_id"))
        .dropDuplicates(["id"])
    )
    return {
        "person": person,
        "playlist": playlist,
        "person_playlist": person_playlist,
        "song_playlist": song_playlist,
        "person_album": person_album,
    }


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write flattened tables (parents first) and the completion marker."""
    spark = next(iter(tables.values())).sparkSession
    for name in schema.CREATE_ORDER:
        if name in tables:
            write_table(tables[name], folder, name)
    write_marker(spark, folder)


# --------------------------------------------------------------------------- any relationship


def _element(cat: MusicCatalog, target: str) -> tuple[DataFrame, list[str]]:
    """Target rows (each id once) with their non-binary columns."""
    cols = [c.name for c in schema.TABLES[target] if c.name != "id" and c.dtype.simpleString() != "binary"]
    return cat.table(target, *cols), ["id", *cols]


def nest_related(cat: MusicCatalog, table: str, relation: str) -> DataFrame:
    """Each row of ``table`` (id once) with its related rows along ``relation``.

    Many-valued relationships give an array of the related rows' non-binary
    columns, one element per link row to an existing target (a pair linked
    twice appears twice), sorted by target id; no related row gives an empty
    array.  ``song.genre`` and ``song.album`` give one struct, or NULL.
    """
    rel = schema.relationship(table, relation)
    targets, cols = _element(cat, rel.target)
    element = F.struct(*[F.col(c) for c in cols])
    parents = cat.ids(table)
    if rel.via == "fk":
        refs = cat.table(table, rel.key).select("id", F.col(rel.key).alias("_ref"))
        found = targets.select(F.col("id").alias("_ref"), element.alias(relation))
        return skewed_join(refs, found, "_ref", "left", row_id="id").select("id", relation)
    if rel.via is None:
        children = targets.where(F.col(rel.key).isNotNull()).select(F.col(rel.key).alias("_parent"), element.alias("_e"))
    else:
        links = cat.table(rel.via).where(F.col(rel.key).isNotNull()).select(
            F.col(rel.key).alias("_parent"), F.col(rel.other_key).alias("id")
        )
        children = links.join(targets, "id").select("_parent", element.alias("_e"))
    grouped = children.groupBy("_parent").agg(F.array_sort(F.collect_list("_e")).alias(relation))
    element_type = targets.select(element.alias("e")).schema["e"].dataType.simpleString()
    return parents.join(grouped.withColumnRenamed("_parent", "id"), "id", "left").select(
        "id", _or_empty(relation, element_type)
    )
