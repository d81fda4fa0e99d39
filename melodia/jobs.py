"""Ready-to-run jobs: each takes a SparkSession and the folder holding the catalog tables.

These are the entry points a scheduler calls.  They read the catalog from
``path`` (``<path>/<table>.parquet``), run one job with its default
parameters, and return a DataFrame.  Jobs that change the catalog choose their
target rows from the data itself (for example albums with the placeholder
release date) and write their new snapshot to a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodia.catalog import read_catalog
from melodia.operators.ids import assign_dense_ids, next_id
from melodia.plans import (
    analytics,
    approx,
    charts,
    generate,
    graph,
    integrity,
    layout,
    listeners,
    mutations,
    nesting,
    references,
    sampling,
    search_index,
    similarity,
    snapshots,
    title_search,
)
from melodia.session import new_work_dir
from melodia.sources.parquet import write_table

PLACEHOLDER_RELEASE_DATE = _dt.date(1900, 1, 1)


def _cat(spark: SparkSession, path: str):
    return read_catalog(spark, path)


# ----------------------------------------------------------------------------- analytics


def podcast_share_by_listener(spark, path):
    return analytics.podcast_share_by_listener(_cat(spark, path))


def monthly_song_chart(spark, path):
    return charts.monthly_song_chart(_cat(spark, path))


def new_releases_for_listeners(spark, path):
    return charts.new_releases_for_listeners(_cat(spark, path))


def build_song_search_index(spark, path):
    return search_index.build_song_search_index(_cat(spark, path), new_work_dir(spark, "song_search_index"))


def search_titles_fuzzy(spark, path):
    """Two misspelt titles, searched in a new index."""
    folder = new_work_dir(spark, "title_index")
    title_search.build_title_index(_cat(spark, path), folder)
    return title_search.search_titles_fuzzy(spark, folder, ["midnigt lovve", "гоород"])


def similar_playlists(spark, path):
    return similarity.similar_playlists(_cat(spark, path))


def artist_influence(spark, path):
    return graph.artist_influence(_cat(spark, path))


def newest_release_at_playlist(spark, path):
    return charts.newest_release_at_playlist(_cat(spark, path))


def artists_below_song_count(spark, path):
    return analytics.artists_below_song_count(_cat(spark, path))


def longest_favourite_genres(spark, path):
    return analytics.longest_favourite_genres(_cat(spark, path))


def large_albums_after(spark, path):
    return analytics.large_albums_after(_cat(spark, path))


def search_songs(spark, path):
    return analytics.search_songs(_cat(spark, path))


def listeners_by_contact(spark, path):
    return analytics.listeners_by_contact(_cat(spark, path))


def top_artist_in_genre(spark, path):
    return analytics.top_artist_in_genre(_cat(spark, path))


def top_song_from_year(spark, path):
    return analytics.top_song_from_year(_cat(spark, path))


def playlist_stats_by_name(spark, path):
    return analytics.playlist_stats_by_name(_cat(spark, path))


def song_popularity_rank(spark, path):
    return analytics.song_popularity_rank(_cat(spark, path))


def long_song_totals(spark, path):
    return analytics.long_song_totals(_cat(spark, path))


def long_song_totals_song_genre(spark, path):
    return analytics.long_song_totals_song_genre(_cat(spark, path))


def album_size_rank(spark, path):
    return analytics.album_size_rank(_cat(spark, path))


def album_size_rank_per_album(spark, path):
    return analytics.album_size_rank_per_album(_cat(spark, path))


def genre_duration_stats(spark, path):
    return analytics.genre_duration_stats(_cat(spark, path))


def listener_genre_profile(spark, path):
    return analytics.listener_genre_profile(_cat(spark, path))


def favourite_album_popularity(spark, path):
    return analytics.favourite_album_popularity(_cat(spark, path))


def playlist_size_histogram(spark, path):
    return analytics.playlist_size_histogram(_cat(spark, path))


def duplicate_genre_names(spark, path):
    return analytics.duplicate_genre_names(_cat(spark, path))


def derive_album_credits(spark, path):
    return analytics.derive_album_credits(_cat(spark, path))


def catalog_row_counts(spark, path):
    return analytics.catalog_row_counts(_cat(spark, path))


def artist_reach(spark, path):
    return analytics.artist_reach(_cat(spark, path))


def genre_release_trend(spark, path):
    return analytics.genre_release_trend(_cat(spark, path))


def listener_activity_by_year(spark, path):
    return analytics.listener_activity_by_year(_cat(spark, path))


def artist_genre_mix(spark, path):
    return analytics.artist_genre_mix(_cat(spark, path))


# ----------------------------------------------------------------------------- integrity


def audit_not_null(spark, path):
    return integrity.audit_not_null(_cat(spark, path))


def audit_primary_keys(spark, path):
    return integrity.audit_primary_keys(_cat(spark, path))


def audit_unique_contacts(spark, path):
    return integrity.audit_unique_contacts(_cat(spark, path))


def audit_unique_contact_pairs(spark, path):
    return integrity.audit_unique_contact_pairs(_cat(spark, path))


def audit_checks(spark, path):
    return integrity.audit_checks(_cat(spark, path))


def audit_foreign_keys(spark, path):
    return integrity.audit_foreign_keys(_cat(spark, path))


def integrity_report(spark, path):
    return integrity.integrity_report(_cat(spark, path))


def find_references(spark, path):
    return references.find_references(_cat(spark, path))


def sample_catalog(spark, path):
    return sampling.sample_catalog(_cat(spark, path), new_work_dir(spark, "sample_catalog"))


def cluster_playlist_entries(spark, path):
    return layout.cluster_playlist_entries(_cat(spark, path), new_work_dir(spark, "clustered_entries"))


def integrity_summary(spark, path):
    return integrity.integrity_summary(_cat(spark, path))


# ----------------------------------------------------------------------------- target rows chosen from the data


def placeholder_albums(cat) -> DataFrame:
    """Albums carrying the placeholder release date 1900-01-01."""
    return cat.raw("album").where(F.col("drop_date") == F.lit(PLACEHOLDER_RELEASE_DATE)).select("id").distinct()


def invalid_artists(cat) -> DataFrame:
    """Artists whose play count breaks the positivity rule."""
    return integrity.audit_checks(cat).select(F.col("row_id").alias("id"))


def people_sharing_contacts(cat) -> DataFrame:
    """People whose email or phone number is also another person's."""
    return integrity.audit_unique_contacts(cat).select(F.col("row_id").alias("id")).distinct()


def duplicate_genre_ids(cat) -> DataFrame:
    """Every id of a genre name (case and outer white space ignored) but its smallest."""
    dupes = analytics.duplicate_genre_names(cat)
    return dupes.select(F.explode(F.slice("genre_ids", 2, 1 << 30)).alias("id"))


def shifted_ids(cat, table: str, ids: DataFrame) -> DataFrame:
    """Mapping old_id -> new_id moving ``ids`` above the table's current maximum id."""
    return assign_dense_ids(
        ids.select(F.col("id").alias("old_id")), ["old_id"], start=next_id(cat.raw(table)), id_col="new_id"
    )


def unreferenced_albums(cat) -> DataFrame:
    """Albums that no credit or favourite link refers to."""
    used = (
        cat.raw("album_artist").select("album_id")
        .unionByName(cat.raw("person_album").select("album_id"))
        .withColumnRenamed("album_id", "id")
    )
    return cat.ids("album").join(used, "id", "left_anti")


# ----------------------------------------------------------------------------- changes


def blocking_references(spark, path):
    """Rows that block deleting the placeholder-dated albums under the default rules."""
    cat = _cat(spark, path)
    return integrity.blocking_references(cat, "album", placeholder_albums(cat), "migration", "delete")


def delete_artists_cascade(spark, path):
    """Delete artists that break the play-count rule, with their credits."""
    cat = _cat(spark, path)
    change = mutations.delete_artists_cascade(cat, invalid_artists(cat))
    return change.apply(new_work_dir(spark, "delete_artists_cascade"), base=path)


def delete_albums_cascade(spark, path):
    """Delete the placeholder-dated albums and their songs under the hand-written rules."""
    cat = _cat(spark, path)
    change = mutations.delete_albums_cascade(cat, placeholder_albums(cat), "ddl")
    return change.apply(new_work_dir(spark, "delete_albums_cascade"), base=path)


def delete_persons_cascade(spark, path):
    """Delete people sharing a contact with someone else, and their links, under the
    hand-written rules."""
    cat = _cat(spark, path)
    change = mutations.delete_persons_cascade(cat, people_sharing_contacts(cat), "ddl")
    return change.apply(new_work_dir(spark, "delete_persons_cascade"), base=path)


def delete_genres_set_null(spark, path):
    """Delete duplicate genre ids and clear their songs' genre."""
    cat = _cat(spark, path)
    change = mutations.delete_genres_set_null(cat, duplicate_genre_ids(cat), "ddl")
    return change.apply(new_work_dir(spark, "delete_genres_set_null"), base=path)


def rekey_genres_cascade(spark, path):
    """Move every genre id above the current maximum; songs follow."""
    cat = _cat(spark, path)
    mapping = shifted_ids(cat, "genre", cat.ids("genre"))
    change = mutations.rekey_genres_cascade(cat, mapping, "ddl")
    return change.apply(new_work_dir(spark, "rekey_genres_cascade"), base=path)


def rekey_albums_cascade(spark, path):
    """Move albums without credits or favourites above the current maximum id; songs follow."""
    cat = _cat(spark, path)
    mapping = shifted_ids(cat, "album", unreferenced_albums(cat))
    change = mutations.rekey_albums_cascade(cat, mapping, "ddl")
    return change.apply(new_work_dir(spark, "rekey_albums_cascade"), base=path)


def purge_orphan_links(spark, path):
    cat = _cat(spark, path)
    return mutations.purge_orphan_links(cat).apply(new_work_dir(spark, "purge_orphan_links"), base=path)


# Dense ids for playlist entries in (playlist, song) order, as DuckDB states them.
ASSIGN_IDS_SQL = """
SELECT id AS old_id,
       row_number() OVER (ORDER BY playlist_id ASC NULLS FIRST, song_id ASC NULLS FIRST, id ASC NULLS FIRST) AS new_id
FROM song_playlist
"""


def assign_ids(spark, path):
    """Dense ids for playlist entries ordered by playlist, then song."""
    cat = _cat(spark, path)
    entries = cat.raw("song_playlist")
    numbered = assign_dense_ids(entries, ["playlist_id", "song_id"], start=1)
    return numbered.select(F.col("id").alias("old_id"), "new_id")


def merge_duplicate_genres(spark, path):
    """Fold genres entered again under a new id into the first one; returns the merged ids."""
    merged, change = mutations.merge_duplicate_genres(_cat(spark, path))
    change.apply(new_work_dir(spark, "merge_duplicate_genres"), base=path)
    return merged


def merge_duplicate_listeners(spark, path):
    """Merge accounts that share an email or phone number; returns the merged ids."""
    merged, change = listeners.merge_duplicate_listeners(_cat(spark, path))
    change.apply(new_work_dir(spark, "merge_duplicate_listeners"), base=path)
    return merged


def pseudonymise_listeners(spark, path):
    """Listener data for analysts, under a new secret that is not kept."""
    folder = new_work_dir(spark, "pseudonymise_listeners")
    return listeners.pseudonymise_listeners(_cat(spark, path), folder, secrets.token_hex(32))


def repair_album_credits(spark, path):
    """Bring album credits in line with the songs' credits; returns the changed pairs."""
    return mutations.repair_album_credits(_cat(spark, path), new_work_dir(spark, "repair_album_credits"))


# ----------------------------------------------------------------------------- snapshots


def dedupe_snapshot(spark, path):
    return snapshots.dedupe_snapshot(_cat(spark, path), new_work_dir(spark, "dedupe_snapshot"))


def quarantine_invalid_rows(spark, path):
    return snapshots.quarantine_invalid_rows(_cat(spark, path), new_work_dir(spark, "quarantine_invalid_rows"))


def load_catalog_snapshot(spark, path):
    return snapshots.load_catalog_snapshot(spark, path, new_work_dir(spark, "load_catalog_snapshot"))


def seed_genres_if_empty(spark, path):
    """The genre table if it has rows, else the fixed list, written to a fresh folder."""
    genre = _cat(spark, path).raw("genre")
    return genre if not genre.isEmpty() else snapshots.write_genres_if_empty(spark, new_work_dir(spark, "genres"))


# ----------------------------------------------------------------------------- approximate statistics


def approx_distinct_titles(spark, path):
    return approx.approx_distinct_titles(_cat(spark, path))


def approx_duration_quantiles_by_genre(spark, path):
    return approx.approx_duration_quantiles_by_genre(_cat(spark, path))


def approx_listeners_per_song(spark, path):
    return approx.approx_listeners_per_song(_cat(spark, path))


def approx_top_songs(spark, path):
    return approx.approx_top_songs(_cat(spark, path))


# ----------------------------------------------------------------------------- nested views


def nest_album_songs(spark, path):
    return nesting.nest_album_songs(_cat(spark, path))


def nest_person_library(spark, path):
    return nesting.nest_person_library(_cat(spark, path))


def nest_song_credits(spark, path):
    return nesting.nest_song_credits(_cat(spark, path))


def flatten_nested_albums(spark, path):
    """Nest albums with songs and credits, flatten them back, write the tables and
    return the song credits as written."""
    folder = new_work_dir(spark, "flatten_nested_albums")
    nesting.nest_albums_with_credits(_cat(spark, path)).write.parquet(f"{folder}/nested")
    tables = nesting.flatten_nested_albums(spark.read.parquet(f"{folder}/nested"))
    nesting.write_tables(tables, folder)
    return read_catalog(spark, folder, ["song_artist"]).raw("song_artist").select("song_id", "artist_id")


def flatten_nested_persons(spark, path):
    """Nest people with playlists and favourites, flatten them back, write the tables and
    return the ownership links as written."""
    folder = new_work_dir(spark, "flatten_nested_persons")
    nesting.nest_persons_with_playlists(_cat(spark, path)).write.parquet(f"{folder}/nested")
    tables = nesting.flatten_nested_persons(spark.read.parquet(f"{folder}/nested"))
    nesting.write_tables(tables, folder)
    return read_catalog(spark, folder, ["person_playlist"]).raw("person_playlist").select(
        "person_id", "playlist_id"
    )


# ----------------------------------------------------------------------------- generation


SEED = 42


def _seed_config(spark, path):
    """The scale at which a generated catalog has as many artists as the given one."""
    artists = _cat(spark, path).ids("artist").count()
    return generate.SeedConfig(scale=max(1, artists) / generate.SeedConfig.artists_per_scale, seed=SEED)


def gen_artists(spark, path):
    """As many synthetic artists as the catalog has distinct artist ids."""
    return generate.gen_artists(spark, _seed_config(spark, path).artist_count, SEED)


def gen_albums(spark, path):
    """Synthetic albums for every artist of the catalog, with main genres from its genre table."""
    cat = _cat(spark, path)
    return generate.gen_albums(cat.raw("artist"), cat.raw("genre"), SEED)


def gen_songs(spark, path):
    """Synthetic songs for albums generated from the catalog's artists."""
    cat = _cat(spark, path)
    albums = generate.gen_albums(cat.raw("artist"), cat.raw("genre"), SEED)
    return generate.gen_songs(albums, cat.raw("genre"), SEED)


def gen_song_credits(spark, path):
    """Credits for songs generated from the catalog's artists, drawn among those artists."""
    cat = _cat(spark, path)
    albums = generate.gen_albums(cat.raw("artist"), cat.raw("genre"), SEED)
    songs = generate.gen_songs(albums, cat.raw("genre"), SEED)
    return generate.gen_song_credits(songs, albums, cat.raw("artist"), SEED)


def gen_persons(spark, path):
    """Synthetic people, at the scale given by the catalog's artists."""
    return generate.gen_persons(spark, _seed_config(spark, path).person_count, SEED)


def gen_favourite_albums(spark, path):
    """Favourite albums for the catalog's people, drawn among its albums."""
    cat = _cat(spark, path)
    return generate.gen_favourite_albums(cat.raw("person"), cat.raw("album"), SEED)


def gen_playlists(spark, path):
    """Write synthetic playlists for the catalog's people, and their owner links."""
    playlists = generate.gen_playlists(_cat(spark, path).raw("person"), SEED)
    folder = new_work_dir(spark, "gen_playlists")
    write_table(playlists, folder, "playlist")
    write_table(generate.owner_links(playlists), folder, "person_playlist")
    return playlists


def gen_playlist_songs(spark, path):
    """Entries for the catalog's playlists, drawn among its songs."""
    cat = _cat(spark, path)
    return generate.gen_playlist_songs(cat.raw("playlist"), cat.raw("song"), SEED)


def seed_catalog(spark, path):
    """A synthetic catalog scaled to the given one (one unit of scale per 40 artists)."""
    return generate.seed_catalog(spark, _seed_config(spark, path), new_work_dir(spark, "seed_catalog"))


# ----------------------------------------------------------------------------- streams


def stream_song_popularity(spark, path):
    """Count entries per song while song_playlist is read as a stream; the final counts."""
    from melodia.streaming.popularity import current_counts, run_song_popularity
    from melodia.streaming.sources import table_stream

    folder = new_work_dir(spark, "stream_song_popularity")
    query = run_song_popularity(table_stream(spark, path, "song_playlist"), f"{folder}/counts", f"{folder}/checkpoint")
    query.awaitTermination()
    return current_counts(spark, f"{folder}/counts")


def stream_catalog_ingest(spark, path):
    """Ingest every table as a stream with quarantine and repeat removal; the final counts."""
    from melodia import schema
    from melodia.streaming.ingest import ingest_counts, run_ingest
    from melodia.streaming.sources import table_stream

    folder = new_work_dir(spark, "stream_catalog_ingest")
    # The tables' streams are independent and run side by side.
    queries = [
        run_ingest(table_stream(spark, path, table), table, f"{folder}/out", f"{folder}/checkpoint/{table}")
        for table in schema.CREATE_ORDER
    ]
    for query in queries:
        query.awaitTermination()
    return ingest_counts(spark, f"{folder}/out")


def stream_orphan_links(spark, path):
    """Track entries whose song or playlist is missing as song_playlist streams in."""
    from melodia.streaming.orphans import orphan_report, run_orphan_tracking
    from melodia.streaming.sources import table_stream

    cat = _cat(spark, path)
    folder = new_work_dir(spark, "stream_orphan_links")

    def parents():
        return cat.raw("song").select("id"), cat.raw("playlist").select("id")

    query = run_orphan_tracking(
        table_stream(spark, path, "song_playlist"), parents, f"{folder}/pending", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    songs, playlists = parents()
    return orphan_report(spark, f"{folder}/pending", songs, playlists)


# ----------------------------------------------------------------------------- graph


def artist_collaboration_components(spark, path):
    from melodia.plans.graph import artist_collaboration_components as components

    return components(_cat(spark, path))


# ----------------------------------------------------------------------------- learning


def predict_song_genre(spark, path):
    from melodia.plans.learning import predict_song_genre as predict

    return predict(_cat(spark, path))


def listener_segments(spark, path):
    from melodia.plans.learning import listener_segments as segments

    return segments(_cat(spark, path))


def recommend_songs(spark, path):
    from melodia.plans.learning import recommend_songs as recommend

    return recommend(_cat(spark, path))


# ----------------------------------------------------------------------------- the same results in DuckDB SQL
# Each statement runs over the raw tables registered as views under their names.

BLOCKING_REFERENCES_SQL = """
SELECT DISTINCT 'song' AS table_name, 'album_id' AS column, id AS row_id FROM song
WHERE album_id IN (SELECT id FROM album WHERE drop_date = DATE '1900-01-01')
"""

DELETE_ARTISTS_CASCADE_SQL = """
WITH gone AS (SELECT DISTINCT id FROM artist WHERE number_of_auditions <= 0)
SELECT DISTINCT 'artist' AS table_name, id AS row_id, 'deleted' AS action FROM artist WHERE id IN (SELECT id FROM gone)
UNION SELECT DISTINCT 'song_artist', id, 'deleted' FROM song_artist WHERE artist_id IN (SELECT id FROM gone)
UNION SELECT DISTINCT 'album_artist', id, 'deleted' FROM album_artist WHERE artist_id IN (SELECT id FROM gone)
"""

DELETE_ALBUMS_CASCADE_SQL = """
WITH gone AS (SELECT DISTINCT id FROM album WHERE drop_date = DATE '1900-01-01'),
     songs AS (SELECT DISTINCT id FROM song WHERE album_id IN (SELECT id FROM gone))
SELECT DISTINCT 'album' AS table_name, id AS row_id, 'deleted' AS action FROM gone
UNION SELECT DISTINCT 'song', id, 'deleted' FROM songs
UNION SELECT DISTINCT 'person_album', id, 'deleted' FROM person_album WHERE album_id IN (SELECT id FROM gone)
UNION SELECT DISTINCT 'album_artist', id, 'deleted' FROM album_artist WHERE album_id IN (SELECT id FROM gone)
UNION SELECT DISTINCT 'song_playlist', id, 'deleted' FROM song_playlist WHERE song_id IN (SELECT id FROM songs)
UNION SELECT DISTINCT 'song_artist', id, 'deleted' FROM song_artist WHERE song_id IN (SELECT id FROM songs)
"""

DELETE_PERSONS_CASCADE_SQL = """
WITH p AS (SELECT DISTINCT id, email, phone_number FROM person),
     gone AS (
       SELECT id FROM p WHERE email IN (SELECT email FROM p WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT id) > 1)
       UNION
       SELECT id FROM p WHERE phone_number IN (
         SELECT phone_number FROM p WHERE phone_number IS NOT NULL GROUP BY phone_number HAVING count(DISTINCT id) > 1))
SELECT DISTINCT 'person' AS table_name, id AS row_id, 'deleted' AS action FROM gone
UNION SELECT DISTINCT 'person_album', id, 'deleted' FROM person_album WHERE person_id IN (SELECT id FROM gone)
UNION SELECT DISTINCT 'person_playlist', id, 'deleted' FROM person_playlist WHERE person_id IN (SELECT id FROM gone)
"""

DELETE_GENRES_SET_NULL_SQL = """
WITH g AS (SELECT DISTINCT id, lower(regexp_replace(genre_name, '^\\s+|\\s+$', '', 'g')) AS name
           FROM genre WHERE genre_name IS NOT NULL AND id IS NOT NULL),
     gone AS (SELECT id FROM g WHERE id > (SELECT min(id) FROM g AS h WHERE h.name = g.name))
SELECT DISTINCT 'genre' AS table_name, id AS row_id, 'deleted' AS action FROM gone
UNION SELECT DISTINCT 'song', id, 'set_null' FROM song WHERE genre_id IN (SELECT id FROM gone)
"""

PURGE_ORPHAN_LINKS_SQL = """
SELECT DISTINCT table_name, row_id, 'deleted' AS action FROM (
  SELECT 'person_playlist' AS table_name, id AS row_id FROM person_playlist
   WHERE person_id NOT IN (SELECT id FROM person WHERE id IS NOT NULL)
      OR playlist_id NOT IN (SELECT id FROM playlist WHERE id IS NOT NULL)
  UNION ALL SELECT 'person_album', id FROM person_album
   WHERE person_id NOT IN (SELECT id FROM person WHERE id IS NOT NULL)
      OR album_id NOT IN (SELECT id FROM album WHERE id IS NOT NULL)
  UNION ALL SELECT 'song_playlist', id FROM song_playlist
   WHERE song_id NOT IN (SELECT id FROM song WHERE id IS NOT NULL)
      OR playlist_id NOT IN (SELECT id FROM playlist WHERE id IS NOT NULL)
  UNION ALL SELECT 'song_artist', id FROM song_artist
   WHERE song_id NOT IN (SELECT id FROM song WHERE id IS NOT NULL)
      OR artist_id NOT IN (SELECT id FROM artist WHERE id IS NOT NULL)
  UNION ALL SELECT 'album_artist', id FROM album_artist
   WHERE album_id NOT IN (SELECT id FROM album WHERE id IS NOT NULL)
      OR artist_id NOT IN (SELECT id FROM artist WHERE id IS NOT NULL))
"""

REKEY_GENRES_CASCADE_SQL = """
WITH ids AS (SELECT DISTINCT id FROM genre WHERE id IS NOT NULL),
     m AS (SELECT id AS old_id, (SELECT max(id) FROM genre) + row_number() OVER (ORDER BY id) AS new_id FROM ids)
SELECT DISTINCT 'genre' AS table_name, g.id AS row_id, 'id' AS column, g.id AS old_value, m.new_id AS new_value
FROM genre g JOIN m ON g.id = m.old_id
UNION
SELECT DISTINCT 'song', s.id, 'genre_id', s.genre_id, m.new_id FROM song s JOIN m ON s.genre_id = m.old_id
"""

STREAM_SONG_POPULARITY_SQL = """
WITH sp AS (SELECT DISTINCT ON (id) * FROM song_playlist)
SELECT song_id, CAST(count(playlist_id) AS BIGINT) AS entries FROM sp WHERE song_id IS NOT NULL GROUP BY song_id
"""

STREAM_ORPHAN_LINKS_SQL = """
SELECT DISTINCT 'song_playlist' AS table_name, 'foreign_key:song_id' AS rule, id AS row_id FROM song_playlist
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT id FROM song WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'song_playlist', 'foreign_key:playlist_id', id FROM song_playlist
WHERE playlist_id IS NOT NULL AND playlist_id NOT IN (SELECT id FROM playlist WHERE id IS NOT NULL)
"""

DEDUPE_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows_in, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS rows_out"
    for t in ("person", "playlist", "genre", "album", "song", "artist", "person_playlist",
              "person_album", "song_playlist", "song_artist", "album_artist")
)

SEED_GENRES_IF_EMPTY_SQL = "SELECT id, genre_name FROM genre"

FLATTEN_NESTED_ALBUMS_SQL = """
WITH sa AS (SELECT DISTINCT ON (id) * FROM song_artist),
     s AS (SELECT DISTINCT ON (id) * FROM song)
SELECT sa.song_id, sa.artist_id FROM sa JOIN s ON sa.song_id = s.id
WHERE s.album_id IN (SELECT id FROM album)
"""

FLATTEN_NESTED_PERSONS_SQL = """
WITH pp AS (SELECT DISTINCT ON (id) * FROM person_playlist)
SELECT person_id, playlist_id FROM pp
WHERE person_id IN (SELECT id FROM person) AND playlist_id IN (SELECT id FROM playlist)
"""


def _ingest_sql(table: str) -> str:
    from melodia import schema

    broken = " OR ".join(["id IS NULL"] + [f"{c} IS NULL" for c in schema.required_columns(table)])
    return (
        f"SELECT '{table}' AS table_name, "
        f"CAST(count(*) FILTER (WHERE NOT ({broken})) AS BIGINT) AS accepted, "
        f"CAST(count(*) FILTER (WHERE {broken}) AS BIGINT) AS quarantined "
        f"FROM (SELECT DISTINCT * FROM {table})"
    )


STREAM_CATALOG_INGEST_SQL = " UNION ALL ".join(
    _ingest_sql(t)
    for t in ("person", "playlist", "genre", "album", "song", "artist", "person_playlist",
              "person_album", "song_playlist", "song_artist", "album_artist")
)

LOAD_CATALOG_SNAPSHOT_SQL = (
    "WITH r AS (SELECT table_name, count(*) AS n FROM ("
    + integrity.INTEGRITY_REPORT_SQL
    + ") GROUP BY table_name) "
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_written, "
        f"CAST(coalesce((SELECT n FROM r WHERE table_name = '{t}'), 0) AS BIGINT) AS violations FROM {t}"
        for t in ("person", "playlist", "genre", "album", "song", "artist", "person_playlist",
                  "person_album", "song_playlist", "song_artist", "album_artist")
    )
)

REKEY_ALBUMS_CASCADE_SQL = """
WITH ids AS (SELECT DISTINCT id FROM album WHERE id IS NOT NULL
             AND id NOT IN (SELECT album_id FROM album_artist WHERE album_id IS NOT NULL)
             AND id NOT IN (SELECT album_id FROM person_album WHERE album_id IS NOT NULL)),
     m AS (SELECT id AS old_id, (SELECT max(id) FROM album) + row_number() OVER (ORDER BY id) AS new_id FROM ids)
SELECT DISTINCT 'album' AS table_name, a.id AS row_id, 'id' AS column, a.id AS old_value, m.new_id AS new_value
FROM album a JOIN m ON a.id = m.old_id
UNION
SELECT DISTINCT 'song', s.id, 'album_id', s.album_id, m.new_id FROM song s JOIN m ON s.album_id = m.old_id
"""
