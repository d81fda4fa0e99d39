"""Deletes and re-keys that follow the catalog's referential actions.

Parquet tables cannot be updated in place, so every change produces a *new*
catalog (lazy DataFrames) plus a change log, and ``apply`` writes the changed
tables to a fresh snapshot folder (unchanged ones are referenced, not copied)
with the change log beside it.  Nothing is
written when the change is blocked: the blocking rows are returned instead.

Ids to delete and re-key mappings are DataFrames, never driver-side lists, so
a change can touch any number of rows.  Propagation walks the foreign keys
parents-first with semi joins, and rows are removed with anti joins.  Ids count as given, also those that only links still know.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodia import schema
from melodia.catalog import MusicCatalog
from melodia.functions.text import normalise_name
from melodia.operators.ids import assign_dense_ids, next_id
from melodia.operators.joins import skewed_join
from melodia.plans.analytics import derive_album_credits
from melodia.plans.integrity import blocking_references, orphans
from melodia.sources.parquet import write_catalog, write_marker, write_table

CHANGE_COLUMNS = "table_name string, row_id bigint, action string"
REKEY_COLUMNS = "table_name string, row_id bigint, column string, old_value bigint, new_value bigint"


@dataclass
class Change:
    """A computed change: the new catalog, its change log and any blocking rows."""

    catalog: MusicCatalog | None
    changes: DataFrame
    blockers: DataFrame | None = None
    blocked: bool = False
    changed: frozenset = frozenset()

    def apply(self, folder: str, base: str | None = None) -> DataFrame:
        """Write the new catalog and the change log under ``folder``; return the log as written.

        With ``base``, the folder the unchanged catalog was read from, only the
        changed tables are written and the snapshot's manifest points at
        ``base`` for the others.  A blocked change changes nothing: its blocking
        rows are written to ``<folder>/blockers.parquet``, a warning names that
        folder, and the log is empty.
        """
        if self.blocked or self.catalog is None:
            self.blockers.write.parquet(f"{folder}/blockers.parquet")
            warnings.warn(f"change blocked; the rows in its way are in {folder}/blockers.parquet", stacklevel=2)
            return self.changes.limit(0)
        reuse = None
        if base is not None:
            reuse = {t: base for t in self.catalog.names if t not in self.changed}
        write_catalog(self.catalog, f"{folder}/catalog", marker=False, reuse=reuse)
        log_path = f"{folder}/changes.parquet"
        self.changes.write.parquet(log_path)
        spark = self.changes.sparkSession
        write_marker(spark, f"{folder}/catalog")
        return spark.read.schema(self.changes.schema).parquet(log_path)


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _ids(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").cast("bigint")).where("id IS NOT NULL").distinct()


def _is_blocked(blockers: DataFrame) -> bool:
    # One small action: whether any blocking row exists.
    return not blockers.isEmpty()


def delete_rows(
    cat: MusicCatalog,
    table: str,
    ids: DataFrame,
    profile: str = schema.DEFAULT_PROFILE,
    check: bool = True,
) -> Change:
    """Delete rows of ``table`` by id with everything the referential actions demand.

    ``cascade`` removes dependants (recursively: album -> song -> links under the
    ``ddl`` profile); ``set_null`` clears the reference; ``no_action`` blocks the
    whole change when any direct reference exists.
    """
    schema.check_profile(profile)
    spark = ids.sparkSession
    targets = _ids(ids)
    if check:
        blockers = blocking_references(cat, table, targets, profile, "delete")
        if _is_blocked(blockers):
            return Change(None, _empty(spark, CHANGE_COLUMNS), blockers, blocked=True)

    removed: dict[str, DataFrame] = {
        table: cat.raw(table).join(targets, "id", "left_semi").select("id")
    }
    keys = {table: targets}  # what references are compared with
    cleared: dict[tuple[str, str], DataFrame] = {}
    for child in schema.CREATE_ORDER:
        for fk in schema.foreign_keys_from(child):
            if fk.parent not in keys or child not in cat:
                continue
            action = fk.delete_action(profile)
            gone = keys[fk.parent].withColumnRenamed("id", fk.column).distinct()
            # A removed parent may be referenced by a large share of the child rows.
            hits = skewed_join(cat.raw(child).select("id", fk.column), gone, fk.column, "left_semi").select("id")
            if action == "cascade":
                removed[child] = hits if child not in removed else removed[child].unionByName(hits)
                keys[child] = removed[child]
            elif action == "set_null":
                cleared[(child, fk.column)] = hits
    removed = {t: df.distinct() for t, df in removed.items()}

    changes = [
        df.select(F.lit(t).alias("table_name"), F.col("id").alias("row_id"), F.lit("deleted").alias("action"))
        for t, df in removed.items()
    ]
    new_tables = {}
    for t, df in removed.items():
        new_tables[t] = cat.raw(t).join(df, "id", "left_anti")
    for (child, column), hits in cleared.items():
        base = new_tables.get(child, cat.raw(child))
        flagged = hits.distinct().withColumn("_clear", F.lit(True))
        if child in removed:
            flagged = flagged.join(removed[child], "id", "left_anti")
        changes.append(
            flagged.select(
                F.lit(child).alias("table_name"), F.col("id").alias("row_id"), F.lit("set_null").alias("action")
            )
        )
        cols = [
            F.when(F.col("_clear"), F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c)
            if c == column
            else F.col(c)
            for c in base.columns
        ]
        new_tables[child] = base.join(flagged, "id", "left").select(*cols)
    return Change(cat.replace(**new_tables), _union(changes).distinct(), changed=frozenset(new_tables))


def delete_artists_cascade(cat: MusicCatalog, ids: DataFrame, profile: str = schema.DEFAULT_PROFILE) -> Change:
    """Delete artists with all their song and album credits (same under both profiles)."""
    return delete_rows(cat, "artist", ids, profile)


def delete_albums_cascade(cat: MusicCatalog, ids: DataFrame, profile: str = schema.DEFAULT_PROFILE) -> Change:
    """Delete albums, their favourite and credit links and, under ``ddl``, their songs
    with those songs' entries and credits.  Under ``migration`` any song blocks."""
    return delete_rows(cat, "album", ids, profile)


def delete_persons_cascade(cat: MusicCatalog, ids: DataFrame, profile: str = schema.DEFAULT_PROFILE) -> Change:
    """Delete people with their favourite-album links and, under ``ddl``, their
    playlist-owner links; playlists stay.  Under ``migration`` an owner link blocks."""
    return delete_rows(cat, "person", ids, profile)


def delete_genres_set_null(cat: MusicCatalog, ids: DataFrame, profile: str = "ddl") -> Change:
    """Delete genres and clear ``song.genre_id`` of their songs (``ddl``); blocked under ``migration``."""
    return delete_rows(cat, "genre", ids, profile)


def rekey(
    cat: MusicCatalog,
    table: str,
    mapping: DataFrame,
    profile: str = schema.DEFAULT_PROFILE,
) -> Change:
    """Give rows of ``table`` new ids (``mapping``: old_id, new_id) and carry cascading references.

    Blocked when a "no action" reference points at an old id, or when a new id
    would repeat an id kept by another row, two old ids share a new id, or one old
    id has several new ones.
    """
    schema.check_profile(profile)
    spark = mapping.sparkSession
    m = mapping.select(F.col("old_id").cast("bigint"), F.col("new_id").cast("bigint")).where(
        "old_id IS NOT NULL AND new_id IS NOT NULL"
    ).distinct()
    old_ids = m.select(F.col("old_id").alias("id"))
    blockers = blocking_references(cat, table, old_ids, profile, "rekey")
    kept = cat.ids(table).join(old_ids, "id", "left_anti")
    collisions = m.join(kept.withColumnRenamed("id", "new_id"), "new_id", "left_semi").select(
        F.lit(table).alias("table_name"), F.lit("id").alias("column"), F.col("old_id").alias("row_id")
    )
    shared = (
        m.groupBy("new_id").agg(F.count("old_id").alias("n")).where("n > 1").select("new_id")
    )
    shared_rows = m.join(shared, "new_id", "left_semi").select(
        F.lit(table).alias("table_name"), F.lit("id").alias("column"), F.col("old_id").alias("row_id")
    )
    forked = (
        m.groupBy("old_id").agg(F.count("new_id").alias("n")).where("n > 1")
        .select(F.lit(table).alias("table_name"), F.lit("id").alias("column"), F.col("old_id").alias("row_id"))
    )
    problems = blockers.unionByName(collisions).unionByName(shared_rows).unionByName(forked).distinct()
    if _is_blocked(problems):
        return Change(None, _empty(spark, REKEY_COLUMNS), problems, blocked=True)

    new_tables = {}
    changes = []
    by_old = m.withColumnRenamed("old_id", "id")
    changes.append(
        cat.raw(table).join(by_old, "id").select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit("id").alias("column"),
            F.col("id").alias("old_value"), F.col("new_id").alias("new_value"),
        )
    )
    new_tables[table] = (
        cat.raw(table).join(by_old, "id", "left")
        .withColumn("id", F.coalesce(F.col("new_id"), F.col("id")))
        .select(*schema.column_names(table))
    )
    for fk in schema.foreign_keys_to(table):
        if fk.update_action(profile) != "cascade" or fk.child not in cat:
            continue
        mm = m.withColumnRenamed("old_id", fk.column)
        child = cat.raw(fk.child)
        changes.append(
            skewed_join(child.select("id", fk.column), mm, fk.column, row_id="id").select(
                F.lit(fk.child).alias("table_name"), F.col("id").alias("row_id"),
                F.lit(fk.column).alias("column"), F.col(fk.column).alias("old_value"),
                F.col("new_id").alias("new_value"),
            )
        )
        new_tables[fk.child] = (
            skewed_join(child, mm, fk.column, "left", row_id="id")
            .withColumn(fk.column, F.coalesce(F.col("new_id"), F.col(fk.column)))
            .select(*schema.column_names(fk.child))
        )
    return Change(cat.replace(**new_tables), _union(changes).distinct(), changed=frozenset(new_tables))


def rekey_genres_cascade(cat: MusicCatalog, mapping: DataFrame, profile: str = "ddl") -> Change:
    """Re-key genres; under ``ddl`` their songs follow, under ``migration`` songs block."""
    return rekey(cat, "genre", mapping, profile)


def rekey_albums_cascade(cat: MusicCatalog, mapping: DataFrame, profile: str = "ddl") -> Change:
    """Re-key albums; songs follow under ``ddl``; any credit or favourite link blocks."""
    return rekey(cat, "album", mapping, profile)


def purge_orphan_links(cat: MusicCatalog) -> Change:
    """Remove link rows whose non-null foreign key matches no parent row."""
    removed: dict[str, DataFrame] = {}
    for fk in schema.FOREIGN_KEYS:
        if fk.child in schema.LINK_TABLES and fk.child in cat and fk.parent in cat:
            ids = orphans(cat, fk).select("id")
            removed[fk.child] = ids if fk.child not in removed else removed[fk.child].unionByName(ids)
    removed = {t: df.distinct() for t, df in removed.items()}
    changes = _union(
        [
            df.select(F.lit(t).alias("table_name"), F.col("id").alias("row_id"), F.lit("deleted").alias("action"))
            for t, df in removed.items()
        ]
    )
    new_tables = {t: cat.raw(t).join(df, "id", "left_anti") for t, df in removed.items()}
    return Change(cat.replace(**new_tables), changes, changed=frozenset(new_tables))


def merge_duplicate_genres(cat: MusicCatalog) -> tuple[DataFrame, Change]:
    """Fold genres whose names differ only in case or outer white space into the smallest id.

    Returns one row per merged genre (``genre_id``, ``kept_id``, ``songs_moved``) and the
    change, in which those genres are gone and their songs have the kept genre.
    """
    genres = cat.raw("genre").where("id IS NOT NULL").select("id", normalise_name(F.col("genre_name")).alias("name"))
    kept = genres.where("name IS NOT NULL").groupBy("name").agg(F.min("id").alias("kept_id"))
    moved = genres.join(kept, "name").where("id != kept_id").select(F.col("id").alias("genre_id"), "kept_id").distinct()
    songs = cat.raw("song").select("id", "genre_id").distinct().groupBy("genre_id").agg(F.count("id").alias("songs"))
    merged = moved.join(songs, "genre_id", "left").select(
        "genre_id", "kept_id", F.coalesce("songs", F.lit(0)).cast("bigint").alias("songs_moved")
    )
    song = cat.raw("song")
    new_song = song.join(moved, "genre_id", "left").withColumn("genre_id", F.coalesce("kept_id", "genre_id"))
    new_genre = cat.raw("genre").join(moved.withColumnRenamed("genre_id", "id"), "id", "left_anti")
    changes = merged.select(
        F.lit("genre").alias("table_name"), F.col("genre_id").alias("row_id"), F.lit("deleted").alias("action")
    )
    new = cat.replace(genre=new_genre, song=new_song.select(*song.columns))
    return merged, Change(new, changes, changed=frozenset({"genre", "song"}))


MERGE_DUPLICATE_GENRES_SQL = """
WITH g AS (SELECT DISTINCT id, lower(trim(genre_name)) AS name FROM genre),
     k AS (SELECT name, min(id) AS kept_id FROM g GROUP BY name)
SELECT g.id AS genre_id, k.kept_id, (SELECT count(DISTINCT s.id) FROM song s WHERE s.genre_id = g.id) AS songs_moved
FROM g JOIN k USING (name) WHERE g.id <> k.kept_id
"""


def repair_album_credits(cat: MusicCatalog, folder: str) -> DataFrame:
    """Add missing album credits and remove wrong ones; writes the new table to ``folder``.

    An album's right artists are the existing ones credited on its songs; albums
    without any keep their credits.  Returns (``album_id``, ``artist_id``, ``change``),
    ``change`` being ``added`` or ``removed``.  Added pairs get ids above all others.
    """
    pair = ["album_id", "artist_id"]
    right = (
        derive_album_credits(cat)
        .join(cat.ids("album").withColumnRenamed("id", "album_id"), "album_id", "left_semi")
        .join(cat.ids("artist").withColumnRenamed("id", "artist_id"), "artist_id", "left_semi")
        .select(*pair)
    )
    stored = cat.raw("album_artist")
    present = stored.where("album_id IS NOT NULL AND artist_id IS NOT NULL").select(*pair).distinct()
    added = right.join(present, pair, "left_anti")
    judged = present.join(right.select("album_id").distinct(), "album_id", "left_semi")
    removed = judged.join(right, pair, "left_anti")
    new = assign_dense_ids(added, pair, start=next_id(stored), id_col="id").select("id", *pair)
    write_table(stored.join(removed, pair, "left_anti").select("id", *pair).unionByName(new), folder, "album_artist")
    return added.withColumn("change", F.lit("added")).unionByName(removed.withColumn("change", F.lit("removed")))


REPAIR_ALBUM_CREDITS_SQL = """
WITH r AS (SELECT DISTINCT s.album_id, sa.artist_id FROM song_artist sa JOIN song s ON sa.song_id = s.id
           WHERE s.album_id IN (SELECT id FROM album) AND sa.artist_id IN (SELECT id FROM artist)),
     p AS (SELECT DISTINCT album_id, artist_id FROM album_artist WHERE album_id IS NOT NULL AND artist_id IS NOT NULL)
SELECT album_id, artist_id, 'added' AS change FROM (SELECT * FROM r EXCEPT SELECT * FROM p)
UNION ALL
SELECT album_id, artist_id, 'removed' AS change FROM (SELECT * FROM p EXCEPT SELECT * FROM r)
WHERE album_id IN (SELECT album_id FROM r)
"""
