"""Integrity audits: the catalog's declared rules, checked as set-based jobs over whole tables.

Parquet enforces none of NOT NULL, primary keys, unique keys, CHECK rules or
foreign keys, so each rule is a query that returns its offenders as
``(table_name, rule, row_id)``, one row per offending row and rule.

Scale notes:

* NOT NULL: one filtered pass per table; ``IsNull`` filters reach the scan and
  only offending rows are exploded and de-duplicated.
* Repeated ids: a counting aggregation per table, in tasks of a bounded number of rows.
* Unique keys: values are counted per key with partial aggregation; only the
  repeated values are joined back, through :func:`skewed_join`, so a value
  shared by a huge number of rows never lands in a single task.
* Foreign keys: child rows are anti-joined with a hash table of the parent's ids,
  so a task's memory follows the number of parents it holds, never that of child rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodia import catalog, schema
from melodia.catalog import MusicCatalog
from melodia.operators.joins import skewed_join

def _finding(df: DataFrame, table: str, rule, row_id="id") -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    id_col = F.col(row_id) if isinstance(row_id, str) else row_id
    return df.select(
        F.lit(table).alias("table_name"), rule_col.alias("rule"), id_col.cast("bigint").alias("row_id")
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _not_null_rows(cat: MusicCatalog) -> DataFrame:
    frames = []
    for table in schema.ENTITY_TABLES:
        if table not in cat:
            continue
        cols = schema.required_columns(table)
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        rules = F.array_compact(
            F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in cols])
        )
        offenders = cat.raw(table).where(any_null).select("id", F.explode(rules).alias("rule"))
        frames.append(_finding(offenders, table, F.col("rule")))
    return _union(frames)


def audit_not_null(cat: MusicCatalog) -> DataFrame:
    """Rows with a NULL in a required non-key column: rule ``not_null:<column>``."""
    return _not_null_rows(cat).distinct()


def _primary_key_rows(cat: MusicCatalog) -> DataFrame:
    # Each table is counted where its rows are dealt by id; the NULL id of a table forms its own group.
    counts = _union([cat.dealt(t).groupBy("id").count().withColumn("table_name", F.lit(t)) for t in cat.names])
    offenders = counts.where(F.col("id").isNull() | (F.col("count") > 1))
    return offenders.select(
        "table_name",
        F.when(F.col("id").isNull(), F.lit("null_id")).otherwise(F.lit("repeated_id")).alias("rule"),
        F.col("id").cast("bigint").alias("row_id"),
    )


def audit_primary_keys(cat: MusicCatalog) -> DataFrame:
    """NULL ids (``null_id``, row_id NULL, once per table) and ids carried by two or
    more rows (``repeated_id``)."""
    return _primary_key_rows(cat).distinct()


def _shared_values(people: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Ids of people whose (non-null) key value is carried by two or more distinct ids."""
    pairs = people.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    pairs = pairs.select("id", *keys).distinct()
    if len(keys) == 1:
        key = keys[0]
        shared = pairs.groupBy(key).agg(F.count("id").alias("n")).where("n > 1").select(key)
        return skewed_join(pairs, shared, key, "left_semi").select("id")
    key_col = F.struct(*keys).alias("_key")
    keyed = pairs.select("id", key_col)
    shared = keyed.groupBy("_key").agg(F.count("id").alias("n")).where("n > 1").select("_key")
    return skewed_join(keyed, shared, "_key", "left_semi", row_id="id").select("id")


def _unique_rows(cat: MusicCatalog, profile: str) -> DataFrame:
    """Findings for every unique key the profile declares on ``person``."""
    keys = schema.UNIQUE_KEYS[schema.check_profile(profile)]
    people = cat.dealt("person", *dict.fromkeys(column for key in keys for column in key))
    return _union([_finding(_shared_values(people, key), "person", "unique:" + ",".join(key)) for key in keys])


def audit_unique_contacts(cat: MusicCatalog) -> DataFrame:
    """People sharing an email (``unique:email``) or a phone number
    (``unique:phone_number``) with another person; values compare exactly."""
    return _unique_rows(cat, "migration").distinct()


def audit_unique_contact_pairs(cat: MusicCatalog) -> DataFrame:
    """People sharing both phone number and email with another person
    (``unique:phone_number,email``)."""
    return _unique_rows(cat, "ddl").distinct()


def audit_unique(cat: MusicCatalog, profile: str = schema.DEFAULT_PROFILE) -> DataFrame:
    """Unique-key findings under a profile."""
    return _unique_rows(cat, profile).distinct()


def _check_rows(cat: MusicCatalog) -> DataFrame:
    # Each declared check is "column > 0"; a NULL passes, as in SQL.
    return _union(
        [
            _finding(cat.raw(table).where(F.col(column) <= 0), table, f"check:{column}")
            for table, column in schema.CHECKS
            if table in cat
        ]
    )


def audit_checks(cat: MusicCatalog) -> DataFrame:
    """Artists whose play count is zero or negative (a NULL count passes)."""
    return _check_rows(cat).distinct()


def orphans(cat: MusicCatalog, fk: schema.ForeignKey) -> DataFrame:
    """Rows of ``fk.child`` whose non-null ``fk.column`` matches no id of ``fk.parent``.

    The parent's ids are looked up in a hash table: in all tasks if they are few, else in the
    task of their key.  Child rows only pass by, so they are neither sorted nor held,
    and adaptive execution may split those of a popular key.
    """
    child = cat.raw(fk.child).select("id", fk.column).where(F.col(fk.column).isNotNull())
    parent = cat.raw(fk.parent).select(F.col("id").alias(fk.column)).dropna()
    few = cat.row_counts.get(fk.parent, 0) <= catalog.ROWS_AT_ONCE
    return child.join(parent.hint("broadcast" if few else "shuffle_hash"), fk.column, "left_anti")


def _foreign_key_rows(cat: MusicCatalog, tables=None) -> DataFrame:
    # One orphan search per key: the ids of one parent are few far more often than
    # those of all parents together.
    frames = [
        _finding(orphans(cat, fk), fk.child, f"foreign_key:{fk.column}")
        for fk in schema.FOREIGN_KEYS
        if (tables is None or fk.child in tables) and fk.child in cat and fk.parent in cat
    ]
    return _union(frames)


def audit_foreign_keys(cat: MusicCatalog, tables=None) -> DataFrame:
    """References to missing rows on the twelve foreign keys: ``foreign_key:<column>``."""
    return _foreign_key_rows(cat, tables).distinct()


def integrity_report(cat: MusicCatalog, profile: str = schema.DEFAULT_PROFILE) -> DataFrame:
    """Every finding of every rule under ``profile``, one row per offending row and rule."""
    # Findings are de-duplicated once, over the union.
    return _union(
        [
            _not_null_rows(cat),
            _primary_key_rows(cat),
            _check_rows(cat),
            _foreign_key_rows(cat),
            _unique_rows(cat, profile),
        ]
    ).distinct()


def integrity_summary(cat: MusicCatalog, profile: str = schema.DEFAULT_PROFILE) -> DataFrame:
    """Number of offending rows per (table, rule) in the integrity report."""
    return (
        integrity_report(cat, profile)
        .groupBy("table_name", "rule")
        .agg(F.count(F.lit(1)).cast("bigint").alias("offenders"))
    )


def blocking_fks(table: str, profile: str, action: str) -> list[schema.ForeignKey]:
    """Foreign keys into ``table`` whose rule is "no action" for ``action`` under ``profile``."""
    if action not in ("delete", "rekey"):
        raise ValueError("action must be 'delete' or 'rekey'")
    fks = schema.foreign_keys_to(schema.check_table(table))
    if action == "delete":
        return [fk for fk in fks if fk.delete_action(profile) == "no_action"]
    return [fk for fk in fks if fk.update_action(profile) == "no_action"]


def blocking_references(
    cat: MusicCatalog,
    table: str,
    ids: DataFrame,
    profile: str = schema.DEFAULT_PROFILE,
    action: str = "delete",
) -> DataFrame:
    """Child rows that forbid deleting or re-keying the rows of ``table`` with the given ids.

    ``ids`` is a DataFrame with an ``id`` column (never a driver-side list).
    Only direct references count: a cascade never reaches a blocking child in
    this schema.  Returns ``(table_name, column, row_id)``, distinct.
    """
    targets = ids.select(F.col("id").cast("bigint")).where("id IS NOT NULL").distinct()
    frames = []
    for fk in blocking_fks(table, profile, action):
        keys = targets.withColumnRenamed("id", fk.column)
        hits = skewed_join(cat.raw(fk.child).select("id", fk.column), keys, fk.column, "left_semi", row_id="id")
        frames.append(
            hits.select(
                F.lit(fk.child).alias("table_name"),
                F.lit(fk.column).alias("column"),
                F.col("id").cast("bigint").alias("row_id"),
            )
        )
    if not frames:
        spark = ids.sparkSession
        return spark.createDataFrame([], "table_name string, column string, row_id bigint")
    return _union(frames).distinct()


# DuckDB statements of the same results, over the raw tables registered as views.

AUDIT_NOT_NULL_SQL = """
SELECT DISTINCT table_name, rule, row_id FROM (
  SELECT 'person' AS table_name, 'not_null:' || c AS rule, id AS row_id FROM (
    SELECT id, unnest(list_filter([CASE WHEN full_name IS NULL THEN 'full_name' END,
                                   CASE WHEN phone_number IS NULL THEN 'phone_number' END,
                                   CASE WHEN password IS NULL THEN 'password' END,
                                   CASE WHEN email IS NULL THEN 'email' END], lambda x: x IS NOT NULL)) AS c FROM person)
  UNION ALL
  SELECT 'playlist', 'not_null:' || c, id FROM (
    SELECT id, unnest(list_filter([CASE WHEN playlist_name IS NULL THEN 'playlist_name' END,
                                   CASE WHEN creation_date IS NULL THEN 'creation_date' END,
                                   CASE WHEN image IS NULL THEN 'image' END], lambda x: x IS NOT NULL)) AS c FROM playlist)
  UNION ALL
  SELECT 'genre', 'not_null:genre_name', id FROM genre WHERE genre_name IS NULL
  UNION ALL
  SELECT 'album', 'not_null:' || c, id FROM (
    SELECT id, unnest(list_filter([CASE WHEN album_name IS NULL THEN 'album_name' END,
                                   CASE WHEN drop_date IS NULL THEN 'drop_date' END,
                                   CASE WHEN image IS NULL THEN 'image' END], lambda x: x IS NOT NULL)) AS c FROM album)
  UNION ALL
  SELECT 'song', 'not_null:' || c, id FROM (
    SELECT id, unnest(list_filter([CASE WHEN song_name IS NULL THEN 'song_name' END,
                                   CASE WHEN duration_us IS NULL THEN 'duration_us' END,
                                   CASE WHEN is_podcast IS NULL THEN 'is_podcast' END,
                                   CASE WHEN image IS NULL THEN 'image' END,
                                   CASE WHEN audio IS NULL THEN 'audio' END], lambda x: x IS NOT NULL)) AS c FROM song)
  UNION ALL
  SELECT 'artist', 'not_null:' || c, id FROM (
    SELECT id, unnest(list_filter([CASE WHEN artist_name IS NULL THEN 'artist_name' END,
                                   CASE WHEN number_of_auditions IS NULL THEN 'number_of_auditions' END,
                                   CASE WHEN image IS NULL THEN 'image' END], lambda x: x IS NOT NULL)) AS c FROM artist)
)
"""

AUDIT_PRIMARY_KEYS_SQL = " UNION ".join(
    f"""SELECT '{t}' AS table_name, 'repeated_id' AS rule, id AS row_id FROM {t}
        WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
        UNION SELECT DISTINCT '{t}', 'null_id', CAST(NULL AS BIGINT) FROM {t} WHERE id IS NULL"""
    for t in schema.TABLE_NAMES
)

AUDIT_UNIQUE_CONTACTS_SQL = """
WITH p AS (SELECT DISTINCT id, email, phone_number FROM person)
SELECT DISTINCT 'person' AS table_name, 'unique:email' AS rule, id AS row_id FROM p
WHERE email IN (SELECT email FROM p WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT id) > 1)
UNION
SELECT DISTINCT 'person', 'unique:phone_number', id FROM p
WHERE phone_number IN (SELECT phone_number FROM p WHERE phone_number IS NOT NULL
                       GROUP BY phone_number HAVING count(DISTINCT id) > 1)
"""

AUDIT_UNIQUE_CONTACT_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT id, email, phone_number FROM person WHERE email IS NOT NULL AND phone_number IS NOT NULL),
     shared AS (SELECT phone_number, email FROM p GROUP BY phone_number, email HAVING count(DISTINCT id) > 1)
SELECT DISTINCT 'person' AS table_name, 'unique:phone_number,email' AS rule, p.id AS row_id
FROM p JOIN shared USING (phone_number, email)
"""

AUDIT_CHECKS_SQL = """
SELECT DISTINCT 'artist' AS table_name, 'check:number_of_auditions' AS rule, id AS row_id
FROM artist WHERE number_of_auditions <= 0
"""

AUDIT_FOREIGN_KEYS_SQL = " UNION ".join(
    f"""SELECT '{fk.child}' AS table_name, 'foreign_key:{fk.column}' AS rule, id AS row_id FROM {fk.child}
        WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT id FROM {fk.parent} WHERE id IS NOT NULL)"""
    for fk in schema.FOREIGN_KEYS
)

INTEGRITY_REPORT_SQL = " UNION ".join(
    f"SELECT * FROM ({q})"
    for q in (AUDIT_NOT_NULL_SQL, AUDIT_PRIMARY_KEYS_SQL, AUDIT_CHECKS_SQL, AUDIT_FOREIGN_KEYS_SQL,
              AUDIT_UNIQUE_CONTACTS_SQL)
)

INTEGRITY_SUMMARY_SQL = f"""
SELECT table_name, rule, CAST(count(*) AS BIGINT) AS offenders FROM ({INTEGRITY_REPORT_SQL}) GROUP BY table_name, rule
"""
