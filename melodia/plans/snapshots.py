"""Catalog-wide maintenance jobs: load, de-duplicate, quarantine, append, create and drop.

Each job writes a new snapshot folder (never over its input) and a completion
marker last; reports are read back from what was written, so they describe the
snapshot as stored.  Row counts are distributed aggregations; only their
one-row results reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodia import catalog, schema
from melodia.catalog import MusicCatalog, read_catalog, table_path
from melodia.operators.ids import assign_dense_ids, next_id
from melodia.plans.integrity import integrity_report
from melodia.session import stored
from melodia.sources.parquet import (
    check_declared_types,
    read_snapshot,
    write_catalog,
    write_marker,
    write_table,
)


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count(df: DataFrame, alias: str, name: str) -> DataFrame:
    """One row: ``table_name`` and the row count of ``df`` as ``alias``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(alias)).select(
        F.lit(name).alias("table_name"), alias
    )


def dedupe_snapshot(cat: MusicCatalog, folder: str) -> DataFrame:
    """Keep each exactly repeated row once (all columns compared, binary ones included)
    and write the cleaned catalog to ``folder``.  Returns rows_in / rows_out per table."""
    spark = next(iter(cat.tables.values())).sparkSession
    for name in schema.CREATE_ORDER:
        if name in cat:
            write_table(cat.dealt(name).distinct(), folder, name)
    write_marker(spark, folder)
    written = read_catalog(spark, folder, cat.names)
    return _union(
        [
            _count(cat.raw(n), "rows_in", n).join(_count(written.raw(n), "rows_out", n), "table_name")
            for n in cat.names
        ]
    )


def quarantine_invalid_rows(
    cat: MusicCatalog, folder: str, profile: str = schema.DEFAULT_PROFILE
) -> DataFrame:
    """Split every table into valid rows and rows that break an integrity rule.

    Exact repeats are kept once first.  A row is quarantined when its table and
    id (or a NULL id, when the table has one) appear in the integrity report;
    its rules are kept as a sorted array.  Valid rows go to ``folder/valid``,
    quarantined rows with their rules to ``folder/quarantine``; ``folder/distinct``
    holds both together.
    """
    spark = next(iter(cat.tables.values())).sparkSession
    # Stored once: the audit then reads only the columns it checks, and each table is
    # split without sorting out its repeats again.
    for name in cat.names:
        write_table(cat.dealt(name).distinct(), f"{folder}/distinct", name)
    deduped = read_catalog(spark, f"{folder}/distinct", cat.names)
    # The report is written once and read back, so the eleven table splits
    # below share one audit run.  It holds at most a few rules per offending row.
    report_path = f"{folder}/_report.parquet"
    (
        integrity_report(deduped, profile)
        .groupBy("table_name", "row_id")
        .agg(F.array_sort(F.collect_set("rule")).alias("rules"))
        .write.parquet(report_path)
    )
    reasons = spark.read.parquet(report_path)
    for name in schema.CREATE_ORDER:
        if name not in deduped:
            continue
        mine = reasons.where(F.col("table_name") == name).drop("table_name")
        rows = deduped.raw(name)
        by_id = rows.join(mine.where("row_id IS NOT NULL").withColumnRenamed("row_id", "id"), "id", "left")
        null_rules = mine.where("row_id IS NULL").select(F.col("rules").alias("null_rules"))
        flagged = by_id.join(F.broadcast(null_rules.limit(1)), F.col("id").isNull(), "left").withColumn(
            "rules", F.coalesce(F.col("rules"), F.col("null_rules"))
        ).drop("null_rules")
        write_table(flagged.where(F.col("rules").isNull()), f"{folder}/valid", name)
        flagged.where(F.col("rules").isNotNull()).write.parquet(table_path(f"{folder}/quarantine", name))
    write_marker(spark, f"{folder}/valid")
    write_marker(spark, folder)
    return _union(
        [
            _count(spark.read.parquet(table_path(f"{folder}/valid", n)), "valid_rows", n).join(
                _count(spark.read.parquet(table_path(f"{folder}/quarantine", n)), "quarantined_rows", n),
                "table_name",
            )
            for n in deduped.names
        ]
    )


def load_catalog_snapshot(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Read the raw tables with their declared schemas, audit them and write a typed snapshot.

    Fails on a missing table or a stored column of the wrong type.  The
    snapshot keeps the rows as read; ``violations`` counts the integrity
    report's rows per table under the default profile.  The marker is written
    last; after a stop, rerun into a fresh folder.
    """
    if folder.rstrip("/") == source.rstrip("/"):
        raise ValueError("the snapshot folder must differ from the source folder")
    check_declared_types(spark, source)
    cat = read_catalog(spark, source)
    write_catalog(cat, folder, marker=False)
    written = read_catalog(spark, folder)
    report = integrity_report(written).groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("violations")
    )
    counts = _union(
        [
            _count(cat.raw(n), "rows_read", n).join(_count(written.raw(n), "rows_written", n), "table_name")
            for n in schema.TABLE_NAMES
        ]
    )
    summary = counts.join(F.broadcast(report), "table_name", "left").select(
        "table_name",
        "rows_read",
        "rows_written",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
    )
    summary.write.parquet(f"{folder}/_load_report.parquet")
    write_marker(spark, folder)
    return spark.read.parquet(f"{folder}/_load_report.parquet")


def seed_if_empty(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``target`` unchanged if it has any row, else ``rows``.  Only the first row
    of ``target`` is read to decide; running it twice equals running it once."""
    return target if not target.isEmpty() else rows


def seed_genres_if_empty(genre: DataFrame, names=schema.GENRES) -> DataFrame:
    """The genre table unchanged if it has any row, else the fixed list with ids 1, 2, ..."""
    spark = genre.sparkSession
    fixed = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "id bigint, genre_name string")
    return seed_if_empty(genre, fixed)


def write_genres_if_empty(spark: SparkSession, folder: str, names=schema.GENRES) -> DataFrame:
    """Write the fixed genre list to ``folder/genre.parquet`` only when that table is
    missing or empty; return the genre table as stored afterwards."""
    from melodia.sources.parquet import path_exists

    path = table_path(folder, "genre")
    current = (
        spark.read.schema(schema.struct_type("genre")).parquet(path)
        if path_exists(spark, path)
        else spark.createDataFrame([], schema.struct_type("genre"))
    )
    if current.isEmpty():
        write_table(seed_genres_if_empty(current, names), folder, "genre", mode="append")
    return spark.read.schema(schema.struct_type("genre")).parquet(path)


def create_catalog_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Create the eleven empty tables under ``folder`` with declared columns and types.

    An existing non-empty table is left untouched and the job fails.  Returns
    one row per column, read back from the created tables' schemas.
    """
    from melodia.sources.parquet import path_exists

    for name in schema.CREATE_ORDER:
        path = table_path(folder, name)
        if path_exists(spark, path):
            if not spark.read.parquet(path).isEmpty():
                raise RuntimeError(f"table {name} at {path} is not empty")
            continue
        spark.createDataFrame([], schema.struct_type(name)).write.parquet(path)
    rows = []
    for name in schema.TABLE_NAMES:
        stored = spark.read.parquet(table_path(folder, name)).schema
        declared = {c.name: c for c in schema.TABLES[name]}
        for pos, f in enumerate(stored.fields, start=1):
            rows.append((name, f.name, pos, f.dataType.simpleString(), declared[f.name].required))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, required boolean"
    )


def _table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}")


# Databases this process created; only their tables may be dropped here.
_CREATED_DATABASES: set[str] = set()


def register_catalog_tables(cat: MusicCatalog, database: str, location: str) -> None:
    """Save the catalog as tables of a new Spark database stored under ``location``."""
    spark = next(iter(cat.tables.values())).sparkSession
    if spark.catalog.databaseExists(database):
        raise RuntimeError(f"database {database} already exists")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location}'")
    _CREATED_DATABASES.add(database)
    for name in schema.CREATE_ORDER:
        if name in cat:
            cat.raw(name).write.format("parquet").saveAsTable(f"`{database}`.`{name}`")


def drop_catalog_schema(spark: SparkSession, database: str) -> DataFrame:
    """Drop the catalog's tables from a Spark database, children before parents.

    Spark removes each managed table's data and metadata.  A missing table is
    skipped; each dropped table is reported with its step in the drop order.
    Only databases created by :func:`register_catalog_tables` in this process
    are accepted, so nothing this job did not make is ever removed.
    """
    if database not in _CREATED_DATABASES:
        raise PermissionError(f"database {database} was not created by this process; not dropping it")
    rows = []
    for step, name in enumerate(schema.DROP_ORDER, start=1):
        if _table_exists(spark, database, name):
            spark.sql(f"DROP TABLE `{database}`.`{name}`")
            rows.append((step, name))
    return spark.createDataFrame(rows, "step int, table_name string")


def append_catalog_batch(
    cat: MusicCatalog, batch: dict[str, DataFrame], profile: str = schema.DEFAULT_PROFILE
) -> tuple[MusicCatalog | None, DataFrame]:
    """Insert a batch of rows into several tables with fresh ids, or reject the whole batch.

    Batch rows carry provisional ids that are zero or negative; a reference
    (in the batch) to a zero or negative id points at the batch row of the
    parent table with that provisional id, while positive references point at
    existing rows.  New rows get dense ids above each table's current maximum,
    in the order -1, -2, -3, ... of their provisional ids.  The combined catalog is audited on the new rows
    (required columns, unique keys, references, checks); any finding rejects
    the batch.  Returns (new catalog or None, findings).
    """
    # Stored: counted, then read twice to be sorted.
    given = MusicCatalog(
        {n: stored(batch[n].select(*schema.column_names(n)), "append_batch") for n in schema.CREATE_ORDER if n in batch}
    )
    starts: dict[str, int] = {}
    id_maps: dict[str, DataFrame] = {}
    renumbered: dict[str, DataFrame] = {}
    for name in schema.CREATE_ORDER:
        if name not in given:
            continue
        rows = given.raw(name).withColumnRenamed("id", "_prov").withColumn("_order", -F.col("_prov"))
        starts[name] = next_id(cat.raw(name)).first()[0]
        numbered = assign_dense_ids(
            rows, ["_order"], start=starts[name], id_col="id", rows=given.row_counts.get(name, 0)
        )
        id_maps[name] = numbered.select("_prov", F.col("id").alias("_new"))
        renumbered[name] = numbered.drop("_order")
    new_tables = {}
    for name, df in renumbered.items():
        for fk in schema.foreign_keys_from(name):
            if fk.parent not in id_maps:
                continue
            m = id_maps[fk.parent].withColumnRenamed("_prov", fk.column)
            # The new ids are looked up in a hash table, so the rows are neither sorted nor held.
            few = given.row_counts.get(fk.parent, 0) <= catalog.ROWS_AT_ONCE
            df = (
                df.join(m.hint("broadcast" if few else "shuffle_hash"), fk.column, "left")
                .withColumn(
                    fk.column,
                    # An unknown provisional id stays as it is and is found as a missing parent.
                    F.when(F.col(fk.column) <= 0, F.coalesce("_new", fk.column)).otherwise(F.col(fk.column)),
                )
                .drop("_new")
            )
        # Stored: counted, audited and written from there.
        new_tables[name] = stored(df.select(*schema.column_names(name)), "append_rows", catalog.ROWS_AT_ONCE)
    merged = cat.replace(**{n: cat.raw(n).unionByName(df) for n, df in new_tables.items()})
    # All ids from a table's start on are new, and no others.
    is_new = reduce(
        lambda a, b: a | b, [(F.col("table_name") == n) & (F.col("row_id") >= start) for n, start in starts.items()]
    )
    # Only tables that the batch touches are audited, with the two that have rules of their own.
    touched = {"artist", "person", *new_tables, *(fk.parent for n in new_tables for fk in schema.foreign_keys_from(n))}
    findings = (
        integrity_report(MusicCatalog({n: merged.raw(n) for n in merged.names if n in touched}), profile)
        .where(is_new)
        .select("table_name", "rule", "row_id")
    )
    if not findings.isEmpty():
        return None, findings
    return merged, findings


def write_catalog_batch(
    cat: MusicCatalog, batch: dict[str, DataFrame], folder: str, base: str, profile: str = schema.DEFAULT_PROFILE
) -> tuple[MusicCatalog | None, DataFrame]:
    """:func:`append_catalog_batch`, stored: an accepted batch becomes a new snapshot in ``folder``.

    ``base`` is the folder that ``cat`` was read from; tables without new rows are
    referenced there.  The completion marker is written last.  A rejected batch
    writes nothing.  Returns (the snapshot as stored or None, findings).
    """
    merged, findings = append_catalog_batch(cat, batch, profile)
    if merged is None:
        return None, findings
    write_catalog(merged, folder, reuse={n: base for n in cat.names if n not in batch})
    return read_snapshot(findings.sparkSession, folder), findings


def _quarantine_sql() -> str:
    from melodia.plans.integrity import INTEGRITY_REPORT_SQL

    deduped = ", ".join(f"{t} AS (SELECT DISTINCT * FROM {t})" for t in schema.TABLE_NAMES)
    parts = []
    for t in schema.TABLE_NAMES:
        flagged = (
            f"coalesce(id IN (SELECT row_id FROM r WHERE table_name = '{t}' AND row_id IS NOT NULL), false) "
            f"OR (id IS NULL AND EXISTS (SELECT 1 FROM r WHERE table_name = '{t}' AND rule = 'null_id'))"
        )
        parts.append(
            f"SELECT '{t}' AS table_name, CAST(count(*) FILTER (WHERE NOT q) AS BIGINT) AS valid_rows, "
            f"CAST(count(*) FILTER (WHERE q) AS BIGINT) AS quarantined_rows FROM (SELECT {flagged} AS q FROM {t})"
        )
    return f"WITH {deduped}, r AS ({INTEGRITY_REPORT_SQL}) " + " UNION ALL ".join(parts)


# The quarantine counts in DuckDB SQL (default profile), over the raw tables registered as views.
QUARANTINE_INVALID_ROWS_SQL = _quarantine_sql()
