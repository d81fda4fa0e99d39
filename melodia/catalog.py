"""The music catalog as a set of Spark DataFrames.

Exports of the catalog are at-least-once: a row may arrive twice as an exact
copy (same id, same values).  ``MusicCatalog.raw`` gives the tables as read;
``MusicCatalog.table`` gives each id once, which is what every analytical job
counts.  Deduplicating by id is a single shuffle keyed on ``id``; Spark keeps that
hash partitioning, so a later join of an entity on its own id needs no second
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodia import schema

ROWS_AT_ONCE = 100_000


@dataclass(frozen=True)
class MusicCatalog:
    """Immutable mapping from table name to DataFrame (raw rows, repeats included)."""

    tables: dict[str, DataFrame] = field(default_factory=dict)

    def raw(self, name: str) -> DataFrame:
        try:
            return self.tables[schema.check_table(name)]
        except KeyError as exc:
            raise KeyError(f"catalog has no table {name!r}") from exc

    def table(self, name: str, *columns: str) -> DataFrame:
        """The table with each id once (exact repeats collapsed).

        With ``columns``, only ``id`` and those columns are kept and the repeats
        are collapsed with ``distinct``: rows that share an id are copies, so this
        is the same set, and it runs as a hash aggregation with map-side
        combining even for text columns (de-duplicating by id alone keeps text
        through a sort-based aggregate).
        """
        if columns:
            return self.raw(name).select("id", *columns).distinct()
        return self.raw(name).dropDuplicates(["id"])

    def ids(self, name: str) -> DataFrame:
        """Distinct non-null ids of a table, as a one-column frame ``id``."""
        return self.raw(name).select("id").where("id IS NOT NULL").distinct()

    @cached_property
    def row_counts(self) -> dict[str, int]:
        """The number of rows of each table, repeats included; counted once."""
        names = [self.tables[n].select(F.lit(n).alias("name")) for n in self.names]
        return {r["name"]: r["count"] for r in reduce(DataFrame.unionAll, names).groupBy("name").count().collect()}

    def dealt(self, name: str, *columns: str) -> DataFrame:
        """``raw`` (all columns, or ``id`` and the given ones) dealt over tasks by id, about ``ROWS_AT_ONCE`` rows each.

        Link rows take a few bytes in a file and in a shuffle, but many times that in an
        aggregation.  Tasks sized by bytes, as Spark sizes them, hold tens of millions of them;
        here a task's memory stays the same however large the table is.
        """
        rows = self.raw(name).select("id", *columns) if columns else self.raw(name)
        return rows.repartition(self.row_counts.get(name, 0) // ROWS_AT_ONCE + 1, "id")

    def replace(self, **changes: DataFrame) -> MusicCatalog:
        merged = dict(self.tables)
        for name, df in changes.items():
            merged[schema.check_table(name)] = df
        return MusicCatalog(merged)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    @property
    def names(self) -> list[str]:
        return [t for t in schema.TABLE_NAMES if t in self.tables]


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Typed scan of one table with its declared schema (never inferred)."""
    return spark.read.schema(schema.struct_type(name)).parquet(table_path(path, name))


def read_catalog(spark: SparkSession, path: str, tables=None) -> MusicCatalog:
    """Typed scan of the catalog tables stored as ``<path>/<table>.parquet``.

    Scans are lazy: only the columns and row groups a query needs are read, and
    filters reach the Parquet reader.
    """
    names = schema.TABLE_NAMES if tables is None else tuple(schema.check_table(t) for t in tables)
    return MusicCatalog({n: read_table(spark, path, n) for n in names})


def register_views(cat: MusicCatalog, prefix: str = "") -> None:
    """Expose every table as a temporary view for ad hoc SQL."""
    for name in cat.names:
        cat.raw(name).createOrReplaceTempView(prefix + name)
