"""Import from and export to the operational relational database over JDBC.

The operational schema names tables in CamelCase (``Person``, ``Song2Playlist``),
uses 32- and 64-bit integers, and stores a song's
length as a time of day (``Song.duration``).  The catalog uses snake_case,
bigint everywhere and ``duration_us``, microseconds since midnight.

Reads are split into parallel ranges of ``id`` (``numPartitions`` JDBC queries
per table, bounds taken from the table itself).  Writes go parents first and
keep the catalog's ids; a duration of 24 hours or more cannot be stored as a
time of day, so the export checks all durations before writing anything.
JDBC writes are not atomic across tables, and explicit ids do not advance the
database's sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from melodia import schema
from melodia.catalog import MusicCatalog
from melodia.schema import MICROS_PER_DAY

# Operational table name for each catalog table.
SOURCE_TABLES = {
    "person": "Person",
    "playlist": "Playlist",
    "genre": "Genre",
    "album": "Album",
    "song": "Song",
    "artist": "Artist",
    "person_playlist": "Person2Playlist",
    "person_album": "Person2Album",
    "song_playlist": "Song2Playlist",
    "song_artist": "Song2Artist",
    "album_artist": "Album2Artist",
}


def _source_column(table: str, column: str) -> str:
    """Operational column name: the same snake-case name (unquoted names fold to lower
    case), except that song.duration_us is Song.duration."""
    if table == "song" and column == "duration_us":
        return "duration"
    return column


def time_to_micros(column: Column, dtype) -> Column:
    """Microseconds since midnight of a time of day read as a timestamp or as text."""
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        midnight = F.date_trunc("day", column)
        return (F.unix_micros(column.cast("timestamp")) - F.unix_micros(midnight.cast("timestamp"))).cast("bigint")
    if isinstance(dtype, StringType):
        parts = F.split(column, ":")
        seconds = parts[2].cast("decimal(12,6)")
        return (
            parts[0].cast("bigint") * 3_600_000_000
            + parts[1].cast("bigint") * 60_000_000
            + (seconds * 1_000_000).cast("bigint")
        )
    # A numeric duration is taken as microseconds already.
    return column.cast("bigint")


def micros_to_time(column: Column) -> Column:
    """A time of day (as a timestamp on 1970-01-01 UTC) from microseconds since midnight."""
    return F.timestamp_micros(column)


def from_source(frames: dict[str, DataFrame]) -> MusicCatalog:
    """Catalog tables from operational frames keyed by catalog table name."""
    tables = {}
    for table, df in frames.items():
        by_lower = {c.lower(): c for c in df.columns}
        cols = []
        for col in schema.TABLES[table]:
            src = by_lower[_source_column(table, col.name).lower()]
            if table == "song" and col.name == "duration_us":
                cols.append(time_to_micros(F.col(src), df.schema[src].dataType).alias(col.name))
            else:
                cols.append(F.col(src).cast(col.dtype).alias(col.name))
        tables[table] = df.select(*cols)
    return MusicCatalog(tables)


def to_source(cat: MusicCatalog) -> dict[str, DataFrame]:
    """Operational frames (operational names, time-of-day durations) keyed by catalog table."""
    out = {}
    for table in cat.names:
        cols = []
        for col in schema.TABLES[table]:
            value = F.col(col.name)
            if table == "song" and col.name == "duration_us":
                value = micros_to_time(value)
            cols.append(value.alias(_source_column(table, col.name)))
        out[table] = cat.raw(table).select(*cols)
    return out


def unstorable_durations(cat: MusicCatalog) -> DataFrame:
    """Songs whose duration cannot be stored as a time of day (negative or 24 hours or more)."""
    return cat.raw("song").where(
        (F.col("duration_us") >= F.lit(MICROS_PER_DAY)) | (F.col("duration_us") < 0)
    ).select("id", "duration_us")


def read_jdbc(spark: SparkSession, url: str, properties: dict, partitions: int = 8) -> MusicCatalog:
    """Read the eleven operational tables in parallel ranges of id."""
    frames = {}
    for table, source in SOURCE_TABLES.items():
        quoted = f'"{source}"'
        bounds = (
            spark.read.jdbc(url, f'(SELECT min("id") AS lo, max("id") AS hi FROM {quoted}) b', properties=properties)
            .first()
        )
        lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
        if lo is None:
            frames[table] = spark.read.jdbc(url, quoted, properties=properties)
        else:
            frames[table] = spark.read.jdbc(
                url, quoted, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                numPartitions=partitions, properties=properties,
            )
    return from_source(frames)


def write_jdbc(cat: MusicCatalog, url: str, properties: dict) -> DataFrame:
    """Append the catalog to the operational tables, parents before children.

    Returns (step, table_name, rows_written).  Fails before writing anything if
    a duration cannot be stored.
    """
    spark = next(iter(cat.tables.values())).sparkSession
    if "song" in cat and not unstorable_durations(cat).isEmpty():
        raise ValueError("durations of 24 hours or more cannot be stored as a time of day")
    frames = to_source(cat)
    rows = []
    for step, table in enumerate(schema.CREATE_ORDER, start=1):
        if table not in frames:
            continue
        frames[table].write.jdbc(url, f'"{SOURCE_TABLES[table]}"', mode="append", properties=properties)
        rows.append((step, table, cat.raw(table).count()))
    return spark.createDataFrame(rows, "step int, table_name string, rows_written bigint")


def import_catalog(spark: SparkSession, url: str, properties: dict, folder: str, partitions: int = 8) -> DataFrame:
    """Import the operational tables into a new snapshot folder (marker last) and
    return (table_name, row_count) as written."""
    from functools import reduce

    from melodia.catalog import read_catalog
    from melodia.sources.parquet import write_catalog

    write_catalog(read_jdbc(spark, url, properties, partitions), folder)
    written = read_catalog(spark, folder)
    parts = [
        written.raw(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
        for t in written.names
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
