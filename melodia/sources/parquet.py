"""Catalog snapshots on Parquet.

A snapshot is a folder with one ``<table>.parquet`` directory per table and a
``_COMPLETE`` marker written last.  There is no multi-table transaction on
Parquet, so readers trust a snapshot only once its marker exists; a job that
stops half-way leaves an unmarked folder, and a rerun writes a fresh folder.
Jobs never write over the folder they read from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from melodia import schema
from melodia.catalog import MusicCatalog, read_catalog, table_path

MARKER = "_COMPLETE"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, folder: str, text: str = "") -> None:
    """Create ``<folder>/_COMPLETE``; fails if it already exists."""
    fs, p = _jvm_fs(spark, f"{folder.rstrip('/')}/{MARKER}")
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{MARKER}")


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists") -> str:
    """Write one table in its declared column order and types."""
    cols = [df[c].cast(t.dtype).alias(c) for c, t in ((c.name, c) for c in schema.TABLES[name])]
    path = table_path(folder, name)
    df.select(*cols).write.mode(mode).parquet(path)
    return path


MANIFEST = "_TABLES"


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _jvm_fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_catalog(
    cat: MusicCatalog,
    folder: str,
    mode: str = "errorifexists",
    marker: bool = True,
    reuse: dict[str, str] | None = None,
) -> str:
    """Write the tables of ``cat`` under ``folder`` (parents first), then the marker.

    ``reuse`` maps tables that did not change to the folder already holding
    them (an immutable earlier snapshot); those are not copied, and a
    ``_TABLES`` manifest records where every table of the snapshot lives.
    ``mode`` is a Spark save mode; the default refuses to overwrite.
    """
    spark = next(iter(cat.tables.values())).sparkSession
    reuse = reuse or {}
    locations = {}
    for name in schema.CREATE_ORDER:
        if name in reuse:
            locations[name] = table_path(reuse[name], name)
        elif name in cat:
            locations[name] = write_table(cat.raw(name), folder, name, mode)
    if reuse:
        _write_text(
            spark, f"{folder.rstrip('/')}/{MANIFEST}", "".join(f"{n}\t{p}\n" for n, p in locations.items())
        )
    if marker:
        write_marker(spark, folder)
    return folder


def read_snapshot(spark: SparkSession, folder: str, tables=None) -> MusicCatalog:
    """Read a completed snapshot (following its manifest); refuses an unmarked one."""
    if not is_complete(spark, folder):
        raise RuntimeError(f"snapshot {folder} has no completion marker")
    manifest = f"{folder.rstrip('/')}/{MANIFEST}"
    if not path_exists(spark, manifest):
        return read_catalog(spark, folder, tables)
    locations = dict(line.split("\t", 1) for line in _read_text(spark, manifest).splitlines() if line)
    names = [n for n in schema.TABLE_NAMES if n in locations and (tables is None or n in tables)]
    return MusicCatalog(
        {n: spark.read.schema(schema.struct_type(n)).parquet(locations[n]) for n in names}
    )


def check_declared_types(spark: SparkSession, path: str, tables=None) -> None:
    """Fail on a missing table or a column whose stored type differs from the declared one.

    Only Parquet footers are read, never the data.
    """
    names = schema.TABLE_NAMES if tables is None else tables
    for name in names:
        p = table_path(path, name)
        if not path_exists(spark, p):
            raise FileNotFoundError(f"missing catalog table {name} at {p}")
        stored = {f.name: f.dataType for f in spark.read.parquet(p).schema.fields}
        for col in schema.TABLES[name]:
            if col.name not in stored:
                raise ValueError(f"{name}.{col.name} is missing")
            if stored[col.name] != col.dtype:
                raise TypeError(
                    f"{name}.{col.name} is stored as {stored[col.name].simpleString()}, "
                    f"declared {col.dtype.simpleString()}"
                )
