"""Streaming reads of catalog tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from melodia import schema
from melodia.catalog import table_path


def _pattern(spark: SparkSession, path: str) -> str:
    """A file-stream source needs a folder or a glob.  A table stored as one file is
    addressed by a glob that matches exactly that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def table_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` (a folder new files land in, or one file) as a stream
    with the table's declared schema."""
    reader = spark.readStream.schema(schema.struct_type(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_pattern(spark, table_path(folder, table)))


def stream_files(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files with ``table``'s declared schema as a stream."""
    reader = spark.readStream.schema(schema.struct_type(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_pattern(spark, source.rstrip(os.sep)))
