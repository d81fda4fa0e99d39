"""Line-oriented text sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodia.operators.ids import assign_dense_ids


def read_name_pool(spark: SparkSession, path: str) -> DataFrame:
    """Titles from a text file, one per line: ``line_no`` (from 1) and ``title``.

    Lines are split on line feeds only, so a carriage return stays in the
    title.  Every leading and trailing double quote is removed; inner quotes,
    spaces and other characters stay, and an empty line gives an empty title.
    Line numbers follow the file order: rows are tagged with their file and
    their position in the scan (splits of one file are read in offset order),
    then numbered densely with prefix sums.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.input_file_name().alias("_file"),
            F.monotonically_increasing_id().alias("_pos"),
            F.regexp_replace("value", r'^"+|"+$', "").alias("title"),
        )
    )
    numbered = assign_dense_ids(lines, ["_file", "_pos"], start=1, id_col="line_no")
    return numbered.select("line_no", "title")
