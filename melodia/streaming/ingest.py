"""Streaming ingest of catalog rows with quarantine and exact-repeat removal.

Each table is its own stream.  A row with a NULL id or a NULL in a required
column is quarantined with the rules it breaks; other rows are accepted.  Exact
repeats are dropped by a key that stands for the whole row.  A link is three ids,
so it is its own key; rows with texts and images have a 256-bit digest.  The
de-duplication state holds these keys and survives restarts in the checkpoint.
References are not checked here, since parents may arrive later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from melodia import schema
from melodia.streaming.batches import BatchLog


def _rules(table: str):
    checks = [F.when(F.col("id").isNull(), F.lit("null_id"))] + [
        F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in schema.required_columns(table)
    ]
    return F.array_compact(F.array(*checks))


def row_digest(columns: list[str]):
    """SHA-256 of the whole row as JSON (binary columns base64-encoded, NULLs kept), in 32 bytes."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}), 256))


def classify(rows: DataFrame, table: str) -> DataFrame:
    """Distinct rows with ``rules``: the required-column rules they break (empty when valid)."""
    cols = schema.column_names(table)
    rows = rows.select(*cols)
    if table in schema.LINK_TABLES:
        distinct = rows.dropDuplicates(cols)
    else:
        distinct = rows.withColumn("_digest", row_digest(cols)).dropDuplicates(["_digest"]).drop("_digest")
    return distinct.withColumn("rules", _rules(table))


def run_ingest(rows: DataFrame, table: str, out: str, checkpoint: str):
    """Start ingest of one table's stream; each batch's rows are published exactly once
    under ``out/<table>``, to be read with ``accepted_rows`` and ``quarantined_rows``.

    Spark refuses a checkpoint whose state holds other keys, such as the digests that links
    once had.  Then ingest the source again, with a new ``out`` and ``checkpoint``.
    """
    log = BatchLog(rows.sparkSession, f"{out}/{table}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        log.write_once(batch, batch_id)

    return (
        classify(rows, table)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def _published(spark: SparkSession, out: str, table: str) -> DataFrame:
    return BatchLog(spark, f"{out}/{table}").read(schema.struct_type(table).add("rules", ArrayType(StringType())))


def accepted_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The valid rows of ``table`` ingested so far."""
    return _published(spark, out, table).where(F.size("rules") == 0).select(*schema.column_names(table))


def quarantined_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The rejected rows of ``table`` so far, with the ``rules`` they break."""
    return _published(spark, out, table).where(F.size("rules") > 0).drop("batch_id")


def ingest_counts(spark: SparkSession, out: str, tables=schema.TABLE_NAMES) -> DataFrame:
    """Per table: distinct rows accepted and quarantined so far."""
    valid = F.size("rules") == 0
    parts = [
        _published(spark, out, t)
        .agg(F.count_if(valid).alias("accepted"), F.count_if(~valid).alias("quarantined"))
        .select(F.lit(t).alias("table_name"), "accepted", "quarantined")
        for t in tables
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
