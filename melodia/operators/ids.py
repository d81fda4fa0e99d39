"""Dense surrogate ids in a stated order, computed in parallel.

A window ``row_number()`` over the whole table would run in one task.
Instead the rows are range-partitioned and sorted by the full ordering, each
row gets its position inside its partition from ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33 bits), the
partition sizes (one small row per partition) are turned into running offsets,
and id = start + offset + position.  The sorted rows are checkpointed to the
shared checkpoint folder first, so the counts and the positions come from one
materialisation even if executors are lost and tasks rerun.

Ties are broken by every remaining column in ascending binary order with
nulls first, so the ids do not depend on how the input was partitioned;
identical rows are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodia import catalog
from melodia.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def assign_dense_ids(
    df: DataFrame,
    order_by: list[str],
    start=1,
    id_col: str = "new_id",
    checkpoint: bool = True,
    rows: int = 0,
) -> DataFrame:
    """Return ``df`` with ``id_col`` numbered ``start .. start + N - 1`` in the stated order.

    ``order_by`` columns sort ascending with nulls first; every other column
    breaks ties the same way.  ``start`` is an int or a one-row, one-column
    DataFrame (for example the current maximum id plus one).  ``rows`` is the number of
    rows, if known: many are then sorted in tasks of about ``ROWS_AT_ONCE``, not sized by bytes.
    """
    rest = [c for c in df.columns if c not in order_by]
    keys = [F.asc_nulls_first(c) for c in list(order_by) + rest]
    tasks = []
    if rows > catalog.ROWS_AT_ONCE:
        # Never fewer than Spark starts with, for rows that hold large images or audio.
        usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tasks = [max(usual, rows // catalog.ROWS_AT_ONCE + 1)]
    sorted_df = df.repartitionByRange(*tasks, *keys).sortWithinPartitions(*keys)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        checkpoint_dir(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if isinstance(start, DataFrame):
        # A single value, read once.
        start = start.first()[0]
    offsets = offsets.withColumn("_start", F.lit(int(start)).cast("bigint"))
    # One row per partition: a bounded broadcast.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_start") + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_mid", "_part", "_pos", "_offset", "_start")
    )


def next_id(df: DataFrame, column: str = "id") -> DataFrame:
    """One-row frame: the largest ``column`` value plus 1 (1 for an empty table)."""
    return df.agg((F.coalesce(F.max(column), F.lit(0)) + 1).cast("bigint").alias("start"))
