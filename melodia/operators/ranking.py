"""Global ranks without a single-partition window over the data.

``RANK() OVER (ORDER BY score DESC)`` on a whole table makes Spark move every
row to one partition.  A rank only depends on how many rows have a strictly
higher score, so we rank a histogram instead: count rows per distinct score,
take a running sum over that small table, and join the rank back by score.

Size bound: positive integer scores whose total is N take at most about
sqrt(2N) distinct values, so the histogram (the only single-partition step and
the only broadcast side) stays small however large the data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_score(df: DataFrame, score: str, rank: str, weight: str | None = None) -> DataFrame:
    """Add ``rank``: 1 plus the total weight of rows with a strictly greater ``score``.

    Without ``weight`` each row weighs 1, which is SQL's ``RANK()`` ordered by
    ``score`` descending: ties share a rank and leave gaps.  With ``weight`` a row
    stands for that many ranked rows (used to rank expanded rows without
    expanding them first).  ``score`` must be non-null.
    """
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    hist = df.groupBy(score).agg(F.sum(w).alias("_weight"))
    above = Window.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        score, (F.coalesce(F.sum("_weight").over(above), F.lit(0)) + 1).cast("bigint").alias(rank)
    )
    return df.join(F.broadcast(ranks), on=score, how="inner")
