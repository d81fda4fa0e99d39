"""Equi-joins that stay balanced when one key holds a large share of the rows.

Playlist entries are skewed: one song can hold a tenth (or more) of all
entries.  A plain shuffle join sends every row of that song to one task.  Here
the keys that hold a thousandth of the large side's rows or more are found
first; there can be at most a thousand, so broadcasting them is safe however
large the data is.  Their rows are spread over ``buckets`` salts by a hash of
the row's identity, and the matching rows of the other side are copied once per
salt.  Rows without a key match nothing and are spread too.  Other keys keep salt 0
and join as usual.  The result is exactly the
plain join, and whether a side is broadcast is left to Spark's size estimates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000
BUCKETS = 32


def hot_keys(df: DataFrame, key: str, most: int = HOT_KEYS) -> DataFrame:
    """All non-null values of ``key`` with at least one in ``most`` rows (one column ``key``).

    At most ``most`` values can hold that share, so the ``most`` largest include
    them all.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    return counts.orderBy(F.desc("count"), F.asc(key)).limit(most).where("count > 1").select(key)


def salt_of(rows: list[str], buckets: int = BUCKETS) -> Column:
    """A row's salt, from the columns that tell it from other rows of its key."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in rows]), F.lit(buckets)).cast("int")


def salted(big: DataFrame, hot: DataFrame, on: str, rows: list[str], salt: str = "_salt", buckets: int = BUCKETS) -> DataFrame:
    """``big`` with a column ``salt`` that spreads the rows of the ``hot`` keys and those without a key."""
    marked = big.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), on, "left")
    spread = F.col("_hot") | F.col(on).isNull()
    return marked.withColumn(salt, F.when(spread, salt_of(rows, buckets)).otherwise(F.lit(0))).drop("_hot")


def copied(small: DataFrame, hot: DataFrame, on: str, salt: str = "_salt", buckets: int = BUCKETS) -> DataFrame:
    """``small`` with its rows of the ``hot`` keys once for each value of ``salt``."""
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    marked = small.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), on, "left")
    return marked.withColumn(salt, F.explode(copies)).drop("_hot")


def skewed_join(
    big: DataFrame,
    small: DataFrame,
    on: str,
    how: str = "inner",
    row_id: str | None = None,
    keys: DataFrame | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """``big.join(small, on, how)`` for a ``big`` side whose key may be skewed.

    ``small`` should hold few rows per key (a dimension), since its hot rows are
    copied ``buckets`` times.  ``row_id`` names a column of ``big`` that differs
    between rows of one key; without it all columns are used.  ``keys`` is a
    cheaper frame with the column ``on`` in which to look for hot keys, such as
    the table that ``big`` was made from.  ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``: the kinds that keep ``big`` on the left.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"skewed_join does not support how={how!r}")
    hot = hot_keys(big if keys is None else keys, on)
    rows = [row_id] if row_id else big.columns
    return salted(big, hot, on, rows, buckets=buckets).join(copied(small, hot, on, buckets=buckets), [on, "_salt"], how).drop("_salt")
