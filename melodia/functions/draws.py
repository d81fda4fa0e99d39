"""Deterministic pseudo-random draws as column expressions.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on another
cluster layout would give other rows.  Every draw here is instead a 64-bit
xxhash of (seed, tag, key columns): the same seed and keys give the same value
on any layout, after any task retry, and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def draw(seed: int, tag: str, *keys) -> Column:
    """A signed 64-bit hash of the seed, a purpose tag and the key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *_cols(keys))


def uniform_int(seed: int, tag: str, lo: int, hi: int, *keys) -> Column:
    """Integer drawn uniformly from ``lo`` to ``hi`` inclusive."""
    span = int(hi) - int(lo) + 1
    return (F.lit(int(lo)) + F.pmod(draw(seed, tag, *keys), F.lit(span))).cast("bigint")


def uniform_below(seed: int, tag: str, n: Column, *keys) -> Column:
    """Integer drawn uniformly from ``0`` to ``n - 1`` for a column bound ``n``."""
    return F.pmod(draw(seed, tag, *keys), n.cast("bigint"))


def one_in(seed: int, tag: str, n: int, *keys) -> Column:
    """True with probability ``1 / n``."""
    return F.pmod(draw(seed, tag, *keys), F.lit(int(n))) == 0


def unit_interval(seed: int, tag: str, *keys) -> Column:
    """A double in [0, 1)."""
    return F.pmod(draw(seed, tag, *keys), F.lit(1 << 53)).cast("double") / float(1 << 53)


def random_bytes(seed: int, tag: str, lo: int, hi: int, *keys) -> Column:
    """Opaque bytes of a length drawn uniformly from ``lo`` to ``hi`` (at most 192)."""
    if hi > 192:
        raise ValueError("random_bytes supports at most 192 bytes")
    length = uniform_int(seed, f"{tag}:len", lo, hi, *keys)
    base = F.concat_ws(":", F.lit(int(seed)), F.lit(tag), *[c.cast("string") for c in _cols(keys)])
    hexed = F.concat(
        F.sha2(F.concat(base, F.lit(":0")), 512),
        F.sha2(F.concat(base, F.lit(":1")), 512),
        F.sha2(F.concat(base, F.lit(":2")), 512),
    )
    return F.unhex(hexed.substr(F.lit(1), (length * 2).cast("int")))


def pick(seed: int, tag: str, values, *keys) -> Column:
    """One element of a fixed Python list, drawn uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (uniform_below(seed, tag, F.lit(len(values)), *keys) + 1).cast("int"))
