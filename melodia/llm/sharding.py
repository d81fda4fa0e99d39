"""Shards of equal size that keep linked documents together.

Balanced label propagation: documents start in random shards.  In each round
every link key (for example a text that several documents share) counts its
documents per shard, and a document moves to the shard that holds most of its
neighbours, as far as that shard's quota leaves room; once a shard is full, the
next best one with room is chosen.  Documents without links fill the gaps, so the
numbers of rows end at most one apart.

Links run from a document to its keys, never between pairs of documents, and only
keys, counts and shard numbers are shuffled, never texts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodia.operators.ids import assign_dense_ids
from melodia.session import checkpoint_dir

SHARDS = 8
ROUNDS = 6


def _by_shard(frame: DataFrame, shards: int) -> list[int]:
    counts = {r[0]: r[1] for r in frame.groupBy("shard").count().collect()}
    return [counts.get(s, 0) for s in range(shards)]


def _best_shard(votes: Column, own: Column, open_to: list[bool], turn: Column) -> Column:
    """The shard with most votes among the own one and those with room; ties go by ``turn``, the same for a key."""
    shards = len(open_to)
    choices = [
        F.when(F.lit(room) | (own == s), F.struct(F.get(votes, s), F.pmod(turn + s, F.lit(shards)), F.lit(s).alias("shard")))
        for s, room in enumerate(open_to)
    ]
    return F.greatest(*choices)["shard"] if shards > 1 else F.lit(0)


def assign_shards(docs: DataFrame, links: str, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 within each shard.

    ``links`` names a column with an array of BIGINT keys; documents that share a
    key are linked.  A null or empty array has no links.  Numbers of rows differ by
    one at most.  Repeated rows are documents of their own.  ``docs`` should hold
    ids and sizes, not texts: it is stored and sorted.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.checkpoint().withColumn("_row", F.monotonically_increasing_id())  # stable: rows are stored
    members = rows.select("_row", F.explode(F.array_distinct(links)).alias("key")).where("key is not null")
    shared = members.groupBy("key").count().where("count > 1").select("key")
    members = members.join(shared, "key").checkpoint()
    start = F.pmod(F.xxhash64(F.lit("start"), "_row"), F.lit(shards)).cast("int").alias("shard")
    placed = members.select("_row").distinct().select("_row", start).checkpoint()
    total, linked = rows.count(), placed.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    counts = _by_shard(placed, shards) if linked else [0] * shards

    for step in range(rounds if linked else 0):
        room = [q - c for q, c in zip(quota, counts, strict=True)]
        here = members.join(placed, "_row")
        per_key = here.groupBy("key").agg(
            F.array(*[F.count_if(F.col("shard") == s) for s in range(shards)]).alias("votes")
        )
        votes = (
            here.join(per_key, "key")
            .groupBy("_row", "shard")
            .agg(
                F.array(*[F.sum(F.get("votes", F.lit(s))) for s in range(shards)]).alias("votes"),
                F.min(F.xxhash64("key")).alias("turn"),
            )
        )
        wishes = votes.select(
            "_row", "shard", _best_shard(F.col("votes"), F.col("shard"), [r > 0 for r in room], F.col("turn")).alias("to")
        ).checkpoint()
        moves = {(r[0], r[1]): r[2] for r in wishes.where("to != shard").groupBy("shard", "to").count().collect()}
        if not moves:
            break
        # What leaves a shard makes room too; each shard then admits the share of arrivals that fits.
        leaving = [sum(n for (a, _), n in moves.items() if a == s) for s in range(shards)]
        arriving = [sum(n for (_, b), n in moves.items() if b == s) for s in range(shards)]
        share = [min(1.0, max(0, r + out // 2) / n) if n else 0.0 for r, out, n in zip(room, leaving, arriving, strict=True)]
        draw = F.pmod(F.xxhash64(F.lit(step), "_row"), F.lit(1 << 30)) / float(1 << 30)
        admitted = (F.col("to") != F.col("shard")) & (draw < F.get(F.array(*map(F.lit, share)), F.col("to")))
        placed = wishes.select("_row", F.when(admitted, F.col("to")).otherwise(F.col("shard")).alias("shard")).checkpoint()
        counts = _by_shard(placed, shards)
    return _fill(rows, members, placed, quota, links)


def _fill(rows: DataFrame, members: DataFrame, placed: DataFrame, quota: list[int], links: str) -> DataFrame:
    """Number all rows by shard, linked documents first, and move what exceeds a quota into free slots."""
    shards = len(quota)
    group = members.groupBy("_row").agg(F.min("key").alias("_key"))
    free = F.pmod(F.xxhash64(F.lit("free"), "_row"), F.lit(shards)).cast("int")
    order = placed.join(group, "_row").select("_row", "shard", F.lit(0).alias("_free"), "_key")
    every = rows.select("_row").join(order, "_row", "left").select(
        F.coalesce("shard", free).alias("shard"), F.coalesce("_free", F.lit(1)).alias("_free"), "_key", "_row"
    )
    numbered = assign_dense_ids(every, ["shard", "_free", "_key", "_row"], start=0, id_col="_at")
    counts = _by_shard(numbered, shards)
    first = [0, *accumulate(counts)]
    spare = [0, *accumulate(max(0, c - q) for c, q in zip(counts, quota, strict=True))]
    gaps = [0, *accumulate(max(0, q - c) for c, q in zip(counts, quota, strict=True))]
    of = lambda numbers: F.get(F.array(*[F.lit(n).cast("long") for n in numbers]), F.col("shard"))
    slot = F.col("_at") - of(first)
    surplus = F.when(slot >= of(quota), of(spare) + slot - of(quota))
    to, at = F.col("shard"), slot
    for s in range(shards):
        moved = surplus.isNotNull() & (surplus >= gaps[s]) & (surplus < gaps[s + 1])
        to, at = F.when(moved, s).otherwise(to), F.when(moved, surplus - gaps[s] + counts[s]).otherwise(at)
    final = numbered.select("_row", to.cast("int").alias("shard"), at.cast("long").alias("slot"))
    return rows.join(final, "_row").drop("_row")
