"""Connected components of a large undirected graph with DataFrame rounds.

Alternates the large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): each round rewires every edge to
point at the smallest node seen in a neighbourhood, shrinking each component
towards a star around its smallest node.  It reaches that fixed point in
O(log^2 n) rounds, each a few aggregations and joins; the edge set is
stored every round to cut the lineage, and the rounds end once its
checksum no longer changes.  A node of huge degree is handled
by partial aggregation for its minimum and by the skew-safe join when its
neighbours are rewired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodia.operators.joins import skewed_join
from melodia.session import stored


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct (u, v) with u < v."""
    return (
        edges.where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = both.where(F.col("v") > F.col("u"))
    return _normalise(skewed_join(larger, smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    # For each node b, its smaller neighbours a (edges are stored with u < v).
    down = edges.select(F.col("v").alias("b"), F.col("u").alias("a"))
    smallest = down.groupBy("b").agg(F.min("a").alias("m"))
    rewired = skewed_join(down, smallest, "b").select(F.col("a").alias("u"), F.col("m").alias("v"))
    centres = smallest.select(F.col("b").alias("u"), F.col("m").alias("v"))
    return _normalise(rewired.unionByName(centres))


def _checksum(edges: DataFrame) -> tuple:
    """Row count and two order-free hash sums of a set of edges."""
    sums = [F.sum(F.xxhash64(*cols).cast("decimal(38,0)")) for cols in (("u", "v"), ("v", "u"))]
    return tuple(edges.agg(F.count(F.lit(1)), *sums).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: (``id``, ``component``), the smallest id in its component.

    ``nodes`` has a column ``id``; ``edges`` columns ``u`` and ``v``.  Isolated
    nodes form their own component.
    """
    current = stored(_normalise(edges))
    before, now = None, _checksum(current)
    while now != before:
        current = stored(_small_star(_large_star(current)))
        before, now = now, _checksum(current)
    labels = _both_ways(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return (
        nodes.select("id")
        .distinct()
        .join(labels.withColumnRenamed("u", "id"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
