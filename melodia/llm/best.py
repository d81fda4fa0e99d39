"""The highest scores of each group, kept by every task and then ranked over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64
NONE = np.iinfo(np.int64).min  # the score of a row that must not be chosen


class Best:
    """The ``k`` highest scores of each group that a task has seen; equal scores go to the smaller id."""

    def __init__(self, groups: int, k: int):
        self.k, self.groups = k, groups
        self.least = np.full(groups, NONE + 1)  # lower scores can no longer be among the best
        self.held: list[pa.RecordBatch] = []

    def add(self, scores: np.ndarray, ids: pa.Array) -> None:
        """Scores by group and row; ``ids`` of the rows must ascend."""
        if scores.shape[1] > self.k:
            kth = np.partition(scores, -self.k, axis=1)[:, -self.k, None]
            above, tied = scores > kth, scores == kth
            chosen = above | (tied & (np.cumsum(tied, axis=1) <= self.k - above.sum(1)[:, None]))
        else:
            chosen = np.ones(scores.shape, bool)
        group, row = np.nonzero(chosen & (scores >= self.least[:, None]))
        arrays = [pa.array(group), ids.take(pa.array(row)), pa.array(scores[group, row])]
        self.held.append(pa.RecordBatch.from_arrays(arrays, names=["group", "id", "score"]))
        if sum(h.num_rows for h in self.held) > 4 * self.k * self.groups:
            self.held = self.table().combine_chunks().to_batches()

    def table(self) -> pa.Table:
        """``group``, ``id`` and ``score`` of the best so far."""
        kind = self.held[0].schema if self.held else pa.schema([("group", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
        table = pa.Table.from_batches(self.held, kind)
        table = table.sort_by([("group", "ascending"), ("score", "descending"), ("id", "ascending")])
        group = table["group"].to_numpy()
        place = np.arange(len(group)) - np.searchsorted(group, group)
        full = place == self.k - 1
        self.least[group[full]] = table["score"].to_numpy()[full]
        return table.filter(pa.array(place < self.k))


def ranked(rows: DataFrame, group: str, row_id: str, score: str, k: int) -> DataFrame:
    """``rows`` with ``rank`` from 1: the ``k`` highest scores of each group, equal ones by ascending id.

    In two steps, since what very many tasks have kept of one group is too much for one task.
    """
    order = [F.desc(score), F.asc_nulls_last(row_id)]
    for keys in ([group, F.pmod(F.xxhash64(row_id), F.lit(SALTS))], [group]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return rows
