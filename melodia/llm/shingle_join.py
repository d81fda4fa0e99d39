"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

Of the shingle hashes of two similar sets, in ascending order, most are in both.  So two
sets with a similarity of 0.8 share one of their first 24 hashes unless 24 hashes in a row
are in one of them only, which has a chance below 0.2**24: less than that of equal hashes
for different shingles.  Sets that share such a hash and have similar sizes meet in a task.

There they form a signature tree.  A leaf is a set's size and a bitmap of its hashes; a
node has the OR of its children's bitmaps and the range of their sizes.  A traversal of
the tree against itself starts with the root and goes on to pairs of children, but only
where the bits that two nodes have in common allow the overlap that their sizes demand.
Nodes whose sets are all in one group already are passed over, so a large group of near
copies costs few comparisons, and only links that join groups are emitted.

This runs twice: on bitmaps alone, which gives groups of candidates, and within these on
the sets themselves, where each remaining link is checked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_128_digest, xxh64_intdigest

from melodia.llm.texts import LOWER, with_struct
from melodia.operators.components import connected_components
from melodia.operators.joins import skewed_join
from melodia.session import stored

SHINGLE = 5
MIN_PERCENT = 80
CELL = 4_000_000  # shingles of all sets that a task compares at once
FAN = 8
PAIRS = 1 << 15  # compared at once
SMALL = 2_000_000  # rows of two ids that may be broadcast
_KNOWN_WORDS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingles(text: bytes | None, size: int = SHINGLE) -> np.ndarray:
    """Ascending distinct hashes of a text's word shingles; of all its words if they are fewer than ``size``."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    count = max(1, len(words) - size + 1)
    rolled = hashes[:count].copy()
    for i in range(1, min(size, len(words))):
        rolled = rolled * _BASE + hashes[i : i + count]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # spreads every bit over all others
        rolled = (rolled ^ (rolled >> np.uint64(shift))) * np.uint64(factor)
    return np.unique(rolled ^ (rolled >> np.uint64(31)))


def first_hashes(size: int, min_percent: int) -> int:
    """How many of a set's lowest hashes meet every similar set's, up to a chance of 1e-16."""
    sure = size - -(-min_percent * size // 100) + 1
    return min(sure, math.ceil(37 / -math.log(1 - min_percent / 100))) if min_percent < 100 else 1


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """Two to four bits for each hash of a set, of which the lowest bits of the hash choose one."""
    width = max(64, 4 << (len(hashes).bit_length() - 1))
    bits = np.zeros(width, bool)
    bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def _same_width(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows, the wider ones folded to the width of the narrowest."""
    width = min(map(len, bitmaps))
    return np.stack([b if len(b) == width else np.bitwise_or.reduce(b.reshape(-1, width)) for b in bitmaps])


class SignatureTree:
    """Joins sets with each other; ``groups`` tells which are linked, directly or through others."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray, min_percent: int, sets: list[np.ndarray] | None = None):
        self.sets, self.min_percent = sets, min_percent
        self.groups, self.links = np.arange(len(sizes)), []
        # Bits, least and greatest size, and the most hashes of a set that share a bit with another of it.
        level = bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(1, dtype=np.int64)
        self.levels = [level]
        while len(level[0]) > FAN:
            at = np.arange(0, len(level[0]), FAN)
            level = tuple(f.reduceat(x, at) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), level))
            self.levels.append(level)

    def join(self) -> list[tuple[int, int]]:
        """The links of a forest that joins all similar sets."""
        rows = np.arange(len(self.groups) - 1)
        if len(rows) > FAN:  # neighbours first, so that large groups are soon known
            self._visit(0, rows, rows + 1)
        top = len(self.levels) - 1
        self._visit(top, *np.triu_indices(len(self.levels[top][0]), 0 if top else 1))
        return self.links

    def _one_group(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest group in each node."""
        least = most = self.groups
        for _ in range(level):
            at = np.arange(0, len(least), FAN)
            least, most = np.minimum.reduceat(least, at), np.maximum.reduceat(most, at)
        return least, most

    def _visit(self, level: int, a: np.ndarray, b: np.ndarray) -> None:
        bits, smallest, largest, surplus = self.levels[level]
        for start in range(0, len(a), PAIRS):
            i, j = a[start : start + PAIRS], b[start : start + PAIRS]
            least, most = self._one_group(level)
            apart = (least[i] != most[j]) | (most[i] != least[j])
            i, j = i[apart], j[apart]
            common = np.bitwise_count(bits[i] & bits[j]).sum(1, dtype=np.int64)
            overlap = np.minimum(np.minimum(largest[i], largest[j]), common + np.minimum(surplus[i], surplus[j]))
            may = (100 + self.min_percent) * overlap >= self.min_percent * (smallest[i] + smallest[j])
            i, j = i[may], j[may]
            if not level:
                for x, y in zip(i.tolist(), j.tolist()):
                    if self.groups[x] != self.groups[y] and self._similar(x, y):
                        self.links.append((x, y))
                        self.groups[self.groups == self.groups[y]] = self.groups[x]
                continue
            # Children of a pair in its order; those of one node meet each other once.
            step, count = FAN * FAN, len(self.levels[level - 1][0])
            for part in range(0, len(i), PAIRS // step):
                x, y = (np.repeat(v[part : part + PAIRS // step] * FAN, step) for v in (i, j))
                x += np.tile(np.repeat(np.arange(FAN), FAN), len(x) // step)
                y += np.tile(np.arange(FAN), len(y) // FAN)
                there = (x < count) & (y < count) & ((x < y) | ((x == y) & (level > 1)))
                self._visit(level - 1, x[there], y[there])

    def _similar(self, x: int, y: int) -> bool:
        if self.sets is None:
            return True
        both = len(self.sets[x]) + len(self.sets[y])
        common = both - len(np.union1d(self.sets[x], self.sets[y]))
        return 100 * common >= self.min_percent * (both - common)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The columns after the first two, for each run of rows that are equal in these."""
    key, held = None, None
    for batch in batches:
        keys, columns = list(zip(*(batch.column(c).to_pylist() for c in (0, 1)))), [c.to_pylist() for c in batch.columns[2:]]
        start = 0
        while start < len(keys):
            end = start + 1
            while end < len(keys) and keys[end] == keys[start]:
                end += 1
            part = [c[start:end] for c in columns]
            if keys[start] == key:
                held = [h + p for h, p in zip(held, part)]
            else:
                if held:
                    yield held
                key, held = keys[start], part
            start = end
    if held:
        yield held


def _link(rows: DataFrame, min_percent: int, exact: bool) -> DataFrame:
    """Links (``u``, ``v``) between rows (cell, key, id, least, data) that share a cell and key; ``data`` is a set or its bitmap with its size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u, v = [], []
        for ids, _, sizes, data in _groups(batches):
            if len(ids) < 2:
                continue
            values = [np.frombuffer(d, np.uint64) for d in data]
            maps = _same_width([bitmap(s) for s in values] if exact else values)
            for x, y in SignatureTree(np.array(sizes), maps, min_percent, values if exact else None).join():
                u.append(ids[x])
                v.append(ids[y])
            if len(u) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(u, kind), pa.array(v, kind)], names=["u", "v"])
                u, v = [], []
        if u:
            yield pa.RecordBatch.from_arrays([pa.array(u, kind), pa.array(v, kind)], names=["u", "v"])

    kind, name = to_arrow_type(rows.schema["id"].dataType), rows.schema["id"].dataType.simpleString()
    # Similar sets often have the same least hash, which makes them neighbours in the tree.
    ordered = rows.repartition("key", "cell").sortWithinPartitions("key", "cell", "least")
    return ordered.select("key", "cell", "id", "least", "n", "data").mapInArrow(run, f"u {name}, v {name}").distinct()


def _cells(rows: DataFrame, keys: Column, min_percent: int, cell: int) -> DataFrame:
    """For each ``id`` of ``rows`` that meets others: ``cells``, the (key, cell) pairs where it does.

    Rows meet under a common key if their sizes ``n`` allow similar sets.  Keys with
    more than ``cell`` shingles are split into blocks, and any two blocks meet in a cell.
    """
    size_class = F.floor(F.log("n") / math.log(100 / min_percent + 0.01))
    both = F.flatten(F.transform(keys, lambda k: F.array(F.xxhash64(k, size_class), F.xxhash64(k, size_class + 1))))
    spread = rows.select("id", "n", F.explode(both).alias("key"))
    crowds = spread.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.ceil(F.sum("n") / cell).cast("int").alias("blocks")).where("rows > 1")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct("key", (F.least(own, other) * F.col("blocks") + F.greatest(own, other)).alias("cell"))
    )
    return skewed_join(spread, crowds, "key", row_id="id").groupBy("id").agg(F.flatten(F.collect_list(meets)).alias("cells"))


def similar_groups(
    docs: DataFrame, min_percent: int = MIN_PERCENT, shingle: int = SHINGLE, doc_id: str = "doc_id", text: str = "text", cell: int = CELL
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link if the shingles that both have are at least ``min_percent`` percent of
    those that either has.  ``component_id`` is the smallest id that can be reached over
    links, the document's own included.  A document without words links with nothing.
    Rows that share an id are versions of one document and in one component; rows without
    an id have none.
    """

    def describe(value: bytes | None) -> tuple:
        found = shingles(value, shingle)
        lowest = found[: first_hashes(len(found), min_percent)].view(np.int64).tolist() if len(found) else []
        return len(found), xxh3_128_digest(found.tobytes()), lowest, bitmap(found).tobytes() if len(found) else b""

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    described = with_struct(source, "text", "s", "n long, digest binary, lowest array<long>, data binary", lambda: describe, ["doc_id"])
    described = stored(described.select("doc_id", "s.*"))
    # Equal sets are joined as one, that of the smallest id.
    by_digest = described.where("n > 0 and doc_id is not null").groupBy("digest")
    sets = stored(by_digest.agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("n", "lowest", "data"))))

    cells = _cells(sets, F.col("lowest"), min_percent, cell)
    met = sets.select("id", "n", F.get("lowest", F.lit(0)).alias("least"), "data").join(cells, "id")
    met = met.select("id", "n", "least", "data", F.explode("cells").alias("c")).select("id", "n", "least", "data", "c.*")
    near = stored(_link(met, min_percent, False))
    candidates = connected_components(near.select(F.explode(F.array("u", "v")).alias("id")), near)
    of_group = stored(_cells(candidates.join(sets.select("id", "n"), "id"), F.array("component"), min_percent, cell))
    small = of_group.count() <= SMALL
    texts = source.join(F.broadcast(of_group) if small else of_group, source["doc_id"] == of_group["id"]).select("id", "cells", "text")
    full = with_struct(texts, "text", "s", "n long, data binary", lambda: lambda value: (len(s := shingles(value, shingle)), s.tobytes()), ["id", "cells"])
    full = full.where("s.n > 0").select("id", F.explode("cells").alias("c"), "s").select("id", "c.*", "s.n", "s.data", F.lit(0).alias("least"))
    links = stored(_link(full, min_percent, True))

    linked = connected_components(links.select(F.explode(F.array("u", "v")).alias("id")), links)
    of_set = sets.select("digest", "id").join(linked, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return skewed_join(described.select("doc_id", "n", "digest"), of_set, "digest", "left", row_id="doc_id").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
