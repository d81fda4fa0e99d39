"""Hard negatives: for an anchor and one of its positives, similar vectors of other labels.

Vectors become whole numbers, so scores are exact inner products.  They are stored in
the order of a Hilbert curve through all their dimensions, packed into blocks of
neighbours.  Each block carries a zone map: the least and the greatest value of every
dimension.  Interval arithmetic on it bounds the score of any vector in the block with
an anchor, which tells the anchors that must read the block: for positives those whose
best ones so far it may beat, for negatives those with a score window that it may reach.

Anchors are searched in groups of bounded size against all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from melodia.llm.best import NONE, Best, ranked
from melodia.session import new_work_dir

SCALE = 256
BLOCK = 512  # vectors
ANCHORS = 4096  # searched at once
CURVE_BITS = 4  # of each dimension in the sort key
LIMIT = 1 << 27  # larger whole numbers count as this, so that scores fit 64 bits


def hilbert_keys(points: np.ndarray, bits: int) -> list[bytes]:
    """The place on the Hilbert curve of each column of ``points`` (dimensions x rows, values below ``2**bits``).

    After J. Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    x = points.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        low = np.uint32((1 << bit) - 1)
        for i in range(len(x)):
            high = (x[i] >> np.uint32(bit)) & 1 == 1
            swapped = np.where(high, 0, (x[0] ^ x[i]) & low).astype(np.uint32)
            x[0] ^= np.where(high, low, swapped)
            if i:
                x[i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint32(bit)) & 1 == 1, (1 << bit) - 1, 0).astype(np.uint32)
    x ^= turned
    planes = np.concatenate([(x >> np.uint32(bit)) & 1 for bit in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.T.astype(np.uint8), axis=1)]


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component; shorter vectors end in zeros."""
    out, sizes = np.zeros((len(vectors), width), np.int64), pc.list_value_length(vectors).to_numpy()
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out[np.arange(width) < sizes[:, None]] = np.clip(values, -LIMIT, LIMIT).astype(np.int64)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``; through BLAS where float64 holds them."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that a vector between ``low`` and ``high`` can have with each anchor."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    ends = np.stack([low, high])
    p, n = products(up, ends), products(down, ends)
    return p[:, 0] + n[:, 1], p[:, 1] + n[:, 0]


def _write_blocks(rows: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Store ``rows`` (id, label, vector) as blocks in the order of the curve; also returns the number of dimensions."""
    values = F.transform("vector", lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-LIMIT)), F.lit(LIMIT))))
    width, least, most = rows.agg(F.max(F.size("vector")), F.min(F.array_min(values)), F.max(F.array_max(values))).first()
    width, least, span = width or 0, int(least or 0), int(most or 0) - int(least or 0) + 1
    schema = T.StructType([*rows.schema, T.StructField("numbers", T.BinaryType()), T.StructField("place", T.BinaryType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch.column(2), width)
            keys = hilbert_keys(((numbers - least) * (1 << CURVE_BITS) // span).T, CURVE_BITS) if width else [b""] * len(numbers)
            arrays = [*batch.columns, pa.array([n.tobytes() for n in numbers.astype("<i4")], pa.binary()), pa.array(keys, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    lists = [T.StructField(n, T.ArrayType(rows.schema[n].dataType)) for n in ("id", "label")]
    blocks = T.StructType([T.StructField("low", T.BinaryType()), T.StructField("high", T.BinaryType()), *lists, T.StructField("numbers", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                part = part.take(pc.sort_indices(part.column(0)))  # so that ties go to the smaller id
                raw = b"".join(part.column(2).to_pylist())
                numbers = np.frombuffer(raw, "<i4").reshape(part.num_rows, width)
                ends = [pa.array([f(axis=0).astype("<i4").tobytes()], pa.binary()) for f in (numbers.min, numbers.max)]
                columns = [pa.ListArray.from_arrays([0, part.num_rows], part.column(i)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ends, *columns, pa.array([raw], pa.binary())], names=blocks.names)

    placed = rows.mapInArrow(place, schema).select("id", "label", "numbers", "place")
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").drop("place")
    ordered.mapInArrow(pack, blocks).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder), width


def _search(blocks: DataFrame, shared, k: int, schema: T.StructType, negatives: bool) -> DataFrame:
    """The ``k`` best rows of each task: same-label ones for each anchor, or others for each window.

    ``shared`` holds the ids, labels and vectors of the anchors, and for each window its
    anchor's position and its least and greatest score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors, of, least, most = shared.value
        best = Best(len(of), k)
        for batch in batches:
            for low, high, row_id, label, raw in zip(*(batch.column(i) for i in range(5))):
                low, high = (np.frombuffer(x.as_py(), "<i4").astype(np.int64) for x in (low, high))
                lowest, highest = (b[of] for b in bounds(anchors, low, high))
                reads = np.flatnonzero((highest >= np.maximum(least, best.least)) & (lowest <= most))
                if not len(reads):
                    continue
                used, at = np.unique(of[reads], return_inverse=True)
                numbers = np.frombuffer(raw.as_py(), "<i4").astype(np.int64).reshape(len(label.values), -1)
                scores = np.full((len(of), len(numbers)), NONE)
                same = labels[used, None] == label.values.to_numpy(zero_copy_only=False)[None, :]
                fits = ~same if negatives else same & (ids[used, None] != row_id.values.to_numpy(zero_copy_only=False)[None, :])
                found = np.where(fits, products(anchors[used], numbers), NONE)[at]
                inside = (found >= least[reads, None]) & (found <= most[reads, None])
                scores[reads] = np.where(inside, found, NONE)
                best.add(scores, row_id.values)
        if best.held:
            yield from best.table().rename_columns(schema.names).to_batches()

    return blocks.mapInArrow(run, schema)


def mine(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    row_id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` holds.

    An anchor's positives are the ``positives`` other rows of its label with the highest
    scores.  For each, the ``negatives`` best rows of other labels are returned whose
    score is between ``low`` and ``high`` percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Equal scores go by ascending id.

    Rows take no part if the id, label, vector or a component is null, or a component is
    not finite.  Rows that are equal in id, label and vector count once; other rows with a
    repeated id count each.  Shorter vectors end in zeros.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "hard_negatives")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    chosen = rows.select(F.col(row_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), anchor.alias("anchor"), usable.alias("usable"))
    chosen = chosen.where("id is not null and label is not null and usable").drop("usable").distinct()
    blocks, width = _write_blocks(chosen.drop("anchor"), f"{folder}/blocks")
    anchors = chosen.where("anchor").drop("anchor")
    parts, found = max(1, -(-anchors.count() // ANCHORS)), []
    kind = chosen.schema["id"].dataType
    fields = lambda *names: T.StructType([T.StructField(n, kind if n.endswith("_id") else T.LongType()) for n in names])
    for part in range(parts):
        mine = anchors.where(F.pmod(F.xxhash64("id", "label"), F.lit(parts)) == part).toArrow()
        ids, labels = (mine[c].to_numpy() for c in ("id", "label"))
        vectors = whole_numbers(mine["vector"].combine_chunks(), width)
        everything = np.arange(len(ids)), np.full(len(ids), NONE + 1), np.full(len(ids), -(NONE + 1))
        near = _search(blocks, spark.sparkContext.broadcast((ids, labels, vectors, *everything)), positives, fields("anchor", "positive_id", "score"), False)
        near = ranked(near, "anchor", "positive_id", "score", positives).toArrow()
        of, score = near["anchor"].to_numpy(), near["score"].to_numpy()
        windows = of, -(-low * score // 100), high * score // 100
        pairs = pa.table([np.arange(len(of)), pa.array(ids[of], to_arrow_type(kind)), near["positive_id"], near["score"]], fields("pair", "anchor_id", "positive_id", "positive_score").names)
        far = _search(blocks, spark.sparkContext.broadcast((ids, labels, vectors, *windows)), negatives, fields("pair", "negative_id", "negative_score"), True)
        far = ranked(far, "pair", "negative_id", "negative_score", negatives)
        # At most ``positives`` rows for each of a bounded number of anchors.
        far = far.join(F.broadcast(spark.createDataFrame(pairs)), "pair")
        far.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.parquet(f"{folder}/found-{part}")
        found.append(spark.read.parquet(f"{folder}/found-{part}"))
    return reduce(DataFrame.unionByName, found)
