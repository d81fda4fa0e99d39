"""SimHash near-duplicates, found through deletion-variant signatures.

A fingerprint of 64 bits is cut into three segments.  If two fingerprints differ
in at most four bits, some segment of theirs differs in at most one.  Two
segments that differ in at most one bit become equal once that bit is deleted,
so every fingerprint is indexed under each of its 64 (segment, deleted bit,
remaining bits) variants, and an equality join on the variant, followed by a
check of the full distance, finds every link.

The join never lists all pairs of a group.  Rows are shuffled and sorted by
variant; each bucket is compared in numpy and yields the links of a spanning
forest only, which keeps the groups the same.  Buckets that hold very many
fingerprints are first split into blocks, and every pair of blocks is compared
by a task of its own, so no task holds an unbounded bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from melodia.llm.texts import LOWER, free_name, with_struct
from melodia.operators.components import connected_components
from melodia.session import checkpoint_dir

SHINGLE = 4
MAX_BITS = 4
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # (first bit, bits)
BLOCK = 8192  # fingerprints of one bucket that a task compares at once
_SMALL = 32
_FIRST = np.isin(np.arange(64), [first for first, _ in SEGMENTS])
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are parted by ASCII white space, A-Z in lower case; repeated shingles
    count again; a text of fewer words is one shingle.  A bit is set if it is set
    in over half of the shingles' XXH64 hashes (seed 42).
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    count = max(1, len(words) - shingle + 1)
    ends = islice(starts, min(shingle, len(words)), None)
    hashes = (xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, ends, strict=False))
    ones = np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, _HASHES_AT_ONCE), np.uint64)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, name: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a BIGINT column ``name``: the SimHash of ``text``."""
    keep = list(docs.columns) if keep is None else keep
    made = with_struct(docs, text, name, "bits long", lambda: lambda value: (fingerprint(value),), keep)
    return made.select(*keep, F.col(f"{name}.bits").alias(name))


def _signed(mask: int) -> Column:
    """64 bits as a BIGINT."""
    return F.lit(mask - ((mask >> 63) << 64)).cast("long")


def _variants(bits: Column) -> Column:
    """The 64 signatures of a fingerprint: a segment without one of its bits, and which bit that is."""
    out = []
    for first, size in SEGMENTS:
        for bit in range(first, first + size):
            mask = (((1 << size) - 1) << first) & ~(1 << bit)
            rest = F.shiftrightunsigned(bits.bitwiseAND(_signed(mask)), first)
            out.append((rest * 64 + bit).cast("int"))
    return F.array(*out)


def _near(x: np.ndarray, bit: np.ndarray | int, max_bits: int) -> np.ndarray:
    """Which differences are small and belong to this bucket.

    Fingerprints with an equal segment meet in all its buckets; they are linked
    in that of its first bit only.
    """
    here = (x >> np.asarray(bit, np.uint64)) & np.uint64(1) == 1
    return (np.bitwise_count(x) <= max_bits) & (here | _FIRST[bit])


def _forest(bits: np.ndarray, bit: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all near fingerprints of one bucket, at most one fewer than there are."""
    group = np.arange(len(bits))
    for i in range(1, len(bits)):
        near = np.flatnonzero(_near(bits[:i] ^ bits[i], bit, max_bits))
        if len(near):
            met, first = np.unique(group[near], return_index=True)
            yield np.full(len(met), bits[i]), bits[near[first]]
            group[i] = met[0]
            if len(met) > 1:
                group[:i][np.isin(group[:i], met[1:])] = met[0]


def _links(key: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the buckets of rows sorted by bucket."""
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    size = np.diff(np.r_[start, len(key)])
    found = []
    row = np.flatnonzero(np.repeat((size > 1) & (size <= _SMALL), size))
    step = 1
    while len(row):  # each row with the row ``step`` further on, while that is of its bucket
        row = row[row + step < len(key)]
        row = row[key[row] == key[row + step]]
        near = row[_near(bits[row] ^ bits[row + step], (key[row] & 63).astype(np.int64), max_bits)]
        found.append((bits[near], bits[near + step]))
        step += 1
    for i in np.flatnonzero(size > _SMALL):
        found += _forest(bits[start[i] : start[i] + size[i]], int(key[start[i]] & 63), max_bits)
    if not found:
        return bits[:0], bits[:0]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _compare_buckets(max_bits: int):
    """Links of Arrow batches (cell, variant, bits) that come sorted by cell and variant."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(parts: list[np.ndarray]) -> pa.RecordBatch:
            rows = np.concatenate(parts, axis=1)
            u, v = _links(rows[0] << 32 | rows[1], rows[2].view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (u, v)], names=["u", "v"])

        held: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(0))  # rows before the last bucket
            cut = last[-1] + 1 if len(last) else 0
            if cut or (held and (held[-1][:2, -1] != rows[:2, 0]).any()):
                if held and not cut:
                    yield linked(held)
                    held = []
                elif cut:
                    yield linked([*held, rows[:, :cut]])
                    held = []
            held.append(rows[:, cut:])
        if held:
            yield linked(held)

    return run


def _crowded(prints: DataFrame, block: int) -> DataFrame:
    """Variants that may hold over ``block`` fingerprints, and into how many blocks each is split.

    A bucket joins at most two values of a segment, so one of them holds half of it.
    """
    masks = [((1 << size) - 1) << first for first, size in SEGMENTS]
    values = F.array(
        *[
            F.struct(F.lit(first).alias("first"), F.col("bits").bitwiseAND(_signed(mask)).alias("value"))
            for (first, _), mask in zip(SEGMENTS, masks, strict=True)
        ]
    )
    counts = prints.select(F.explode(values).alias("s")).groupBy("s").count().where(F.col("count") * 2 >= block)
    return (
        counts.select(F.explode(_variants(F.col("s.value"))).alias("variant"), "s.first", "count")
        .where(_segment_of(F.col("variant")) == F.col("first"))
        .groupBy("variant")
        .agg(F.ceil(2 * F.sum("count") / block).cast("int").alias("blocks"))
    )


def _segment_of(variant: Column) -> Column:
    bit, out = variant.bitwiseAND(63), F.lit(SEGMENTS[0][0])
    for first, _ in SEGMENTS[1:]:
        out = F.when(bit >= first, first).otherwise(out)
    return out


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (``u``, ``v``) that join the distinct fingerprints ``bits`` into their groups.

    Fingerprints of a group are linked directly or through others, every link
    being of at most ``max_bits`` differing bits (4 at most: more would need
    more segments).
    """
    if max_bits > 2 * len(SEGMENTS) - 1:
        raise ValueError(f"at most {2 * len(SEGMENTS) - 1} differing bits, not {max_bits}")
    rows = prints.select("bits", F.explode(_variants(F.col("bits"))).alias("variant"))
    crowded = _crowded(prints, block).checkpoint()
    if crowded.isEmpty():
        rows = rows.select(F.lit(0).alias("cell"), "variant", "bits")
    else:
        own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
        pairs = F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
        )
        rows = rows.join(crowded, "variant", "left").select(
            F.explode(F.when(F.col("blocks") > 1, pairs).otherwise(F.array(F.lit(0)))).alias("cell"), "variant", "bits"
        )
    sorted_rows = rows.repartition("cell", "variant").sortWithinPartitions("cell", "variant")
    return sorted_rows.mapInArrow(_compare_buckets(max_bits), "u long, v long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``bits`` (its SimHash), ``component`` and ``component_id``.

    ``component`` is a fingerprint that stands for the document's group; ``component_id`` is the smallest id that can be reached over links of at most
    ``max_bits`` differing bits.  Null and blank texts have fingerprint 0 and link
    like any other.  Rows without an id are not linked and have no component;
    repeated ids are allowed.
    """
    checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = with_fingerprint(source, "bits", "text", ["doc_id"]).checkpoint()
    distinct = prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("smallest")).checkpoint()
    links = near_links(distinct, max_bits).distinct().checkpoint()
    linked = links.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    groups = connected_components(linked, links).withColumnRenamed("id", "bits")
    smallest = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    of_group = smallest.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of_print = smallest.join(of_group, "component").select("bits", "component", "component_id")
    return prints.join(of_print, "bits", "left").select(
        "doc_id", "bits", "component", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def hexadecimal(bits: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id; same columns.

    Rows without an id all stay.  Rows that repeat an id are each judged by their own text.
    """
    found = near_duplicates(docs, doc_id, text).where("doc_id is not null")
    gone, repeated = free_name(docs.columns, "gone"), free_name(docs.columns, "repeated")
    dropped = (
        found.groupBy(F.col("doc_id").alias(gone))
        .agg((F.count(F.lit(1)) > 1).alias(repeated), F.min("component_id").alias("component_id"))
        .where((F.col("component_id") != F.col(gone)) | F.col(repeated))
        .select(gone, repeated)
        .checkpoint()
    )
    once = docs.join(dropped, docs[doc_id] == dropped[gone], "left_anti")
    again = dropped.where(F.col(repeated))
    if again.isEmpty():
        return once
    first, bits = free_name(docs.columns, "first"), free_name(docs.columns, "bits")
    chosen = found.where("doc_id = component_id").join(again, F.col("doc_id") == F.col(gone), "left_semi")
    chosen = chosen.groupBy("component").agg(F.min("doc_id").alias(gone), F.min("bits").alias(first))
    rows = with_fingerprint(docs.join(again, docs[doc_id] == again[gone], "left_semi"), bits, text)
    rows = rows.join(chosen, (rows[doc_id] == chosen[gone]) & (rows[bits] == chosen[first]), "left_semi")
    return once.unionByName(rows.dropDuplicates([doc_id, bits]).select(*docs.columns))
