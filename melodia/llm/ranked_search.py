"""Ranked lexical search: the best documents for every text of a query table.

Scores are BM25 in whole numbers, so they are the same on every machine.  Documents
are first reduced to the terms that queries use.  Then dense tiles are multiplied:
term impacts of a few hundred documents times term weights of a few dozen queries,
with one column for each term that these queries have.  The products run in float64
through BLAS.  Every partial sum stays below 2**53, where float64 holds all whole
numbers, and is added up in 64-bit integers.

Each task keeps the best documents of every query, equal scores by document id, and
only those are shuffled.  Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodia.llm.best import NONE, Best, ranked
from melodia.llm.decontamination import words
from melodia.llm.texts import utf8
from melodia.session import new_work_dir

QUERY_CHARS = 4_000_000  # of the queries that are searched at once
DOCS, ITEMS, TERMS = 512, 32, 2048  # most rows, columns and summed terms of a product
MOST_IMPACT = 1_000_000
# Largest weight in a product, so that a sum over TERMS of them stays below 2**53.
MOST_WEIGHT = (1 << 53) // MOST_IMPACT // TERMS


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences count in a document of length norm ``m``; below ``MOST_IMPACT``."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Tiles:
    """The weights of a block of queries, cut into dense tiles."""

    def __init__(self, queries: list[Counter], weights: np.ndarray):
        self.count = len(queries)
        self.tiles = []  # (first query, column of each term or -1, weights)
        for first in range(0, len(queries), ITEMS):
            part = queries[first : first + ITEMS]
            terms = sorted({t for q in part for t in q if weights[t]})
            for at in range(0, len(terms), TERMS):
                used = terms[at : at + TERMS]
                rest = np.array([[q[t] * int(weights[t]) for q in part] for t in used], np.int64)
                column = np.full(len(weights), -1, np.int32)
                column[used] = np.arange(len(used))
                while rest.any():  # a very large weight takes several products
                    now = np.minimum(rest, MOST_WEIGHT)
                    self.tiles.append((first, column, now.astype(np.float64)))
                    rest = rest - now

    def scores(self, docs: int, row: np.ndarray, term: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Scores by query and document, from the documents' (row, term, impact) entries."""
        out, last = np.zeros((self.count, docs), np.int64), None
        for first, column, weights in self.tiles:
            if column is not last:
                at, last = column[term], column
                dense = np.zeros((docs, len(weights)))
                dense[row[at >= 0], at[at >= 0]] = impacts[at >= 0]
            out[first : first + weights.shape[1]] += (dense @ weights).T.astype(np.int64)
        return out


def _block_count(queries: DataFrame, chars: int) -> int:
    return max(1, -(-(queries.agg(F.sum(F.length("text"))).first()[0] or 0) // chars))


def _index(docs: DataFrame, vocabulary) -> DataFrame:
    """Per document: ``n``, its terms with repeats, and those of the vocabulary with their occurrences."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n", T.LongType())] + [T.StructField(c, T.BinaryType()) for c in ("terms", "tf")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS):
                part, rows = batch.slice(start, DOCS), []
                for text in utf8(part.column(1)).to_pylist():
                    count = Counter(found := words(text))
                    held = sorted((known[w], count[w]) for w in count.keys() & known.keys())
                    rows.append((len(found), *(np.array(x, "<i4").tobytes() for x in (zip(*held) if held else ((), ())))))
                n, terms, tf = zip(*rows)
                arrays = [part.column(0), pa.array(n, pa.int64()), pa.array(terms, pa.binary()), pa.array(tf, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.mapInArrow(run, schema)


def _holding(index: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term; tasks send one count a term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=terms)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["term", "df"])

    out = np.zeros(terms, np.int64)
    for row in index.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[row.term] = row.df
    return out


def _scored(index: DataFrame, queries, k: int, documents: int, length: int) -> DataFrame:
    """(``item``, ``doc_id``, ``score``): the best ``k`` documents of each task for each query."""
    schema = T.StructType([T.StructField("item", T.LongType()), index.schema["doc_id"], T.StructField("score", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = Tiles(*queries.value)
        best = Best(tiles.count, k)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS):
                part = batch.slice(start, DOCS)
                part = part.take(pc.sort_indices(part.column(0)))
                terms, tf = ([np.frombuffer(v, "<i4") for v in part.column(c).to_pylist()] for c in (2, 3))
                row = np.repeat(np.arange(part.num_rows), [len(t) for t in terms])
                m = 25 + (75 * part.column(1).to_numpy() * documents) // length
                scores = tiles.scores(part.num_rows, row, np.concatenate(terms), impact(np.concatenate(tf).astype(np.int64), m[row]))
                best.add(np.where(scores > 0, scores, NONE), part.column(0))
        if best.held:
            yield from best.table().rename_columns(schema.names).to_batches()

    return index.mapInArrow(run, schema)


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", query_chars: int = QUERY_CHARS,
) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Terms are runs of ASCII letters and digits and of all non-ASCII characters, with
    A-Z in lower case.  Only scores above 0 count; equal ones go by ascending
    ``doc_id``, rows without an id last.  Null and empty texts match nothing.  Equal
    rows of ``items`` count once; rows that share an id but not their text are ranked
    each by itself.  Every row of ``docs`` is a document, also with a repeated id.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    blocks, folder, found = _block_count(asked, query_chars), new_work_dir(spark, "ranked_search"), []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        vocabulary: dict[bytes, int] = {}
        queries = [Counter(vocabulary.setdefault(w, len(vocabulary)) for w in words(r.text.encode())) for r in rows]
        shared = spark.sparkContext.broadcast(vocabulary)
        _index(source, shared).write.parquet(f"{folder}/index-{block}")
        index = spark.read.parquet(f"{folder}/index-{block}")
        documents, length = index.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.array([weight(documents, int(df)) for df in _holding(index, len(vocabulary))], np.int64)
        ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], T.StructType([T.StructField("item", T.LongType()), asked.schema["item_id"]]))
        scored = _scored(index, spark.sparkContext.broadcast((queries, weights)), k, documents, max(1, length))
        chosen = ranked(scored, "item", "doc_id", "score", k).join(F.broadcast(ids), "item")
        chosen.select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/ranked-{block}")
        found.append(spark.read.parquet(f"{folder}/ranked-{block}"))
        shared.destroy()
    return reduce(DataFrame.unionByName, found)
