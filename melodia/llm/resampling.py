"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted: one over target texts
(labelled as good), one over the whole raw corpus.  A document's weight is the
log-likelihood ratio of the two.  Adding Gumbel noise to the weights and keeping
the k largest draws k documents without replacement with those weights, so the
selection follows the target distribution instead of cutting at a threshold.

Counting is one pass that sends a fixed number of buckets per task; scoring is a
second pass with both models, whose size is fixed by ``BUCKETS``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from melodia.llm.texts import LOWER, ROWS_AT_ONCE, utf8, with_struct
from melodia.operators.ids import assign_dense_ids
from melodia.session import checkpoint_dir

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
MAX_TARGETS = 200_000
PRIOR = 1.0
MIN_DEVIATIONS = 3.0  # standard deviations from which on a ratio counts
SHARE = 0.8  # of the documents that are selected
SEED = 17
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=500_000)
def _code(word: bytes) -> int:
    return xxh64_intdigest(word, SEED)


def ngram_buckets(text: bytes | None) -> np.ndarray:
    """Buckets of a text's words and word pairs (A-Z in lower case)."""
    words = (text or b"").translate(LOWER).split()
    codes = np.fromiter(map(_code, words), np.uint64, len(words))
    pairs = (codes[:-1] * _MULTIPLIER) ^ codes[1:]
    return (np.concatenate([codes, pairs * _MULTIPLIER]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _counted(texts: DataFrame) -> DataFrame:
    """Bucket counts of (``text``, ``target``) rows: all texts, and those of the target."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = [ngram_buckets(t) for t in utf8(part.column(0)).to_pylist()]
                good = [t for t, target in zip(texts, part.column(1).to_pylist(), strict=True) if target]
                counts[0] += np.bincount(np.concatenate(texts), minlength=BUCKETS)
                if good:
                    counts[1] += np.bincount(np.concatenate(good), minlength=BUCKETS)
        at = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, counts[0][at], counts[1][at])], ["bucket", "raw", "target"])

    made = texts.mapInArrow(run, "bucket long, raw long, target long")
    return made.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(texts: DataFrame, prior: float = PRIOR, min_deviations: float = MIN_DEVIATIONS) -> np.ndarray:
    """Log-likelihood ratio of each bucket, target to raw.

    A long text adds up thousands of ratios, whose chance errors would drown the few
    words that set it apart.  So a ratio is shrunk by how far its count is from the
    expected one: to nothing within ``min_deviations`` standard deviations, and less
    and less beyond.
    """
    raw, target = np.zeros((2, BUCKETS))
    for bucket, in_all, in_target in _counted(texts).collect():  # at most BUCKETS rows
        raw[bucket], target[bucket] = in_all, in_target
    expected = raw * (target.sum() / max(1, raw.sum()))
    deviations = np.abs(target - expected) / np.sqrt(expected + 1)
    certainty = 1 - min_deviations / np.maximum(deviations, min_deviations)
    return certainty * np.log((target + prior) / (expected + prior))


def score_quality(
    docs: DataFrame, targets: DataFrame, doc_id: str = "doc_id", text: str = "text", max_targets: int = MAX_TARGETS
) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every document; ``targets`` has the column ``doc_id`` of good ones.

    The target model is fitted on at most ``max_targets`` of them, a random sample
    if there are more, so that texts need no shuffle; the raw model counts all texts.
    Texts without words weigh 0, as texts of unknown words do.
    """
    ids = targets.select(F.col("doc_id").alias("good_id")).where("good_id is not null").distinct()
    good = F.broadcast(ids.orderBy(F.xxhash64("good_id"), "good_id").limit(max_targets))
    marked = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    texts = marked.join(good, marked.doc_id == good.good_id, "left").select("text", F.col("good_id").isNotNull().alias("target"))
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(texts))

    def make():
        table = ratios.value

        def weigh(value: bytes | None) -> tuple[float]:
            buckets = ngram_buckets(value)
            return (float(table[buckets].sum()),)

        return weigh

    return with_struct(marked, "text", "score", "log_weight double", make, ["doc_id"]).select("doc_id", "score.log_weight")


def resample(scores: DataFrame, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """``scores`` with ``selected``: the ``share`` of rows with the largest noisy weights.

    Noise is a hash of ``doc_id`` and ``seed``, so a rerun selects the same rows.
    Ties are broken by id.
    """
    checkpoint_dir(scores.sparkSession)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = scores.withColumn("noisy", -(F.col("log_weight") - F.log(-F.log(uniform))))
    noisy = noisy.checkpoint()
    ranked = assign_dense_ids(noisy, ["noisy", "doc_id"], start=0, id_col="place")
    return ranked.withColumn("selected", F.col("place") < int(share * noisy.count())).drop("noisy", "place")
