"""The corpus jobs: each applies one operator to a folder of tables.

Tables are ``documents`` (doc_id, text, ...), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url, html), each as
``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodia.llm import (
    decontamination,
    licences,
    packing,
    personal_data,
    ranked_search,
    repetition,
    resampling,
    sharding,
    shingle_join,
    simhash,
    url_filter,
    warc,
)
from melodia.session import new_work_dir

TOKENIZER = "word_bpe_49k.json"

# Host, path prefix and action.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    docs, benchmark = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    found = decontamination.with_passages(docs, benchmark, "found", keep=["doc_id"])
    return found.select(
        "doc_id",
        "found.n_words",
        decontamination.n_hit("found").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated("found").alias("contaminated"),
        "found.spans",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of words, symbols and repetition, and whether it is kept."""
    stats = repetition.with_repetition(_table(spark, folder, "documents"), "s", keep=["doc_id"])
    return stats.select(
        "doc_id",
        *(f"s.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        repetition.fails_base_rules("s").alias("base_failed"),
        repetition.is_good("s").alias("kept"),
        F.array_max("s.coverage").alias("ngram_coverage"),
        "s.line_coverage",
        "s.layout_coverage",
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licence sentences it holds and the licences they make up."""
    found = licences.with_licences(_table(spark, folder, "documents"), "found", keep=["doc_id"])
    return found.select("doc_id", "found.sentences", "found.licences")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data it holds, and where."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    kinds = F.col("base.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
        for k, name in enumerate(personal_data.BASE_KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.as_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.as_text(F.array_sort(F.concat("base", "learned"))).alias("spans"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, equal texts together."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        _crc32(F.col("text")).alias("text_crc32"),
        F.array(F.xxhash64(F.coalesce("text", F.lit("")))).alias("links"),
    )
    return sharding.assign_shards(docs, "links").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences in buckets of equal, power-of-two lengths, one row per sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    sequences = packing.pack(_table(spark, folder, "documents"), tokenizer)
    return _sequence_digests(packing.bucket(sequences, new_work_dir(spark, "sequences")))


def _sequence_digests(sequences: DataFrame) -> DataFrame:
    return sequences.select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", simhash.hexadecimal(F.col("bits")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the rule that decides and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its weight towards good, harmless texts, and whether resampling selects it."""
    good = _table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return resampling.resample(resampling.score_quality(_table(spark, folder, "documents"), good))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and index the captures in global order."""
    pages, work = _table(spark, folder, "pages"), new_work_dir(spark, "archives")
    warc.write_archives(pages, work)
    index = warc.capture_index(warc.read_archives(spark, work, with_payload=False))
    kind = pages.schema["page_id"].dataType
    return index.select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
        "url_key",
        "captured",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of word shingles and the smallest id of its group of similar texts."""
    return shingle_join.similar_groups(_table(spark, folder, "documents"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Per benchmark item: the ten documents that match it best."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
