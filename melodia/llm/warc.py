"""WARC archives of web pages, and an index of their captures in global order.

Pages are written as WARC 1.1 records through Spark's text writer, so archives
can lie in any store that Spark reaches.  Of pages with equal payloads one is
stored in full and the others are ``revisit`` records that refer to it.
Archives are read back as a stream of lines, record by record, by their stated
lengths.

The index is built by an external merge.  Every reading task emits its captures
as locally sorted runs; these are dealt out by ranges of (URL key, capture time,
record), and in each range a loser tree merges its runs, which gives the capture
history of every URL in global order.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_ROWS = 50_000
CAPTURED = "2026-01-01T00:00:00Z"  # for pages without a capture time

_RECORD = (
    "record_id string, url string, captured string, record_type string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)
_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def base32(hexadecimal: Column) -> Column:
    """A SHA-1 in base 32, from its 40 hexadecimal digits."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), *_BASE32)


def _one_line(value: Column) -> Column:
    return F.regexp_replace(F.coalesce(value, F.lit("")), "[\r\n]+", " ")


def write_archives(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured: str | None = None,
) -> None:
    """Write one record per page to gzipped archives in the new folder ``<folder>/archives``.

    Of equal payloads, that of the largest ``page_id`` is the response and the
    others revisit it.  A null payload counts as an empty one.  ``captured`` names
    a column of capture times in ISO form; without it all pages get one date.
    """
    rows = pages.select(
        F.col(page_id).cast("string").alias("id"),
        F.col(page_id).alias("n"),
        _one_line(F.col(url)).alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("payload"),
        (F.coalesce(F.col(captured).cast("string"), F.lit(CAPTURED)) if captured else F.lit(CAPTURED)).alias("date"),
    ).withColumn("digest", base32(F.sha1("payload")))
    # Stored first, so that Spark knows how small it is and need not shuffle the pages.
    groups = rows.groupBy("digest").agg(F.max("n").alias("stored"), F.count(F.lit(1)).alias("copies"))
    groups.where("copies > 1").select("digest", "stored").write.parquet(f"{folder}/repeated")
    repeated = pages.sparkSession.read.parquet(f"{folder}/repeated")
    rows = rows.join(repeated, "digest", "left")
    revisit = F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload"),
        F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce("id", F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        "url",
        F.lit("\r\nWARC-Date: "),
        "date",
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        "digest",
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                F.lit("\r\nWARC-Refers-To: <urn:page:"),
                F.col("stored").cast("string"),
                F.lit(">"),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("block"),
        F.lit("\r\n\r\n"),
        "block",
    )
    written = rows.withColumn("block", block).select(record.alias("value"))
    written.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(f"{folder}/archives")


def _records(lines: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and blocks of WARC records, from the lines of whole archives."""
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        headers = {}
        while header := next(lines).rstrip(b"\r"):
            name, _, value = header.decode().partition(":")
            headers[name.lower()] = value.strip()
        length, block, held = int(headers["content-length"]), [], 0
        while held <= length:  # the block and the line end behind it
            block.append(next(lines))
            held += len(block[-1]) + 1
        yield headers, b"\n".join(block)[:length]


def _page(uri: str | None) -> str | None:
    return (uri or "").removeprefix("<urn:page:").removesuffix(">") or None


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives in ``<folder>/archives``, one row each.

    ``payload_bytes`` and ``payload_digest`` (base-32 SHA-1) are those of the full
    payload, computed from the stored one and, for a revisit, taken from its
    headers.  ``refers_to`` is the record that a revisit refers to.
    """
    schema = _RECORD if with_payload else _RECORD.rpartition(",")[0]
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (x for b in batches for x in b.column(0).cast(pa.large_binary()).to_pylist())
        rows, size = [], 0

        def made() -> pa.RecordBatch:
            columns = [pa.array(c) if n != "payload" else pa.array(c, pa.binary()) for n, c in zip(names, zip(*rows))]
            kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
            return pa.RecordBatch.from_arrays([c.cast(k) for c, k in zip(columns, kinds)], names=names)

        for headers, block in _records(lines):
            http, _, payload = block.partition(b"\r\n\r\n")
            if headers["warc-type"] == "revisit":
                length = int(re.search(rb"(?i)content-length: *([0-9]+)", http)[1])
                digest, payload = headers["warc-payload-digest"].removeprefix("sha1:"), None
            else:
                length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            row = (
                _page(headers.get("warc-record-id")),
                headers.get("warc-target-uri"),
                headers.get("warc-date"),
                headers["warc-type"],
                _page(headers.get("warc-refers-to")),
                length,
                digest,
                payload,
            )
            rows.append(row[: len(names)])
            size += len(block) if with_payload else 200
            if size > 8_000_000:
                yield made()
                rows, size = [], 0
        if rows:
            yield made()

    return spark.read.option("lineSep", "\n").text(f"{folder}/archives").mapInArrow(run, schema)


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the right, then the rest, as ``org,example)/a``."""
    plain = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(www\.)?", ""))
    host = F.regexp_extract(plain, "^([^/?#]*)", 1)
    rest = F.regexp_replace(F.regexp_replace(plain, "^[^/?#]*", ""), "#.*$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


class LoserTree:
    """Merges lists of (key, row) that are sorted by key: each inner node keeps the loser of its match, the root's winner comes next."""

    def __init__(self, runs: list[list]):
        self.runs = [iter(r) for r in runs]
        self.size = max(1, len(runs))
        self.heads = [next(r, None) for r in self.runs] or [None]
        self.losers = [-1] * self.size
        for leaf in range(self.size):
            self._play(leaf, building=True)

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or (x[0], a) < (y[0], b))

    def _play(self, leaf: int, building: bool = False) -> None:
        winner, node = leaf, (leaf + self.size) // 2
        while node:
            if self.losers[node] < 0 and building:
                self.losers[node] = winner
                return
            if self._beats(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while (row := self.heads[winner := self.losers[0]]) is not None:
            yield row
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def capture_index(records: DataFrame) -> DataFrame:
    """``records`` (without payloads) with ``url_key``, in global order of URL key, capture time and record.

    Rows come sorted within partitions, and partitions follow each other.  Nulls
    sort first.
    """
    keyed = records.select(url_key(F.col("url")).alias("url_key"), *records.columns)
    schema, names = keyed.schema, keyed.columns
    order = [names.index(c) for c in ("url_key", "captured", "record_id")]

    def key(row: tuple) -> tuple:
        return tuple((row[i] is not None, row[i] or "") for i in order)

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, rows = TaskContext.get().partitionId(), 0, []

        def run() -> pa.RecordBatch:
            rows.sort(key=key)
            columns = [pa.array(c, k.type) for c, k in zip(zip(*rows), arrow)]
            return pa.RecordBatch.from_arrays([*columns, pa.array([task << 32 | number] * len(rows))], [*names, "run"])

        for batch in batches:
            arrow = batch.schema
            rows += zip(*(c.to_pylist() for c in batch.columns))
            if len(rows) >= RUN_ROWS:
                yield run()
                number, rows = number + 1, []
        if rows:
            yield run()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list] = {}
        for batch in batches:
            arrow = batch.schema
            for *row, run in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(run, []).append((key(tuple(row)), tuple(row)))
        for part in runs.values():
            part.sort(key=lambda r: r[0])  # the shuffle may have changed the order of a run's rows
        rows = []

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), arrow)], names)

        for _, row in LoserTree(list(runs.values())):
            rows.append(row)
            if len(rows) == RUN_ROWS:
                yield made()
                rows = []
        if rows:
            yield made()

    runs = keyed.mapInArrow(sorted_runs, T.StructType([*schema, T.StructField("run", T.LongType())]))
    ranges = [F.asc_nulls_first(c) for c in ("url_key", "captured", "record_id")]
    return runs.repartitionByRange(*ranges).mapInArrow(merged, schema)
