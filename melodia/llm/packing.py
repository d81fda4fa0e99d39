"""Packing by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two (the
binary digits of n, after as many full sequences as fit), and every piece is a
training sequence of its own.  Sequences of equal length go into one bucket, from
which batches are drawn, so no sequence crosses documents and none is padded.

A tokenizer that drops white space and joins nothing across it gives each
stretch of text between spaces the same tokens wherever it stands.  Those
stretches repeat (word frequencies follow Zipf's law), so a worker tokenizes a
word once and keeps a bounded number of results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from melodia.llm.texts import LOWER, ROWS_AT_ONCE, utf8

MAX_TOKENS = 4096
END = 2
_REMEMBERED = 1_200_000  # stretches of text whose ids a worker keeps
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Letters that end in a combining mark once they are composed and in lower case, such as İ.
_ENDS_IN_MARK = frozenset(c for c in map(chr, range(1 << 16)) if c.isalnum() and not normalize("NFC", c).lower()[-1].isalnum())
# What the tokenizer may join to a full stop or comma.
_MARKS_TOGETHER = re.compile(rf"(?:[^\w ]|[_{''.join(sorted(_ENDS_IN_MARK))}])[.,]")

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARS = dict(zip([*_PRINTABLE, *sorted({*range(256)} - {*_PRINTABLE})], map(chr, [*_PRINTABLE, *range(256, 324)])))


class WordEncoder(dict):
    """Ids of stretches of text without spaces, tokenized when first asked for.

    The tokenizer must lower-case, treat white space as a boundary and emit
    nothing for it, and part letters from punctuation before its byte-level
    merges, as word-end BPE vocabularies do.  Ids are little-endian unsigned
    32-bit integers, without special tokens around them.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, stretch: str) -> bytes:
        if len(self) > _REMEMBERED:
            self.clear()
        word = stretch.rstrip(_MARKS)
        if word and len(word) < len(stretch) and word[-1].isalnum() and word[-1] not in _ENDS_IN_MARK and "<|" not in stretch:
            ids = self[word] + self[stretch[len(word) :]]
        elif stretch.isalpha() and stretch == stretch.lower() and is_normalized("NFC", stretch):
            chars = stretch if stretch.isascii() else "".join(map(_BYTE_CHARS.__getitem__, stretch.encode()))
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(chars)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(stretch, add_special_tokens=False).ids, "<u4").tobytes()
        self[stretch] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a UTF-8 text."""
        text = text or b""
        # Special tokens are found before lower-casing, so their texts keep their case.
        value = (text if b"<|" in text else text.translate(LOWER)).decode().replace("\n", " ")
        if not _MARKS_TOGETHER.search(value):
            value = value.replace(",", " ,").replace(".", " .")
        return b"".join(map(self.__getitem__, value.split(" ")))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process, kept from task to task."""
    return WordEncoder(tokenizer_file)


def piece_lengths(tokens: int, most: int = MAX_TOKENS) -> list[int]:
    """Powers of two that add up to ``tokens``, largest first, none above ``most``."""
    rest = tokens % most
    return [most] * (tokens // most) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(
    docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", most: int = MAX_TOKENS, end: int = END
) -> DataFrame:
    """One row per training sequence.

    ``doc_id``; ``start``, the number of the document's tokens before it; ``tokens``,
    its ids as little-endian unsigned 32-bit integers; ``length``, a power of two and
    at most ``most`` (itself a power of two); ``doc_tokens``, the document's tokens with
    the closing id ``end``; and ``sequence_id``.  A null text counts as an empty one
    and gives one sequence of the closing id.  ``sequence_id`` follows the order of
    rows within the stored input, so read ``docs`` from a table, not from a shuffle.
    ``tokenizer_file`` must be readable on every executor.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType(
        [source.schema["doc_id"]]
        + [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens")]
        + [T.StructField("tokens", T.BinaryType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closing = word_encoder(tokenizer_file).encode, end.to_bytes(4, "little")
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                row, start, length, total, tokens = [], [], [], [], []
                for i, value in enumerate(utf8(part.column(1)).to_pylist()):
                    ids, at = encode(value) + closing, 0
                    for size in piece_lengths(len(ids) // 4, most):
                        row.append(i)
                        start.append(at)
                        length.append(size)
                        total.append(len(ids) // 4)
                        tokens.append(ids[4 * at : 4 * (at + size)])
                        at += size
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64()))]
                    + [pa.array(v, pa.int64()) for v in (start, length, total)]
                    + [pa.array(tokens, pa.binary())],
                    names=schema.names,
                )

    return source.mapInArrow(run, schema).withColumn("sequence_id", F.monotonically_increasing_id())


def bucket(sequences: DataFrame, folder: str) -> DataFrame:
    """Write sequences to the new ``folder``, one sub-folder for each length, and read them from there.

    A filter on ``length`` opens that bucket only, from which batches of equal length are drawn.
    """
    sequences.write.partitionBy("length").parquet(folder)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(folder).select(sequences.columns)
