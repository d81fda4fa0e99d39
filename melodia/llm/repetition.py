"""Quality rules: how much of a text lies inside repeated word sequences and lines.

Rolling hashes of several n-gram lengths run over a text's words in numpy; each
length's coverage is the share of word characters inside n-grams that occur
twice or more.  Repeated lines are measured the same way, and so is the layout:
what is left of each word once only its symbols are read.  Tables, menus and
markup repeat their symbols from word to word even where the words change.  A text
is rejected if it is too short or if repetition of any kind covers too much of it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodia.llm.texts import WHITE_SPACE, free_name, with_struct

NGRAMS = (3, 4, 5, 6, 8, 10)
LAYOUT_NGRAM = 2
MAX_COVERAGE = 0.4  # of word characters inside repeated n-grams of one length, repeated lines or repeated layout
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50  # of words in repeated three-word windows

SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_NO_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS)
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of the rolling hash

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "line_coverage double, layout_coverage double, coverage array<double>"
)


def _chars(text: bytes) -> int:
    return len(text.translate(None, _CONTINUATION))


def _inside(repeated: np.ndarray, n: int, words: int) -> np.ndarray:
    """Which words lie inside an n-gram marked as repeated."""
    edge = np.zeros(words + 1, np.int64)
    edge[: len(repeated)] += repeated
    edge[n : n + len(repeated)] -= repeated
    return np.cumsum(edge[:-1]) > 0


def _repeated(grams: np.ndarray) -> np.ndarray | None:
    """Which values occur twice or more; None if none does."""
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(grams, twice) if len(twice) else None


def _layout_coverage(words: list[bytes], sizes: np.ndarray) -> float:
    """The share of characters in words whose symbols, with those of the next word, occur twice or more."""
    ids: dict[bytes, int] = {b"": 0}
    marks = (ids.setdefault(w.translate(None, _NO_SYMBOLS), len(ids)) for w in words)
    codes = np.fromiter(marks, np.int64, len(words))
    pairs = codes[:-1] * len(ids) + codes[1:]
    if (repeated := _repeated(pairs)) is None:
        return 0.0
    return float(sizes[_inside(repeated & (pairs > 0), LAYOUT_NGRAM, len(words))].sum() / sizes.sum())


def _windows_of_three(codes: np.ndarray, distinct: int) -> np.ndarray:
    """One exact number per three-word window (codes are below ``distinct``)."""
    pairs = codes[:-1] * distinct + codes[1:]
    if distinct >= 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs[:-1] * distinct + codes[2:]


def describe(text: bytes | None, ngrams: tuple[int, ...] = NGRAMS) -> tuple:
    """The values of ``FIELDS`` for one text; all zero for a null or blank one."""
    text = text or b""
    words = text.split()
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    word_chars = _chars(text.translate(None, WHITE_SPACE))
    if not words:
        return 0, 0, n_symbols, 0, 0, 0.0, 0.0, [0.0] * len(ngrams)

    seen: set[bytes] = set()
    n_dup_lines = dup_chars = 0
    for line in text.split(b"\n"):
        if line in seen:
            n_dup_lines += 1
            dup_chars += _chars(line.translate(None, WHITE_SPACE))
        elif line.strip(WHITE_SPACE):
            seen.add(line)

    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    sizes = np.fromiter(map(len if text.isascii() else _chars, words), np.int64, len(words))
    layout = _layout_coverage(words, sizes) if n_symbols else 0.0
    n_repeat_words, coverage = 0, [0.0] * len(ngrams)
    repeated = _repeated(_windows_of_three(codes, len(ids))) if len(words) > 3 else None
    if repeated is not None:
        n_repeat_words = int(_inside(repeated, 3, len(words)).sum())
        rolling, length = codes.astype(np.uint64) + np.uint64(1), 1
        for k, n in enumerate(ngrams):
            while length < n and len(rolling) > 1:
                rolling = rolling[:-1] * _BASE + (codes[length:].astype(np.uint64) + np.uint64(1))
                length += 1
            if length < n or (repeated := _repeated(rolling)) is None:
                break  # without a repeated n-gram, no longer one is repeated either
            coverage[k] = float(sizes[_inside(repeated, n, len(words))].sum() / sizes.sum())
    return len(words), word_chars, n_symbols, n_dup_lines, n_repeat_words, dup_chars / word_chars, layout, coverage


def with_repetition(
    docs: DataFrame, name: str, text: str = "text", keep: list[str] | None = None, ngrams: tuple[int, ...] = NGRAMS
) -> DataFrame:
    """``docs`` with a struct ``name`` of word, symbol and repetition counts.

    ``ngrams`` must ascend from 3 or more.  A null text counts as an empty one.
    """
    ngrams = tuple(ngrams)
    return with_struct(docs, text, name, FIELDS, lambda: lambda value: describe(value, ngrams), keep)


def fails_base_rules(stats: str) -> Column:
    """Fewer than 50 words, or over half of them in three-word windows that occur twice or more."""
    s = F.col(stats)
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def is_good(stats: str, max_coverage: float = MAX_COVERAGE) -> Column:
    """The verdict: base rules met, and little repetition of words, lines and layout."""
    s = F.col(stats)
    covered = F.greatest(F.array_max(s["coverage"]), s["line_coverage"], s["layout_coverage"])
    return ~fails_base_rules(stats) & (covered <= max_coverage)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that meet the quality rules; same columns."""
    name = free_name(docs.columns, "quality_rules")
    return with_repetition(docs, name, text).where(is_good(name)).select(*docs.columns)
