"""Benchmark decontamination: find test questions and answers inside documents.

Texts are cut into words of ASCII letters and digits and of any other
non-ASCII characters, with A-Z in lower case.  Every run of 13 consecutive
words of a benchmark item is a pattern; an item of fewer words is one pattern.
All patterns go into one Aho-Corasick automaton, whose alphabet is the words
(each distinct benchmark word is one symbol), so a document is scanned once, in
time that follows its length and not the number of patterns.  Matches come back
as character offsets of the original text.

The automaton is sent to every task, so its size is checked: a benchmark of more
than ``AUTOMATON_CHARS`` characters is split into several automata, and the
documents pass through them one after the other with the same result.
"""

from __future__ import annotations

import re
from itertools import repeat

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodia.llm.texts import free_name, with_struct

WINDOW = 13
AUTOMATON_CHARS = 1_000_000
MIN_SHARE = 20  # contaminated: at least one word in so many is hit

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FIELDS = "n_words long, ranges array<long>, items array<string>, spans array<struct<start: long, end: long>>"


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def _symbol(n: int) -> str:
    """The n-th character, from 1, that is not a surrogate."""
    return chr(n if n < 0xD800 else n + 0x800)


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


class PassageFinder:
    """The automaton over a list of (item id, text)."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.symbols: dict[bytes, str] = {}
        patterns: dict[str, set[str]] = {}
        for item, text in items:
            coded = "".join(
                self.symbols.setdefault(w, _symbol(len(self.symbols) + 1)) for w in words(text.encode())
            )
            for i in range(max(1, len(coded) - window + 1) if coded else 0):
                patterns.setdefault(coded[i : i + window], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, ids in patterns.items():
            self.automaton.add_word(pattern, (len(pattern), ids))
        self.automaton.make_automaton()
        self.empty = not patterns

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, the hit ranges of words (end exclusive) and the items found."""
        found = words(text)
        if self.empty or not found:
            return len(found), [], set()
        coded = "".join(map(self.symbols.get, found, repeat("\0")))
        ranges, items = [], set()
        for last, (length, ids) in self.automaton.iter(coded):
            ranges.append((last - length + 1, last + 1))
            items |= ids
        return len(found), _merged(ranges), items


def _offsets(text: bytes, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Ranges of words as character offsets of the original text."""
    at = [m.span() for m in _WORD.finditer(text.decode())]
    return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in ranges]


def _item_blocks(benchmark: DataFrame, item_id: str, text: str, chars: int) -> list[list[tuple[str, str]]]:
    """The benchmark's rows in lists of about ``chars`` characters; at least one, maybe empty, list."""
    rows = benchmark.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("i"), F.col(text).alias("t")
    )
    total = rows.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = max(1, -(-total // chars))
    part = F.pmod(F.xxhash64("i", "t"), F.lit(blocks))
    return [[(r.i, r.t) for r in rows.where(part == b).collect()] for b in range(blocks)]


def with_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str,
    text: str = "text",
    keep: list[str] | None = None,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    automaton_chars: int = AUTOMATON_CHARS,
) -> DataFrame:
    """``docs`` with a struct ``name``: words, hit word ranges, items found, and spans of the original text.

    Null and empty texts have no words.  Items without a text are ignored, an item
    without an id counts as the item "", and repeated ids count once.
    """
    keep = list(docs.columns) if keep is None else list(keep)
    blocks = _item_blocks(benchmark, item_id, item_text, automaton_chars)
    before: list[str] = []
    for number, items in enumerate(blocks):
        last = number == len(blocks) - 1
        column = name if last else free_name([*docs.columns, name, *before], "_found")
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def make(shared=shared):
            finder = PassageFinder(shared.value, window)

            def describe(value: bytes | None):
                n, ranges, ids = finder.find(value)
                return n, [x for r in ranges for x in r], sorted(ids), _offsets(value, ranges) if ranges else []

            return describe

        docs = with_struct(docs, text, column, FIELDS, make, [*keep, *before] if last else [*docs.columns])
        before.append(column)
    return docs if len(blocks) == 1 else _united(docs, keep, before, name)


def _united(docs: DataFrame, keep: list[str], parts: list[str], name: str) -> DataFrame:
    """One struct from those of several automata: hit words and items count once."""
    hit = F.array_distinct(
        F.flatten(
            F.transform(
                F.array(*[F.col(f"{p}.ranges") for p in parts]),
                lambda r: F.flatten(
                    F.transform(
                        F.filter(F.sequence(F.lit(0), F.size(r)), lambda i: (i < F.size(r)) & (i % 2 == 0)),
                        lambda i: F.sequence(F.get(r, i), F.get(r, i + 1) - 1),
                    )
                ),
            )
        )
    )
    both = F.struct(
        F.col(f"{parts[0]}.n_words").alias("n_words"),
        F.flatten(F.transform(F.array_sort(hit), lambda w: F.array(w, w + 1))).alias("ranges"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{p}.items") for p in parts])))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{p}.spans") for p in parts])))).alias("spans"),
    )
    return docs.select(*keep, both.alias(name))


def n_hit(passages: str) -> Column:
    """Number of hit words in a column of ``with_passages``."""
    return F.aggregate(
        F.transform(F.col(f"{passages}.ranges"), lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
        F.lit(0).cast("long"),
        lambda a, x: a + x,
    )


def is_contaminated(passages: str, min_share: int = MIN_SHARE) -> Column:
    """At least one word in ``min_share`` lies inside a benchmark passage."""
    return (n_hit(passages) > 0) & (n_hit(passages) * min_share >= F.col(f"{passages}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without the contaminated rows; same columns."""
    name = free_name(docs.columns, "passages")
    found = with_passages(docs, benchmark, name, text, **options)
    return found.where(~is_contaminated(name)).select(*docs.columns)
