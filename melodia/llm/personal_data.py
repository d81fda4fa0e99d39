"""Personal data in texts: fixed formats first, then identifiers learned from their context.

Emails, IP addresses, card and phone numbers are matched by format.  They, and
access keys in the usual 40-digit hexadecimal form, are the seeds of a
bootstrap: every identifier-like mention is linked to the lexical patterns it
stands in (the words before it, or around it, and whether it is a number).  A
pattern is trusted as far as its distinct instances are known identifiers, an
instance as far as its best pattern; a few rounds of joins over this graph
settle both.  Patterns above a confidence then disclose identifiers that no
fixed format covers: whatever stands in their slot, also values that are short,
quoted or written in groups.  Plain words and small numbers are disclosed only
by the words before a slot, and where a pattern stays above that confidence with them
counted in, so that prose in a similar context is left alone.

An identifier often stands in many patterns, for any word may follow it.  Only the
one with the most instances is kept for it, and only if it introduces a thousandth of the
known identifiers of its kind.  So there are at most two thousand patterns of a kind, and
they follow the ways in which identifiers are introduced, not the vocabulary of the corpus.
A pattern with mostly plain words in its slot, such as two common words before an email,
is not trusted at all.

The graph holds distinct (pattern, instance) edges only, so a value that is copied
everywhere weighs no more than any other.  Texts are read once to learn, once to
count plain values and once for the result; the trusted patterns go to every task.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from melodia.llm.texts import with_struct
from melodia.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
MIN_CONFIDENCE = 0.7
MIN_WITH_WORDS = 0.5  # confidence that a pattern must keep when plain words are counted in
MIN_SUPPORT = 0.001  # of the known identifiers of a kind
ROUNDS = 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_TOKEN = re.compile(r"[0-9A-Za-z](?:[0-9A-Za-z._-]*[0-9A-Za-z])?")
_SECRET = re.compile(r"[0-9a-f]{40}")
_MARKS = r"\s\"'`#*$%&|<>!?,;()\[\]{}"
_CONTEXT_WORD = re.compile(rf"[^{_MARKS}]+")
# What may stand in a slot: all between two quotes, or a word, with the groups after it if all have digits.
_GAP = re.compile(r"[\s#*$%&|<>!?,;()\[\]{}]*+")
_QUOTED = re.compile(r"([\"'`])((?:(?!\1)[^\n])*+)\1")
_GROUP = rf"(?=[^{_MARKS}0-9]*+[0-9])[^{_MARKS}]++"
_VALUE = re.compile(rf"{_GROUP}(?: {_GROUP})*+|[^{_MARKS}]++")
_CONTEXT_CHARS = 48
_MIN_TOKEN, _MIN_DIGITS = 8, 4  # of an identifier-like mention

SPANS = "array<struct<start: long, kind: int, end: long>>"
MENTIONS = "mentions array<struct<kind: int, instance: long, patterns: array<string>>>"


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index in ``KINDS``, end) of everything the fixed formats match, in order.

    Matches of one kind are leftmost and do not overlap; one that fails its check
    (range, digit count, checksum) is dropped without trying a shorter one.
    """
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _patterns(text: str, start: int, end: int, shape: str | None = None) -> list[str]:
    """The lexical patterns of a mention; words are in lower case, without marks around them."""
    before = [w.lower() for w in _CONTEXT_WORD.findall(text, max(0, start - _CONTEXT_CHARS), start)][-2:]
    after = [w.lower() for w in _CONTEXT_WORD.findall(text, end, end + _CONTEXT_CHARS)][:1]
    shape = shape or ("<text>" if re.search(r"[A-Za-z]", text[start:end]) else "<number>")
    found = []
    if len(before) == 2:
        found.append(f"{before[0]} {before[1]} {shape}")
    if before and after:
        found.append(f"{before[-1]} {shape} {after[0]}")
    return found


def _instance(value: str) -> int:
    return xxh64_intdigest(value) - (1 << 63)


def _identifier_like(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """(start, end) of the tokens outside all base spans that are long and have several digits."""
    found = []
    if _DIGIT.search(text):
        ends, reach = [], 0
        for _, _, b in base:
            ends.append(reach := max(reach, b))
        starts = [a for a, _, _ in base]
        for m in _TOKEN.finditer(text):
            if m.end() - m.start() < _MIN_TOKEN or len(_DIGIT.findall(m[0])) < _MIN_DIGITS:
                continue
            k = bisect_right(starts, m.end() - 1)
            if not k or ends[k - 1] <= m.start():
                found.append(m.span())
    return found


def describe(text: bytes | None) -> tuple[list]:
    """All base spans and identifier-like mentions with their patterns."""
    value = (text or b"").decode()
    base = base_spans(value)
    mentions = [(a, b, kind) for a, kind, b in base]
    mentions += [(a, b, 4 if _SECRET.fullmatch(value, a, b) else None) for a, b in _identifier_like(value, base)]
    return ([{"kind": k, "instance": _instance(value[a:b]), "patterns": _patterns(value, a, b)} for a, b, k in mentions],)


class Slots:
    """Finds what stands in the slots of trusted patterns.

    ``trusted`` maps patterns to (confidence, kind).  Those in ``wordless`` disclose
    plain words and small numbers too.
    """

    def __init__(self, trusted: dict[str, tuple[float, int]], wordless: frozenset[str] = frozenset()):
        self.trusted, self.wordless = trusted, wordless
        # By the word before the slot: the words before that one, and those after the slot.
        self.before: dict[str, set[str]] = {}
        self.after: dict[str, set[str]] = {}
        for first, second, third in map(str.split, trusted):
            if third in ("<text>", "<number>"):
                self.before.setdefault(second, set()).add(first)
            else:
                self.after.setdefault(first, set()).add(third)
        self.anchors = self.before.keys() | self.after.keys()

    def values(self, text: str, base: list[tuple[int, int, int]] | None = None):
        """(start, end, trusted patterns, whether it is plain) of each value in a slot, outside base spans."""
        lower = text.lower()
        if not any(a in lower for a in self.anchors) or self.anchors.isdisjoint(_CONTEXT_WORD.findall(lower)):
            return
        base = base_spans(text) if base is None else base
        starts, last = [a for a, _, _ in base], ""
        for word in _CONTEXT_WORD.finditer(text):
            previous, last = last, word[0].lower()
            if last not in self.anchors:
                continue
            known = previous in self.before.get(last, ())
            if not known and last not in self.after:
                continue
            start = _GAP.match(text, word.end()).end()
            if quoted := _QUOTED.match(text, start):
                start, end = quoted.span(2)
            elif value := _VALUE.match(text, start):
                end = start + len(value[0].rstrip(".:"))
                k = bisect_right(starts, start)
                if k < len(starts) and starts[k] < end:
                    end = start + len(text[start : starts[k]].rstrip())
            else:
                continue
            if not known and not ((after := _CONTEXT_WORD.search(text, end)) and after[0].lower() in self.after[last]):
                continue
            if not text[start:end].strip() or any(a <= start and end <= b for a, _, b in base):
                continue
            patterns = [p for shape in ("<text>", "<number>") for p in _patterns(text, start, end, shape) if p in self.trusted]
            if patterns:
                digits = len(_DIGIT.findall(text, start, end))
                plain = not digits or digits < _MIN_DIGITS and not re.search(r"[^\W\d_]", text[start:end])
                yield start, end, patterns, plain

    def spans(self, text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """(start, index in ``KINDS``, end) of everything that the patterns disclose, in order, none inside another."""
        if not self.trusted:
            return []
        found = [(a, b, [p for p in _patterns(text, a, b) if p in self.trusted]) for a, b in _identifier_like(text, base)]
        for a, b, patterns, plain in self.values(text, base):
            found.append((a, b, [p for p in patterns if not plain or p in self.wordless]))
        out: list[tuple[int, int, int]] = []
        for a, b, patterns in sorted(found, key=lambda f: (f[0], -f[1])):
            if patterns and (not out or b > out[-1][2]):
                out.append((a, max(self.trusted[p] for p in patterns)[1], b))
        return out

    def describe(self, text: bytes | None) -> tuple[list, list]:
        """Base spans and disclosed spans."""
        value = (text or b"").decode()
        base = base_spans(value)
        return tuple([{"start": a, "kind": k, "end": b} for a, k, b in spans] for spans in (base, self.spans(value, base)))


def plain_values(trusted: dict[str, tuple[float, int]], most: dict[str, float]):
    """A function of texts that returns patterns with the plain values in their slots, each pair once.

    A pattern with over ``most`` such values is settled, so the search for more of them ends.
    """
    slots, seen = Slots(trusted), {p: set() for p in trusted}

    def run(text: bytes | None) -> tuple[list]:
        nonlocal slots
        value, found = (text or b"").decode(), []
        for a, b, patterns, plain in slots.values(value):
            for p in patterns if plain else ():
                instance = _instance(value[a:b].lower())
                if instance not in seen[p] and len(seen[p]) <= most[p]:
                    seen[p].add(instance)
                    found.append({"pattern": p, "instance": instance})
        if any(len(seen[f["pattern"]]) > most[f["pattern"]] for f in found):
            slots = Slots({p: t for p, t in slots.trusted.items() if len(seen[p]) <= most[p]})
        return (found,)

    return run


def learn_patterns(
    mentions: DataFrame, rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Trusted patterns (``pattern``, ``kind``, ``confidence``, ``instances``) from (``pattern``, ``instance``, ``kind``) rows.

    ``kind`` is null where no format tells it.  A pattern's confidence in a kind
    is the summed score of its distinct instances over their number plus one, so
    a pattern seen with one or two instances is never trusted.  Patterns whose instances
    all stand in stronger ones are left out, and those with less than ``MIN_SUPPORT``.
    """
    edges = mentions.groupBy("pattern", "instance").agg(F.min("kind").alias("kind")).checkpoint()
    seeds = edges.where("kind is not null").groupBy("instance", "kind").agg(F.lit(1.0).alias("score"))
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("instances")).where("instances > 2")
    scores = seeds
    for step in range(rounds):
        trusted = (
            edges.select("pattern", "instance")
            .join(scores, "instance")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("known"))
            .join(sizes, "pattern")
            .select("pattern", "kind", (F.col("known") / (F.col("instances") + 1)).alias("confidence"), "instances")
            .where(F.col("confidence") >= min_confidence)
            .checkpoint()
        )
        if step < rounds - 1:
            unknown = edges.where("kind is null").select("pattern", "instance")
            learned = unknown.join(trusted, "pattern").groupBy("instance", "kind")
            scores = seeds.unionByName(learned.agg(F.max("confidence").alias("score")))
    kinds = seeds.groupBy("kind").agg((F.count(F.lit(1)) * MIN_SUPPORT).alias("least"))  # one row per kind
    trusted = trusted.join(F.broadcast(kinds), "kind").where("instances >= least").drop("least")
    strength = F.struct("instances", F.endswith("pattern", F.lit(">")).alias("before"), "confidence", "pattern")
    strongest = edges.select("pattern", "instance").join(trusted, "pattern").groupBy("instance").agg(F.max(strength).alias("best"))
    return trusted.join(strongest.select("best.pattern").distinct(), "pattern", "left_semi")


def learn_slots(docs: DataFrame, text: str = "text", rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE) -> Slots:
    """The slots in which the texts of ``docs`` have identifiers."""
    checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(text).alias("text"))
    mentions = with_struct(source, "text", "found", MENTIONS, lambda: describe, []).select(F.explode("found.mentions").alias("m"))
    edges = mentions.select("m.kind", "m.instance", F.explode("m.patterns").alias("pattern"))
    rows = learn_patterns(edges, rounds, min_confidence).collect()
    trusted: dict[str, tuple[float, int]] = {}
    for row in rows:
        trusted[row.pattern] = max(trusted.get(row.pattern, (0.0, 0)), (row.confidence, row.kind))
    if not trusted:
        return Slots(trusted)
    sizes = {row.pattern: row.instances + 1 for row in rows}
    # How many plain values leave a pattern with at least a given confidence.
    most = {least: {p: (sure / least - 1) * sizes[p] for p, (sure, _) in trusted.items()} for least in (min_confidence, MIN_WITH_WORDS)}
    plain = with_struct(
        source, "text", "found", "plain array<struct<pattern: string, instance: long>>",
        lambda: plain_values(trusted, most[MIN_WITH_WORDS]), [],
    ).select(F.explode("found.plain").alias("p"))
    counts = {r[0]: r[1] for r in plain.select("p.*").distinct().groupBy("pattern").count().collect()}
    known = {p: t for p, t in trusted.items() if counts.get(p, 0) <= most[MIN_WITH_WORDS][p]}
    return Slots(known, frozenset(p for p in known if p.endswith(">") and counts.get(p, 0) <= most[min_confidence][p]))


def find_personal_data(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """One row per document: ``doc_id``, ``base`` spans and ``learned`` spans.

    Spans are sorted arrays of (start, kind, end): character offsets, end
    exclusive, ``kind`` an index into ``KINDS``.  A null text counts as an empty
    one; repeated rows get equal results.
    """
    slots = learn_slots(docs, text, rounds, min_confidence)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = with_struct(source, "text", "found", f"base {SPANS}, learned {SPANS}", lambda: slots.describe, ["doc_id"])
    return found.select("doc_id", "found.*")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def _mask(value: bytes, slots: Slots) -> str:
    text = value.decode()
    base = base_spans(text)
    out, done = [], 0
    for start, kind, end in sorted([*base, *slots.spans(text, base)]):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` with each span replaced by its kind, such as ``[EMAIL]``; same columns.

    Overlapping spans become one mark.  If there is a column ``n_chars``, it is set
    to the new length.  Null texts stay null.
    """
    import pyarrow as pa

    slots = learn_slots(docs, text)
    at, columns = docs.columns.index(text), docs.columns

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = part.column(at).cast(pa.large_binary()).to_pylist()
                masked = [None if t is None else _mask(t, slots) for t in texts]
                arrays = list(part.columns)
                arrays[at] = pa.array(masked, part.column(at).type)
                yield pa.RecordBatch.from_arrays(arrays, names=columns)

    done = docs.mapInArrow(run, docs.schema)
    if n_chars in columns:
        done = done.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType))
    return done
