"""URL filter: longest matching host and path rule, looked up in Bloom filter cascades.

A rule names a host and a path prefix; it fits the host and all its subdomains.
A URL's candidate keys are the suffixes of its host, each with the prefixes of
its path that are as long as some rule's.  Which candidates are listed is told by
a cascade of Bloom filters: the first level holds the listed keys, the second
those keys of the corpus that the first mistakes for listed, the third the listed
keys that the second would hide, and so on until no mistake is left.  Over the
corpus it was built for, the cascade is exact, and applying it needs no join and
no shuffle.

Everything is built from DataFrame expressions.  The filters travel inside the
plan, so their size is bounded: a list may hold ``MAX_KEYS`` rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodia.llm.texts import free_name
from melodia.session import checkpoint_dir

MAX_KEYS = 2_000_000  # 10 bits each: 2.5 MB a level
BITS_PER_KEY = 10
HASHES = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null URL or one without ``://``."""
    scheme = F.instr(url, "://")
    rest = F.coalesce(F.when(scheme > 0, url.substr(scheme + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def candidates(host: Column, path: Column, lengths: list[int]) -> Column:
    """Keys under which a rule for this URL may be listed, longest first."""
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    paths = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda n: F.concat(h, path.substr(F.lit(1), n)))))
    return F.transform(
        F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))), asc=False),
        lambda s: s.key,
    )


class BloomLevel:
    """One filter: its bits in 64-bit words, as a literal of the plan."""

    def __init__(self, keys: DataFrame, count: int, number: int):
        self.number = number
        self.words = -(-max(1, count) * BITS_PER_KEY // 64)
        at = F.explode(self._positions(F.col("key"))).alias("at")
        set_bits = (
            keys.select(at)
            .groupBy(F.shiftright("at", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
        )
        words = ["0"] * self.words
        for row in set_bits.toLocalIterator():
            words[row.word] = str(row.bits)
        self.bits = F.split(F.lit(",".join(words)), ",").cast("array<bigint>")

    def _positions(self, key: Column) -> Column:
        first, step = F.xxhash64(key, F.lit(self.number)), F.xxhash64(F.lit(self.number), key)
        size = F.lit(64 * self.words).cast("long")
        return F.array(*[F.pmod(F.pmod(first, size) + F.pmod(step, size) * i, size) for i in range(HASHES)])

    def holds(self, key: Column) -> Column:
        return F.forall(
            self._positions(key),
            lambda at: F.getbit(F.get(self.bits, F.shiftright(at, 6).cast("int")), at.bitwiseAND(63).cast("int")) == 1,
        )


class BloomCascade:
    """Exact membership of the keys of a corpus in a list of keys.

    ``listed`` has a column ``key``.  ``corpus`` has a column ``keys``, the arrays
    of keys that will be asked for.
    """

    def __init__(self, listed: DataFrame, corpus: DataFrame, max_keys: int = MAX_KEYS):
        checkpoint_dir(listed.sparkSession)
        self.levels: list[BloomLevel] = []
        inside = listed.select("key").where("key is not null").distinct().checkpoint()
        count = inside.count()
        if count > max_keys:
            raise ValueError(f"{count} listed keys; a filter holds {max_keys}: split the list and filter by each part")
        outside = None
        while count:
            level = BloomLevel(inside, count, len(self.levels))
            self.levels.append(level)
            if outside is None:
                asked = corpus.select(F.explode(F.filter("keys", level.holds)).alias("key")).distinct()
                mistaken = asked.join(inside, "key", "left_anti")
            else:
                mistaken = outside.where(level.holds(F.col("key")))
            inside, outside = mistaken.checkpoint(), inside
            count = inside.count()

    def holds(self, key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.holds(key) & ~answer
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``action`` (``block`` or ``allow``).
    The longest fitting rule decides, ``block`` if one key has both actions; without
    any, ``rule`` is null and the verdict is ``default``.  Columns of ``pages`` with
    these names are replaced.
    """
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None)
    keys = free_name(pages.columns, "keys")
    host, path = host_and_path(F.col(url))
    judged = pages.withColumns({"host": host, "path": path}).withColumn(
        keys, candidates(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>")
    )
    corpus = judged.select(F.col(keys).alias("keys"))
    listed = rules.select(F.concat("host", "path").alias("key"), "action")
    blocked, allowed = (BloomCascade(listed.where(F.col("action") == a), corpus) for a in ("block", "allow"))
    rule = F.get(F.filter(keys, lambda k: blocked.holds(k) | allowed.holds(k)), F.lit(0))
    verdict = F.when(F.col("rule").isNull(), default).when(blocked.holds(F.col("rule")), "block").otherwise("allow")
    return judged.withColumn("rule", rule).withColumn("verdict", verdict).drop(keys)
