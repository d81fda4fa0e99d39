"""Recognising the catalog's artists in a delivery that misspells their names and titles.

A pair of record and artist is compared if their names, and a title of each, are within
one edit.  Names and titles are looked up among the distinct ones first, so that neither a
common title nor an artist with very many albums makes pairs of its own.

How much each comparison tells is not set but learned: expectation-maximisation fits the
Fellegi-Sunter model, in which right and wrong pairs agree with different frequencies, to
the counts of all patterns of agreement.  No known pairs are needed.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodia.catalog import MusicCatalog
from melodia.functions.text import normalise_name
from melodia.operators.joins import skewed_join
from melodia.plans.title_search import shortened
from melodia.session import stored

START = 24  # characters of a name or title in which edits are looked up; all are measured
LEVELS = (2, 3, 3)  # of agreement: name; share of the record's titles; share of the artist's titles
MIN_PROBABILITY = 0.5


def _near(delivered: DataFrame, known: DataFrame, text: str) -> DataFrame:
    """Distinct delivered texts with the known ones within one edit: ``text``, ``known_<text>``, ``edits``."""
    spelled = lambda df: df.select(text).distinct().withColumn("_key", F.explode(shortened(F.col(text), 1, START)))
    pairs = skewed_join(spelled(delivered), spelled(known).withColumnRenamed(text, f"known_{text}"), "_key")
    pairs = pairs.drop("_key").distinct().withColumn("edits", F.levenshtein(text, f"known_{text}", 1))
    return pairs.where("edits >= 0")


def _level(share: Column) -> Column:
    """0 below half, 1 below nine tenths, else 2."""
    return F.when(share < 0.5, 0).when(share < 0.9, 1).otherwise(2)


def fit_agreement(counts: dict[tuple[int, ...], int], levels: tuple[int, ...] = LEVELS) -> dict[tuple[int, ...], float]:
    """The odds that a pair is right, for each pattern of agreement levels, from how often each occurs."""
    patterns = list(product(*map(range, levels)))
    n = np.array([counts.get(p, 0) for p in patterns], float)
    height = np.array([sum(x / (k - 1) for x, k in zip(p, levels, strict=True)) / len(levels) for p in patterns])
    right, odds = 0.01 + 0.98 * height**2, None  # to start with, pairs that agree more are right more often
    at = [[np.array([p[f] == x for p in patterns]) for x in range(k)] for f, k in enumerate(levels)]
    while True:
        log_odds = np.full(len(patterns), np.log(((n * right).sum() + 1) / ((n * (1 - right)).sum() + 1)))
        for field in at:
            for level in field:
                share = [((n * w)[level].sum() + 0.5) / ((n * w).sum() + 0.5 * len(field)) for w in (right, 1 - right)]
                log_odds[level] += np.log(share[0] / share[1])
        if odds is not None and np.abs(log_odds - odds).max() < 1e-6:
            return dict(zip(patterns, np.exp(log_odds).tolist(), strict=True))
        right, odds = 1 / (1 + np.exp(-log_odds)), log_odds


def match_artists(cat: MusicCatalog, delivery: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The artist that each record of a delivery most probably means.

    ``delivery`` has a row per title: ``record_id``, ``artist_name``, ``album_name``.  Case and outer
    white space do not matter.  At most one artist is right for a record, so equally good
    ones share their probability, and records without an artist of at least
    ``min_probability`` are left out.  Rows without a name or title are ignored.
    """
    clean = [normalise_name(F.col(c)).alias(a) for c, a in (("artist_name", "name"), ("album_name", "title"))]
    given = stored(delivery.select("record_id", *clean).dropna().distinct())

    albums = cat.table("album", "album_name").withColumnRenamed("id", "album_id")
    artists = cat.table("artist", "artist_name").withColumnRenamed("id", "artist_id")
    credits = cat.raw("album_artist").select("album_id", "artist_id").dropna().distinct()
    credits = skewed_join(skewed_join(credits, albums, "album_id"), artists, "artist_id")
    known = stored(credits.select("artist_id", *clean).dropna().distinct())

    names = _near(given, known, "name").withColumnRenamed("edits", "name_edits")
    titles = _near(given, known, "title").drop("edits")
    wanted = skewed_join(skewed_join(given, titles, "title"), names, "name")
    meant = known.withColumnsRenamed({"name": "known_name", "title": "known_title"})
    found = wanted.join(meant, ["known_name", "known_title"]).groupBy("record_id", "artist_id").agg(
        F.min("name_edits").alias("name_edits"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("known_title").alias("known_titles"),
    )
    of_record = given.groupBy("record_id").agg(F.count_distinct("title").alias("all_titles"))
    of_artist = known.groupBy("artist_id").agg(F.count_distinct("title").alias("all_known_titles"))
    compared = stored(
        found.join(of_record, "record_id").join(of_artist, "artist_id").select(
            "record_id",
            "artist_id",
            F.array(
                1 - F.col("name_edits"),
                _level(F.col("titles") / F.col("all_titles")),
                _level(F.col("known_titles") / F.col("all_known_titles")),
            ).alias("agreement"),
        )
    )
    counts = {tuple(r[0]): r[1] for r in compared.groupBy("agreement").count().collect()}  # at most 18 patterns
    odds = cat.raw("artist").sparkSession.createDataFrame(
        [(list(p), o) for p, o in fit_agreement(counts).items()], "agreement array<int>, odds double"
    )
    best = compared.join(F.broadcast(odds), "agreement").groupBy("record_id").agg(
        F.max_by("artist_id", F.struct("odds", -F.col("artist_id"))).alias("artist_id"),
        (F.max("odds") / (1 + F.sum("odds"))).alias("probability"),
    )
    return best.where(F.col("probability") >= min_probability)
