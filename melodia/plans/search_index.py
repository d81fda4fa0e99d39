"""A word index over song titles and lyrics.

Words are runs of letters, marks and digits, in lower case and composed form, so
a search finds whole words whatever their case or the way an accent is stored.
"""

from __future__ import annotations

from unicodedata import is_normalized, normalize

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from melodia.catalog import MusicCatalog
from melodia.functions.text import lower_simple
from melodia.operators.joins import HOT_KEYS, skewed_join
from melodia.session import stored

SONGS_AT_ONCE = 5000
WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts in Unicode normal form C, which Spark has no function for."""
    return texts.map(lambda t: t if t is None or is_normalized("NFC", t) else normalize("NFC", t))


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null."""
    return _words(composed(text))


def _words(text: Column) -> Column:
    """The words of a composed text."""
    found = F.regexp_extract_all(lower_simple(text), F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def _places(column: str, title: int) -> Column:
    return F.transform(_words(F.col(column)), lambda word: F.struct(word.alias("word"), F.lit(title).alias("title")))


def _with_songs(index: DataFrame) -> DataFrame:
    """``index`` with ``songs``, the number of songs that have the row's word.

    A few frequent words make up most of a text.  At most ``HOT_KEYS`` words can hold one in
    ``HOT_KEYS`` rows, so their numbers are broadcast and only rows of rarer words are shuffled.
    """
    rows = index.count()
    counts = stored(index.groupBy("word").agg(F.count(F.lit(1)).alias("songs")))
    frequent = F.broadcast(counts.where(F.col("songs") * HOT_KEYS >= rows))
    rare = index.join(frequent, "word", "left_anti")
    # ``counts`` has each word once, so none of the rare ones is taken for a hot key.
    return index.join(frequent, "word").unionByName(skewed_join(rare, counts, "word", row_id="song_id", keys=counts))


def build_song_search_index(cat: MusicCatalog, folder: str) -> DataFrame:
    """Write the index to ``folder``: one row per word and song that has it.

    ``in_title`` and ``in_lyrics`` count the word there; ``weight`` is their sum times
    the logarithm of (songs with any word / songs with this one).  Rows are stored in
    order of words, so a filter on ``word`` reads only the row groups that may hold it.
    """
    spark = cat.raw("song").sparkSession
    songs = cat.table("song", "song_name", "lyrics").where("id is not null")
    # Dealing out the texts by song moves less than dealing out the words found in them.  Tasks of
    # few songs keep the words that one of them counts few, however large the table is.
    tasks = cat.raw("song").count() // SONGS_AT_ONCE + 1
    songs = songs.select("id", *[composed(c).alias(c) for c in ("song_name", "lyrics")]).repartition(tasks, "id")
    places = F.concat(_places("song_name", 1), _places("lyrics", 0))
    found = songs.select(F.col("id").alias("song_id"), F.explode(places).alias("w")).select("song_id", "w.*")
    counts = F.sum("title").alias("in_title"), F.sum(1 - F.col("title")).alias("in_lyrics")
    index = stored(found.groupBy("song_id", "word").agg(*counts))
    total = index.select("song_id").distinct().count()
    with_songs = _with_songs(index).repartitionByRange("word", "song_id").sortWithinPartitions("word", "song_id")
    weight = (F.col("in_title") + F.col("in_lyrics")) * F.log(F.lit(total) / F.col("songs"))
    with_songs.select("word", "song_id", "in_title", "in_lyrics", weight.alias("weight")).write.parquet(folder)
    return spark.read.parquet(folder)


BUILD_SONG_SEARCH_INDEX_SQL = r"""
WITH s AS (SELECT DISTINCT id, song_name, lyrics FROM song),
     t AS (SELECT id, 1 AS title, song_name AS text FROM s UNION ALL SELECT id, 0, lyrics FROM s),
     w AS (SELECT id, title, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*')) AS word FROM t),
     i AS (SELECT word, id, sum(title) AS in_title, sum(1 - title) AS in_lyrics FROM w GROUP BY ALL)
SELECT word, id AS song_id, in_title::BIGINT, in_lyrics::BIGINT,
       (in_title + in_lyrics) * ln((SELECT count(DISTINCT id) FROM i) / count(*) OVER (PARTITION BY word)) AS weight
FROM i
"""
