"""Song search by title that forgives typing errors.

Two words within two edits become equal once up to two characters are deleted from
each.  So the index lists every title word under all such shortened spellings, and a
search looks up those of its own words: an equality join, after which the few
candidates are measured exactly.  Only the first characters of a word are shortened.
That finds the same words, since deletions that differ further on leave equal starts,
and keeps the spellings of a word to a few dozen however long it is.

Both parts of the index lie in folders by a hash of their key.  A search opens only the
folders that its keys fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodia.catalog import MusicCatalog
from melodia.operators.joins import skewed_join
from melodia.plans.search_index import words
from melodia.session import stored

START = 8  # characters of a word that are shortened
FOLDERS = 256
LONG_TITLE = 500  # characters; longer titles are stored once, not with each of their words

PARTS = {
    "spellings": "spelling string, word string, folder int",
    "postings": "word string, song_id bigint, song_name string, folder int",
    "long_titles": "song_id bigint, song_name string",
}


def shortened(word: Column, edits: int, start: int = START) -> Column:
    """The start of a word without up to ``edits`` of its characters, in every way."""
    found = F.array(F.substring(word, 1, start))
    for _ in range(edits):
        # Position 0 deletes nothing.
        without = lambda w: F.transform(
            F.sequence(F.lit(0), F.length(w)),
            lambda i: F.concat(F.substr(w, F.lit(1), F.greatest(i - 1, F.lit(0))), F.substr(w, i + 1)),
        )
        found = F.array_distinct(F.flatten(F.transform(found, without)))
    return found


def _folder(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FOLDERS)).cast("int")


def build_title_index(cat: MusicCatalog, path: str, max_edits: int = 2) -> None:
    """Write the index of all song titles to the new folder ``path``, for searches with up to ``max_edits``."""
    titles = cat.table("song", "song_name").where("id is not null and song_name is not null")
    titles = titles.withColumnRenamed("id", "song_id")
    is_long = F.length("song_name") > LONG_TITLE
    found = titles.withColumn("word", F.explode(F.array_distinct(words(F.col("song_name")))))
    postings = found.select("word", "song_id", F.when(~is_long, F.col("song_name")).alias("song_name"))
    spellings = found.select("word").distinct().select(F.explode(shortened(F.col("word"), max_edits)).alias("spelling"), "word")
    for name, rows, order in (("spellings", spellings, ["spelling", "word"]), ("postings", postings, ["word", "song_id"])):
        order = ["folder", *order]
        # By ranges, not by folder: the songs with a very common word are spread over tasks.
        rows = rows.withColumn("folder", _folder(order[1])).repartitionByRange(*order).sortWithinPartitions(*order)
        rows.write.partitionBy("folder").parquet(f"{path}/{name}")
    titles.where(is_long).write.parquet(f"{path}/long_titles")


def _part(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(PARTS[name]).parquet(f"{path}/{name}")


def _look_up(index: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows of ``index`` joined with ``wanted`` on ``key``, read only from the folders that may hold them."""
    folders = [r[0] for r in wanted.select(_folder(key)).distinct().collect()]  # at most FOLDERS numbers
    return skewed_join(index.where(F.col("folder").isin(folders)).drop("folder"), wanted, key)


def search_titles_fuzzy(spark: SparkSession, path: str, queries: list[str], max_edits: int = 2) -> DataFrame:
    """Songs whose titles have a word within ``max_edits`` edits of each word of a query.

    ``edits`` adds up the distances of the query's distinct words to the nearest title
    word.  Case, word order and the Unicode form of accents do not matter.  Queries
    without words match nothing.  ``path`` holds the index, built for at least ``max_edits``.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.array_distinct(words(F.col("query"))).alias("all"))
    by_word = asked.select(F.struct("query", F.size("all").alias("words")).alias("query"), F.explode("all").alias("asked"))
    by_word = by_word.groupBy("asked").agg(F.collect_list("query").alias("queries"))

    spellings = stored(by_word.withColumn("spelling", F.explode(shortened(F.col("asked"), max_edits))))
    near = _look_up(_part(spark, path, "spellings"), spellings, "spelling").select("asked", "queries", "word").distinct()
    near = near.withColumn("edits", F.levenshtein("asked", "word", max_edits)).where("edits >= 0")

    hits = _look_up(_part(spark, path, "postings"), stored(near), "word")
    nearest = hits.groupBy("song_id", "asked").agg(
        F.min("edits").alias("edits"), F.first("queries").alias("queries"), F.first("song_name").alias("song_name")
    )
    songs = nearest.withColumn("q", F.explode("queries")).groupBy("q", "song_id").agg(
        F.sum("edits").cast("int").alias("edits"), F.count(F.lit(1)).alias("found"), F.first("song_name").alias("song_name")
    )
    long_titles = _part(spark, path, "long_titles").withColumnRenamed("song_name", "long_title")
    return songs.where("found = q.words").join(long_titles, "song_id", "left").select(
        F.col("q.query").alias("query"), "song_id", F.coalesce("song_name", "long_title").alias("song_name"), "edits"
    )
