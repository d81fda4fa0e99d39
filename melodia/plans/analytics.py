"""Analytical jobs over the music catalog.

Every job takes a :class:`~melodia.catalog.MusicCatalog` first and returns a lazy
DataFrame.  Conventions shared by all of them:

* A row repeated with the same id counts once (``cat.table``); link rows with
  different ids count separately even when their pair repeats.
* Existence checks are semi joins against distinct ids; nothing is collected
  to the driver.
* Filters are applied to the raw scan before de-duplication, so they reach the
  Parquet reader; copies are identical, so the result is unchanged.
* Counts are aggregated per key before a join whenever the job only needs the
  count, so a hot song or artist is folded by map-side partial aggregation.
  Where per-entry values are needed, :func:`~melodia.operators.joins.skewed_join`
  spreads hot keys.
* Global ranks use :func:`~melodia.operators.ranking.rank_by_score` (histogram
  rank), never a single-partition window over the data.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables registered as views under their names; the tests compare both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodia.catalog import MusicCatalog
from melodia.functions.durations import exact_sum, rounded_mean, seconds, wrap_day
from melodia.functions.text import contains_ignoring_case, normalise_name
from melodia.operators.joins import skewed_join
from melodia.operators.ranking import rank_by_score


def _ids(cat: MusicCatalog, table: str, as_name: str) -> DataFrame:
    return cat.ids(table).withColumnRenamed("id", as_name)


def _date(value) -> F.Column:
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(str(value)).cast("date")


# --------------------------------------------------------------------------- artists_below_song_count


def artists_below_song_count(cat: MusicCatalog, max_songs: int = 70) -> DataFrame:
    """Artist names with fewer than ``max_songs`` song credits, sorted by name.

    A credit is a ``song_artist`` row whose song and artist both exist.
    Namesakes merge because the grouping key is the name.  Credits are counted
    per artist id first (a hot artist folds map-side), then summed per name.
    """
    credits = cat.table("song_artist").select("song_id", "artist_id").where("artist_id IS NOT NULL")
    credits = credits.join(_ids(cat, "song", "song_id"), "song_id", "left_semi")
    per_artist = credits.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
    artists = cat.table("artist", "artist_name").select(F.col("id").alias("artist_id"), "artist_name")
    return (
        artists.join(per_artist, "artist_id")
        .groupBy("artist_name")
        .agg(F.sum("n").cast("bigint").alias("songs_amount"))
        .where(F.col("songs_amount") < F.lit(max_songs))
        .orderBy(F.asc_nulls_first("artist_name"))
    )


ARTISTS_BELOW_SONG_COUNT_SQL = """
WITH sa AS (SELECT DISTINCT ON (id) * FROM song_artist),
     s AS (SELECT DISTINCT id FROM song),
     a AS (SELECT DISTINCT ON (id) * FROM artist)
SELECT a.artist_name, CAST(count(*) AS BIGINT) AS songs_amount
FROM sa JOIN s ON sa.song_id = s.id JOIN a ON sa.artist_id = a.id
GROUP BY a.artist_name
HAVING count(*) < 70
ORDER BY a.artist_name
"""


# --------------------------------------------------------------------------- longest_favourite_genres


def longest_favourite_genres(
    cat: MusicCatalog, playlist_name: str = "favourite songs", k: int = 5
) -> DataFrame:
    """Top ``k`` genres by the mean length of distinct songs in playlists named ``playlist_name``.

    An entry whose song is missing or has no known genre contributes a
    (NULL, NULL, NULL) triple, so a NULL genre group appears and, sorting NULL
    first, takes one of the ``k`` places.  Duplicated entries cannot change
    distinct triples, so entries are reduced to distinct song ids before the
    song lookup.
    """
    playlists = (
        cat.raw("playlist")
        .where(F.col("playlist_name") == F.lit(playlist_name))
        .select(F.col("id").alias("playlist_id"))
    )
    song_ids = (
        cat.raw("song_playlist").join(playlists, "playlist_id", "left_semi").select("song_id").distinct()
    )
    genres = cat.table("genre", "genre_name").select(F.col("id").alias("genre_id"), "genre_name")
    songs = (
        cat.table("song", "song_name", "duration_us", "genre_id")
        .select(F.col("id").alias("song_id"), "song_name", "duration_us", "genre_id")
        .join(genres, "genre_id")
    )
    triples = (
        song_ids.join(songs, "song_id", "left")
        .select("song_name", "genre_name", "duration_us")
        .distinct()
    )
    return (
        triples.groupBy("genre_name")
        .agg(rounded_mean("duration_us").cast("bigint").alias("average_duration_us"))
        .orderBy(F.desc_nulls_first("average_duration_us"), F.asc_nulls_first("genre_name"))
        .limit(k)
    )


LONGEST_FAVOURITE_GENRES_SQL = """
WITH sp AS (SELECT DISTINCT ON (id) * FROM song_playlist),
     p AS (SELECT DISTINCT ON (id) * FROM playlist),
     s AS (SELECT DISTINCT ON (id) * FROM song),
     g AS (SELECT DISTINCT ON (id) * FROM genre),
     sg AS (SELECT s.id, s.song_name, s.duration_us, g.genre_name FROM s JOIN g ON s.genre_id = g.id),
     e AS (SELECT sp.song_id FROM sp WHERE sp.playlist_id IN (SELECT id FROM p WHERE playlist_name = 'favourite songs')),
     t AS (SELECT DISTINCT sg.song_name, sg.genre_name, sg.duration_us FROM e LEFT JOIN sg ON e.song_id = sg.id)
SELECT genre_name,
       CAST((2 * sum(CAST(duration_us AS HUGEINT)) + count(duration_us)) // nullif(2 * count(duration_us), 0) AS BIGINT)
         AS average_duration_us
FROM t GROUP BY genre_name
ORDER BY average_duration_us DESC NULLS FIRST, genre_name ASC NULLS FIRST
LIMIT 5
"""


# --------------------------------------------------------------------------- large_albums_after


def large_albums_after(cat: MusicCatalog, after="2010-01-01", more_than: int = 10) -> DataFrame:
    """Albums released strictly after ``after`` with more than ``more_than`` distinct songs."""
    counts = (
        cat.table("song")
        .where(F.col("album_id").isNotNull())
        .groupBy("album_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    albums = (
        cat.raw("album")
        .where(F.col("drop_date") > _date(after))
        .dropDuplicates(["id"])
        .select(F.col("id").alias("album_id"), "album_name", "drop_date")
    )
    if more_than >= 0:
        joined = albums.join(counts.where(F.col("n") > more_than), "album_id")
    else:
        joined = albums.join(counts, "album_id", "left").where(
            F.coalesce(F.col("n"), F.lit(0)) > more_than
        )
    return joined.select("album_name", "drop_date")


LARGE_ALBUMS_AFTER_SQL = """
WITH a AS (SELECT DISTINCT ON (id) * FROM album),
     s AS (SELECT DISTINCT ON (id) * FROM song)
SELECT a.album_name, a.drop_date FROM a
WHERE a.drop_date > DATE '2010-01-01'
  AND (SELECT count(*) FROM s WHERE s.album_id = a.id) > 10
"""


# --------------------------------------------------------------------------- search_songs


def search_songs(cat: MusicCatalog, word: str = "love") -> DataFrame:
    """Distinct (title, lyrics) of credited songs whose title or lyrics contain ``word``, ignoring case.

    The substring filter runs on the song scan before any join; the credit
    check is a semi join, so a song with many credits is kept once.
    """
    songs = cat.raw("song").where(
        contains_ignoring_case(F.col("song_name"), word) | contains_ignoring_case(F.col("lyrics"), word)
    )
    credited = (
        cat.raw("song_artist")
        .where(F.col("song_id").isNotNull())
        .join(_ids(cat, "artist", "artist_id"), "artist_id", "left_semi")
        .select(F.col("song_id").alias("id"))
    )
    return songs.join(credited, "id", "left_semi").select("song_name", "lyrics").distinct()


SEARCH_SONGS_SQL = """
SELECT DISTINCT s.song_name, s.lyrics FROM song s
WHERE (contains(lower(s.song_name), 'love') OR contains(lower(s.lyrics), 'love'))
  AND s.id IN (SELECT sa.song_id FROM song_artist sa JOIN artist a ON sa.artist_id = a.id)
"""


# --------------------------------------------------------------------------- listeners_by_contact


def listeners_by_contact(
    cat: MusicCatalog,
    email_suffix: str = ".org",
    phone_prefix: str = "+7",
    since="2022-09-01",
) -> DataFrame:
    """People whose email ends with ``email_suffix`` and phone starts with ``phone_prefix``
    (exact, case-sensitive) and who own a playlist created on or after ``since``."""
    people = cat.raw("person").where(
        F.col("email").endswith(email_suffix) & F.col("phone_number").startswith(phone_prefix)
    )
    recent = (
        cat.raw("playlist")
        .where(F.col("creation_date") >= _date(since))
        .select(F.col("id").alias("playlist_id"))
    )
    owners = (
        cat.raw("person_playlist")
        .where(F.col("person_id").isNotNull())
        .join(recent, "playlist_id", "left_semi")
        .select(F.col("person_id").alias("id"))
    )
    return people.join(owners, "id", "left_semi").select("full_name", "email", "phone_number").distinct()


LISTENERS_BY_CONTACT_SQL = """
SELECT DISTINCT p.full_name, p.email, p.phone_number FROM person p
WHERE suffix(p.email, '.org') AND prefix(p.phone_number, '+7')
  AND p.id IN (SELECT pp.person_id FROM person_playlist pp JOIN playlist pl ON pp.playlist_id = pl.id
               WHERE pl.creation_date >= DATE '2022-09-01')
"""


# --------------------------------------------------------------------------- top_artist_in_genre


def top_artist_in_genre(cat: MusicCatalog, genre: str = "Мелодичный дэт-метал", k: int = 1) -> DataFrame:
    """Names of the ``k`` artists with the most album credits on albums holding a song of ``genre``.

    Ties go to the lower artist id; a NULL artist group sorts last and names no
    one.  The top-``k`` frame has at most ``k`` rows, so broadcasting it is safe.
    """
    genre_ids = cat.raw("genre").where(F.col("genre_name") == F.lit(genre)).select(
        F.col("id").alias("genre_id")
    )
    albums = (
        cat.raw("song")
        .join(genre_ids, "genre_id", "left_semi")
        .where(F.col("album_id").isNotNull())
        .select("album_id")
        .distinct()
    )
    scores = (
        cat.table("album_artist")
        .join(albums, "album_id", "left_semi")
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("score"))
    )
    top = scores.orderBy(F.desc("score"), F.asc_nulls_last("artist_id")).limit(k)
    artists = cat.table("artist", "artist_name").select(F.col("id").alias("artist_id"), "artist_name")
    return artists.join(F.broadcast(top), "artist_id").select(F.col("artist_name").alias("best_artist"))


TOP_ARTIST_IN_GENRE_SQL = """
WITH aa AS (SELECT DISTINCT ON (id) * FROM album_artist),
     a AS (SELECT DISTINCT ON (id) * FROM artist),
     top AS (
       SELECT aa.artist_id, count(*) AS score FROM aa
       WHERE aa.album_id IN (SELECT s.album_id FROM song s JOIN genre g ON s.genre_id = g.id
                             WHERE g.genre_name = 'Мелодичный дэт-метал')
       GROUP BY aa.artist_id ORDER BY score DESC, aa.artist_id ASC NULLS LAST LIMIT 1)
SELECT a.artist_name AS best_artist FROM a JOIN top ON a.id = top.artist_id
"""


# --------------------------------------------------------------------------- top_song_from_year


def top_song_from_year(
    cat: MusicCatalog, since_year: int = 2020, album_year: int = 2009, pool: int = 10, k: int = 1
) -> DataFrame:
    """Of the ``pool`` songs most added to owned playlists created in ``since_year`` or
    later, the first ``k`` released on an album dated in ``album_year``.

    The pool is cut before the year filter, so the result may be empty.  Year
    conditions are written as date ranges so they reach the Parquet scan.
    """
    counted = (
        cat.raw("playlist")
        .where(F.col("creation_date") >= F.lit(_dt.date(since_year, 1, 1)))
        .select(F.col("id").alias("playlist_id"))
        .join(
            cat.raw("person_playlist").join(_ids(cat, "person", "person_id"), "person_id", "left_semi"),
            "playlist_id",
            "left_semi",
        )
    )
    scores = (
        cat.table("song_playlist")
        .join(counted, "playlist_id", "left_semi")
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("score"))
    )
    top = scores.orderBy(F.desc("score"), F.asc_nulls_last("song_id")).limit(pool)
    albums = (
        cat.raw("album")
        .where(
            (F.col("drop_date") >= F.lit(_dt.date(album_year, 1, 1)))
            & (F.col("drop_date") <= F.lit(_dt.date(album_year, 12, 31)))
        )
        .select(F.col("id").alias("album_id"))
    )
    songs = (
        cat.raw("song")
        .select(F.col("id").alias("song_id"), "song_name", "album_id")
        .join(albums, "album_id", "left_semi")
        .dropDuplicates(["song_id"])
    )
    return (
        songs.join(F.broadcast(top), "song_id")
        .orderBy(F.desc("score"), F.asc("song_id"))
        .limit(k)
        .select("song_name")
    )


TOP_SONG_FROM_YEAR_SQL = """
WITH sp AS (SELECT DISTINCT ON (id) * FROM song_playlist),
     s AS (SELECT DISTINCT ON (id) * FROM song),
     counted AS (SELECT id FROM playlist pl WHERE pl.creation_date >= DATE '2020-01-01'
                 AND pl.id IN (SELECT pp.playlist_id FROM person_playlist pp JOIN person pe ON pp.person_id = pe.id)),
     pool AS (SELECT sp.song_id, count(*) AS score FROM sp WHERE sp.playlist_id IN (SELECT id FROM counted)
              GROUP BY sp.song_id ORDER BY score DESC, sp.song_id ASC NULLS LAST LIMIT 10)
SELECT s.song_name FROM s JOIN pool ON s.id = pool.song_id
WHERE s.album_id IN (SELECT id FROM album WHERE year(drop_date) = 2009)
ORDER BY pool.score DESC, s.id ASC LIMIT 1
"""


# --------------------------------------------------------------------------- playlist_stats_by_name


def playlist_stats_by_name(cat: MusicCatalog, name: str = "Сергей ", wrap_24h: bool = True) -> DataFrame:
    """For people whose name contains ``name`` (ignoring case): playlist count and the
    mean of per-playlist mean song lengths, per full name (namesakes merge).

    Empty playlists add to the count but not to the mean.  Only the matched
    people's playlists are looked up; song lengths join through
    :func:`skewed_join` because one song may hold a large share of entries.
    """
    people = cat.raw("person").where(contains_ignoring_case(F.col("full_name"), name)).select(
        F.col("id").alias("person_id"), "full_name"
    )
    links = cat.raw("person_playlist").where("person_id IS NOT NULL").select("person_id", "playlist_id")
    owned = (
        skewed_join(links, people, "person_id")
        .join(_ids(cat, "playlist", "playlist_id"), "playlist_id", "left_semi")
        .select("full_name", "playlist_id")
        .distinct()
    )
    needed = owned.select("playlist_id").distinct()
    entries = cat.table("song_playlist").select("song_id", "playlist_id").join(needed, "playlist_id", "left_semi")
    songs = cat.table("song", "duration_us").select(F.col("id").alias("song_id"), "duration_us")
    means = (
        skewed_join(entries, songs, "song_id", keys=cat.raw("song_playlist"))
        .groupBy("playlist_id")
        .agg(rounded_mean("duration_us").cast("bigint").alias("playlist_mean"))
    )
    avg = rounded_mean("playlist_mean").cast("bigint")
    out = (
        owned.join(means, "playlist_id", "left")
        .groupBy("full_name")
        .agg(F.count("playlist_id").cast("bigint").alias("num_playlists"), avg.alias("average_duration_us"))
    )
    if wrap_24h:
        out = out.withColumn("average_duration_us", wrap_day(F.col("average_duration_us")))
    return out.select(
        F.col("full_name").alias("user_name"), "num_playlists", "average_duration_us"
    ).orderBy(F.desc_nulls_first("average_duration_us"), F.asc("user_name"))


PLAYLIST_STATS_BY_NAME_SQL = """
WITH sp AS (SELECT DISTINCT ON (id) * FROM song_playlist),
     s AS (SELECT DISTINCT ON (id) * FROM song),
     owned AS (SELECT DISTINCT pe.full_name, pp.playlist_id FROM person pe
               JOIN person_playlist pp ON pe.id = pp.person_id
               WHERE contains(lower(pe.full_name), lower('Сергей '))
                 AND pp.playlist_id IN (SELECT id FROM playlist)),
     pm AS (SELECT sp.playlist_id,
                   (2 * sum(CAST(s.duration_us AS HUGEINT)) + count(*)) // (2 * count(*)) AS m
            FROM sp JOIN s ON sp.song_id = s.id GROUP BY sp.playlist_id),
     agg AS (SELECT o.full_name, count(*) AS n,
                    (2 * sum(CAST(pm.m AS HUGEINT)) + count(pm.m)) // nullif(2 * count(pm.m), 0) AS a
             FROM owned o LEFT JOIN pm ON o.playlist_id = pm.playlist_id GROUP BY o.full_name)
SELECT full_name AS user_name, CAST(n AS BIGINT) AS num_playlists,
       CAST(a % 86400000000 AS BIGINT) AS average_duration_us
FROM agg ORDER BY average_duration_us DESC NULLS FIRST
"""


# --------------------------------------------------------------------------- song_popularity_rank


def song_popularity_rank(cat: MusicCatalog) -> DataFrame:
    """Song titles ranked by playlist entries (``RANK()``: ties share, gaps follow).

    Entries are counted per song id first, so the hottest song is folded by
    partial aggregation before the title join; the rank comes from a histogram.
    """
    per_song = (
        cat.table("song_playlist")
        .where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count("playlist_id").alias("n"))
    )
    songs = cat.table("song", "song_name").select(F.col("id").alias("song_id"), "song_name")
    titled = (
        songs.join(per_song, "song_id")
        .groupBy("song_name")
        .agg(F.sum("n").cast("bigint").alias("count_in_playlists"))
    )
    return rank_by_score(titled, "count_in_playlists", "song_rank").select(
        "song_name", "count_in_playlists", "song_rank"
    )


SONG_POPULARITY_RANK_SQL = """
WITH sp AS (SELECT DISTINCT ON (id) * FROM song_playlist),
     s AS (SELECT DISTINCT ON (id) * FROM song),
     t AS (SELECT s.song_name, count(sp.playlist_id) AS c FROM s JOIN sp ON s.id = sp.song_id GROUP BY s.song_name)
SELECT song_name, CAST(c AS BIGINT) AS count_in_playlists,
       CAST(rank() OVER (ORDER BY c DESC) AS BIGINT) AS song_rank
FROM t
"""


# --------------------------------------------------------------------------- long_song_totals


def long_song_totals(
    cat: MusicCatalog,
    genre: str = "Транс",
    longer_than_s: float = 360,
    wrap_24h: bool = True,
    genre_match: str = "album_id",
) -> DataFrame:
    """Per person: playlists holding long songs by artists tied to ``genre``, and their total length.

    ``genre_match='album_id'`` ties artists to the genre by an album whose *id*
    equals a genre's id (a weight of one per qualifying credit row);
    ``'song_genre'`` uses the distinct artists credited on albums containing a
    song of the genre.  Each combination of owner link, entry, song credit and
    qualifying credit adds the song's length, so the job folds the chain into a
    weight per song first: W(song) = sum over its credits of the artist's weight.
    Only (song, W, length) then meets the entry table.
    """
    genre_ids = cat.raw("genre").where(F.col("genre_name") == F.lit(genre)).select(F.col("id").alias("gid"))
    credits = cat.table("album_artist").select("album_id", "artist_id")
    if genre_match == "album_id":
        albums = _ids(cat, "album", "album_id").join(genre_ids, F.col("album_id") == F.col("gid"), "left_semi")
        weights = (
            credits.join(albums, "album_id", "left_semi")
            .join(_ids(cat, "artist", "artist_id"), "artist_id", "left_semi")
            .groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("w"))
        )
    elif genre_match == "song_genre":
        albums = (
            cat.raw("song")
            .join(genre_ids, F.col("genre_id") == F.col("gid"), "left_semi")
            .where(F.col("album_id").isNotNull())
            .select("album_id")
            .distinct()
        )
        weights = (
            credits.join(albums, "album_id", "left_semi")
            .where(F.col("artist_id").isNotNull())
            .select("artist_id")
            .distinct()
            .withColumn("w", F.lit(1).cast("bigint"))
        )
    else:
        raise ValueError("genre_match must be 'album_id' or 'song_genre'")

    song_weight = (
        skewed_join(cat.table("song_artist"), weights, "artist_id", row_id="id", keys=cat.raw("song_artist"))
        .groupBy("song_id")
        .agg(F.sum("w").alias("w"))
    )
    long_songs = (
        cat.raw("song")
        .where(F.col("duration_us") > F.lit(seconds(longer_than_s)))
        .select(F.col("id").alias("song_id"), "duration_us")
        .dropDuplicates(["song_id"])
        .join(song_weight, "song_id")
        .select("song_id", (F.col("duration_us").cast("decimal(38,0)") * F.col("w")).alias("amount"))
    )
    entries = cat.table("song_playlist").select("song_id", "playlist_id").where("playlist_id IS NOT NULL")
    per_playlist = (
        skewed_join(entries, long_songs, "song_id", keys=cat.raw("song_playlist"))
        .groupBy("playlist_id")
        .agg(F.sum("amount").alias("amount"))
    )
    owners = cat.table("person_playlist").select("person_id", "playlist_id").where("person_id IS NOT NULL")
    per_pair = (
        owners.join(per_playlist, "playlist_id")
        .groupBy("person_id", "playlist_id")
        .agg(F.sum("amount").alias("amount"))
    )
    per_person = per_pair.groupBy("person_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_playlists"), F.sum("amount").alias("total")
    )
    people = cat.table("person", "full_name").select(F.col("id").alias("person_id"), "full_name")
    total = F.col("total")
    if wrap_24h:
        total = wrap_day(total)
    return (
        people.join(per_person, "person_id")
        .select(
            F.col("full_name").alias("user_name"),
            "num_playlists",
            total.cast("bigint").alias("total_duration_us"),
            "person_id",
        )
        .orderBy(F.desc("total_duration_us"), F.asc("person_id"))
        .drop("person_id")
    )


def long_song_totals_song_genre(
    cat: MusicCatalog, genre: str = "Транс", longer_than_s: float = 360, wrap_24h: bool = True
) -> DataFrame:
    """:func:`long_song_totals` with artists tied to the genre through their albums' songs."""
    return long_song_totals(cat, genre, longer_than_s, wrap_24h, genre_match="song_genre")


LONG_SONG_TOTALS_SQL = """
WITH pp AS (SELECT DISTINCT ON (id) * FROM person_playlist),
     sp AS (SELECT DISTINCT ON (id) * FROM song_playlist),
     sa AS (SELECT DISTINCT ON (id) * FROM song_artist),
     aa AS (SELECT DISTINCT ON (id) * FROM album_artist),
     s AS (SELECT DISTINCT ON (id) * FROM song),
     pe AS (SELECT DISTINCT ON (id) * FROM person),
     q AS (SELECT aa.artist_id FROM aa JOIN (SELECT DISTINCT id FROM artist) ar ON aa.artist_id = ar.id
           WHERE aa.album_id IN (SELECT id FROM album) AND aa.album_id IN (SELECT id FROM genre WHERE genre_name = 'Транс')),
     c AS (SELECT pp.person_id, pp.playlist_id, s.duration_us
           FROM pp JOIN sp ON pp.playlist_id = sp.playlist_id
                   JOIN s ON sp.song_id = s.id
                   JOIN sa ON sa.song_id = s.id
                   JOIN q ON sa.artist_id = q.artist_id
           WHERE s.duration_us > 360000000)
SELECT pe.full_name AS user_name, CAST(count(DISTINCT c.playlist_id) AS BIGINT) AS num_playlists,
       CAST(sum(CAST(c.duration_us AS HUGEINT)) % 86400000000 AS BIGINT) AS total_duration_us
FROM c JOIN pe ON c.person_id = pe.id
GROUP BY pe.id, pe.full_name
ORDER BY total_duration_us DESC
"""

LONG_SONG_TOTALS_SONG_GENRE_SQL = """
WITH pp AS (SELECT DISTINCT ON (id) * FROM person_playlist),
     sp AS (SELECT DISTINCT ON (id) * FROM song_playlist),
     sa AS (SELECT DISTINCT ON (id) * FROM song_artist),
     s AS (SELECT DISTINCT ON (id) * FROM song),
     pe AS (SELECT DISTINCT ON (id) * FROM person),
     q AS (SELECT DISTINCT aa.artist_id FROM album_artist aa
           WHERE aa.artist_id IS NOT NULL AND aa.album_id IN (
             SELECT s2.album_id FROM song s2 JOIN genre g ON s2.genre_id = g.id WHERE g.genre_name = 'Транс')),
     c AS (SELECT pp.person_id, pp.playlist_id, s.duration_us
           FROM pp JOIN sp ON pp.playlist_id = sp.playlist_id
                   JOIN s ON sp.song_id = s.id
                   JOIN sa ON sa.song_id = s.id
                   JOIN q ON sa.artist_id = q.artist_id
           WHERE s.duration_us > 360000000)
SELECT pe.full_name AS user_name, CAST(count(DISTINCT c.playlist_id) AS BIGINT) AS num_playlists,
       CAST(sum(CAST(c.duration_us AS HUGEINT)) % 86400000000 AS BIGINT) AS total_duration_us
FROM c JOIN pe ON c.person_id = pe.id
GROUP BY pe.id, pe.full_name
ORDER BY total_duration_us DESC
"""


# --------------------------------------------------------------------------- album_size_rank


def album_size_rank(cat: MusicCatalog, per_album: bool = False) -> DataFrame:
    """Albums ranked by their number of distinct songs.

    ``per_album=False``: one row per album song, ranked among all song rows
    (sizes 3, 2, 2 give ranks 1, 4, 4).  The rank weighs each album by its size
    in the histogram; the ranked albums then meet the songs through a
    skew-safe join, so an album with a huge number of songs is spread over
    many tasks.
    ``per_album=True``: one row per album (ranks 1, 2, 2).
    """
    counts = (
        cat.table("song")
        .where(F.col("album_id").isNotNull())
        .groupBy("album_id")
        .agg(F.count(F.lit(1)).alias("song_count"))
    )
    albums = cat.table("album", "album_name").select(F.col("id").alias("album_id"), "album_name")
    sized = albums.join(counts, "album_id")
    if per_album:
        return rank_by_score(sized, "song_count", "album_rank").select(
            "album_name", F.col("song_count").cast("bigint"), "album_rank"
        )
    ranked = rank_by_score(sized, "song_count", "album_rank", weight="song_count")
    songs = cat.table("song").where(F.col("album_id").isNotNull()).select("id", "album_id")
    return skewed_join(songs, ranked, "album_id", row_id="id", keys=cat.raw("song")).select(
        "album_name", F.col("song_count").cast("bigint").alias("song_count"), "album_rank"
    )


def album_size_rank_per_album(cat: MusicCatalog) -> DataFrame:
    """One row per album with songs, ranked by song count (ties share a rank)."""
    return album_size_rank(cat, per_album=True)


ALBUM_SIZE_RANK_SQL = """
WITH s AS (SELECT DISTINCT ON (id) * FROM song),
     a AS (SELECT DISTINCT ON (id) * FROM album),
     r AS (SELECT a.album_name, count(*) OVER (PARTITION BY a.id) AS c FROM s JOIN a ON s.album_id = a.id)
SELECT album_name, CAST(c AS BIGINT) AS song_count, CAST(rank() OVER (ORDER BY c DESC) AS BIGINT) AS album_rank FROM r
"""

ALBUM_SIZE_RANK_PER_ALBUM_SQL = """
WITH s AS (SELECT DISTINCT ON (id) * FROM song),
     a AS (SELECT DISTINCT ON (id) * FROM album),
     r AS (SELECT a.id, a.album_name, count(*) AS c FROM s JOIN a ON s.album_id = a.id GROUP BY a.id, a.album_name)
SELECT album_name, CAST(c AS BIGINT) AS song_count, CAST(rank() OVER (ORDER BY c DESC) AS BIGINT) AS album_rank FROM r
"""


# --------------------------------------------------------------------------- catalog analytics


def genre_duration_stats(cat: MusicCatalog) -> DataFrame:
    """Per genre id (NULL included): song and podcast counts and min / max / mean / total length."""
    songs = cat.table("song", "genre_id", "duration_us", "is_podcast")
    stats = songs.groupBy("genre_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("songs"),
        F.count(F.when(F.col("is_podcast"), F.lit(1))).cast("bigint").alias("podcasts"),
        F.min("duration_us").alias("min_duration_us"),
        F.max("duration_us").alias("max_duration_us"),
        rounded_mean("duration_us").cast("bigint").alias("mean_duration_us"),
        exact_sum("duration_us").alias("total_duration_us"),
    )
    genres = cat.table("genre", "genre_name").select(F.col("id").alias("genre_id"), "genre_name")
    return stats.join(genres, "genre_id", "left").select(
        "genre_id", "genre_name", "songs", "podcasts",
        "min_duration_us", "max_duration_us", "mean_duration_us", "total_duration_us",
    )


GENRE_DURATION_STATS_SQL = """
WITH s AS (SELECT DISTINCT ON (id) * FROM song),
     g AS (SELECT DISTINCT ON (id) * FROM genre),
     st AS (SELECT genre_id, count(*) AS songs, count(*) FILTER (WHERE is_podcast) AS podcasts,
                   min(duration_us) AS mn, max(duration_us) AS mx,
                   (2 * sum(CAST(duration_us AS HUGEINT)) + count(duration_us)) // nullif(2 * count(duration_us), 0) AS mean,
                   sum(CAST(duration_us AS HUGEINT)) AS total
            FROM s GROUP BY genre_id)
SELECT st.genre_id, g.genre_name, CAST(songs AS BIGINT) AS songs, CAST(podcasts AS BIGINT) AS podcasts,
       mn AS min_duration_us, mx AS max_duration_us, CAST(mean AS BIGINT) AS mean_duration_us,
       CAST(total AS DECIMAL(38,0)) AS total_duration_us
FROM st LEFT JOIN g ON st.genre_id = g.id
"""


def listener_genre_profile(cat: MusicCatalog) -> DataFrame:
    """How each person's playlist entries spread over genres (entries and share per genre).

    Entries are counted per (playlist, genre) before meeting the owner links, so
    the only per-entry join is the genre lookup, which is skew-safe.  Shares
    are taken over at most one row per genre for each person.
    """
    owners = (
        cat.raw("person_playlist")
        .where(F.col("person_id").isNotNull() & F.col("playlist_id").isNotNull())
        .select("person_id", "playlist_id")
        .distinct()
    )
    song_genre = (
        cat.table("song")
        .select(F.col("id").alias("song_id"), "genre_id")
        .join(_ids(cat, "genre", "genre_id"), "genre_id", "left_semi")
    )
    entries = cat.table("song_playlist").select("song_id", "playlist_id").where("playlist_id IS NOT NULL")
    per_playlist = (
        skewed_join(entries, song_genre, "song_id", keys=cat.raw("song_playlist"))
        .groupBy("playlist_id", "genre_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_person = (
        owners.join(per_playlist, "playlist_id")
        .groupBy("person_id", "genre_id")
        .agg(F.sum("n").cast("bigint").alias("entries"))
    )
    total = F.sum("entries").over(Window.partitionBy("person_id"))
    return per_person.select(
        "person_id", "genre_id", "entries", (F.col("entries") / total).cast("double").alias("share")
    )


LISTENER_GENRE_PROFILE_SQL = """
WITH sp AS (SELECT DISTINCT ON (id) * FROM song_playlist),
     s AS (SELECT DISTINCT ON (id) * FROM song),
     o AS (SELECT DISTINCT person_id, playlist_id FROM person_playlist WHERE person_id IS NOT NULL AND playlist_id IS NOT NULL),
     e AS (SELECT o.person_id, s.genre_id, count(*) AS entries
           FROM o JOIN sp ON o.playlist_id = sp.playlist_id JOIN s ON sp.song_id = s.id
           WHERE s.genre_id IN (SELECT id FROM genre)
           GROUP BY o.person_id, s.genre_id)
SELECT person_id, genre_id, CAST(entries AS BIGINT) AS entries,
       CAST(entries AS DOUBLE) / sum(entries) OVER (PARTITION BY person_id) AS share
FROM e
"""


def favourite_album_popularity(cat: MusicCatalog) -> DataFrame:
    """Albums ranked by their number of distinct existing fans (ties share a rank)."""
    fans = (
        cat.raw("person_album")
        .where(F.col("person_id").isNotNull() & F.col("album_id").isNotNull())
        .select("person_id", "album_id")
        .join(_ids(cat, "person", "person_id"), "person_id", "left_semi")
        .distinct()
        .groupBy("album_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("fans"))
    )
    albums = cat.table("album", "album_name").select(F.col("id").alias("album_id"), "album_name")
    return rank_by_score(albums.join(fans, "album_id"), "fans", "fan_rank").select(
        "album_id", "album_name", "fans", "fan_rank"
    )


FAVOURITE_ALBUM_POPULARITY_SQL = """
WITH a AS (SELECT DISTINCT ON (id) * FROM album),
     f AS (SELECT pa.album_id, count(DISTINCT pa.person_id) AS fans FROM person_album pa
           WHERE pa.person_id IN (SELECT id FROM person) GROUP BY pa.album_id)
SELECT a.id AS album_id, a.album_name, CAST(f.fans AS BIGINT) AS fans,
       CAST(rank() OVER (ORDER BY f.fans DESC) AS BIGINT) AS fan_rank
FROM a JOIN f ON a.id = f.album_id
"""


def playlist_size_histogram(cat: MusicCatalog) -> DataFrame:
    """How many playlists have each number of entries; empty playlists have size 0."""
    sizes = (
        cat.table("song_playlist")
        .where(F.col("playlist_id").isNotNull())
        .groupBy("playlist_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        _ids(cat, "playlist", "playlist_id")
        .join(sizes, "playlist_id", "left")
        .select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("size"))
        .groupBy("size")
        .agg(F.count(F.lit(1)).cast("bigint").alias("playlists"))
    )


PLAYLIST_SIZE_HISTOGRAM_SQL = """
WITH sp AS (SELECT DISTINCT ON (id) * FROM song_playlist),
     p AS (SELECT DISTINCT id FROM playlist),
     z AS (SELECT p.id, count(sp.id) AS size FROM p LEFT JOIN sp ON sp.playlist_id = p.id GROUP BY p.id)
SELECT CAST(size AS BIGINT) AS size, CAST(count(*) AS BIGINT) AS playlists FROM z GROUP BY size
"""


def duplicate_genre_names(cat: MusicCatalog) -> DataFrame:
    """Genre names that occur under two or more ids once case and outer white space are ignored.

    The genre table is a fixed, small list, so gathering the ids of one name
    is bounded by its size.
    """
    genres = (
        cat.raw("genre")
        .where(F.col("genre_name").isNotNull() & F.col("id").isNotNull())
        .select("id", normalise_name(F.col("genre_name")).alias("name"))
        .distinct()
    )
    return (
        genres.groupBy("name")
        .agg(F.array_sort(F.collect_set("id")).alias("genre_ids"))
        .withColumn("ids", F.size("genre_ids").cast("bigint"))
        .where(F.col("ids") >= 2)
    )


def derive_album_credits(cat: MusicCatalog) -> DataFrame:
    """Album credits as the distinct (album, artist) pairs of the album's songs' credits."""
    credits = cat.raw("song_artist").where(F.col("artist_id").isNotNull()).select("song_id", "artist_id")
    songs = cat.raw("song").where(F.col("album_id").isNotNull()).select(
        F.col("id").alias("song_id"), "album_id"
    ).distinct()
    return credits.join(songs, "song_id").select("album_id", "artist_id").distinct()


DERIVE_ALBUM_CREDITS_SQL = """
SELECT DISTINCT s.album_id, sa.artist_id FROM song_artist sa JOIN song s ON sa.song_id = s.id
WHERE s.album_id IS NOT NULL AND sa.artist_id IS NOT NULL
"""


def catalog_row_counts(cat: MusicCatalog) -> DataFrame:
    """Rows (repeats included) and distinct non-null ids of every catalog table."""
    parts = [
        cat.raw(name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.count_distinct("id").cast("bigint").alias("distinct_ids"),
        )
        for name in cat.names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CATALOG_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids FROM {t}"
    for t in ("person", "playlist", "genre", "album", "song", "artist", "person_playlist",
              "person_album", "song_playlist", "song_artist", "album_artist")
)

DUPLICATE_GENRE_NAMES_SQL = """
WITH g AS (SELECT DISTINCT id, lower(regexp_replace(genre_name, '^\\s+|\\s+$', '', 'g')) AS name
           FROM genre WHERE genre_name IS NOT NULL AND id IS NOT NULL)
SELECT name, list_sort(list(id)) AS genre_ids, CAST(count(*) AS BIGINT) AS ids FROM g GROUP BY name HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------- further catalog analytics


def artist_reach(cat: MusicCatalog) -> DataFrame:
    """Per existing artist: distinct listeners (people owning a playlist that holds one of
    the artist's credited songs) and a rank by that reach (ties share, gaps follow).

    Credits meet entries per song, entries meet owners per playlist, and the
    (artist, listener) pairs are de-duplicated on both columns at once, so a
    hugely credited artist is spread over many tasks; only the per-artist
    counts are then aggregated map-side.
    """
    artists = cat.table("artist", "artist_name").select(F.col("id").alias("artist_id"), "artist_name")
    credits = (
        cat.raw("song_artist")
        .where("song_id IS NOT NULL AND artist_id IS NOT NULL")
        .select("song_id", "artist_id")
        .distinct()
        .join(artists.select("artist_id"), "artist_id", "left_semi")
    )
    entries = cat.raw("song_playlist").where("song_id IS NOT NULL AND playlist_id IS NOT NULL").select(
        "song_id", "playlist_id"
    ).distinct()
    owners = cat.raw("person_playlist").where("person_id IS NOT NULL AND playlist_id IS NOT NULL").select(
        "playlist_id", "person_id"
    ).distinct()
    listeners = (
        skewed_join(entries, owners, "playlist_id", keys=cat.raw("song_playlist"))
        .select("song_id", "person_id")
        .distinct()
        .transform(lambda pairs: skewed_join(pairs, credits, "song_id", row_id="person_id"))
        .select("artist_id", "person_id")
        .distinct()
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("listeners"))
    )
    return rank_by_score(artists.join(listeners, "artist_id"), "listeners", "reach_rank").select(
        "artist_id", "artist_name", "listeners", "reach_rank"
    )


ARTIST_REACH_SQL = """
WITH a AS (SELECT DISTINCT ON (id) * FROM artist),
     r AS (SELECT sa.artist_id, count(DISTINCT pp.person_id) AS listeners
           FROM song_artist sa JOIN song_playlist sp ON sa.song_id = sp.song_id
                               JOIN person_playlist pp ON sp.playlist_id = pp.playlist_id
           WHERE pp.person_id IS NOT NULL GROUP BY sa.artist_id)
SELECT a.id AS artist_id, a.artist_name, CAST(r.listeners AS BIGINT) AS listeners,
       CAST(rank() OVER (ORDER BY r.listeners DESC) AS BIGINT) AS reach_rank
FROM a JOIN r ON a.id = r.artist_id
"""


def genre_release_trend(cat: MusicCatalog) -> DataFrame:
    """Per genre name and release year of the song's album: songs and mean length.

    Songs count once per id; songs without a known genre or a dated album are
    left out.  Means are rounded half up to a microsecond.
    """
    genres = cat.table("genre", "genre_name").select(F.col("id").alias("genre_id"), "genre_name")
    albums = cat.table("album", "drop_date").where("drop_date IS NOT NULL").select(
        F.col("id").alias("album_id"), F.year("drop_date").alias("release_year")
    )
    songs = cat.table("song", "duration_us", "genre_id", "album_id")
    return (
        songs.join(genres, "genre_id")
        .join(albums, "album_id")
        .groupBy("genre_name", "release_year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("songs"),
            rounded_mean("duration_us").cast("bigint").alias("mean_duration_us"),
        )
    )


GENRE_RELEASE_TREND_SQL = """
WITH s AS (SELECT DISTINCT ON (id) * FROM song),
     g AS (SELECT DISTINCT ON (id) * FROM genre),
     a AS (SELECT DISTINCT ON (id) * FROM album WHERE drop_date IS NOT NULL)
SELECT g.genre_name, CAST(year(a.drop_date) AS INTEGER) AS release_year, CAST(count(*) AS BIGINT) AS songs,
       CAST((2 * sum(CAST(s.duration_us AS HUGEINT)) + count(s.duration_us)) // nullif(2 * count(s.duration_us), 0)
            AS BIGINT) AS mean_duration_us
FROM s JOIN g ON s.genre_id = g.id JOIN a ON s.album_id = a.id
GROUP BY g.genre_name, year(a.drop_date)
"""


def listener_activity_by_year(cat: MusicCatalog) -> DataFrame:
    """Per existing person and creation year of the existing playlists they own:
    playlists (distinct ids) and entries in them (each link id once; an entry of
    a playlist counts for every owner).  Follows listener activity over time."""
    people = cat.ids("person").withColumnRenamed("id", "person_id")
    playlists = cat.table("playlist", "creation_date").where("creation_date IS NOT NULL").select(
        F.col("id").alias("playlist_id"), F.year("creation_date").alias("year")
    )
    owned = (
        cat.raw("person_playlist")
        .select("person_id", "playlist_id")
        .join(people, "person_id", "left_semi")
        .distinct()
        .join(playlists, "playlist_id")
    )
    sizes = (
        cat.table("song_playlist")
        .where("playlist_id IS NOT NULL")
        .groupBy("playlist_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        owned.join(sizes, "playlist_id", "left")
        .groupBy("person_id", "year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("playlists"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("entries"),
        )
    )


LISTENER_ACTIVITY_BY_YEAR_SQL = """
WITH pl AS (SELECT DISTINCT ON (id) * FROM playlist WHERE creation_date IS NOT NULL),
     sp AS (SELECT DISTINCT ON (id) * FROM song_playlist),
     o AS (SELECT DISTINCT person_id, playlist_id FROM person_playlist
           WHERE person_id IN (SELECT id FROM person)),
     sizes AS (SELECT playlist_id, count(*) AS n FROM sp WHERE playlist_id IS NOT NULL GROUP BY playlist_id)
SELECT o.person_id, CAST(year(pl.creation_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS playlists,
       CAST(coalesce(sum(sizes.n), 0) AS BIGINT) AS entries
FROM o JOIN pl ON o.playlist_id = pl.id LEFT JOIN sizes ON sizes.playlist_id = o.playlist_id
GROUP BY o.person_id, year(pl.creation_date)
"""


def artist_genre_mix(cat: MusicCatalog) -> DataFrame:
    """Per existing artist and genre id: credited songs of that genre and their share
    of the artist's credited songs with a known genre.

    A song counts once per artist however often the credit is repeated.  The
    (artist, song) pairs are de-duplicated before the per-artist counts, and the
    share is taken over at most one row per genre for each artist.
    """
    genres = cat.ids("genre").withColumnRenamed("id", "genre_id")
    songs = cat.table("song", "genre_id").join(genres, "genre_id", "left_semi").select(
        F.col("id").alias("song_id"), "genre_id"
    )
    artists = cat.ids("artist").withColumnRenamed("id", "artist_id")
    credits = (
        cat.raw("song_artist")
        .where("song_id IS NOT NULL AND artist_id IS NOT NULL")
        .select("artist_id", "song_id")
        .distinct()
        .join(artists, "artist_id", "left_semi")
    )
    counts = credits.join(songs, "song_id").groupBy("artist_id", "genre_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("songs")
    )
    total = F.sum("songs").over(Window.partitionBy("artist_id"))
    return counts.select("artist_id", "genre_id", "songs", (F.col("songs") / total).cast("double").alias("share"))


ARTIST_GENRE_MIX_SQL = """
WITH s AS (SELECT DISTINCT ON (id) * FROM song WHERE genre_id IN (SELECT id FROM genre)),
     c AS (SELECT DISTINCT artist_id, song_id FROM song_artist
           WHERE song_id IS NOT NULL AND artist_id IN (SELECT id FROM artist)),
     n AS (SELECT c.artist_id, s.genre_id, count(*) AS songs FROM c JOIN s ON c.song_id = s.id
           GROUP BY c.artist_id, s.genre_id)
SELECT artist_id, genre_id, CAST(songs AS BIGINT) AS songs,
       CAST(songs AS DOUBLE) / sum(songs) OVER (PARTITION BY artist_id) AS share
FROM n
"""


def podcast_share_by_listener(cat: MusicCatalog) -> DataFrame:
    """Per listener, how many of their playlist entries are podcasts, and the podcasts' total length.

    Entries whose song is missing do not count; a playlist linked twice to a
    person counts once.  Entries are summed per playlist before they meet owners.
    """
    songs = cat.table("song", "is_podcast", "duration_us").select(
        F.col("id").alias("song_id"),
        F.col("is_podcast").cast("bigint").alias("podcast"),
        F.when(F.col("is_podcast"), F.col("duration_us")).otherwise(0).cast("decimal(38,0)").alias("length"),
    )
    entries = cat.table("song_playlist").where("playlist_id IS NOT NULL")
    per_playlist = (
        skewed_join(entries, songs, "song_id", row_id="id", keys=cat.raw("song_playlist"))
        .groupBy("playlist_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("podcast").alias("podcasts"), F.sum("length").alias("length"))
    )
    owners = cat.raw("person_playlist").where("person_id IS NOT NULL").select("person_id", "playlist_id").distinct()
    per_person = owners.join(per_playlist, "playlist_id").groupBy("person_id").agg(
        F.sum("entries").cast("bigint").alias("entries"),
        F.sum("podcasts").cast("bigint").alias("podcast_entries"),
        F.sum("length").cast("decimal(38,0)").alias("podcast_duration_us"),
    )
    share = (F.col("podcast_entries") / F.col("entries")).alias("podcast_share")
    return per_person.select("person_id", "entries", "podcast_entries", share, "podcast_duration_us")


PODCAST_SHARE_BY_LISTENER_SQL = """
WITH s AS (SELECT DISTINCT id, is_podcast, duration_us FROM song),
     sp AS (SELECT DISTINCT id, song_id, playlist_id FROM song_playlist),
     o AS (SELECT DISTINCT person_id, playlist_id FROM person_playlist WHERE person_id IS NOT NULL)
SELECT person_id, count(*) AS entries, count(*) FILTER (WHERE is_podcast) AS podcast_entries,
       count(*) FILTER (WHERE is_podcast) / count(*) AS podcast_share,
       coalesce(sum(duration_us) FILTER (WHERE is_podcast), 0) AS podcast_duration_us
FROM o JOIN sp USING (playlist_id) JOIN s ON sp.song_id = s.id GROUP BY person_id
"""
