"""Charts and release news: what listeners add, month by month, what is new for each of them, and how soon they take it up."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from melodia.catalog import MusicCatalog
from melodia.operators.ids import assign_dense_ids
from melodia.operators.joins import skewed_join
from melodia.session import stored


def monthly_song_chart(cat: MusicCatalog, k: int = 100) -> DataFrame:
    """The ``k`` songs most added to playlists created in each month, with their chart history.

    Entries of songs or playlists that do not exist do not count.  Ties go to the
    smaller song id.  ``previous_position`` is that of the calendar month before.
    """
    entries = cat.table("song_playlist", "song_id", "playlist_id").where("song_id is not null")
    months = cat.table("playlist", "creation_date").select(
        F.col("id").alias("playlist_id"), F.trunc("creation_date", "month").alias("month")
    )
    counts = skewed_join(entries, months.where("month is not null"), "playlist_id", row_id="id", keys=cat.raw("song_playlist"))
    counts = counts.groupBy("month", "song_id").agg(F.count(F.lit(1)).alias("entries"))
    known = counts.join(cat.ids("song").withColumnRenamed("id", "song_id"), "song_id", "left_semi")
    # Spark keeps only the first k rows of a month in each task before it gathers them.
    order = Window.partitionBy("month").orderBy(F.desc("entries"), "song_id")
    chart = known.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    history = Window.partitionBy("song_id").orderBy("month")
    follows = F.lag("month").over(history) == F.add_months("month", -1)
    chart = chart.withColumns(
        {
            "previous_position": F.when(follows, F.lag("position").over(history)),
            "best_position": F.min("position").over(history),
            "months_charted": F.count(F.lit(1)).over(history),
        }
    )
    names = cat.table("song", "song_name").withColumnRenamed("id", "song_id")
    return chart.join(names, "song_id").select(
        "month", "position", "song_id", "song_name", "entries", "previous_position", "best_position", "months_charted"
    )


MONTHLY_SONG_CHART_SQL = """
WITH e AS (SELECT DISTINCT id, song_id, playlist_id FROM song_playlist),
     p AS (SELECT DISTINCT id, date_trunc('month', creation_date)::DATE AS month FROM playlist),
     c AS (SELECT month, song_id, count(*) AS entries FROM e JOIN p ON e.playlist_id = p.id
           WHERE song_id IN (SELECT id FROM song) GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY entries DESC, song_id) AS position FROM c
           QUALIFY position <= 100)
SELECT month, position, song_id, (SELECT any_value(song_name) FROM song s WHERE s.id = r.song_id) AS song_name, entries,
       (SELECT b.position FROM r b WHERE b.song_id = r.song_id AND b.month = r.month - INTERVAL 1 MONTH),
       (SELECT min(b.position) FROM r b WHERE b.song_id = r.song_id AND b.month <= r.month),
       (SELECT count(*) FROM r b WHERE b.song_id = r.song_id AND b.month <= r.month)
FROM r
"""


def new_releases_for_listeners(
    cat: MusicCatalog, as_of: _dt.date | str = "2022-12-31", k: int = 10
) -> DataFrame:
    """Per person, the ``k`` newest albums by artists of their favourites that are no favourites yet.

    Only albums released on or before ``as_of`` count, newest first, then by id.

    One artist may be credited on a large share of all albums, so a listener does
    not meet all albums of an artist.  If ``f`` of the artist's albums are among
    their favourites, the artist's newest ``k + f`` hold every album that can be
    chosen.  Albums are numbered by artist and age, and those places are looked up.
    """
    favourites = cat.raw("person_album").select("person_id", "album_id").dropna().distinct()
    credits = cat.raw("album_artist").select("album_id", "artist_id").dropna().distinct()
    albums = cat.table("album", "album_name", "drop_date").where(F.col("drop_date") <= F.lit(str(as_of)).cast("date"))
    albums = albums.withColumnRenamed("id", "album_id").withColumn("age", -F.unix_date("drop_date"))

    placed = assign_dense_ids(
        credits.join(albums.select("album_id", "age"), "album_id"), ["artist_id", "age", "album_id"], start=0, id_col="place"
    )
    artists = placed.groupBy("artist_id").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    liked = skewed_join(favourites, credits, "album_id").groupBy("person_id", "artist_id").agg(F.count(F.lit(1)).alias("f"))
    last = F.least("last", F.col("first") + F.col("f") + k - 1)
    places = skewed_join(liked, artists, "artist_id").select("person_id", F.explode(F.sequence("first", last)).alias("place"))
    reached = skewed_join(places, placed.select("place", "album_id", "age"), "place").select("person_id", "album_id", "age")
    new = reached.distinct().join(favourites, ["person_id", "album_id"], "left_anti")
    order = Window.partitionBy("person_id").orderBy("age", "album_id")
    chosen = new.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return skewed_join(chosen.drop("age"), albums, "album_id").select(
        "person_id", "position", "album_id", "album_name", "drop_date"
    )


NEW_RELEASES_FOR_LISTENERS_SQL = """
WITH f AS (SELECT DISTINCT person_id, album_id FROM person_album WHERE person_id IS NOT NULL AND album_id IS NOT NULL),
     c AS (SELECT DISTINCT album_id, artist_id FROM album_artist),
     a AS (SELECT DISTINCT id, album_name, drop_date FROM album WHERE drop_date <= DATE '2022-12-31'),
     n AS (SELECT DISTINCT f.person_id, a.* FROM f JOIN c ON f.album_id = c.album_id
           JOIN c AS d ON c.artist_id = d.artist_id JOIN a ON a.id = d.album_id
           WHERE (f.person_id, a.id) NOT IN (SELECT (person_id, album_id) FROM f))
SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY drop_date DESC, id) AS position, id, album_name, drop_date
FROM n QUALIFY position <= 10
"""


def newest_release_at_playlist(cat: MusicCatalog) -> DataFrame:
    """Per listener and playlist: the newest album by artists of their favourites on the day they made it.

    ``songs_added`` counts the album's songs in the playlist.  Albums without a date do not
    count; of those released on one day, the smallest id does.

    This is an as-of join.  It asks each artist's newest album once for every day on which
    it is needed, so an artist has at most as many rows as there are days, however many
    albums and listeners they have.
    """
    favourites = cat.raw("person_album").select("person_id", "album_id").dropna().distinct()
    credits = cat.raw("album_artist").select("album_id", "artist_id").dropna().distinct()
    albums = cat.table("album", "album_name", "drop_date").where("drop_date is not null").withColumnRenamed("id", "album_id")
    liked = skewed_join(favourites, credits, "album_id", keys=cat.raw("person_album")).select("person_id", "artist_id").distinct()

    playlists = cat.table("playlist", "creation_date").withColumnRenamed("id", "playlist_id")
    owned = cat.raw("person_playlist").select("person_id", "playlist_id").where("person_id is not null").distinct()
    owned = skewed_join(owned, playlists, "playlist_id", row_id="person_id", keys=cat.raw("person_playlist"))
    moment = F.when(F.col("artist_id").isNotNull(), F.struct("artist_id", F.col("creation_date").alias("day")))
    wanted = skewed_join(owned, liked, "person_id", "left", row_id="playlist_id", keys=cat.raw("person_playlist"))
    wanted = stored(wanted.withColumn("moment", moment))

    releases = skewed_join(credits, albums, "album_id").groupBy("artist_id", F.col("drop_date").alias("day"))
    releases = releases.agg(F.min("album_id").alias("album_id"))
    asked = wanted.where("moment is not null").select("moment.*").distinct().withColumn("album_id", F.lit(None).cast("bigint"))
    # Ends with the row itself; a day's releases come before its questions.
    so_far = Window.partitionBy("artist_id").orderBy("day", F.asc_nulls_last("album_id")).rowsBetween(Window.unboundedPreceding, 0)
    release = F.when(F.col("album_id").isNotNull(), F.struct("day", (-F.col("album_id")).alias("minus_id")))
    newest = releases.unionByName(asked).withColumn("release", F.last(release, ignorenulls=True).over(so_far))
    newest = newest.where("album_id is null").select(F.struct("artist_id", "day").alias("moment"), "release")

    found = skewed_join(wanted, newest, "moment", "left").groupBy("person_id", "playlist_id", "creation_date")
    found = stored(found.agg((-F.max("release").getField("minus_id")).alias("album_id")))

    # Most songs are on no album found for anybody, so the songs are reduced first, then the entries.
    songs = cat.table("song", "album_id").withColumnRenamed("id", "song_id")
    songs = skewed_join(songs, found.select("album_id").distinct(), "album_id", "left_semi", row_id="song_id")
    entries = cat.raw("song_playlist").select("playlist_id", "song_id").dropna()
    added = skewed_join(entries, songs, "song_id", row_id="playlist_id").distinct()
    added = added.groupBy("playlist_id", "album_id").agg(F.count(F.lit(1)).alias("songs_added"))
    return skewed_join(found, albums, "album_id", "left", row_id="playlist_id").join(added, ["playlist_id", "album_id"], "left").select(
        "person_id", "playlist_id", "creation_date", "album_id", "album_name", "drop_date",
        F.coalesce("songs_added", F.lit(0)).cast("bigint").alias("songs_added"),
    )


NEWEST_RELEASE_AT_PLAYLIST_SQL = """
WITH c AS (SELECT DISTINCT album_id, artist_id FROM album_artist WHERE album_id IS NOT NULL AND artist_id IS NOT NULL),
     a AS (SELECT DISTINCT id, album_name, drop_date FROM album WHERE drop_date IS NOT NULL),
     l AS (SELECT DISTINCT person_id, artist_id FROM person_album JOIN c USING (album_id) WHERE person_id IS NOT NULL),
     r AS (SELECT DISTINCT person_id, a.* FROM l JOIN c USING (artist_id) JOIN a ON a.id = c.album_id),
     o AS (SELECT DISTINCT person_id, p.id AS playlist_id, creation_date FROM person_playlist q JOIN playlist p ON q.playlist_id = p.id
           WHERE person_id IS NOT NULL),
     n AS (SELECT o.*, r.id AS album_id, album_name, drop_date FROM o LEFT JOIN r ON r.person_id = o.person_id AND drop_date <= creation_date
           QUALIFY row_number() OVER (PARTITION BY o.person_id, o.playlist_id ORDER BY drop_date DESC NULLS LAST, r.id) = 1),
     s AS (SELECT e.playlist_id, s.album_id, count(DISTINCT s.id) AS songs FROM song_playlist e JOIN song s ON e.song_id = s.id GROUP BY ALL)
SELECT n.*, coalesce(songs, 0) AS songs_added FROM n LEFT JOIN s ON n.playlist_id = s.playlist_id AND n.album_id = s.album_id
"""
