"""Graph views of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodia.catalog import MusicCatalog
from melodia.operators.components import connected_components
from melodia.operators.joins import copied, hot_keys, salted
from melodia.session import stored


def known_credits(cat: MusicCatalog) -> DataFrame:
    """Distinct (``song_id``, ``artist_id``) credits of artists that exist."""
    artists = cat.ids("artist").withColumnRenamed("id", "artist_id")
    credits = cat.raw("song_artist").select("song_id", "artist_id").dropna()
    return credits.join(artists, "artist_id", "left_semi").distinct()


def collaboration_edges(cat: MusicCatalog) -> DataFrame:
    """Edges joining artists credited on the same song.

    Connectivity only needs each song's artists linked to one of them, so every
    song contributes a star to its smallest credited artist: as many edges as
    credits, never all pairs of a song's artists.
    """
    credits = known_credits(cat)
    centre = credits.groupBy("song_id").agg(F.min("artist_id").alias("centre"))
    return credits.join(centre, "song_id").select(F.col("artist_id").alias("u"), F.col("centre").alias("v"))


def artist_collaboration_components(cat: MusicCatalog) -> DataFrame:
    """Each artist's collaboration component (smallest artist id in it) and its size."""
    comps = connected_components(cat.ids("artist"), collaboration_edges(cat))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("artist_id"), F.col("component").alias("component_id"), "component_size"
    )


# The same components in DuckDB SQL, by reachability over co-credit edges.
ARTIST_COLLABORATION_COMPONENTS_SQL = """
WITH RECURSIVE
  a AS (SELECT DISTINCT id FROM artist WHERE id IS NOT NULL),
  c AS (SELECT DISTINCT song_id, artist_id FROM song_artist
        WHERE song_id IS NOT NULL AND artist_id IN (SELECT id FROM a)),
  e AS (SELECT c1.artist_id AS u, c2.artist_id AS v FROM c c1 JOIN c c2 USING (song_id)),
  reach(node, origin) AS (
    SELECT id, id FROM a
    UNION
    SELECT e.v, reach.origin FROM reach JOIN e ON e.u = reach.node),
  comp AS (SELECT node AS artist_id, min(origin) AS component_id FROM reach GROUP BY node)
SELECT artist_id, component_id,
       CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM comp
"""


def artist_influence(cat: MusicCatalog, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """PageRank of all artists in the network of artists credited together on songs.

    Two artists are linked as often as songs credit both.  An artist passes ``damping`` of
    their score on to the linked ones in these proportions; artists without links, and the
    rest of each score, give to all artists alike.  Scores are positive and add up to 1.

    Pairs of artists are never made.  What an artist receives over a song is what all of the
    song's artists pass on per link, less the artist's own part, so a round costs two sums
    over the credits.  The network is undirected, hence all its eigenvalues are real, and
    Chebyshev's weights over the last two rounds settle the scores in about a third of the
    rounds.  They end once no score changes by more than ``tolerance`` of itself.

    Credits take few bytes in files, so Spark would send all of them to every task in each
    round; the joins name the other side as the one to look up, each task in its own part.
    """
    credits = known_credits(cat)
    together = credits.groupBy("song_id").agg(F.count(F.lit(1)).alias("artists")).where("artists > 1")
    shared = stored(credits.join(together, "song_id"))
    hot = {key: stored(hot_keys(shared, key)) for key in ("artist_id", "song_id")}
    links = salted(shared, hot["artist_id"], "artist_id", ["song_id"], "artist_salt")
    links = stored(salted(links, hot["song_id"], "song_id", ["artist_id"], "song_salt").drop("artists"))

    people = cat.ids("artist").count()
    state = shared.groupBy("artist_id").agg(F.sum(F.col("artists") - 1).alias("links"), F.count(F.lit(1)).alias("songs"))
    linked, total = state.agg(F.count(F.lit(1)), F.sum("links")).first()
    alone = (people - linked) / max(1, people)
    unlinked_score = (1 - damping) * alone / (1 - damping * alone)  # of all unlinked artists together
    base = (1 - damping + damping * unlinked_score) / max(1, people)

    # Without damping, scores would be in proportion to the links.
    score = F.col("links") * ((1 - unlinked_score) / (total or 1))
    state, weight, change = stored(state.withColumns({"score": score, "before": F.lit(0.0)})), 1.0, 1.0
    while linked and change > tolerance:
        given = state.select("artist_id", (F.col("score") / F.col("links")).alias("given"))
        given = copied(given, hot["artist_id"], "artist_id", "artist_salt").hint("shuffle_hash")
        of_song = links.join(given, ["artist_id", "artist_salt"])
        of_song = of_song.groupBy("song_id").agg(F.sum("given").alias("given"))
        of_song = copied(of_song, hot["song_id"], "song_id", "song_salt").hint("shuffle_hash")
        received = links.join(of_song, ["song_id", "song_salt"])
        received = received.groupBy("artist_id").agg(F.sum("given").alias("received"))
        passed_on = F.col("received") - F.col("songs") * F.col("score") / F.col("links")
        new = weight * (base + damping * passed_on - F.col("before")) + F.col("before")
        state = stored(state.join(received, "artist_id").select("artist_id", "links", "songs", new.alias("score"), F.col("score").alias("before")))
        change = state.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0]
        weight = 1 / (1 - damping**2 * weight / (2 if weight == 1 else 4))

    names = cat.table("artist", "artist_name").where("id is not null").withColumnRenamed("id", "artist_id")
    return names.join(state.select("artist_id", "score"), "artist_id", "left").select(
        "artist_id", "artist_name", F.coalesce("score", F.lit(base)).alias("score")
    )
