"""Learned views of the catalog: genre prediction, listener segments, song recommendations.

* Genre prediction is a vote model built from joins and aggregations: a song
  without a genre takes the genre most common among the labelled songs of its
  album (weight 1) and of its credited artists (a small weight), with the most
  frequent genre as the fallback.  Votes are counted per (album, genre) and
  (artist, genre) with partial aggregation, so the model is as large as the
  number of albums and artists times genres, never a per-song matrix.
* Listener segments are k-means over genre-share profiles: Spark ML's k-means
  (k-means|| start) followed by Lloyd steps run as DataFrame jobs until no
  listener changes segment, so every listener is nearest to the mean of their
  own segment.  Profiles have one dimension per genre (a fixed, small list).
* Recommendations use Spark ML's implicit-feedback ALS and exclude songs the
  listener already has; the per-listener top-k is exact and skew-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from melodia.catalog import MusicCatalog
from melodia.functions import draws as D
from melodia.operators.joins import skewed_join
from melodia.plans.analytics import listener_genre_profile
from melodia.session import checkpoint_dir

# --------------------------------------------------------------------------- genre prediction

ALBUM_WEIGHT = 1.0
ARTIST_WEIGHT = 0.1


def labelled_songs(cat: MusicCatalog) -> DataFrame:
    """Distinct songs whose genre_id matches a genre: (song_id, album_id, genre_id)."""
    genres = cat.ids("genre").withColumnRenamed("id", "genre_id")
    return (
        cat.table("song")
        .select(F.col("id").alias("song_id"), "album_id", "genre_id")
        .join(genres, "genre_id", "left_semi")
    )


def unlabelled_songs(cat: MusicCatalog) -> DataFrame:
    """Distinct songs whose genre_id is NULL or matches no genre: (song_id, album_id)."""
    genres = cat.ids("genre").withColumnRenamed("id", "genre_id")
    songs = cat.table("song").select(F.col("id").alias("song_id"), "album_id", "genre_id")
    return songs.join(genres, "genre_id", "left_anti").select("song_id", "album_id")


def song_credits(cat: MusicCatalog) -> DataFrame:
    return cat.raw("song_artist").where("song_id IS NOT NULL AND artist_id IS NOT NULL").select(
        "song_id", "artist_id"
    ).distinct()


def fit_genre_votes(labelled: DataFrame, credits: DataFrame) -> dict[str, DataFrame]:
    """Vote tables of the model: per (album, genre), per (artist, genre), and the genre prior."""
    album_votes = (
        labelled.where("album_id IS NOT NULL").groupBy("album_id", "genre_id").agg(F.count(F.lit(1)).alias("n"))
    )
    artist_votes = (
        credits.join(labelled.select("song_id", "genre_id"), "song_id")
        .groupBy("artist_id", "genre_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    prior = labelled.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n"))
    return {"album": album_votes, "artist": artist_votes, "prior": prior}


def predict_with_votes(
    targets: DataFrame,
    credits: DataFrame,
    votes: dict[str, DataFrame],
    album_weight: float = ALBUM_WEIGHT,
    artist_weight: float = ARTIST_WEIGHT,
) -> DataFrame:
    """Predicted genre and confidence (winning score share) for (song_id, album_id) targets."""
    from_album = targets.join(votes["album"], "album_id").select(
        "song_id", "genre_id", (F.col("n") * album_weight).alias("score")
    )
    target_credits = credits.join(targets.select("song_id"), "song_id", "left_semi")
    from_artist = skewed_join(target_credits, votes["artist"], "artist_id").select(
        "song_id", "genre_id", (F.col("n") * artist_weight).alias("score")
    )
    scores = from_album.unionByName(from_artist).groupBy("song_id", "genre_id").agg(F.sum("score").alias("score"))
    best = scores.groupBy("song_id").agg(
        F.max_by("genre_id", F.struct(F.col("score"), (-F.col("genre_id")).alias("g"))).alias("predicted_genre_id"),
        (F.max("score") / F.sum("score")).alias("confidence"),
    )
    # The prior has one row per genre; only its top genre and share are read.
    top = votes["prior"].agg(
        F.max_by("genre_id", F.struct(F.col("n"), (-F.col("genre_id")).alias("g"))).alias("genre_id"),
        (F.max("n") / F.sum("n")).alias("share"),
    ).first()
    fallback_genre = F.lit(top.genre_id if top else None).cast("bigint")
    fallback_conf = F.lit(float(top.share) if top and top.share is not None else None).cast("double")
    return (
        targets.select("song_id")
        .join(best, "song_id", "left")
        .select(
            "song_id",
            F.coalesce("predicted_genre_id", fallback_genre).cast("bigint").alias("predicted_genre_id"),
            F.coalesce("confidence", fallback_conf).cast("double").alias("confidence"),
        )
    )


def predict_song_genre(cat: MusicCatalog, album_weight: float = ALBUM_WEIGHT, artist_weight: float = ARTIST_WEIGHT) -> DataFrame:
    """A predicted genre for every song whose genre is missing or unknown."""
    credits = song_credits(cat)
    votes = fit_genre_votes(labelled_songs(cat), credits)
    return predict_with_votes(unlabelled_songs(cat), credits, votes, album_weight, artist_weight)


def holdout_accuracy(cat: MusicCatalog, fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """(model accuracy, most-frequent-genre accuracy) on a held-out share of labelled songs."""
    labelled = labelled_songs(cat)
    held = D.unit_interval(seed, "holdout", "song_id") < fraction
    train, test = labelled.where(~held), labelled.where(held)
    credits = song_credits(cat)
    votes = fit_genre_votes(train, credits)
    pred = predict_with_votes(test.select("song_id", "album_id"), credits, votes)
    scored = test.join(pred, "song_id")
    majority = votes["prior"].orderBy(F.desc("n"), "genre_id").first().genre_id
    row = scored.agg(
        F.avg((F.col("predicted_genre_id") == F.col("genre_id")).cast("double")).alias("model"),
        F.avg((F.col("genre_id") == F.lit(majority)).cast("double")).alias("majority"),
    ).first()
    return float(row.model), float(row.majority)


# --------------------------------------------------------------------------- listener segments


def _genre_list(profiles: DataFrame) -> list[int]:
    # One value per genre id: bounded by the genre table.
    return sorted(r[0] for r in profiles.select("genre_id").distinct().collect())


def profile_vectors(profiles: DataFrame, genres: list[int]) -> DataFrame:
    """(person_id, features array<double>) with one dimension per genre, zeros elsewhere."""
    index = F.create_map(*[x for i, g in enumerate(genres) for x in (F.lit(g), F.lit(i))])
    dense = profiles.groupBy("person_id").agg(
        F.map_from_entries(F.collect_list(F.struct(index[F.col("genre_id")], F.col("share")))).alias("m")
    )
    return dense.select(
        "person_id",
        F.transform(F.sequence(F.lit(0), F.lit(len(genres) - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0))).alias(
            "features"
        ),
    )


def _sq_distance(features: Column, centre: list[float]) -> Column:
    c = F.array(*[F.lit(float(v)) for v in centre])
    return F.aggregate(F.zip_with(features, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)


def _assign(vectors: DataFrame, centres: dict[int, list[float]]) -> DataFrame:
    ids = sorted(centres)
    dist = F.array(*[F.struct(_sq_distance(F.col("features"), centres[s]).alias("d"), F.lit(s).alias("s")) for s in ids])
    return vectors.withColumn("segment", F.array_min(dist)["s"].cast("int"))


def _centres(assigned: DataFrame, dims: int) -> dict[int, list[float]]:
    # k x dims means: a bounded result.
    rows = (
        assigned.select("segment", F.posexplode("features").alias("pos", "x"))
        .groupBy("segment", "pos")
        .agg(F.avg("x").alias("x"))
        .collect()
    )
    out: dict[int, list[float]] = {}
    for r in rows:
        out.setdefault(r.segment, [0.0] * dims)[r.pos] = r.x
    return out


def listener_segments(cat: MusicCatalog, k: int = 8, seed: int = 42, max_rounds: int = 500) -> DataFrame:
    """Segment listeners by genre taste: (person_id, segment in 0..k-1)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    profiles = listener_genre_profile(cat)
    genres = _genre_list(profiles)
    checkpoint_dir(cat.raw("person_playlist").sparkSession)
    vectors = profile_vectors(profiles, genres).checkpoint(eager=True)
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=50).fit(vectors.select(array_to_vector("features").alias("v")))
    centres = {i: list(map(float, c)) for i, c in enumerate(model.clusterCenters())}
    assigned = _assign(vectors, centres).checkpoint(eager=True)
    for _ in range(max_rounds):
        centres = _centres(assigned, len(genres))
        nxt = _assign(vectors, centres).checkpoint(eager=True)
        moved = nxt.alias("n").join(assigned.alias("a"), "person_id").where(F.col("n.segment") != F.col("a.segment"))
        assigned = nxt
        if moved.isEmpty():
            break
    else:
        raise RuntimeError("segments did not settle")
    return assigned.select("person_id", "segment")


# --------------------------------------------------------------------------- recommendations


def listener_songs(cat: MusicCatalog) -> DataFrame:
    """Implicit feedback: (person_id, song_id, plays) for existing songs in a person's playlists."""
    owners = cat.table("person_playlist").where("person_id IS NOT NULL").select("person_id", "playlist_id")
    entries = cat.table("song_playlist").where("song_id IS NOT NULL").select("song_id", "playlist_id")
    songs = cat.ids("song").withColumnRenamed("id", "song_id")
    return (
        skewed_join(entries, owners.select("playlist_id", "person_id"), "playlist_id")
        .join(songs, "song_id", "left_semi")
        .groupBy("person_id", "song_id")
        .agg(F.count(F.lit(1)).cast("float").alias("plays"))
    )


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """Exact top-k rows per group without sending a whole large group to one task.

    Rows are first ranked within (group, hash bucket) and cut to k, then the at
    most ``buckets * k`` survivors of a group are ranked together.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(group, "_bucket").orderBy(*order)
    kept = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    second = Window.partitionBy(group).orderBy(*order)
    return kept.withColumn(rank_col, F.row_number().over(second)).where(F.col(rank_col) <= k)


def recommend_songs(
    cat: MusicCatalog,
    k: int = 10,
    rank: int = 10,
    reg: float = 0.1,
    alpha: float = 40.0,
    seed: int = 42,
    feedback: DataFrame | None = None,
) -> DataFrame:
    """Top ``k`` unseen songs per listener by implicit-feedback ALS: (person_id, song_id, rank, score).

    ALS ranks candidates including songs the listener already has, so each
    listener asks for k + (their library size, rounded up to a power of two)
    candidates.  Listeners are grouped by that depth, which keeps the total
    number of candidates linear in the data even when one listener owns a huge
    library.  Seen songs are removed and an exact top-k is taken per listener.
    """
    from pyspark.ml.recommendation import ALS

    from melodia.plans.generate import indexed

    feedback = listener_songs(cat) if feedback is None else feedback
    checkpoint_dir(feedback.sparkSession)
    # ALS takes 32-bit ids: listeners and songs get dense indices, mapped back at the end.
    people = indexed(feedback.select(F.col("person_id").alias("id")), "u")
    songs = indexed(feedback.select(F.col("song_id").alias("id")), "i")
    feedback = (
        feedback.join(people.withColumnRenamed("id", "person_id"), "person_id")
        .join(songs.withColumnRenamed("id", "song_id"), "song_id")
        .select("person_id", "song_id", F.col("u").cast("int"), F.col("i").cast("int"), "plays")
        .checkpoint(eager=True)
    )
    model = ALS(
        rank=rank, regParam=reg, alpha=alpha, implicitPrefs=True, seed=seed, maxIter=10,
        userCol="u", itemCol="i", ratingCol="plays", coldStartStrategy="drop",
    ).fit(feedback)
    tiers = feedback.groupBy("u").agg(
        F.ceil(F.log2(F.count(F.lit(1)) + F.lit(1))).cast("int").alias("tier")
    )
    tier_values = sorted(r.tier for r in tiers.select("tier").distinct().collect())  # at most ~64 values
    parts = []
    for t in tier_values:
        users = tiers.where(F.col("tier") == t).select("u")
        parts.append(model.recommendForUserSubset(users, int(k + 2**t)))
    recs = parts[0]
    for p in parts[1:]:
        recs = recs.unionByName(p)
    candidates = recs.select("u", F.explode("recommendations").alias("r")).select(
        "u", F.col("r.i").alias("i"), F.col("r.rating").cast("double").alias("score")
    )
    unseen = candidates.join(feedback.select("u", "i"), ["u", "i"], "left_anti")
    named = (
        unseen.join(people.withColumnRenamed("id", "person_id"), "u")
        .join(songs.withColumnRenamed("id", "song_id"), "i")
        .select(F.col("person_id").cast("bigint"), F.col("song_id").cast("bigint"), "score")
    )
    top = top_k_per_group(named, "person_id", [F.desc("score"), F.asc("song_id")], k)
    return top.select("person_id", "song_id", F.col("rank").cast("int"), "score")
