"""Reproducible synthetic catalogs at any scale, generated as Spark jobs.

Shapes follow the catalog's seeding rules: 5-10 albums per artist, 1-15 songs
per album, a featured artist one time in five, 0-3 favourite albums and 1-9
playlists per person (the first named 'favourite songs'), 1-9 distinct songs per
playlist, dates with day 1-28, blobs of 100-149 bytes.

Every random value is a hash draw of (seed, purpose, key columns) (see
:mod:`melodia.functions.draws`), so the same seed gives the same rows on any
cluster layout.  Fan-out uses ``explode(sequence(...))``; dense ids 1..N use the
prefix-sum operator.  Picking k distinct items out of n uses Floyd's algorithm
as a higher-order ``aggregate`` expression: exactly k draws, exact uniform
sampling without replacement, no cross product and no Python per row.  Drawn
indices are resolved to ids with an equi-join on a dense index of the
population, which is evenly spread.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodia import schema
from melodia.catalog import ROWS_AT_ONCE, MusicCatalog, read_catalog
from melodia.functions import draws as D
from melodia.operators.ids import assign_dense_ids
from melodia.session import stored

# Word pools for invented text (names, titles, lyrics); any values would do.
TITLE_WORDS = (
    "midnight", "river", "neon", "echo", "velvet", "summer", "ghost", "paper", "golden", "silent",
    "electric", "winter", "crystal", "shadow", "wild", "broken", "ocean", "fire", "glass", "dream",
)
ARTIST_WORDS = (
    "Foxes", "Pilots", "Orchid", "Static", "Lanterns", "Comets", "Harbor", "Wolves", "Mirrors", "Tides",
)
RU_SURNAMES = (
    "Иванов", "Смирнов", "Кузнецов", "Попов", "Васильев", "Петров", "Соколов", "Михайлов", "Новиков", "Фёдоров",
    "Морозов", "Волков", "Алексеев", "Лебедев", "Семёнов", "Егоров", "Павлов", "Козлов", "Степанов", "Николаев",
)
RU_GIVEN = (
    "Сергей", "Анна", "Дмитрий", "Мария", "Алексей", "Елена", "Иван", "Ольга", "Андрей", "Наталья",
    "Михаил", "Татьяна", "Николай", "Ирина", "Павел", "Светлана", "Артём", "Юлия", "Роман", "Ксения",
)
RU_PATRONYMICS = (
    "Сергеевич", "Андреевич", "Иванович", "Петрович", "Алексеевич", "Дмитриевич", "Николаевич", "Михайлович",
    "Павлович", "Олегович",
)
EMAIL_DOMAINS = ("example.com", "example.org", "example.net")
PLAYLIST_WORDS = ("road", "mix", "chill", "gym", "party", "sleep", "focus", "drive", "rain", "дорога", "вечер")
FAVOURITE_PLAYLIST = "favourite songs"
# Printable ASCII (space to tilde) plus tab and line breaks, for passwords.
PASSWORD_ALPHABET = tuple(chr(c) for c in range(32, 127)) + ("\t", "\n", "\r")


@dataclass(frozen=True)
class SeedConfig:
    """Sizes and randomness of a generated catalog (sizes are per unit of scale)."""

    scale: float = 1.0
    seed: int = 42
    artists_per_scale: int = 40
    persons_per_scale: int = 1000
    podcast_mode: str = "as_written"

    @property
    def artist_count(self) -> int:
        return max(1, int(round(self.artists_per_scale * self.scale)))

    @property
    def person_count(self) -> int:
        return max(1, int(round(self.persons_per_scale * self.scale)))


def _title(seed: int, tag: str, *keys) -> Column:
    return F.initcap(
        F.concat_ws(" ", D.pick(seed, f"{tag}:a", TITLE_WORDS, *keys), D.pick(seed, f"{tag}:b", TITLE_WORDS, *keys))
    )


def _lyrics(seed: int, tag: str, *keys) -> Column:
    n = D.uniform_int(seed, f"{tag}:n", 4, 24, *keys)
    words = F.array(*[F.lit(w) for w in TITLE_WORDS])
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), n.cast("int")),
            lambda i: F.element_at(
                words, (F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), *key_cols, i), F.lit(len(TITLE_WORDS))) + 1).cast("int")
            ),
        ),
        " ",
    )


def _date(seed: int, tag: str, first_year: int, last_year: int, *keys) -> Column:
    return F.make_date(
        D.uniform_int(seed, f"{tag}:y", first_year, last_year, *keys).cast("int"),
        D.uniform_int(seed, f"{tag}:m", 1, 12, *keys).cast("int"),
        D.uniform_int(seed, f"{tag}:d", 1, 28, *keys).cast("int"),
    )


def indexed(ids: DataFrame, index: str = "idx") -> DataFrame:
    """Distinct ids with a dense 0-based index, for uniform draws from the population."""
    distinct = ids.select(F.col("id").cast("bigint")).where("id IS NOT NULL").distinct()
    return assign_dense_ids(distinct, ["id"], start=0, id_col=index)


def floyd_sample(seed: int, tag: str, k: Column, n: Column, *keys) -> Column:
    """Array of ``min(k, n)`` distinct indices in ``[0, n)``, uniform without replacement.

    Floyd's algorithm: for j from n - m to n - 1 draw t in [0, j]; add t unless
    already taken, else add j.
    """
    m = F.least(k, n).cast("bigint")
    key_cols = [F.col(c) if isinstance(c, str) else c for c in keys]

    def step(acc, j):
        t = F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), *key_cols, j), j + 1)
        return F.when(F.array_contains(acc, t), F.concat(acc, F.array(j))).otherwise(F.concat(acc, F.array(t)))

    start = F.array().cast("array<bigint>")
    return F.when(
        m > 0,
        F.aggregate(F.sequence(n - m, n - 1), start, step),
    ).otherwise(start)


def _resolve(draws: DataFrame, population: DataFrame, size: int, idx_col: str, id_alias: str) -> DataFrame:
    """Replace drawn indices by the ids they stand for (equi-join on a dense index of ``size`` ids).

    Spark does not foresee how many rows an ``explode`` makes and takes draws for few, so the
    join says that the population is the side to look up.
    """
    ids = population.select(F.col("idx").alias(idx_col), F.col("id").alias(id_alias))
    return draws.join(ids.hint("broadcast" if size <= ROWS_AT_ONCE else "shuffle_hash"), idx_col)


# --------------------------------------------------------------------------- entities


def gen_artists(spark: SparkSession, count: int, seed: int = 42) -> DataFrame:
    """``count`` artists with ids 1..count, invented names, play counts 1..9,999,999 and images."""
    base = spark.range(1, int(count) + 1).select(F.col("id").cast("bigint"))
    return base.select(
        "id",
        F.concat_ws(" ", F.lit("The"), D.pick(seed, "artist:a", [w.title() for w in TITLE_WORDS], "id"),
                    D.pick(seed, "artist:b", ARTIST_WORDS, "id")).alias("artist_name"),
        D.uniform_int(seed, "artist:plays", 1, 9_999_999, "id").alias("number_of_auditions"),
        D.random_bytes(seed, "artist:image", 100, 149, "id").alias("image"),
    )


def gen_albums(artists: DataFrame, genres: DataFrame, seed: int = 42) -> DataFrame:
    """5-10 albums per distinct artist id, each with a main genre drawn from all genre ids."""
    genre_index = indexed(genres)
    n_genres = genre_index.count()
    per_artist = artists.select(F.col("id").alias("artist_id")).where("artist_id IS NOT NULL").distinct()
    albums = per_artist.select(
        "artist_id",
        F.explode(F.sequence(F.lit(1), D.uniform_int(seed, "album:n", 5, 10, "artist_id").cast("int"))).alias("k"),
    ).withColumn("genre_idx", D.uniform_below(seed, "album:genre", F.lit(n_genres), "artist_id", "k"))
    albums = _resolve(albums, genre_index, n_genres, "genre_idx", "genre_id").select("artist_id", "k", "genre_id")
    # Numbered before they get their texts and blobs, which follow from the keys.
    return assign_dense_ids(albums, ["artist_id", "k"], start=1, id_col="id").select(
        "id",
        _title(seed, "album:name", "artist_id", "k").alias("album_name"),
        _date(seed, "album:date", 1900, 2022, "artist_id", "k").alias("drop_date"),
        D.random_bytes(seed, "album:image", 100, 149, "artist_id", "k").alias("image"),
        "artist_id",
        "genre_id",
    )


def gen_songs(
    albums: DataFrame, genres: DataFrame, seed: int = 42, podcast_mode: str = "as_written"
) -> DataFrame:
    """1-15 songs per album following the podcast rule.

    ``as_written``: one is_podcast value for the whole run (true one time in
    ten); podcasts last 100-399 s and take the album's main genre, or one time
    in five a uniformly drawn genre; other songs last 1000-3999 s with no genre.
    ``corrected``: is_podcast is drawn per album; podcasts get the long lengths
    and no genre, other songs the short lengths and the genre rule.
    """
    if podcast_mode not in ("as_written", "corrected"):
        raise ValueError("podcast_mode must be 'as_written' or 'corrected'")
    genre_index = indexed(genres)
    n_genres = genre_index.count()
    base = albums.select(F.col("id").alias("album_id"), F.col("genre_id").alias("main_genre"))
    songs = base.select(
        "album_id",
        "main_genre",
        F.explode(F.sequence(F.lit(1), D.uniform_int(seed, "song:n", 1, 15, "album_id").cast("int"))).alias("k"),
    )
    if podcast_mode == "as_written":
        is_podcast = D.one_in(seed, "song:podcast_run", 10)
        genre_rule = is_podcast
        short = is_podcast
    else:
        is_podcast = D.one_in(seed, "song:podcast_album", 10, "album_id")
        genre_rule = ~is_podcast
        short = ~is_podcast
    songs = songs.withColumn("drawn_idx", D.uniform_below(seed, "song:genre", F.lit(n_genres), "album_id", "k"))
    songs = _resolve(songs, genre_index, n_genres, "drawn_idx", "drawn_genre").drop("drawn_idx")
    redraw = D.one_in(seed, "song:redraw", 5, "album_id", "k")
    seconds = F.when(
        short, D.uniform_int(seed, "song:short", 100, 399, "album_id", "k")
    ).otherwise(D.uniform_int(seed, "song:long", 1000, 3999, "album_id", "k"))
    numbered = assign_dense_ids(songs, ["album_id", "k"], start=1, id_col="id")
    return numbered.select(
        "id",
        "album_id",
        _title(seed, "song:name", "album_id", "k").alias("song_name"),
        (seconds * F.lit(1_000_000)).cast("bigint").alias("duration_us"),
        _lyrics(seed, "song:lyrics", "album_id", "k").alias("lyrics"),
        is_podcast.alias("is_podcast"),
        D.random_bytes(seed, "song:image", 100, 149, "album_id", "k").alias("image"),
        D.random_bytes(seed, "song:audio", 100, 149, "album_id", "k").alias("audio"),
        F.when(genre_rule, F.when(redraw, F.col("drawn_genre")).otherwise(F.col("main_genre")))
        .cast("bigint")
        .alias("genre_id"),
    ).select(*schema.column_names("song"))


def gen_song_credits(songs: DataFrame, albums: DataFrame, artists: DataFrame, seed: int = 42) -> DataFrame:
    """The album's main artist for every song, plus a featured artist one time in five
    (drawn from all artist ids; a self-feature adds nothing)."""
    artist_index = indexed(artists)
    n_artists = artist_index.count()
    main = albums.select(F.col("id").alias("album_id"), F.col("artist_id").alias("main_artist"))
    base = songs.select(F.col("id").alias("song_id"), "album_id").join(main.hint("shuffle_hash"), "album_id")
    featured = base.where(D.one_in(seed, "credit:feat", 5, "song_id")).withColumn(
        "feat_idx", D.uniform_below(seed, "credit:artist", F.lit(n_artists), "song_id")
    )
    featured = _resolve(featured, artist_index, n_artists, "feat_idx", "artist_id").where(
        F.col("artist_id") != F.col("main_artist")
    )
    credits = base.select("song_id", F.col("main_artist").alias("artist_id"), F.lit(0).alias("slot")).unionByName(
        featured.select("song_id", "artist_id", F.lit(1).alias("slot"))
    )
    numbered = assign_dense_ids(credits, ["song_id", "slot"], start=1, id_col="id")
    return numbered.select("id", "song_id", "artist_id")


def gen_persons(spark: SparkSession, count: int, seed: int = 42) -> DataFrame:
    """``count`` people with unique names, phones and emails, and 8-29 character passwords.

    Uniqueness comes from encoding the id: names walk the surname, given-name
    and patronymic pools in mixed radix (a number is appended past the pool
    size), phones and email local parts carry the id.
    """
    ns, ng, np_ = len(RU_SURNAMES), len(RU_GIVEN), len(RU_PATRONYMICS)
    pool = ns * ng * np_
    base = spark.range(1, int(count) + 1).select(F.col("id").cast("bigint"))
    i = F.col("id") - 1
    surnames = F.array(*[F.lit(v) for v in RU_SURNAMES])
    given = F.array(*[F.lit(v) for v in RU_GIVEN])
    patronymic = F.array(*[F.lit(v) for v in RU_PATRONYMICS])
    rank = F.floor(i / pool)
    name = F.concat_ws(
        " ",
        F.element_at(given, (F.pmod(i, F.lit(ng)) + 1).cast("int")),
        F.element_at(patronymic, (F.pmod(F.floor(i / ng), F.lit(np_)) + 1).cast("int")),
        F.element_at(surnames, (F.pmod(F.floor(i / (ng * np_)), F.lit(ns)) + 1).cast("int")),
    )
    full_name = F.when(rank == 0, name).otherwise(F.concat_ws(" ", name, (rank + 1).cast("string")))
    alphabet = F.array(*[F.lit(c) for c in PASSWORD_ALPHABET])
    length = D.uniform_int(seed, "person:pwlen", 8, 29, "id")
    password = F.array_join(
        F.transform(
            F.sequence(F.lit(1), length.cast("int")),
            lambda j: F.element_at(
                alphabet,
                (F.pmod(F.xxhash64(F.lit(seed), F.lit("person:pw"), F.col("id"), j), F.lit(len(PASSWORD_ALPHABET))) + 1).cast("int"),
            ),
        ),
        "",
    )
    return base.select(
        "id",
        full_name.alias("full_name"),
        F.format_string("+79%09d", F.col("id")).alias("phone_number"),
        password.alias("password"),
        F.concat(F.lit("listener"), F.col("id").cast("string"), F.lit("@"),
                 D.pick(seed, "person:domain", EMAIL_DOMAINS, "id")).alias("email"),
    )


# --------------------------------------------------------------------------- links


def gen_favourite_albums(persons: DataFrame, albums: DataFrame, seed: int = 42) -> DataFrame:
    """0-3 distinct favourite albums per distinct person id, drawn without replacement."""
    album_index = indexed(albums)
    n_albums = album_index.count()
    people = persons.select(F.col("id").alias("person_id")).where("person_id IS NOT NULL").distinct()
    k = D.uniform_int(seed, "fav:k", 0, 3, "person_id")
    picks = people.select(
        "person_id", F.explode(floyd_sample(seed, "fav:pick", k, F.lit(n_albums), "person_id")).alias("album_idx")
    )
    links = _resolve(picks, album_index, n_albums, "album_idx", "album_id").select("person_id", "album_id")
    return assign_dense_ids(links, ["person_id", "album_id"], start=1, id_col="id").select("id", "person_id", "album_id")


def gen_playlists(persons: DataFrame, seed: int = 42) -> DataFrame:
    """1-9 playlists per distinct person id with its owner; position 0 is 'favourite songs'."""
    people = persons.select(F.col("id").alias("person_id")).where("person_id IS NOT NULL").distinct()
    n = D.uniform_int(seed, "playlist:n", 1, 9, "person_id").cast("int")
    rows = people.select("person_id", F.posexplode(F.sequence(F.lit(1), n)).alias("position", "_k")).drop("_k")
    numbered = assign_dense_ids(rows, ["person_id", "position"], start=1, id_col="id")
    return numbered.select(
        "id",
        "person_id",
        F.col("position").cast("int"),
        F.when(F.col("position") == 0, F.lit(FAVOURITE_PLAYLIST))
        .otherwise(D.pick(seed, "playlist:name", PLAYLIST_WORDS, "person_id", "position"))
        .alias("playlist_name"),
        _date(seed, "playlist:date", 2020, 2022, "person_id", "position").alias("creation_date"),
        D.random_bytes(seed, "playlist:image", 100, 149, "person_id", "position").alias("image"),
    )


def owner_links(playlists: DataFrame) -> DataFrame:
    """One person_playlist row per generated playlist (link id = playlist id)."""
    return playlists.select("id", "person_id", F.col("id").alias("playlist_id"))


def gen_playlist_songs(playlists: DataFrame, songs: DataFrame, seed: int = 42) -> DataFrame:
    """1-9 distinct songs per distinct playlist id, drawn without replacement."""
    song_index = indexed(songs)
    n_songs = song_index.count()
    lists = playlists.select(F.col("id").alias("playlist_id")).where("playlist_id IS NOT NULL").distinct()
    k = D.uniform_int(seed, "entries:k", 1, 9, "playlist_id")
    picks = lists.select(
        "playlist_id", F.explode(floyd_sample(seed, "entries:pick", k, F.lit(n_songs), "playlist_id")).alias("song_idx")
    )
    links = _resolve(picks, song_index, n_songs, "song_idx", "song_id").select("playlist_id", "song_id")
    return assign_dense_ids(links, ["playlist_id", "song_id"], start=1, id_col="id").select("id", "playlist_id", "song_id")


def album_credits_from_songs(song: DataFrame, song_artist: DataFrame) -> DataFrame:
    """Album credits as the union of the album's song credits, with dense ids."""
    pairs = (
        song_artist.select("song_id", "artist_id")
        .join(song.select(F.col("id").alias("song_id"), "album_id").hint("shuffle_hash"), "song_id")
        .where("album_id IS NOT NULL AND artist_id IS NOT NULL")
        .select("album_id", "artist_id")
        .distinct()
    )
    return assign_dense_ids(pairs, ["album_id", "artist_id"], start=1, id_col="id").select("id", "album_id", "artist_id")


def generate_catalog(spark: SparkSession, cfg: SeedConfig, genre: DataFrame) -> dict[str, DataFrame]:
    """All eleven tables of a synthetic catalog.

    Each is stored once it is made, so the tables after it and all checks read only the columns they need.
    """
    artists = stored(gen_artists(spark, cfg.artist_count, cfg.seed), "generated")
    albums = stored(gen_albums(artists, genre, cfg.seed), "generated")
    songs = stored(gen_songs(albums, genre, cfg.seed, cfg.podcast_mode), "generated")
    song_artist = stored(gen_song_credits(songs, albums, artists, cfg.seed), "generated")
    persons = stored(gen_persons(spark, cfg.person_count, cfg.seed), "generated")
    playlists = stored(gen_playlists(persons, cfg.seed), "generated")
    return {
        "genre": genre,
        "artist": artists,
        "album": albums.select(*schema.column_names("album")),
        "song": songs,
        "song_artist": song_artist,
        "album_artist": stored(album_credits_from_songs(songs, song_artist), "generated"),
        "person": persons,
        "person_album": stored(gen_favourite_albums(persons, albums, cfg.seed), "generated"),
        "playlist": playlists.select(*schema.column_names("playlist")),
        "person_playlist": owner_links(playlists),
        "song_playlist": stored(gen_playlist_songs(playlists, songs, cfg.seed), "generated").select(*schema.column_names("song_playlist")),
    }


def seed_catalog(spark: SparkSession, cfg: SeedConfig, folder: str) -> DataFrame:
    """Generate a whole catalog and write it to ``folder`` as a new snapshot.

    Genres are written only when the folder's genre table is missing or empty
    (the fixed list then gets ids 1, 2, ...).  Keys, unique contacts, unique
    names and references are checked before any other table is written; the
    completion marker comes last.  The same seed and scale give the same rows,
    so a rerun after a stop writes the same tables into a fresh folder.
    """
    from melodia.plans.integrity import integrity_report
    from melodia.plans.snapshots import write_genres_if_empty
    from melodia.sources.parquet import write_marker, write_table

    genre = write_genres_if_empty(spark, folder)
    tables = generate_catalog(spark, cfg, genre)
    cat = MusicCatalog(tables)
    problems = integrity_report(cat, "migration")
    names = tables["person"].groupBy("full_name").count().where("count > 1")
    if not problems.isEmpty() or not names.isEmpty():
        raise RuntimeError("generated catalog breaks its own rules; nothing but genres was written")
    for name in schema.CREATE_ORDER:
        if name != "genre":
            write_table(tables[name], folder, name)
    write_marker(spark, folder)
    written = read_catalog(spark, folder)
    parts = [written.raw(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
             for n in schema.TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
