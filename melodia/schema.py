"""Declared shape of the music catalog: tables, columns, keys and referential rules.

Parquet does not keep NOT NULL, primary keys or foreign keys, so the catalog's
rules live here as plain metadata and the integrity jobs enforce them over whole
tables.  Two rule sets ("profiles") exist because the catalog's schema was
declared twice with different rules:

* ``migration`` (default): emails and phone numbers are each unique; songs and
  playlist owners block deletes of their parents ("no action").
* ``ddl``: only the (phone_number, email) pair is unique; deleting an album
  removes its songs, deleting a genre clears ``song.genre_id``, and re-keying an
  album or genre carries its songs along.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PROFILES = ("migration", "ddl")
DEFAULT_PROFILE = "migration"

# One day in microseconds: durations are stored as bigint microseconds and a
# time of day wraps at this value.
MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    required: bool


@dataclass(frozen=True)
class ForeignKey:
    """A reference ``child.column -> parent.id`` and what deleting or re-keying the parent does.

    Actions are per profile: ``no_action`` blocks the change, ``cascade`` follows
    it and ``set_null`` clears the reference.
    """

    child: str
    column: str
    parent: str
    on_delete: dict
    on_update: dict

    def delete_action(self, profile: str) -> str:
        return self.on_delete[check_profile(profile)]

    def update_action(self, profile: str) -> str:
        return self.on_update[check_profile(profile)]


def _entity(*cols: tuple[str, DataType, bool]) -> tuple[Column, ...]:
    return (Column("id", LongType(), True),) + tuple(Column(n, t, r) for n, t, r in cols)


def _link(a: str, b: str) -> tuple[Column, ...]:
    return (
        Column("id", LongType(), True),
        Column(a, LongType(), False),
        Column(b, LongType(), False),
    )


S, L, D, B, BOOL = StringType(), LongType(), DateType(), BinaryType(), BooleanType()

# Columns in declared order; the flag says whether the schema declares them NOT NULL.
TABLES: dict[str, tuple[Column, ...]] = {
    "person": _entity(
        ("full_name", S, True), ("phone_number", S, True), ("password", S, True), ("email", S, True)
    ),
    "playlist": _entity(("playlist_name", S, True), ("creation_date", D, True), ("image", B, True)),
    "genre": _entity(("genre_name", S, True)),
    "album": _entity(("album_name", S, True), ("drop_date", D, True), ("image", B, True)),
    "song": _entity(
        ("song_name", S, True),
        ("duration_us", L, True),
        ("lyrics", S, False),
        ("is_podcast", BOOL, True),
        ("image", B, True),
        ("audio", B, True),
        ("genre_id", L, False),
        ("album_id", L, False),
    ),
    "artist": _entity(("artist_name", S, True), ("number_of_auditions", L, True), ("image", B, True)),
    "person_playlist": _link("person_id", "playlist_id"),
    "person_album": _link("person_id", "album_id"),
    "song_playlist": _link("song_id", "playlist_id"),
    "song_artist": _link("song_id", "artist_id"),
    "album_artist": _link("album_id", "artist_id"),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)
ENTITY_TABLES = ("person", "playlist", "genre", "album", "song", "artist")
LINK_TABLES = ("person_playlist", "person_album", "song_playlist", "song_artist", "album_artist")

# Parents before children (create / export order) and children before parents (drop order).
CREATE_ORDER = (
    "genre", "artist", "album", "person", "playlist", "song",
    "album_artist", "person_album", "person_playlist", "song_artist", "song_playlist",
)
DROP_ORDER = (
    "song_playlist", "song_artist", "song", "person_playlist", "person_album",
    "album_artist", "playlist", "person", "genre", "artist", "album",
)

_NA, _CASCADE, _SET_NULL = "no_action", "cascade", "set_null"


def _fk(child, column, parent, delete_migration, delete_ddl, update_ddl=_NA):
    return ForeignKey(
        child,
        column,
        parent,
        on_delete={"migration": delete_migration, "ddl": delete_ddl},
        on_update={"migration": _NA, "ddl": update_ddl},
    )


# The twelve foreign keys.  Link tables have no update action under either profile.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    _fk("song", "genre_id", "genre", _NA, _SET_NULL, _CASCADE),
    _fk("song", "album_id", "album", _NA, _CASCADE, _CASCADE),
    _fk("person_playlist", "person_id", "person", _NA, _CASCADE),
    _fk("person_playlist", "playlist_id", "playlist", _NA, _CASCADE),
    _fk("person_album", "person_id", "person", _CASCADE, _CASCADE),
    _fk("person_album", "album_id", "album", _CASCADE, _CASCADE),
    _fk("song_playlist", "song_id", "song", _CASCADE, _CASCADE),
    _fk("song_playlist", "playlist_id", "playlist", _CASCADE, _CASCADE),
    _fk("song_artist", "song_id", "song", _CASCADE, _CASCADE),
    _fk("song_artist", "artist_id", "artist", _CASCADE, _CASCADE),
    _fk("album_artist", "album_id", "album", _CASCADE, _CASCADE),
    _fk("album_artist", "artist_id", "artist", _CASCADE, _CASCADE),
)

# Unique keys per profile, as column tuples on ``person``.
UNIQUE_KEYS = {
    "migration": (("email",), ("phone_number",)),
    "ddl": (("phone_number", "email"),),
}

# Row checks: ``artist.number_of_auditions > 0`` (a null passes).
CHECKS = (("artist", "number_of_auditions"),)

# The catalog's fixed genre list, in the order the genre table is seeded.
GENRES = (
    "Блюз", "Вокальная музыка", "Джаз", "Джангл", "Инструментальная музыка", "Кантри",
    "Классическая музыка", "Блэк-метал", "Брутальный дэт-метал", "Грайндкор", "Дэт-метал",
    "Дэтграйнд", "Дэткор", "Мелодичный дэт-метал", "Металкор", "Прогрессив-метал",
    "Хеви-метал", "Этническая музыка", "Регги", "Рок", "Альтернативный рок", "Гранж", "Панк",
    "Рок-н-Ролл", "Ска", "Фолк", "Хип-хоп", "Шансон", "Электронная музыка", "Драм-н-Бэйс",
    "Транс", "Техно", "Хаус", "Хард-кор", "Электро", "Прикладная музыка", "Салунная музыка",
    "Аутентичная музыка", "Функциональная музыка", "Ритм-н-Блюз", "Рэп",
)


def check_profile(profile: str) -> str:
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    return profile


def check_table(table: str) -> str:
    if table not in TABLES:
        raise ValueError(f"unknown catalog table {table!r}")
    return table


def struct_type(table: str) -> StructType:
    """Spark schema of a table.  Every field is nullable: Parquet cannot enforce
    NOT NULL, so required flags are checked by the integrity jobs instead."""
    return StructType([StructField(c.name, c.dtype, True) for c in TABLES[check_table(table)]])


def column_names(table: str) -> list[str]:
    return [c.name for c in TABLES[check_table(table)]]


def required_columns(table: str) -> list[str]:
    """Required non-key columns of a table (the id is checked as a key)."""
    return [c.name for c in TABLES[check_table(table)] if c.required and c.name != "id"]


def foreign_keys_from(child: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == child]


def foreign_keys_to(parent: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent]


@dataclass(frozen=True)
class Relationship:
    """A navigable relationship from ``table`` to ``target`` rows.

    ``via`` is a link table (many-to-many), or None when the target rows hold
    ``key`` pointing at the table (one-to-many), or ``"fk"`` when the table
    itself holds ``key`` pointing at one target row (many-to-one).
    """

    table: str
    name: str
    via: str | None
    key: str
    other_key: str | None
    target: str


# The fourteen navigable relationships between catalog rows.
RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("person", "playlists", "person_playlist", "person_id", "playlist_id", "playlist"),
    Relationship("playlist", "persons", "person_playlist", "playlist_id", "person_id", "person"),
    Relationship("person", "albums", "person_album", "person_id", "album_id", "album"),
    Relationship("album", "persons", "person_album", "album_id", "person_id", "person"),
    Relationship("song", "playlists", "song_playlist", "song_id", "playlist_id", "playlist"),
    Relationship("playlist", "songs", "song_playlist", "playlist_id", "song_id", "song"),
    Relationship("song", "artists", "song_artist", "song_id", "artist_id", "artist"),
    Relationship("artist", "songs", "song_artist", "artist_id", "song_id", "song"),
    Relationship("album", "artists", "album_artist", "album_id", "artist_id", "artist"),
    Relationship("artist", "albums", "album_artist", "artist_id", "album_id", "album"),
    Relationship("genre", "songs", None, "genre_id", None, "song"),
    Relationship("album", "songs", None, "album_id", None, "song"),
    Relationship("song", "genre", "fk", "genre_id", None, "genre"),
    Relationship("song", "album", "fk", "album_id", None, "album"),
)


def relationship(table: str, name: str) -> Relationship:
    for rel in RELATIONSHIPS:
        if rel.table == table and rel.name == name:
            return rel
    raise ValueError(f"{table} has no relationship {name!r}")
