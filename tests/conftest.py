import datetime as dt
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from melodia import schema
from melodia.catalog import MusicCatalog
from melodia.session import recommended_conf


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("catalog-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
    )
    for k, v in recommended_conf().items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="case-")


IMG = b"\x01\x02\x03"


def _d(s):
    return dt.date.fromisoformat(s)


def build_table(spark, name, rows):
    """Rows given as dicts; missing columns get a valid constant."""
    defaults = {
        "full_name": "x", "phone_number": "+7000", "password": "secret12", "email": "x@example.org",
        "playlist_name": "p", "creation_date": _d("2021-01-01"), "image": IMG,
        "genre_name": "g", "album_name": "a", "drop_date": _d("2001-01-01"),
        "song_name": "s", "duration_us": 1_000_000, "lyrics": None, "is_podcast": False,
        "audio": IMG, "genre_id": None, "album_id": None,
        "artist_name": "n", "number_of_auditions": 5,
    }
    cols = schema.column_names(name)
    data = [tuple(r.get(c, defaults.get(c)) for c in cols) for r in rows]
    return spark.createDataFrame(data, schema.struct_type(name))


def links(pairs, a, b):
    return [{"id": i + 1, a: x, b: y} for i, (x, y) in enumerate(pairs)]


S = 1_000_000


def edge_rows():
    """A small catalog whose rows pin down each job's edge cases (names made up for the test)."""
    return {
        "genre": [{"id": 1, "genre_name": "Rock"}, {"id": 2, "genre_name": "Транс"},
                  {"id": 3, "genre_name": "Мелодичный дэт-метал"}, {"id": 4, "genre_name": "Unused"}],
        "album": [{"id": 1, "album_name": "A", "drop_date": _d("2009-05-01")},
                  {"id": 2, "album_name": "B", "drop_date": _d("2010-01-01")},
                  {"id": 3, "album_name": "C", "drop_date": _d("2010-01-02")},
                  {"id": 4, "album_name": "Empty", "drop_date": _d("2015-01-01")}],
        "artist": [{"id": 1, "artist_name": "Ann"}, {"id": 2, "artist_name": "Bob"},
                   {"id": 3, "artist_name": "Bob"}, {"id": 4, "artist_name": "Idle"}],
        "song": [
            {"id": 1, "song_name": "Love Me", "duration_us": 200 * S, "lyrics": None, "album_id": 1, "genre_id": 1},
            {"id": 2, "song_name": "Hands", "duration_us": 360 * S, "lyrics": "a GLOVE", "album_id": 1, "genre_id": 3},
            {"id": 3, "song_name": "Echo", "duration_us": 361 * S, "lyrics": "la", "album_id": 2, "genre_id": 1},
            {"id": 4, "song_name": "Echo", "duration_us": 361 * S, "lyrics": "la", "album_id": 2, "genre_id": 1},
            {"id": 5, "song_name": "Marathon", "duration_us": 50000 * S, "lyrics": "run", "album_id": 3, "genre_id": 2},
            {"id": 6, "song_name": "Storm", "duration_us": 400 * S, "lyrics": None, "album_id": 3, "genre_id": 3},
            {"id": 7, "song_name": "Lovely Orphan", "duration_us": 100 * S, "lyrics": "x", "album_id": None, "genre_id": None},
            {"id": 8, "song_name": "Thunder", "duration_us": 500 * S, "lyrics": "boom", "album_id": 3, "genre_id": 3},
        ],
        "person": [
            {"id": 1, "full_name": "Сергей Иванов", "phone_number": "+7001", "email": "a@example.org"},
            {"id": 2, "full_name": "Сергей Иванов", "phone_number": "8002", "email": "b@example.org"},
            {"id": 3, "full_name": "Петров Сергей", "phone_number": "+7003", "email": "c@example.ORG"},
            {"id": 4, "full_name": "СЕРГЕЙ Пустов", "phone_number": "+7004", "email": "d@example.org"},
            {"id": 5, "full_name": "Анна Белова", "phone_number": "+7005", "email": "e@example.org"},
        ],
        "playlist": [
            {"id": 1, "playlist_name": "favourite songs", "creation_date": _d("2022-09-01")},
            {"id": 2, "playlist_name": "road", "creation_date": _d("2019-12-31")},
            {"id": 3, "playlist_name": "favourite songs", "creation_date": _d("2020-01-01")},
            {"id": 4, "playlist_name": "empty", "creation_date": _d("2022-08-31")},
            {"id": 5, "playlist_name": "mix", "creation_date": _d("2022-12-01")},
        ],
        "person_playlist": links([(1, 1), (1, 2), (2, 3), (4, 4), (3, 5), (1, 5)], "person_id", "playlist_id"),
        "song_playlist": links(
            [(1, 1), (3, 1), (4, 1), (5, 2), (6, 2), (3, 3), (2, 3), (7, 3), (5, 5), (3, 5), (1, 5), (1, 5)],
            "song_id", "playlist_id"),
        "song_artist": links([(1, 1), (1, 3), (2, 2), (3, 2), (4, 2), (5, 2), (5, 3), (6, 1)], "song_id", "artist_id"),
        "album_artist": links([(1, 1), (2, 2), (2, 3), (3, 1), (3, 2)], "album_id", "artist_id"),
        "person_album": links([(1, 1), (5, 3)], "person_id", "album_id"),
    }


def make_catalog(spark, rows=None, extra=None):
    rows = rows or edge_rows()
    if extra:
        for t, more in extra.items():
            rows[t] = rows[t] + more
    return MusicCatalog({t: build_table(spark, t, r) for t, r in rows.items()})


@pytest.fixture
def edge(spark):
    return make_catalog(spark)
