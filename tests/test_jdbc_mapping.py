"""Operational-schema mapping used by the JDBC import and export (no database involved)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from melodia import schema
from melodia.sources import jdbc
from tests.conftest import make_catalog


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_round_trip_through_operational_frames(spark, edge):
    from tests.conftest import edge_rows

    rows = edge_rows()
    rows["song"][4]["duration_us"] = 3_600_000_000 + 123_456  # one hour and a fraction of a second
    cat = make_catalog(spark, rows)
    frames = jdbc.to_source(cat)
    assert "duration" in frames["song"].columns and "duration_us" not in frames["song"].columns
    assert dict(frames["song"].dtypes)["duration"] == "timestamp"
    back = jdbc.from_source(frames)
    for t in schema.TABLE_NAMES:
        assert back.raw(t).schema == schema.struct_type(t)
        assert bag(back.raw(t)) == bag(cat.raw(t))


def test_text_and_timestamp_times(spark):
    df = spark.createDataFrame([("00:06:01.5",), ("23:59:59.999999",)], "t string")
    got = [r[0] for r in df.select(jdbc.time_to_micros(F.col("t"), df.schema["t"].dataType)).collect()]
    assert got == [361_500_000, 86_399_999_999]
    ts = spark.createDataFrame([(dt.datetime(1970, 1, 1, 1, 2, 3),)], "t timestamp")
    assert ts.select(jdbc.time_to_micros(F.col("t"), ts.schema["t"].dataType)).first()[0] == 3_723_000_000


def test_export_refuses_day_long_durations(spark):
    from tests.conftest import edge_rows

    rows = edge_rows()
    rows["song"][0]["duration_us"] = 86_400_000_000
    cat = make_catalog(spark, rows)
    assert [r.id for r in jdbc.unstorable_durations(cat).collect()] == [1]
    with pytest.raises(ValueError):
        jdbc.write_jdbc(cat, "jdbc:unused", {})
