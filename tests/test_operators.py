"""Operators against brute-force versions on small rows that include odd ones."""

import random

from pyspark.sql import functions as F

from melodia import catalog
from melodia.operators.ids import assign_dense_ids, next_id
from melodia.operators.joins import BUCKETS, hot_keys, salt_of, skewed_join
from melodia.operators.ranking import rank_by_score


def test_dense_ids_follow_order_and_ignore_partitioning(spark):
    rnd = random.Random(7)
    data = [(i, rnd.choice([None, 1, 2, 3]), rnd.choice([None, 5, 6])) for i in range(1, 400)]
    data += [(1000, None, None), (1000, None, None), (1001, 2, 5)]  # repeats and nulls
    df = spark.createDataFrame(data, "id bigint, a bigint, b bigint")
    expected_order = sorted(
        data, key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or 0, r[0])
    )
    for parts in (1, 3, 13):
        got = assign_dense_ids(df.repartition(parts), ["a", "b"], start=5).collect()
        got = sorted(got, key=lambda r: r.new_id)
        assert [r.new_id for r in got] == list(range(5, 5 + len(data)))
        assert [(r.id, r.a, r.b) for r in got] == expected_order


def test_many_rows_are_numbered_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(catalog, "ROWS_AT_ONCE", 100)
    got = assign_dense_ids(spark.range(2000), ["id"], start=1, rows=2000)
    assert got.where("new_id = id + 1").count() == 2000
    assert max(r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()) < 500


def test_next_id(spark):
    df = spark.createDataFrame([(3,), (None,), (9,)], "id bigint")
    assert next_id(df).first()[0] == 10
    assert next_id(df.limit(0)).first()[0] == 1


def test_rank_by_score_equals_sql_rank(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([(f"k{i}", rnd.randint(1, 6)) for i in range(200)], "k string, score bigint")
    got = {r.k: r.r for r in rank_by_score(df, "score", "r").collect()}
    df.createOrReplaceTempView("ranked_input")
    exp = {r.k: r.r for r in spark.sql("SELECT k, rank() OVER (ORDER BY score DESC) AS r FROM ranked_input").collect()}
    assert got == exp


def test_weighted_rank(spark):
    df = spark.createDataFrame([("a", 3), ("b", 2), ("c", 2)], "k string, score bigint")
    got = {r.k: r.r for r in rank_by_score(df, "score", "r", weight="score").collect()}
    assert got == {"a": 1, "b": 4, "c": 4}


def test_skewed_join_equals_plain_join(spark):
    rnd = random.Random(11)
    # One hot key holds a third of the rows; some keys are null or unmatched.
    big = [(i, 0 if i % 3 == 0 else rnd.choice([None, 1, 2, 3, 4, 50])) for i in range(3000)]
    small = [(0, "zero"), (1, "one"), (2, "two"), (3, "three"), (4, "four"), (4, "four again")]
    b = spark.createDataFrame(big, "id bigint, k bigint")
    s = spark.createDataFrame(small, "k bigint, v string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        exp = b.join(s, "k", how)
        for options in ({}, {"row_id": "id"}, {"keys": b.select("k"), "buckets": 5}):
            got = skewed_join(b, s, "k", how, **options)
            assert got.columns == exp.columns
            assert sorted(map(repr, got.collect())) == sorted(map(repr, exp.collect())), (how, options)


def test_hot_keys_are_all_of_a_share(spark):
    rows = [(k,) for k in range(50) for _ in range(40)] + [(100 + i,) for i in range(2000)] + [(None,)] * 500
    found = {r.k for r in hot_keys(spark.createDataFrame(rows, "k bigint"), "k", most=100).collect()}
    assert set(range(50)) <= found and None not in found  # each holds one row in a hundred or more


def test_salts_spread_a_hot_key(spark):
    songs = spark.range(20_000).select("id", F.lit(7).alias("album_id"))  # one album with all songs
    sizes = [r["count"] for r in songs.groupBy(salt_of(["id"])).count().collect()]
    assert len(sizes) == BUCKETS and max(sizes) < 2 * 20_000 / BUCKETS
