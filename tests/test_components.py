"""Connected components against a union-find on random graphs with chains and hubs."""

import random


from melodia.operators.components import connected_components
from melodia.plans.graph import artist_collaboration_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = list(range(1, 120))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(70)]
    edges += [(i, i + 1) for i in range(200, 230)]  # a long chain
    edges += [(300, j) for j in range(301, 340)]  # a hub
    nodes += list(range(200, 231)) + list(range(300, 340))
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id bigint"),
        spark.createDataFrame(edges, "u bigint, v bigint"),
    ).collect()
    assert {r.id: r.component for r in got} == union_find(nodes, edges)


def test_artist_components_on_edge_catalog(edge):
    got = {r.artist_id: (r.component_id, r.component_size) for r in artist_collaboration_components(edge).collect()}
    # Song 1 credits artists 1 and 3, song 5 credits 2 and 3: one component {1, 2, 3}; Idle is alone.
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_artist_components_match_sql(spark, data_root):
    import os

    import duckdb

    from melodia import schema
    from melodia.catalog import read_catalog
    from melodia.plans.graph import ARTIST_COLLABORATION_COMPONENTS_SQL

    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        con = duckdb.connect()
        for t in schema.TABLE_NAMES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        got = sorted(tuple(r) for r in artist_collaboration_components(read_catalog(spark, folder)).collect())
        assert got == sorted(con.sql(ARTIST_COLLABORATION_COMPONENTS_SQL).fetchall())
