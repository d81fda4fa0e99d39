"""Title search, similar playlists, influence, references and layouts against plain versions."""

import os
import re
import unicodedata

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from melodia import jobs, schema
from melodia.catalog import MusicCatalog, read_catalog
from melodia.plans import charts, graph, layout, popularity, references, sampling, title_search
from melodia.plans.integrity import integrity_report
from melodia.sources.parquet import read_snapshot
from tests.conftest import build_table, links, make_catalog
from tests.test_against_sql import as_bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def db(folder):
    con = duckdb.connect()
    for t in schema.TABLE_NAMES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name, sql", [
    ("newest_release_at_playlist", charts.NEWEST_RELEASE_AT_PLAYLIST_SQL),
    ("find_references", references.FIND_REFERENCES_SQL),
])
def test_matches_sql(spark, folder, db, name, sql):
    got = as_bag(getattr(jobs, name)(spark, folder).collect())
    assert got and got == as_bag(db.sql(sql).fetchall())


def words(text):
    text = unicodedata.normalize("NFC", text or "").replace("İ", "i").replace("Σ", "σ").lower()
    found, inside = [], False
    for c in text:
        kind = unicodedata.category(c)
        starts = kind[0] == "L" or kind == "Nd"
        if inside and (starts or kind[0] == "M"):
            found[-1] += c
        elif starts:
            found.append(c)
            inside = True
        else:
            inside = False
    return list(dict.fromkeys(found))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def fuzzy(titles, queries, most):
    out, known = set(), {}
    for q in set(queries):
        for song, title in titles:
            best = []
            for w in words(q):
                for t in words(title):
                    if (w, t) not in known:
                        known[w, t] = distance(w, t) if abs(len(w) - len(t)) <= most else most + 1
                best.append(min([known[w, t] for t in words(title)], default=most + 1))
            if best and max(best) <= most:
                out.add((q, song, title, sum(best)))
    return out


def test_fuzzy_titles_match_edit_distance(spark, folder):
    titles = [tuple(r) for r in read_catalog(spark, folder).table("song", "song_name").collect()]
    queries = ["midnigt lovve", "гоород"]
    got = [tuple(r) for r in jobs.search_titles_fuzzy(spark, folder).collect()]
    assert got and len(got) == len(set(got)) and set(got) == fuzzy(titles, queries, 2)


def test_fuzzy_search_of_odd_titles(spark, scratch):
    # Made-up titles.
    names = [None, "", "?!", "a", "Of", "CAFÉ", "café noir", "İstanbul", "ΟΔΟΣ", "incomprehensibilities", "xincomprehensibilitie",
             "incomprehensibly", "love love", "long " * 200 + "tail", "émigré 42", "ab", "ba", "日本 語"]
    rows = [{"id": i, "song_name": n} for i, n in enumerate(names)]
    title_search.build_title_index(make_catalog(spark, {"song": rows + rows[:9]}), scratch + "/index")
    queries = ["cafe", "istanbul", "οδος", "incomprehensibilities", "lave lobe", "tial", "a", "", "?", "42 emigre", "ab of", "日語"]
    for edits in (0, 1, 2):
        got = [tuple(r) for r in title_search.search_titles_fuzzy(spark, scratch + "/index", queries + ["a"], edits).collect()]
        assert len(got) == len(set(got)) and set(got) == fuzzy(list(enumerate(names)), queries, edits)


def test_fuzzy_search_reads_few_folders(spark, scratch, data_root):
    title_search.build_title_index(read_catalog(spark, os.path.join(data_root, "sf0.01")), scratch + "/index")
    wanted = spark.createDataFrame([("midnight",)], "word string")
    found = title_search._look_up(title_search._part(spark, scratch + "/index", "postings"), wanted, "word")
    assert len(found.inputFiles()) and found.count()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*folder", plan)


def recall(lists, got, k, least):
    """Share of the possible rows that were found, after checking every row."""
    sets = {i: frozenset(s) for i, s in lists}
    holding = {}
    for i, s in sets.items():
        for x in s:
            holding.setdefault(x, set()).add(i)
    by_list = {}
    for i, rank, other, s in got:
        assert i != other and s == len(sets[i] & sets[other]) / len(sets[i] | sets[other]) >= least
        by_list.setdefault(i, []).append((rank, s, other))
    found = possible = 0
    for i, s in sets.items():
        counts = {}
        for x in s:
            for j in holding[x]:
                counts[j] = counts.get(j, 0) + 1
        scores = sorted((v for j, c in counts.items() if j != i and (v := c / (len(s) + len(sets[j]) - c)) >= least), reverse=True)[:k]
        rows = sorted(by_list.get(i, []))
        assert [r for r, *_ in rows] == list(range(1, len(rows) + 1)) and len({o for *_, o in rows}) == len(rows) <= k
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))
        possible += len(scores)
        found += sum(s >= scores[-1] for _, s, _ in rows) if scores else 0
    return found / possible


def test_similar_playlists_find_nine_in_ten(spark, folder):
    entries = read_catalog(spark, folder).raw("song_playlist").select("playlist_id", "song_id").dropna()
    lists = [tuple(r) for r in entries.groupBy("playlist_id").agg(F.collect_set("song_id")).collect()]
    got = [tuple(r) for r in jobs.similar_playlists(spark, folder).collect()]
    assert recall(lists, got, 10, 0.5) > 0.95


def influence(people, credits):
    at = {a: i for i, a in enumerate(sorted(people))}
    songs = {}
    for s, a in credits:
        if s is not None and a in at:
            songs.setdefault(s, set()).add(at[a])
    weight = np.zeros((len(at), len(at)))
    for artists in songs.values():
        for a in artists:
            for b in artists - {a}:
                weight[a, b] += 1
    total = weight.sum(0)
    share = np.where(total > 0, weight / np.maximum(total, 1), 1 / len(at))
    scores = np.linalg.solve(np.eye(len(at)) - 0.85 * share, np.full(len(at), 0.15 / len(at)))
    return {a: scores[i] for a, i in at.items()}


def test_influence_solves_its_equations(spark, folder):
    cat = read_catalog(spark, folder)
    expected = influence({r.id for r in cat.ids("artist").collect()}, [tuple(r) for r in cat.raw("song_artist").select("song_id", "artist_id").collect()])
    rows = graph.artist_influence(cat).collect()
    assert len(rows) == len(expected) and abs(sum(r.score for r in rows) - 1) < 1e-9
    assert max(abs(r.score / expected[r.artist_id] - 1) for r in rows) < 2e-4


@pytest.mark.parametrize("pairs", [
    [], [(1, 1), (2, 2)], [(s, 1) for s in range(40)] + [(s, s % 9 + 2) for s in range(40)], [(1, a) for a in range(1, 30)] + [(2, 1), (2, 2), (3, 77)],
], ids=["none", "alone", "star", "one song"])
def test_influence_of_odd_networks(spark, pairs):
    people = [{"id": i} for i in range(1, 31)]
    cat = MusicCatalog({"artist": build_table(spark, "artist", people), "song_artist": build_table(spark, "song_artist", links(pairs, "song_id", "artist_id"))})
    expected = influence(set(range(1, 31)), pairs)
    got = {r.artist_id: r.score for r in graph.artist_influence(cat).collect()}
    assert got.keys() == expected.keys() and all(abs(got[a] / s - 1) < 2e-4 for a, s in expected.items())


def test_influence_sends_no_credits_to_all_tasks(spark, monkeypatch):
    plans, store = [], graph.stored

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(graph, "stored", watched)
    pairs = [(s, a) for s in range(20) for a in (s % 7 + 1, s % 5 + 8)]
    cat = MusicCatalog({"artist": build_table(spark, "artist", [{"id": i} for i in range(1, 15)]), "song_artist": build_table(spark, "song_artist", links(pairs, "song_id", "artist_id"))})
    assert graph.artist_influence(cat).count() == 14
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line and "_salt" in line]
    assert len(joins) >= 2 and all("ShuffledHashJoin" in line and "BuildRight" in line for line in joins)


def test_counts_follow_two_exports(spark, scratch):
    rows = [{"id": i, "song_id": i % 7 or None, "playlist_id": i % 11 or None} for i in range(200)]
    older = build_table(spark, "song_playlist", rows[:150] + rows[:9])
    newer = build_table(spark, "song_playlist", [r | {"song_id": 5} if r["id"] % 13 == 0 else r for r in rows[30:]] + [{"id": 900, "song_id": 99, "playlist_id": 1}])
    changes = popularity.update_popularity(older, newer, popularity.count_entries(older), scratch + "/counts")
    full = {tuple(r) for r in popularity.count_entries(newer).collect()}
    assert {tuple(r) for r in spark.read.parquet(scratch + "/counts").collect()} == full
    entries = lambda df: {(r.id, r.song_id) for r in df.collect() if r.song_id is not None and r.playlist_id is not None}
    old, new = entries(older), entries(newer)
    count = lambda pairs, s: sum(p[1] == s for p in pairs)
    assert {tuple(r) for r in changes.collect()} == {
        (s, count(new - old, s), count(old - new, s), count(new, s)) for s in {s for _, s in old ^ new}
    }


def test_references_include_all_foreign_keys(spark, edge):
    found = {(r.table_name, r.column_name, r.referenced_table) for r in references.find_references(edge, 0.9).collect()}
    assert {(fk.child, fk.column, fk.parent) for fk in schema.FOREIGN_KEYS} <= found


def test_sample_is_closed_under_references(spark, scratch, data_root):
    path = os.path.join(data_root, "sf0.01")
    cat = read_catalog(spark, path)
    counts = {r.table_name: (r.total, r.sampled) for r in sampling.sample_catalog(cat, scratch + "/a", 0.2, 3).collect()}
    sample = read_snapshot(spark, scratch + "/a")
    assert counts == {t: (cat.ids(t).count(), sample.raw(t).count()) for t in schema.TABLE_NAMES}
    total, drawn = counts["person"]
    assert abs(drawn - 0.2 * total) <= 4 * (0.2 * total) ** 0.5
    # Nothing breaks a rule in the sample that does not in the whole catalog.
    assert integrity_report(sample).where("rule like '%fk%' or rule like '%foreign%'").join(integrity_report(cat), ["table_name", "rule", "row_id"], "left_anti").count() == 0
    for t in ("song", "artist", "song_playlist"):
        assert sample.raw(t).exceptAll(cat.raw(t)).count() == 0
    reordered = cat.replace(person=cat.raw("person").orderBy(F.desc("id")))
    for seed, same in ((3, True), (4, False)):
        sampling.sample_catalog(reordered, f"{scratch}/{seed}", 0.2, seed)
        people = read_snapshot(spark, f"{scratch}/{seed}").ids("person")
        assert (people.exceptAll(sample.ids("person")).count() == 0) == same


def test_clustered_entries_are_found_in_few_parts(spark, scratch, folder):
    cat = read_catalog(spark, folder)
    parts = layout.cluster_playlist_entries(cat, scratch + "/entries").orderBy("part").collect()
    entries = cat.table("song_playlist", "song_id", "playlist_id")
    written = spark.read.parquet(scratch + "/entries").select(entries.columns)
    assert written.exceptAll(entries).count() == entries.exceptAll(written).count() == 0
    assert [p.part for p in parts] == list(range(64)) and max(p.entries for p in parts) <= 2 * written.count() / 64
    for column in ("song_id", "playlist_id"):
        ids = [r[0] for r in entries.select(column).dropna().distinct().collect()]
        reads = [sum(p[f"min_{column}"] is not None and p[f"min_{column}"] <= i <= p[f"max_{column}"] for p in parts) for i in ids]
        assert sum(reads) / len(reads) < 64 / 4


@pytest.mark.parametrize("rows", [0, 5])
def test_clustering_of_few_entries(spark, scratch, rows):
    pairs = [(1, None), (None, 2), (1, 1), (2, 1), (2, 1)][:rows]
    cat = MusicCatalog({"song_playlist": build_table(spark, "song_playlist", links(pairs, "song_id", "playlist_id"))})
    parts = layout.cluster_playlist_entries(cat, scratch + "/entries").collect()
    assert sorted((p.part, p.entries) for p in parts) == [(i, 1) for i in range(rows)]
