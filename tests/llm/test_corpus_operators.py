"""Operators over whole corpora: brute force, exact round trips, held-out accuracy.  All rows are made up for the tests."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from melodia.llm import packing, resampling, sharding, simhash, url_filter, warc
from melodia.llm.jobs import TOKENIZER, URL_RULES

ODD = [None, "", " \n", "one", "A b c", "a B c", "x " * 5000, "<|endoftext|> End", "é, »a«. (b),", "日本語 テスト", "don't 'S dogs'"]


def components(bits, most):
    group = list(range(len(bits)))
    for i, x in enumerate(bits):
        for j in range(i):
            if (x ^ bits[j]).bit_count() <= most:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {frozenset(b for b, h in zip(bits, group) if h == g) for g in group}


def test_links_keep_all_groups(spark):
    rnd = random.Random(9)
    bits = set()
    for _ in range(12):  # chains of near fingerprints, some wide, around random ones
        x = rnd.getrandbits(64)
        for _ in range(40):
            bits.add(x)
            for _ in range(rnd.choice([1, 3, 4, 5, 9])):
                x ^= 1 << rnd.randrange(64)
    bits = sorted(bits)
    frame = spark.createDataFrame([(b - (b >> 63 << 64),) for b in bits], "bits long")
    for block in (simhash.BLOCK, 8):  # whole buckets, split buckets
        links = [(r.u % 2**64, r.v % 2**64) for r in simhash.near_links(frame, block=block).collect()]
        assert all((u ^ v).bit_count() <= 4 for u, v in links)
        group = {b: {b} for b in bits}
        for u, v in links:
            if group[u] is not group[v]:
                group[u] |= group[v]
                for b in group[v]:
                    group[b] = group[u]
        assert {frozenset(g) for g in group.values()} == components(bits, 4)


def test_fingerprint_and_one_of_each(spark):
    def plain(text):
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        hashes = [xxh64_intdigest(" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert all(simhash.fingerprint(t and t.encode()) % 2**64 == plain(t) for t in ODD)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)] + [(3, "one", 1), (None, "one", 1)], "doc_id long, text string, bits int")
    found = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.component_id) for r in found} >= {(0, 0), (1, 0), (2, 0), (4, 4), (5, 4), (None, None)}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(repr, (r.doc_id for r in kept.collect()))) == sorted(map(repr, [0, 3, 4, 6, 7, 8, 9, 10, None]))
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_one_of_each_group_stays_where_ids_repeat(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    cases = {
        ((5, a), (7, a), (5, b), (3, b)): [(3, b), (5, a)],
        ((5, a), (5, b), (5, a), (9, b), (6, c)): [(5, a), (5, b), (6, c)],
        ((2, a), (4, a), (4, a)): [(2, a)],
    }
    for rows, kept in cases.items():
        docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, bits int, gone string")
        got = simhash.keep_one_of_each(docs)
        assert got.columns == docs.columns and sorted(tuple(r)[:2] for r in got.collect()) == kept


def test_shards_are_even_and_keep_groups(spark):
    rnd = random.Random(1)
    keys = [0] * 700 + [i for i in range(1, 150) for _ in range(5)] + list(range(1000, 1600))  # one group of a third
    docs = spark.createDataFrame([(i, [k]) for i, k in enumerate(rnd.sample(keys, len(keys)))] + [(None, None), (5, [])], "doc_id long, links array<long>")
    got = sharding.assign_shards(docs, "links").collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert len(got) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    places = {}
    for r in got:
        for k in r.links or ():
            places.setdefault(k, set()).add(r.shard)
    assert sum(len(places[k]) > 1 for k in range(1, 150)) < 30  # nearly all would be cut at random
    assert sharding.assign_shards(docs.limit(0), "links").count() == 0
    assert sharding.assign_shards(docs.limit(3), "links").count() == 3


def test_packed_ids_are_the_tokenizers(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, length int")
    rows = packing.pack(docs, path, most=1024).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(ODD):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist()
        assert ids == [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 and r.doc_tokens == len(ids) for r in pieces)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    assert packing.pack(docs.limit(0), path).count() == 0


def test_ids_of_random_strings_are_the_tokenizers():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rnd, encoder = random.Random(3), packing.WordEncoder(path)
    parts = [*"abİIıΣςßé.,!?'\"-_#<|>() \n\t\r\x1f\x1c\x85\xa0\u0307\u0301\u200d\u095b\ufb2a0129٣²日ー한", "<|endoftext|>", "'s", "'LL"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(1, 14))) for _ in range(100_000)]
    texts += [f"a{chr(c)}, b{chr(c)}!" for c in range(0xD800)]
    for text, expected in zip(texts, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == expected.ids, ascii(text)


def test_buckets_hold_sequences_of_one_length(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD)], "doc_id long, text string, length int")
    sequences = packing.pack(docs, path)
    got = packing.bucket(sequences, scratch + "/buckets")
    assert got.dtypes == sequences.dtypes and sorted(got.collect()) == sorted(sequences.collect())
    for length in {r.length for r in got.collect()}:
        assert spark.read.parquet(f"{scratch}/buckets/length={length}").count() == got.where(F.col("length") == length).count()


def test_url_rules_equal_brute_force(spark):
    hosts = ["a.net", "NET", "example.net", "m.Example.net", "myexample.net", "example.com", "x.example.com", "a.org", "org", "", "é.org"]
    paths = ["", "/", "/en/1", "/en", "/de/x?y=/fr/", "/fr/#a", "?/de/", "#/"]
    urls = [f"{s}{h}{p}" for s in ("http://", "") for h in hosts for p in paths] + [None, "", "://", "a://b://net/"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, keys string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    for r in url_filter.judge_urls(pages, rules).collect():
        rest = r.url.split("://", 1)[1] if r.url and "://" in r.url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, a) for h, p, a in URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, action = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict, r["keys"]) == (host, path, rule, action, "mine"), r.url
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_cascade_is_exact_over_its_corpus(spark):
    keys = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.where("key like '%7'")
    cascade = url_filter.BloomCascade(listed, keys.select(F.array("key").alias("keys")))
    assert len(cascade.levels) > 2
    assert keys.where(cascade.holds(F.col("key")) != F.col("key").like("%7")).count() == 0


def test_archives_round_trip(spark, scratch):
    trap = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"  # looks like a record
    html = [None, "", "<p>é</p>", "<p>é</p>", trap, "\n\n", "\r\n", "x" * 300_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://b.org/{i % 3}", t, "mine") for i, t in enumerate(html)] + [(20, None, "\r", "")], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, scratch + "/w")
    got = {int(r.record_id): r for r in warc.read_archives(spark, scratch + "/w").collect()}
    for i, t in enumerate(html):
        last = max(j for j, u in enumerate(html) if (u or "") == (t or ""))
        assert got[i].record_type == ("response" if i == last else "revisit")
        assert got[i].refers_to == (None if i == last else str(last))
        assert got[i].payload == (None if i != last else bytearray((t or "").encode()))
        assert got[i].payload_bytes == len((t or "").encode()) and got[i].payload_digest == got[last].payload_digest
    index = warc.capture_index(warc.read_archives(spark, scratch + "/w", with_payload=False)).collect()
    order = [(r.url_key, r.captured, r.record_id) for r in index]
    assert order == sorted(order) and len(order) == 10
    warc.write_archives(pages.limit(0), scratch + "/none")
    assert warc.capture_index(warc.read_archives(spark, scratch + "/none", with_payload=False)).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rnd = random.Random(3)
    for runs in range(9):
        lists = [sorted((rnd.randrange(9), None) for _ in range(rnd.randrange(6))) for _ in range(runs)]
        assert [k for k, _ in warc.LoserTree(lists)] == sorted(k for part in lists for k, _ in part)


def test_resampling_prefers_held_out_good_texts(spark):
    rnd = random.Random(6)
    good, bad = [f"good{i}" for i in range(300)], [f"bad{i}" for i in range(300)]
    text = lambda own: " ".join(rnd.choice(own + good[:100]) for _ in range(60))
    docs = [(i, text(good if i % 2 else bad)) for i in range(600)] + [(900, None), (901, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i,) for i in range(1, 300, 2)] + [(None,)], "doc_id long")
    got = resampling.resample(resampling.score_quality(frame, labels), share=0.5).collect()
    held = [r for r in got if 300 <= r.doc_id < 600]
    assert sum(r.selected for r in got) == len(docs) // 2
    assert np.mean([r.selected == bool(r.doc_id % 2) for r in held]) > 0.95
    assert resampling.resample(resampling.score_quality(frame.limit(0), labels)).count() == 0


def test_resampling_sees_few_bad_words_in_long_texts(spark):
    rnd = random.Random(8)
    plain = [f"w{i}" for i in range(3000)]
    docs = []
    for i in range(800):  # made-up texts; every fifth holds four rude words among 300 others
        words = [rnd.choice(plain) for _ in range(300)]
        for _ in range(0 if i % 5 else 4):
            words[rnd.randrange(300)] = rnd.choice(["rude", "nasty"])
        docs.append((i, " ".join(words)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i,) for i in range(400) if i % 5], "doc_id long")
    got = resampling.resample(resampling.score_quality(frame, labels)).where("doc_id >= 400").collect()
    assert np.mean([r.selected for r in got if r.doc_id % 5 == 0]) < 0.2
    assert np.mean([r.selected for r in got if r.doc_id % 5]) > 0.9


def test_pipeline_on_odd_rows(spark, scratch):
    clean = " ".join(f"word{i}" for i in range(70))
    texts = [*ODD, clean, clean, clean + " mail me@example.org", " ".join(f"other{i}" for i in range(90)), " ".join(f"item{i}" for i in range(60))]
    rows = [(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, texts[-1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in got}
    assert len(ODD) in kept and len(texts) - 2 in kept  # clean ones
    assert not kept & {*range(len(ODD)), len(ODD) + 1, len(texts) - 1}  # bad, copied, contaminated
    assert all(zlib.crc32(r.tokens) and len(r.tokens) == 4 * r.length for r in got)
