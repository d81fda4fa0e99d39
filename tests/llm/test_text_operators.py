"""Operators on single texts against plain brute-force versions.  All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from melodia.llm import decontamination, jobs, licences, personal_data, repetition

SCHEMA = "doc_id long, text string, found string, n_chars int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows(texts):
    """Documents with an extra column whose name an operator might want for itself."""
    return [(i, t, "mine", len(t or "")) for i, t in enumerate(texts)]


def test_passages_equal_brute_force(spark):
    rnd = random.Random(5)
    vocabulary = ["ein", "Zwei", "drei", "über", "4", "fünf", "日本", "x_y", "é"]
    text = lambda n: "".join(rnd.choice(vocabulary) + rnd.choice([" ", ", ", "-\n", "  "]) for _ in range(n))
    items = [(str(i), text(n)) for i, n in enumerate([30, 14, 13, 3, 1, 0])] + [("7", None), (None, text(20)), ("1", text(15))]
    texts = [None, "", "...", text(5), *(text(40) for _ in range(12))]
    texts += [f"{text(9)}{t}; {text(9)}" for _, t in items if t] + [(text(20) + items[0][1]) * 30]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    patterns = {}
    for item, value in items:
        w = WORD.findall(lower(value))
        for k in range(max(1, len(w) - 12) if w else 0):
            patterns.setdefault(tuple(w[k : k + 13]), set()).add(item or "")
    for chars in (10**6, 150):  # one automaton, several
        got = decontamination.with_passages(docs, benchmark, "p", automaton_chars=chars)
        assert got.columns == [*docs.columns, "p"]
        for r in got.withColumn("hit", decontamination.n_hit("p")).collect():
            w, hit, ids = WORD.findall(lower(r.text)), set(), set()
            for p, of in patterns.items():
                for k in range(len(w) - len(p) + 1):
                    if tuple(w[k : k + len(p)]) == p:
                        hit |= set(range(k, k + len(p)))
                        ids |= of
            assert (r.p.n_words, r.hit, r.p["items"]) == (len(w), len(hit), sorted(ids))
            found = [x for s in r.p.spans for x in WORD.findall(lower(r.text[s.start : s.end]))]
            assert len(found) == len(hit) or chars == 150
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def covered(words, n):
    grams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    return {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + n)}


def test_repetition_equals_brute_force(spark):
    rnd = random.Random(2)
    text = lambda n, v: "".join(f"w{rnd.randrange(v)}é" + rnd.choice([" ", "\n", "\t", " # "]) for _ in range(n))
    texts = [None, "", " \n\x0b", "one", "a b c a b c", *(text(n, v) for n in (4, 60, 300) for v in (2, 9, 500))]
    texts += ["A clean line.\n" * 3, "x" * 200_000]
    got = repetition.with_repetition(spark.createDataFrame(rows(texts), SCHEMA), "s").collect()
    for r in got:
        t = r.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        lines = t.split("\n")
        dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
        assert r.s[:5] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), dup, len(covered(w, 3)))
        size = sum(map(len, w))
        for n, share in zip(repetition.NGRAMS, r.s.coverage, strict=True):
            assert share == pytest.approx(sum(len(w[i]) for i in covered(w, n)) / size if w else 0)
        marks = [re.sub(r"[^#*$%&|<>]", "", x) for x in w]
        pairs = list(zip(marks, marks[1:]))
        twice = {i + k for i, p in enumerate(pairs) if any(p) and pairs.count(p) > 1 for k in (0, 1)}
        assert r.s.layout_coverage == pytest.approx(sum(len(w[i]) for i in twice) / size if w else 0)


def test_quality_rules_keep_clean_texts(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    texts = [clean, "too short", (clean[:300] + "\n") * 9, " ".join(f"w{i}***" for i in range(90)), None]
    texts += [" | ".join(f"cell{i}" for i in range(90))]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    assert [tuple(r) for r in repetition.keep_good(docs).collect()] == rows(texts)[:1]
    assert repetition.keep_good(docs.limit(0)).count() == 0


def test_base_spans_equal_plain_patterns():
    def plain(text):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if all(int(p) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            d = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d)))
            if 14 <= len(d) <= 19 and luhn % 10 == 0:
                found.append((m.start(), 2, m.end()))
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
        return sorted(found)

    rnd = random.Random(8)
    parts = ["a@b.c", "@", ".", "1.2.3.4", "300.1.1.1", "+1 (499) 555-6503", "4111 1111 1111 1111", "é", " ", "7", "-", "x%", "+", "0", "b.co"]
    for _ in range(4000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 12)))
        assert personal_data.base_spans(text) == plain(text), text


def test_personal_data_is_counted_by_kind(spark, scratch):
    """The addresses and numbers are made up for the test."""
    texts = ["a@b.example, c@d.example", "1.2.3.4 5.6.7.8 9.9.9.9", "4111 1111 1111 1111", "+1 (499) 555-6503 or x@y.example", "", None]
    spark.createDataFrame(rows(texts), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in jobs.personal_data_spans(spark, scratch).collect()}
    assert found == {0: (2, 0, 0, 0), 1: (0, 3, 0, 0), 2: (0, 0, 1, 0), 3: (1, 0, 0, 1), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0)}


def test_contexts_disclose_unseen_identifiers(spark):
    rnd = random.Random(4)
    key = lambda digits: "".join(rnd.choice(digits) for _ in range(40))
    texts = [f'set key = "{key("0123456789abcdef")}" for {i}' for i in range(30)]
    texts += [f'set KEY = "{key("0123456789ABCDEF")}" now', "call +1 (499) 555-6503", "version 20240101.55 came", None, ""]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs.union(docs.where("doc_id = 30"))).collect()}
    assert masked[30].text == 'set KEY = "[SECRET]" now' and masked[30].n_chars == len(masked[30].text)
    assert masked[31].text == "call [PHONE]" and masked[32].text == texts[32]
    assert masked[33].text is None and masked[34].text == "" and masked[0].found == "mine"
    assert personal_data.mask_personal_data(docs.limit(0)).count() == 0


def test_trusted_contexts_disclose_all_values(spark):
    """The keys and numbers are made up for the test."""
    rnd = random.Random(5)
    key = lambda: "".join(rnd.choice("0123456789abcdef") for _ in range(40))
    texts = [f'my token = "{key()}" for {i}' for i in range(40)] + [f"see {key()} there" for _ in range(9)]
    texts += [f"see {word} there" for word in ("you", "them", "us", "2", "her", "him")]
    cases = {
        'my token = "k7x" ok': 'my token = "[SECRET]" ok',
        "my token = 'ab12 cd34 ef56' ok": "my token = '[SECRET]' ok",
        "my token = 1234 5678 9012, ok": "my token = [SECRET], ok",
        "my token = AB1 CD2 went": "my token = [SECRET] went",
        'my token = "abcdefgh" ok': 'my token = "[SECRET]" ok',
        'my token = "$x/+9=" ok': 'my token = "[SECRET]" ok',
        'my token = "" ok': 'my token = "" ok',
        "my token = a@b.example ok": "my token = [EMAIL] ok",
        "see me there": "see me there",
        "see k7x there": "see [SECRET] there",
        "other = k7x ok": "other = k7x ok",
        "We set x = count the rows": "We set x = count the rows",
        "He came on the 4th of May": "He came on the 4th of May",
    }
    texts += [f"write on the a{i}@b.example" for i in range(9)] + [f"sat on the {w}" for w in "old red tall new wide big hot icy dry wet".split()]
    texts += [f'her token = "{key()}" the end' for _ in range(20)]
    docs = spark.createDataFrame(rows([*cases, *texts]), SCHEMA)
    assert personal_data.learn_slots(docs).trusted.keys() == {"token = <text>", "see <text> there"}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert [masked[i] for i in range(len(cases))] == list(cases.values())


def test_licence_rules(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and more.\n"
           "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
           "of the Software.\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, express.")
    texts = [mit, "\n".join(reversed(mit.split("\n"))), "Text.\nLicensed under the Apache License, Version 2.0.", None, "",
             "All rights reserved. All rights reserved."]
    got = licences.with_licences(spark.createDataFrame(rows(texts), SCHEMA), "l").select("l.licences").collect()
    assert [r[0] for r in got] == [["MIT"], [], ["Apache-2.0"], [], [], ["all-rights-reserved"]]


def test_licences_in_wrapped_texts(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""
    bsd2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer."""
    bsd3 = bsd2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
    gpl3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    gpl2 = gpl3.replace("software:", "software;").replace("Foundation,", "Foundation;").replace("version 3", "version 2")
    wanted = {mit: ["MIT"], bsd2: ["BSD-2-Clause"], bsd3: ["BSD-3-Clause"], gpl3: ["GPL-3.0-or-later"], gpl2: ["GPL-2.0-or-later"]}
    forms = [lambda t: t, lambda t: t.replace("\n", "\r\n"), lambda t: "/*\n * " + t.replace("\n", "\n * ") + "\n */", lambda t: " ".join(t.split())]
    cases = [(form(text), found) for text, found in wanted.items() for form in forms]
    cases += [
        (gpl2 + "\n\n" + gpl3, ["GPL-2.0-or-later", "GPL-3.0-or-later"]),
        ("All rights\n\nreserved", []),
        ("Small rights reserved. All rights. Reserved", []),
    ]
    got = licences.with_licences(spark.createDataFrame(rows([t for t, _ in cases]), SCHEMA), "l").select("l.licences").collect()
    assert [r[0] for r in got] == [found for _, found in cases]
