"""Licence recognition by sentence rules.

Texts are cut into sentences, wrapped lines being joined, each sentence is
normalised and searched for known licence wordings, and the sequence of
identifiers found is matched against ordered rules: a licence is recognised where
its sentences follow each other.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from melodia.llm.texts import with_struct

# Known sentences: identifier and wording.
SENTENCES = {
    "apache-2-notice": "Licensed under the Apache License, Version 2.0",
    "apache-2-use": "you may not use this file except in compliance with the License",
    "mit-release": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND",
    "gpl-3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "gpl-3-later": "either version 3 of the License, or (at your option) any later version",
    "gpl-2-later": "either version 2 of the License, or (at your option) any later version",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-name": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "reserved": "All rights reserved",
}

# Rules: licence and the sentences that must follow each other, others between them allowed.
# Of rules that start at one sentence, the longest that fits counts, then the one that ends first.
RULES = [
    ("Apache-2.0", ("apache-2-notice",)),
    ("Apache-2.0", ("apache-2-notice", "apache-2-use")),
    ("MIT", ("mit-release",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("GPL-3.0-only", ("gpl-3-work",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-3-later")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl-2-later")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("all-rights-reserved", ("reserved",)),
]

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# A full stop or question mark, or a line without words; other line ends only wrap.
_SENTENCE_END = re.compile(rb"[.?](?=\s|$)|\n[^0-9A-Za-z\x80-\xff\n]*+(?=\n)")


def _plain(text: bytes) -> bytes:
    """The words of a text in lower case, each between single spaces, with a full stop between sentences."""
    return b" %b " % b" . ".join(b" ".join(s.translate(_PLAIN).split()) for s in _SENTENCE_END.split(text))


def find_sentences(text: bytes | None, known: dict[str, bytes]) -> list[str]:
    """Identifiers of the known sentences in a text, in order; of overlapping ones the first, then the longest.

    ``known`` has their wordings as ``_plain`` gives them.  A wording may stand
    anywhere in a sentence and go over wrapped lines.
    """
    plain, places = _plain(text or b""), []
    for name, wording in known.items():
        at = plain.find(wording)
        while at >= 0:
            places.append((at, -len(wording), name))
            at = plain.find(wording, at + len(wording) - 1)
    found, end = [], 0
    for at, size, name in sorted(places):
        if at >= end:
            found.append(name)
            end = at - size - 1
    return found


def match_rules(found: list[str], rules: list[tuple[str, tuple[str, ...]]] = RULES) -> list[str]:
    """Licences whose sentences occur in order in ``found``, by place, each once."""
    used, licences = set(), []
    for at, name in enumerate(found):
        if at in used:
            continue
        best: tuple[str, list[int]] | None = None
        for licence, sequence in rules:
            if sequence[0] != name:
                continue
            places, next_at = [], at
            for wanted in sequence:
                next_at = next((i for i in range(next_at, len(found)) if found[i] == wanted and i not in used), None)
                if next_at is None:
                    break
                places.append(next_at)
                next_at += 1
            if len(places) < len(sequence):
                continue
            if best is None or (len(places), -places[-1]) > (len(best[1]), -best[1][-1]):
                best = licence, places
        if best:
            used.update(best[1])
            if best[0] not in licences:
                licences.append(best[0])
    return licences


def with_licences(docs: DataFrame, name: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct ``name``: ``sentences``, the identifiers found, and ``licences``.

    Both arrays are empty for null texts and texts without known sentences.
    """

    def make():
        known = {name: _plain(wording.encode()) for name, wording in SENTENCES.items()}

        def describe(value: bytes | None) -> tuple[list[str], list[str]]:
            found = find_sentences(value, known)
            return found, match_rules(found) if found else []

        return describe

    return with_struct(docs, text, name, "sentences array<string>, licences array<string>", make, keep)
