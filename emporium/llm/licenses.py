"""License statements in documents, found by MinHash and verified by shingle containment.

Texts are cut into overlapping windows about as long as the templates. A window
and a template that share enough shingles have an equal minimum under one of ``HASHES``
hash functions with a probability above 0.9999; each function is a band of one row.
Every template met that way is compared with the window shingle by shingle. A passage needs
shingles that tell its license from similar ones, and where statements overlap the longest one counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.words import PUNCTUATED, mixed, slices, text_bytes, word_hashes

SHINGLE = 5
# A window holds at most 4 times a template's shingles, so at a containment of 0.8 their
# likeness is at least 0.8 / 4.2, and (1 - 0.8 / 4.2) ** 48 < 0.0001.
HASHES = 48
# Hashes are looked up by their last bits first.
LAST_BITS = np.uint64((1 << 14) - 1)
_SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64))

_GNU = [("GPL-1.0", "", "1", "February 1989"), ("GPL-2.0", "", "2", "June 1991"), ("GPL-3.0", "", "3", "29 June 2007"),
        ("LGPL-2.0", "Library ", "2", "June 1991"), ("LGPL-2.1", "Lesser ", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser ", "3", "29 June 2007"), ("AGPL-3.0", "Affero ", "3", "19 November 2007")]
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: {}Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. {}Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization. """
_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission"""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""


def _families() -> list[tuple[str, str]]:
    """Statements that differ by version or variant, and the clauses that tell variants apart."""
    found = []
    for name, kind, version, date in _GNU:
        gnu = f"GNU {kind}General Public License"
        found += [(name, f"{gnu} Version {version}, {date}"),
                  (name, f"under the terms of the {gnu} version {version} as published by the Free Software Foundation")]
        if name not in ("GPL-2.0", "GPL-3.0"):
            found.append((name, f"licensed under the {gnu}, version {version}"))
        if name != "GPL-3.0":
            found.append((name, f"""you can redistribute it and/or modify it under the terms of the {gnu} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version"""))
    for short, long in _CREATIVE_COMMONS.items():
        for version, area in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            name = f"CC-{short}-{version}"
            found.append((name, f"creativecommons.org/licenses/{short.lower()}/{version}"))
            if name not in ("CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0"):
                found += [(name, f"Licensed under CC {short} {version}"),
                          (name, f"licensed under a Creative Commons {long} {version} {area} License")]
        found.append((f"CC-{short}-4.0", f"Creative Commons {long} 4.0 International Public License"))
    for marks in (("",) * 4, ("1. ", "2. ", "3. ", "4. ")):
        terms = _BSD.format(*marks)
        found += [("BSD-2-Clause", terms + "THIS SOFTWARE IS PROVIDED"), ("BSD-3-Clause", terms + marks[2] + _NAMES),
                  ("BSD-4-Clause", terms + marks[2] + _ADVERTISING + marks[3] + _NAMES)]
    for version in ("1.1", "1.2", "1.3"):
        found.append((f"GFDL-{version}", f"under the terms of the GNU Free Documentation License, Version {version}"))
    for version in ("1.0", "2.0"):
        found += [(f"EPL-{version}", f"under the terms of the Eclipse Public License {v}{version}") for v in ("", "v", "v. ")]
    for name, title in (("ISC", "ISC"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"),
                        ("Zlib", "zlib"), ("Artistic-2.0", "Artistic 2.0"), ("BSL-1.0", "Boost Software")):
        found += [(name, f"{verb} under the {title} License") for verb in ("Licensed", "Released")]
    return found


# Usual statements of public licenses: (SPDX name, text). "BSD" is one whose further clauses are missing.
STATEMENTS = [
    *_families(),
    ("0BSD", _ISC + ". THE SOFTWARE IS PROVIDED"),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies"),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Artistic-2.0", "The Artistic License 2.0 Copyright (c) 2000-2006, The Perl Foundation"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license"""),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("MIT", _MIT + """, subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software"""),
    ("MIT-0", _MIT + ". THE SOFTWARE IS PROVIDED"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("OFL-1.1", "licensed under the SIL Open Font License, Version 1.1"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", """Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met"""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", """you can redistribute it and/or modify it under the terms of the GNU General Public License as
published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"""),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction"""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


@dataclass
class Template:
    license: str
    shingles: np.ndarray  # distinct and sorted
    length: int  # with repeated ones
    step: int  # windows of two steps start at every step
    telling: list[np.ndarray]  # for each similar template of another license, the shingles that it lacks


def _shingles(words: np.ndarray) -> np.ndarray:
    runs = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(runs)]
    return mixed(runs)


def _templates(statements: list[tuple[str, str]]) -> list[Template]:
    words, starts, _ = word_hashes(pa.array([text for _, text in statements], pa.string()), between=PUNCTUATED)
    found = []
    for (name, text), start, stop in zip(statements, starts, starts[1:]):
        shingles = np.unique(_shingles(words[start:stop]))
        if not len(shingles):
            raise ValueError(f"a template needs {SHINGLE} words: {text!r}")
        # The next power of two, so a copy of the template always lies within two steps.
        length = int(stop - start) - SHINGLE + 1
        found.append(Template(name, shingles, length, 1 << (length - 1).bit_length(), []))
    held = [frozenset(template.shingles.tolist()) for template in found]
    for one, shingles in zip(found, held):
        for other, others in zip(found, held):
            if one.license != other.license and len(shingles) / 2 <= len(shingles & others) < len(shingles):
                one.telling.append(np.array(sorted(shingles - others), np.uint64))
    return found


class Match(NamedTuple):
    row: int
    license: str
    first: int  # its first and last shingle
    last: int
    share: float
    shared: int  # how many shingles it has in common with the template


class Scanner:
    """Templates by the minima of their shingles' hashes."""

    def __init__(self, statements: list[tuple[str, str]]) -> None:
        self.templates = _templates(statements)
        self.minima = np.array([[mixed(t.shingles ^ seed).min() for seed in _SEEDS] for t in self.templates])
        # For each step and hash function, the last bits of its templates' minima.
        self.endings = {step: np.zeros((HASHES, int(LAST_BITS) + 1), bool) for step in {template.step for template in self.templates}}
        for template, minima in zip(self.templates, self.minima):
            self.endings[template.step][np.arange(HASHES), minima & LAST_BITS] = True

    def met(self, shingles: np.ndarray, least: float) -> list[tuple[int, int]]:
        """Templates, by number, and the steps where windows begin that share a minimum with them.

        Templates so short that a passage must hold all their shingles are met by one of these instead.
        """
        met: set[tuple[int, int]] = set()
        short = {i: t for i, t in enumerate(self.templates) if len(t.shingles) - 1 < least * len(t.shingles)}
        ending = np.zeros(int(LAST_BITS) + 1, bool)
        ending[[int(t.shingles[0] & LAST_BITS) for t in short.values()]] = True
        likely = np.flatnonzero(ending[shingles & LAST_BITS])
        for number, template in short.items() if len(likely) else ():
            for place in likely[shingles[likely] == template.shingles[0]].tolist():
                at = place // template.step
                met.update({(number, at), (number, max(0, at - 1))})
        steps = sorted({t.step for i, t in enumerate(self.templates) if i not in short})
        for k, seed in enumerate(_SEEDS):
            low, size = mixed(shingles ^ seed), 1
            for step in steps:
                while size < step:
                    low, size = np.minimum(low[::2], np.append(low[1::2], low[-1:])[:(len(low) + 1) // 2]), 2 * size
                window = np.minimum(low, np.append(low[1:], low[-1]))
                likely = np.flatnonzero(self.endings[step][k][window & LAST_BITS])
                for number, template in enumerate(self.templates) if len(likely) else ():
                    if template.step == step and number not in short:
                        met.update((number, at) for at in likely[window[likely] == self.minima[number, k]].tolist())
        return sorted(met)

    def matches(self, words: np.ndarray, starts: np.ndarray, least: float) -> list[Match]:
        """Statements in texts whose words lie in a row, text ``i`` from ``starts[i]`` on."""
        shingles, found = _shingles(words), []
        for number, at in self.met(shingles, least) if len(shingles) else []:
            template = self.templates[number]
            start, stop = at * template.step, min((at + 2) * template.step, len(shingles))
            rows = np.searchsorted(starts, [start, stop - 1], side="right") - 1
            for row in range(rows[0], rows[1] + 1):
                begin = max(start, int(starts[row]))
                part = shingles[begin:max(begin, min(stop, int(starts[row + 1]) - SHINGLE + 1))]
                for first, last, shared in _passages(part, template, least):
                    share = shared / len(template.shingles)
                    found.append(Match(row, template.license, begin + first, begin + last, share, shared))
        return _longest(_joined(found))


def _passages(part: np.ndarray, template: Template, least: float) -> Iterator[tuple[int, int, int]]:
    """First and last shingle of each passage that holds enough of a template, and how many it holds."""
    places, size = np.flatnonzero(np.isin(part, template.shingles)), len(template.shingles)
    while len(np.unique(part[places])) >= least * size:
        # A passage is at most a quarter and one changed word longer than the template.
        stops = np.searchsorted(places, places + template.length + template.length // 4 + SHINGLE)
        held = [len(np.unique(part[places[i:stop]])) for i, stop in enumerate(stops)]
        # Of those that hold the most, the last one starts where the statement does.
        best = len(held) - 1 - int(np.argmax(held[::-1]))
        if held[best] < least * size:
            return
        inside = places[best:stops[best]]
        if all(np.isin(own, part[inside]).any() for own in template.telling):
            yield int(inside[0]), int(inside[-1]), held[best]
        places = np.delete(places, np.s_[best:stops[best]])


def _joined(found: list[Match]) -> list[Match]:
    """One match for those of a license that overlap in a text, with the highest containment."""
    joined: list[Match] = []
    for match in sorted(found):
        if joined and joined[-1][:2] == match[:2] and match.first <= joined[-1].last:
            last = joined.pop()
            match = Match(*last[:3], max(last.last, match.last), max(last.share, match.share), max(last.shared, match.shared))
        joined.append(match)
    return joined


def _longest(found: list[Match]) -> list[Match]:
    """Of matches that overlap in a text, the one with the most shingles in common with its template."""
    kept: dict[int, list[Match]] = {}
    for match in sorted(found, key=lambda m: (-m.shared, -m.share, m)):
        others = kept.setdefault(match.row, [])
        if all(match.last < other.first or other.last < match.first for other in others):
            others.append(match)
    return sorted(match for matches in kept.values() for match in matches)


def scan(docs: DataFrame, statements: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """License statements in each row of ``docs`` (doc_id, text), one row per statement found.

    Returns ``doc_id``, ``license``, ``containment`` (share of the template's 5-word shingles
    that the passage holds, at least ``least``), and ``start`` and ``length`` of the passage in characters.
    Case and ASCII punctuation don't count. Null, empty and unlicensed texts give no rows;
    repeated rows are scanned each, and other columns are ignored. ``statements`` are
    (license, text) pairs of five words or more, sent to every task.
    """
    statements = STATEMENTS if statements is None else statements

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(statements)
        for batch in batches:
            for part in slices(batch):
                words, starts, first = word_hashes(part.column("text"), between=PUNCTUATED)
                data, begins = text_bytes(part.column("text"))
                ids, rows = part.column("doc_id"), []
                for row, name, a, b, share, _ in scanner.matches(words, starts, least):
                    begin, end = first[a], first[b + SHINGLE - 1]
                    while end < begins[row + 1] and not PUNCTUATED[data[end]]:
                        end += 1
                    before = data[begins[row]:begin].tobytes().decode()
                    rows.append((ids[row].as_py(), name, share, len(before), len(data[begin:end].tobytes().decode())))
                columns = list(zip(*rows)) or [()] * 5
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                                 ["doc_id", "license", "containment", "start", "length"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(scanned, "doc_id long, license string, containment double, start long, length long")
