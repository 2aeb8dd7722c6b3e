"""Search of documents for license notices.

Overlapping windows of word shingles are reduced to MinHash values, a band of which must
agree with a window of a template to retrieve it. Equal windows always agree, and windows
with a Jaccard similarity of 0.8 agree in one of the bands with a probability of over 99 %.
The retrieved template's shingles are then looked up in the text itself. Notices of one family
differ in a word or two, so the license and its version are read from the text that was found.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfprice.llm.texts import Texts, mix, shingles, texts

BANDS, ROWS = 5, 2
SHINGLE_WORDS = 5
LONGEST_WINDOW = 16
CONTAINED_PERCENT = 80
TITLE_WORDS = 60

_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as "
               "published by the Free Software Foundation, either version")
#: Names that follow "licensed under" and the like.
_TITLES = [
    ("MIT", "the MIT License"), ("ISC", "the ISC License"), ("BSD", "the BSD License"), ("BSD", "a BSD-style license"),
    ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD-2-Clause", "the 2-Clause BSD License"), ("BSD-3-Clause", "the 3-Clause BSD License"),
    ("Apache", "the Apache License"), ("MPL", "the Mozilla Public License"), ("EPL", "the Eclipse Public License"),
    ("BSL-1.0", "the Boost Software License"), ("GFDL", "the GNU Free Documentation License"),
    ("GPL", "the GNU General Public License"), ("LGPL", "the GNU Lesser General Public License"),
    ("LGPL", "the GNU Library General Public License"), ("AGPL", "the GNU Affero General Public License"),
    ("CC0-1.0", "CC0 1.0 Universal"), ("CC0-1.0", "the CC0 1.0"), ("CC0-1.0", "a Creative Commons CC0"),
    ("CC", "a Creative Commons Attribution"), ("CC", "the Creative Commons Attribution"),
    ("CC", "Creative Commons Attribution"),
    *[("CC", f"{the}CC BY{rest}") for the in ("", "the ", "a ")
      for rest in ("-SA", "-NC", "-ND", " 1.0", " 2.0", " 2.5", " 3.0", " 4.0")],
]

#: Notices and headers under which works are commonly published.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("GFDL", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
             "Documentation License"),
    *[(name, _GNU_HEADER.format(f"GNU {kind}General Public License"))
      for name, kind in (("GPL", ""), ("LGPL", "Lesser "), ("LGPL", "Library "), ("AGPL", "Affero "))],
    *[(name, f"{lead} under {title}") for name, title in _TITLES
      for lead in ("licensed", "released", "distributed", "available", "published")],
    *[(name, f"under the terms of {title}") for name, title in _TITLES],
]

_NUMBER = r"(?:version |v )?v?(\d)(?: (\d))?\b"
_GNU = re.compile(r"(?:version (\d)(?: (\d))? of the )?gnu (lesser |library |affero |)"
                  r"(general public|free documentation) license(?:(?: (?!version|gnu)\w+){0,9}? (?:version |v ?)(\d)(?: (\d))?\b| " + _NUMBER + ")?")
_CC = re.compile(r"(?:cc|creative commons) (?:by|attribution)( nc| non ?commercial)?( sa| share ?alike)?"
                 r"( nd| no ?deriv\w*)?( sa| share ?alike)?(?: license)?(?: " + _NUMBER + ")?")
_VERSIONED = {name: re.compile(title + " license(?: " + _NUMBER + ")?") for name, title in
              (("Apache", "apache"), ("MPL", "mozilla public"), ("EPL", "eclipse public"))}
_SPDX = re.compile(rb"SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)")


def full_texts() -> list[tuple[str, str]]:
    """Names and whole texts of common licenses."""
    files = (resources.files(__package__) / "licenses").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))


def named(template: str, text: str) -> str:
    """The license that `text` (lower case, without punctuation) names; the template's if it names none."""
    family = template.split("-")[0]
    if family in ("GPL", "LGPL", "AGPL", "GFDL") and (found := _GNU.search(text)):
        major, minor, kind, what, *rest = found.groups()
        name = "GFDL" if what[0] == "f" else {"": "", "a": "A"}.get(kind[:1], "L") + "GPL"
        numbers = next((x for x in ((major, minor), rest[:2], rest[2:]) if x[0]), None)
    elif family == "CC" and (found := _CC.search(text)):
        nc, sa, nd, late_sa, *numbers = found.groups()
        name = "CC-BY" + "-NC" * bool(nc) + "-SA" * bool(sa or late_sa) + "-ND" * bool(nd)
    elif family in _VERSIONED and (found := _VERSIONED[family].search(text)):
        name, numbers = family, found.groups()
    elif template == "BSD" and "redistribution and use in source" in text:
        return ("BSD-4-Clause" if "all advertising materials" in text
                else "BSD-3-Clause" if "endorse or promote" in text
                else "BSD-2-Clause" if "in binary form must reproduce" in text else "BSD")
    else:
        return template
    return f"{name}-{numbers[0]}.{numbers[1] or 0}" if numbers and numbers[0] else name

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def _bands(runs: np.ndarray, longest: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(window length, band, value of the window at each start) for windows of 1, 2, 4 ... shingles."""
    for band in range(BANDS):
        least = [mix(runs, 10 + band * ROWS + row) for row in range(ROWS)]
        size = 1
        while size <= longest and len(least[0]):
            value = least[0].copy()
            for other in least[1:]:
                value = value * np.uint64(0x9E3779B97F4A7C15) + other
            yield size, band, value ^ (value >> np.uint64(32))
            least = [np.minimum(m[:-size], m[size:]) for m in least]
            size *= 2


class Templates:
    """The windows of license templates, by window length and band."""

    def __init__(self, notices: Sequence[tuple[str, str]]):
        self.notices = []
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for part in texts([pa.RecordBatch.from_pydict({"text": [text for _, text in notices]})], limit=1):
            plain = Texts(part.rows, _PLAIN[part.data], part.offsets)
            starts, ends, _ = plain.words()
            runs = shingles(plain.hashes(starts, ends, lower=True), SHINGLE_WORDS)
            number = len(self.notices)
            self.notices.append(np.unique(runs))
            longest = min(LONGEST_WINDOW, 1 << max(0, len(runs).bit_length() - 1))
            # A long text has so many windows that some of them suffice to retrieve it.
            apart = LONGEST_WINDOW if len(runs) > 16 * LONGEST_WINDOW else 1
            for size, band, value in _bands(runs, longest):
                if size == longest:
                    found.setdefault((size, band), []).extend(
                        (v, number, at * apart) for at, v in enumerate(value[::apart].tolist()))
        self.names = [name for name, _ in notices]
        self.tables = {}
        for key, windows in found.items():
            values, numbers, places = zip(*sorted(set(windows)))
            values = np.array(values, np.uint64)
            seen = np.zeros(1 << 18, bool)
            seen[(values & np.uint64(0x3FFFF)).astype(np.int64)] = True
            self.tables[key] = values, list(zip(numbers, places)), seen
        self.longest = max((size for size, _ in found), default=0)

    def search(self, part: Texts) -> Iterator[tuple[int, str, int, float]]:
        """(text number, license, first word, share of the notice's shingles found) of the best match of each."""
        plain = Texts(part.rows, _PLAIN[part.data], part.offsets)
        starts, ends, first = plain.words()
        runs = shingles(plain.hashes(starts, ends, lower=True), SHINGLE_WORDS)
        candidates = set()
        for size, band, value in _bands(runs, self.longest):
            if (size, band) in self.tables:
                values, windows, seen = self.tables[size, band]
                likely = np.flatnonzero(seen[(value & np.uint64(0x3FFFF)).astype(np.int64)])
                left, right = (np.searchsorted(values, value[likely], side=side) for side in ("left", "right"))
                for at, a, b in zip(likely[right > left].tolist(), left[right > left], right[right > left]):
                    text = int(np.searchsorted(first, at, side="right")) - 1
                    candidates.update((text, number, max(int(first[text]), at - place))
                                      for number, place in windows[a:b])
        matches, tried = set(), (-1, -1, 0)
        for text, number, at in sorted(candidates):
            notice = self.notices[number]
            if (text, number) == tried[:2] and at - tried[2] < min(len(notice) // 16, 2 * LONGEST_WINDOW):
                continue  # windows of one copy, which the last range held too
            tried = text, number, at
            slack = min(len(notice) // 4, 4 * LONGEST_WINDOW)
            left = max(int(first[text]), at - slack)
            right = min(int(first[text + 1]) - SHINGLE_WORDS + 1, at + len(notice) * 5 // 4 + slack + 1)
            places = left + np.flatnonzero(np.isin(runs[left:right], notice)) if right > left else []
            share = len(np.unique(runs[places])) / len(notice) if len(places) else 0
            if 100 * share >= CONTAINED_PERCENT:
                # Whole licenses come first, as they quote their own notice.
                matches.add((text, len(notice) <= TITLE_WORDS, -share, -len(notice), int(places[0]),
                             int(places[-1]) + SHINGLE_WORDS, number))
        best: dict[tuple[int, str], tuple[float, int]] = {}
        taken: dict[int, list[tuple[int, int]]] = {}
        for text, _, share, size, begin, end, number in sorted(matches):
            if any(begin < b and a < end for a, b in taken.setdefault(text, [])):
                continue  # a better template fits these words
            taken[text].append((begin, end))
            length = 250 if self.names[number] == "BSD" else min(SHINGLE_WORDS + 10 - size, TITLE_WORDS)
            # Where a long text has another title than its template, the match begins within the title.
            title = max(int(first[text]), begin - SHINGLE_WORDS) if -size > TITLE_WORDS else begin
            last = min(title + length, int(first[text + 1])) - 1
            words = plain.data[starts[title] : ends[last]].tobytes().decode("utf-8", "replace").lower()
            key = text, named(self.names[number], " ".join(words.split()))
            best[key] = max(best.get(key, (0, 0)), (-share, int(first[text]) - begin))
        for found in _SPDX.finditer(part.data.tobytes()):
            text = int(np.searchsorted(part.offsets, found.start(), side="right")) - 1
            at = int(np.searchsorted(starts, found.start())) - int(first[text])
            line = part.data[found.start(1) : min(found.end(1), part.offsets[text + 1])].tobytes().decode()
            for name in re.split(r" (?:OR|AND) ", re.sub(r"[()]| WITH \S+", "", line)):
                if name.strip():
                    key = text, re.sub(r"(-only|-or-later|\+)$", "", name.split()[0])
                    best[key] = max(best.get(key, (0, 0)), (1.0, -at))
        for (text, name), (share, at) in sorted(best.items()):
            yield text, name, -at, share


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Find license notices in whole texts: doc_id, license, first_word and contained.

    `notices` are pairs of a license's name and a text of at least five words, NOTICES and
    full_texts() if not given; shorter ones can't be found. The name has the version that the text
    itself gives, and none if it gives none. SPDX-License-Identifier lines count as notices of the
    licenses they list, "only" and "or later" left out.

    A document has a row for each license of which a notice stands in it with at least 80 % of its
    five-word shingles, case and punctuation aside: the best match, the first among equals. Null
    and empty texts have none.
    """
    templates = Templates(NOTICES + full_texts() if notices is None else notices)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts(batches):
            ids = part.rows.column("doc_id").to_pylist()
            rows = [(ids[text], *rest) for text, *rest in templates.search(part)]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = {"doc_id": pa.int64(), "license": pa.string(), "first_word": pa.int64(), "contained": pa.float64()}
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, first_word long, contained double")
