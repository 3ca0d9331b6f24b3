"""License scans by patience alignment of texts with license notices.

A passage is a stretch of a text that holds enough of a notice's words in the notice's order, cut as
short as it can be, so repeated notices are found one by one. Passages are aligned: words that occur once
in the passage and once in the notice are anchors, the longest run of anchors that is increasing in both
is kept, and the gaps between them are aligned in the same way. A gap without anchors gets a longest
common subsequence. The share of the notice's words that end up aligned is its coverage.

Naming a license in full counts as a notice ("uses the MIT License"), and so does a field ("license: MIT").
A bare "MIT" does not, as it also names a university.

Whole texts are read, one at a time, without a shuffle. All notices of a text are reported, and the best
of them: the one with the highest coverage, of equally covered ones the longer one, then the first by
name. Defined results: null, empty and unlicensed texts have no notices, a null license and coverage 0;
repeated rows are scanned one by one; an empty table stays empty; other columns are left out.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from shopsight.sources.tables import input_path

#: What licenses are called, by SPDX identifier.
NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "GNU Affero General Public License v3", "AGPL version 3", "AGPL v3", "AGPLv3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "BSD-3-Clause"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GNU General Public License v2", "GPL version 2", "GPL v2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GNU General Public License v3", "GPL version 3", "GPL v3", "GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPL version 2.1", "LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "LGPL version 3", "LGPL v3", "LGPLv3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
}
VERBS = ("This work is licensed", "Licensed", "Released", "Distributed", "Available", "Published", "Provided")
GNU_HEADER = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
#: Headers of source files.
HEADERS = {
    "AGPL-3.0": GNU_HEADER.format("program", "Affero ", "3"),
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "GPL-2.0": GNU_HEADER.format("program", "", "2"),
    "GPL-3.0": GNU_HEADER.format("program", "", "3"),
    "LGPL-2.1": GNU_HEADER.format("library", "Lesser ", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("library", "Lesser ", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: Full texts by SPDX identifier, without the parts that copies often lack or change.
TEXTS = Path(__file__).parent / "license_texts"
MIN_COVERAGE = 0.9
#: A passage may hold as many other words as the notice has. Notices under so many words must be there in
#: full, version number included, with one other word for every five.
SHORT, WORDS_PER_OTHER = 20, 5
#: A field that names the license, as in a package description, is a word of its own.
FIELD = re.compile(r"""\blicen[cs]e["']?\s*[:=]""")
WORD = re.compile(r"license:|[^\W_]+(?:[.-][^\W_]+)*")


class Notice(NamedTuple):
    license: str
    words: list[str]
    counts: Counter[str]
    #: Fewest aligned words, and most words of a passage.
    needed: int
    longest: int


def words_of(text: str | None) -> list[str]:
    return WORD.findall(FIELD.sub(" license: ", (text or "").lower()))


def customary_notices() -> dict[str, list[str]]:
    """Short notices in several wordings, file headers and full texts, by SPDX identifier."""
    notices = defaultdict(list)
    for name, called in NAMES.items():
        notices[name] += [f"{verb} under {words}" for verb in VERBS for words in called]
        notices[name] += [f"SPDX-License-Identifier: {name}", f"License: {name}", f"Licensed under {name}"]
        for words in called:
            notices[name] += [words.removeprefix("the ")] if "License" in words else [f"{words} License", f"License: {words}"]
    for name, header in HEADERS.items():
        notices[name].append(header)
    for path in TEXTS.glob("*.txt"):
        notices[path.stem].append(path.read_text(encoding="utf-8"))
    return dict(notices)


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of pairs, sorted by their first number, whose second numbers increase."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        tails[at : at + 1] = [b]
        ends[at : at + 1] = [k]
        before.append(ends[at - 1] if at else -1)
    found, k = [], ends[-1] if ends else -1
    while k >= 0:
        found.append(pairs[k])
        k = before[k]
    return found[::-1]


def unmatched(text: Iterable[str], notice: list[str]) -> Iterator[int]:
    """After each word of the text, the notice's words as bits.

    Among the lowest j bits, those that are 0 count the longest common subsequence of the text so far
    with the notice's first j words.
    """
    places: dict[str, int] = defaultdict(int)
    for j, word in enumerate(notice):
        places[word] |= 1 << j
    bits = every = (1 << len(notice)) - 1
    for word in text:
        if hits := bits & places.get(word, 0):
            bits = (bits + hits | bits - hits) & every
        yield bits


def common(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence in both lists."""
    rows = [(1 << len(notice)) - 1, *unmatched(text, notice)]
    found, i, j = [], len(text), len(notice)
    while i and j:
        low = (1 << j) - 1
        if (rows[i] & low).bit_count() == (rows[i - 1] & low).bit_count():
            i -= 1
        elif text[i - 1] == notice[j - 1]:
            i, j = i - 1, j - 1
            found.append((i, j))
        else:
            j -= 1
    return found[::-1]


def aligned(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Places of the words that patience alignment matches in both lists."""
    found = []
    todo = [(0, len(text), 0, len(notice))]
    while todo:
        a, b, c, d = todo.pop()
        ours, theirs = Counter(text[a:b]), Counter(notice[c:d])
        place = {w: j for j, w in enumerate(notice[c:d], c) if theirs[w] == 1}
        anchors = increasing([(i, place[w]) for i, w in enumerate(text[a:b], a) if ours[w] == 1 and w in place])
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
        else:
            found += [(a + i, c + j) for i, j in common(text[a:b], notice[c:d])]
    return sorted(found)


def reached(text: Iterable[str], notice: list[str], enough: int) -> tuple[int, int]:
    """Length of the longest common subsequence, up to ``enough``, and how many words of the text it takes."""
    most = at = 0
    for k, bits in enumerate(unmatched(text, notice), 1):
        if (n := len(notice) - bits.bit_count()) > most:
            most, at = n, k
            if most >= enough:
                break
    return most, at


def passages(text: list[str], notice: Notice) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches that hold the notice, from left to right and without overlap.

    Words that lie too far apart are passed over at once: a stretch that ends later also starts later.
    """
    words, back, start = notice.words, notice.words[::-1], 0

    def ahead(first: int, end: int = len(text)) -> Iterator[str]:
        return map(text.__getitem__, range(first, min(end, len(text))))

    def behind(end: int, first: int) -> Iterator[str]:
        return map(text.__getitem__, range(end - 1, max(start, first) - 1, -1))

    while True:
        most, n = reached(ahead(start), words, notice.needed)
        if most < notice.needed:
            return
        end = start + n
        most, n = reached(behind(end, end - notice.longest), back, notice.needed)
        if most < notice.needed:
            start = end + 1 - notice.longest
            continue
        first = end - n
        end = first + reached(ahead(first, first + notice.longest), words, len(words))[1]
        yield end - reached(behind(end, end - notice.longest), back, len(words))[1], end
        start = end


class Scanner:
    """Finds notices, given as wordings by license; the customary ones by default."""

    def __init__(self, notices: dict[str, list[str]] | None = None):
        self.notices = [self._notice(name, words_of(text)) for name, texts in sorted((notices or customary_notices()).items()) for text in texts]
        used = Counter(w for notice in self.notices for w in notice.counts)
        #: Notices by their rarest words; a text with none of a notice's lacks too many of its words.
        self.by_word: dict[str, list[int]] = defaultdict(list)
        for k, notice in enumerate(self.notices):
            spare = len(notice.words) - notice.needed
            for word in sorted(notice.counts, key=lambda w: (used[w], -len(w), w)):
                self.by_word[word].append(k)
                spare -= notice.counts[word]
                if spare < 0:
                    break

    @staticmethod
    def _notice(name: str, words: list[str]) -> Notice:
        size = len(words)
        if size < SHORT:
            return Notice(name, words, Counter(words), size, size + size // WORDS_PER_OTHER)
        return Notice(name, words, Counter(words), math.ceil(round(MIN_COVERAGE * size, 6)), 2 * size)

    def found(self, text: str | None) -> list[tuple[Notice, list[int]]]:
        """All notices in a text, in its order, each with the places of its aligned words.

        One whose words nearly all belong to larger ones is a part or a lesser match of them and left out.
        """
        words = words_of(text)
        there = set(words)
        result = []
        for k in sorted({k for word in there & self.by_word.keys() for k in self.by_word[word]}):
            notice = self.notices[k]
            if sum(n for word, n in notice.counts.items() if word in there) < notice.needed:
                continue
            for a, b in passages(words, notice):
                places = [a + i for i, _ in aligned(words[a:b], notice.words)]
                if len(places) >= notice.needed:
                    result.append((notice, places))
        taken: set[int] = set()
        kept = []
        for notice, places in sorted(result, key=lambda x: (-len(x[1]), len(x[0].words), x[0].license, x[1])):
            if len(taken.intersection(places)) < MIN_COVERAGE * len(places):
                kept.append((notice, places))
                taken.update(places)
        return sorted(kept, key=lambda x: (x[1], x[0].license))

    def scan(self, text: str | None) -> tuple[str | None, float, int | None, int | None]:
        """Best notice of a text, its coverage, and the first and last word that it covers."""
        return best(self.found(text))


def summary(notice: Notice, places: list[int]) -> tuple[str, float, int, int]:
    """License, coverage, and the first and last word that it covers."""
    return notice.license, len(places) / len(notice.words), places[0], places[-1]


def best(found: list[tuple[Notice, list[int]]]) -> tuple[str | None, float, int | None, int | None]:
    if not found:
        return None, 0.0, None, None
    return summary(*min(found, key=lambda x: (-len(x[1]) / len(x[0].words), -len(x[1]), x[0].license, x[1])))


def scanned(docs: DataFrame, notices: dict[str, list[str]] | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id with its best notice and, in ``notices``, all of them in the text's order.

    A notice has ``license``, ``coverage``, ``first_word`` and ``last_word``.
    """
    scanner = Scanner(notices)
    notice = T.StructType().add("license", "string").add("coverage", "double").add("first_word", "long").add("last_word", "long")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scanner.found(t) for t in batch["text"].to_pylist()]
            chosen = [best(some) for some in found]
            columns = [pa.array([x[k] for x in chosen], to_arrow_type(field.dataType)) for k, field in enumerate(notice.fields)]
            every = pa.array([[dict(zip(notice.names, summary(*x))) for x in some] for some in found], to_arrow_type(T.ArrayType(notice)))
            yield pa.RecordBatch.from_arrays([batch["id"], *columns, every], ["id", *notice.names, "notices"])

    schema = T.StructType([T.StructField("id", docs.schema[id].dataType), *notice.fields]).add("notices", T.ArrayType(notice))
    return docs.select(docs[id].alias("id"), docs[text].alias("text")).mapInArrow(find, schema).withColumnRenamed("id", id)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents of the corpus."""
    return scanned(spark.read.parquet(input_path(root, "documents")))
