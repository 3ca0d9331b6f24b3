"""Corpus operators against brute force, exact round trips and odd rows; all texts are made up."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsight.llm import exact_dedup, licenses, line_cleaning, mixing, packing, similar_sets, training_order, url_filter
from shopsight.llm.importance import log_ratios, resampled
from shopsight.llm.tokens import word_vocabulary
from shopsight.llm.toxicity import features

SCHEMA = "doc_id long, text string, source string, row string, `key` long, hash string"
PROSE = "One two three four five. Six seven eight nine ten. Eleven twelve thirteen fourteen fifteen. Sixteen seventeen eighteen nineteen twenty more."


def _texts():
    rng = random.Random(5)
    base = [rng.choice("abcdefgh") * rng.randint(1, 4) + str(rng.randint(0, 99)) for _ in range(120)]
    near = [base[:k] + ["new"] + base[k + 1 :] for k in (3, 50, 90)]
    return [None, "", " \n\t", "one", "One", "a b", PROSE, PROSE, PROSE.replace(" ", "\n"), " ".join(base * 40), *(" ".join(x) for x in [base, *near])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "big" if i % 3 else None, None, i, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_line_counts_match_brute_force(docs):
    for r in line_cleaning.judged(docs).collect():
        text = r.row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_failing_lines_go_and_mostly_failing_documents_too(spark):
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, f"{menu}\n{PROSE}"), (2, "\n".join([menu] * 9 + [PROSE])), (3, None)]
    kept = line_cleaning.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in kept] == [(1, PROSE)]


def test_a_stock_phrase_fails_only_short_lines(spark):
    article = f"{PROSE} After that winter she wanted to read more books, and one of them was about JavaScript. {PROSE.lower().replace('e', 'a')}"
    rows = [(1, article), (2, f"{article}\nCopyright 2020 The Shop. All rights reserved.\nPlease enable JavaScript to view this page.")]
    kept = line_cleaning.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in kept) == [(1, article), (2, article)]


def test_sentences_end_in_other_scripts_too(spark):
    lines = ["यह एक वाक्य है।", "এটি একটি বাক্য।", "یہ ایک جملہ ہے۔", "هل هذه جملة؟", "这是一个句子。", "यह एक वाक्य है। यह दूसरा", "这是句子。这是", "यह एक शीर्षक"]
    rows = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    passes = {r.id: r.passes for r in rows.select("id", line_cleaning.line_passes(F.col("line")).alias("passes")).collect()}
    assert passes == {i: i < 7 for i in range(8)}


def test_copies_match_their_digests(docs):
    groups = collections.defaultdict(list)
    for i, t in enumerate(_texts()):
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).hexdigest()].append((-len(t or ""), i))
    want = {(i, min(g)[1], len(g), key) for key, g in groups.items() for _, i in g}
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.marked(docs).collect()} == want
    left = exact_dedup.without_copies(docs.union(docs))
    assert left.columns == docs.columns and left.count() == len(groups)


def test_rules_come_before_the_list(spark):
    urls = ["http://a.net/x", "http://www.b.com/page/?q=1", "https://B.com/page#top", "http://c.com/", None, "b.com/page"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    listed = spark.createDataFrame([("http://b.com/page",), (None,)], "u string")
    found = url_filter.filtered(pages, [url_filter.Rule("net", "/", "block")], listed).collect()
    verdicts = {r.row.url: (r.rule, r.verdict) for r in found}
    assert verdicts == {urls[0]: ("net/", "block"), urls[1]: (None, "block"), urls[2]: (None, "block")} | {u: (None, "allow") for u in urls[3:]}


def test_similar_sets_match_all_pairs(docs):
    sets = {}
    for i, t in enumerate(_texts()):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    links = {a: sum(a != b and bool(s) and 100 * len(s & t) >= 90 * len(s | t) for b, t in sets.items()) for a, s in sets.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_sets.linked_documents(docs).collect()}
    assert found == {i: (len(s), label[i], links[i]) for i, s in sets.items()}


def test_links_are_counted_across_tiles(docs, monkeypatch):
    want = set(similar_sets.linked_documents(docs).collect())
    monkeypatch.setattr(similar_sets, "TILE", 1)
    assert set(similar_sets.linked_documents(docs).collect()) == want
    assert max(r.n_links for r in want) > 2


def test_common_shingles_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(similar_sets, "COLUMNS", 2)
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3, 4, 5, 6], [2, 3, 4, 5, 7], [8])]
    assert similar_sets._common(sets).tolist() == [[6, 4, 0], [4, 5, 0], [0, 0, 1]]


def test_shards_give_every_sequence_back(spark, docs, tmp_path):
    vocabulary = word_vocabulary()
    path = str(tmp_path / "shards")
    places = training_order.write_shards(docs, vocabulary, path, length=64, per_shard=8).collect()
    slots = {r.slot: r.ids for r in training_order.read_sequences(spark, path, length=64, per_shard=8).collect()}
    assert sorted(slots) == list(range(len(slots)))
    tokenizer = Tokenizer.from_str(vocabulary)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.SEPARATOR_ID] for i, t in enumerate(_texts())}
    for r in places:
        at = r.byte_offset % (64 * 2 + 1) // 2
        assert slots[r.slot][at : at + r.length] == ids[r.doc_id][r.start : r.start + r.length]
    assert sum(r.length for r in places) == sum(map(len, ids.values()))


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_permutation_uses_every_slot_once(n):
    assert sorted(training_order.permuted(np.arange(n), n)) == list(range(n))


def test_exponent_meets_the_repetition_limit():
    tokens = {"a": 1000, "b": 100, "c": 10}
    mix = mixing.weights(tokens, mixing.exponent_for(tokens, max_repeats=3))
    assert max(mixing.passes(tokens, mix).values()) == pytest.approx(3)


def test_every_document_stays_in_the_mix(docs):
    rows = mixing.mixed_documents(docs)
    assert rows.columns == docs.columns
    assert {r.doc_id for r in rows.collect()} == set(range(len(_texts())))


def test_notice_is_found_in_spite_of_other_words():
    scan = licenses.Scanner().scan
    assert scan("Some code. Released under the MIT License. The end") == ("MIT", 1.0, 2, 6)
    assert scan(None) == (None, 0.0, None, None)
    assert licenses.increasing([(0, 3), (1, 1), (2, 2), (3, 0)]) == [(1, 1), (2, 2)]


def test_repeated_words_do_not_hide_a_notice():
    notice = "Released under the MIT License."
    scanner = licenses.Scanner()
    assert scanner.scan(f"{notice} See LICENSE for details.") == ("MIT", 1.0, 0, 4)
    assert [places for _, places in scanner.found(f"{notice} {notice}")] == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9]]
    assert len(licenses.aligned(list("abab"), list("abba"))) == 3


@pytest.mark.parametrize("name", sorted(path.stem for path in licenses.TEXTS.glob("*.txt")))
def test_full_license_texts_are_known_by_name(name):
    text = (licenses.TEXTS / f"{name}.txt").read_text(encoding="utf-8")
    found = licenses.Scanner().scan(f"Copyright 2020 The Authors\n\n{text.replace('copyright holder', 'firm')}\nimport os")
    assert found[0] == name and found[1] > 0.95


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("Licensed under the MIT License", "MIT"),
        ("Licensed under the Apache License 2.0", "Apache-2.0"),
        ("Distributed under the terms of the GNU Lesser General Public License, version 3", "LGPL-3.0"),
        ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        (licenses.HEADERS["GPL-2.0"], "GPL-2.0"),
        ("This project uses the MIT license", "MIT"),
        ("License: MIT", "MIT"),
        ("MIT License\n\nimport os", "MIT"),
        ('{"name": "shop", "license": "Apache-2.0"}', "Apache-2.0"),
        ("He came with a license to the MIT and was released under bail", None),
        ("The film was released in 1999 under the direction of an MIT graduate with a license", None),
        ("Courses are available under MIT and Harvard names", None),
        ("He lost his license. MIT said nothing.", None),
    ],
)
def test_short_notices_have_several_wordings(text, name):
    assert licenses.Scanner().scan(text)[0] == name


def test_scattered_notice_words_are_read_about_once():
    """The made-up text holds the words of one notice over and over, too far apart to be one."""

    class Counted(list):
        reads = 0

        def __getitem__(self, at):
            self.reads += 1
            return super().__getitem__(at)

    notice = next(n for n in licenses.Scanner().notices if n.words == ["released", "under", "the", "mit", "license"])
    reads = []
    for size in (500, 1000):
        text = Counted(w for word in notice.words * size for w in [word, *["other"] * 20])
        assert list(licenses.passages(text, notice)) == []
        reads.append(text.reads / len(text))
    assert reads[1] < 1.1 * reads[0] < 3


def test_every_notice_of_a_document_is_reported(spark):
    text = "Code: licensed under the Apache License, Version 2.0. Pictures: licensed under CC BY-NC 4.0."
    rows = licenses.scanned(spark.createDataFrame([(1, text), (2, None), (3, "No notice.")], "doc_id long, text string")).collect()
    found = {r.doc_id: (r.license, r.coverage, [tuple(n) for n in r.notices]) for r in rows}
    both = [("Apache-2.0", 1.0, 1, 7), ("CC-BY-NC-4.0", 1.0, 9, 13)]
    assert found == {1: ("Apache-2.0", 1.0, both), 2: (None, 0.0, []), 3: (None, 0.0, [])}


def test_importance_prefers_the_target(spark):
    rows = [(i, "good words here" if i % 2 else "junk junk junk") for i in range(40)] + [(40, None)]
    docs = spark.createDataFrame(rows, "id long, text string")
    scores = log_ratios(docs, docs.where(F.col("id") % 2 == 1))
    ratio = {r.id: r.log_ratio for r in scores.collect()}
    assert ratio[1] > 0 > ratio[0] and ratio[40] == 0
    assert resampled(scores, 0.5).where("kept").count() == round(41 * 0.5)


def test_disguised_words_count():
    plain, disguised = features("you fool", frozenset(["fool"])), features("you f0ol", frozenset(["fool"]))
    assert plain[0] == 50 and plain[2] == 50 and disguised[6] == 1 and features(None, frozenset())[0] == 0


@pytest.mark.parametrize("job", [line_cleaning.clean_documents, exact_dedup.without_copies, similar_sets.without_similar, mixing.mixed_documents])
def test_empty_tables_stay_empty(docs, job):
    assert job(docs.limit(0)).count() == 0
