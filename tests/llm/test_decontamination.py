"""Benchmark passages against brute force and odd rows; all texts and items are made up."""

import random
import re

import pytest

from shopsight.llm import decontamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    """Number of words, numbers of the hit words, ids of the items found."""
    words, hit, ids = words_of(text), set(), set()
    for item, other in items:
        other = words_of(other)
        size = min(10, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if other else ()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add(item)
    return len(words), hit, sorted(str(i) for i in ids if i is not None)


def made_up():
    rng = random.Random(8)
    vocabulary = ["Über", "one", "TWO", "x1", "ñandú", "7", "é", "it", "the", "of", "zed", "Q"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "'", "_ "]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([10, 14, 30, 30, 9, 4, 25])]
    items += [(7, items[2][1]), (2, items[2][1]), (None, items[3][1]), (8, None), (9, " ?! "), (10, "")]
    docs = [None, "", "...", text(8), items[4][1], items[5][1] * 3]
    for _ in range(60):
        words = text(rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            part = rng.choice(items[:7])[1].split(" ")
            at = rng.randint(0, len(part))
            words += " ".join(part[at : at + rng.randint(5, 25)]) + "; " + text(rng.randint(0, 9))
        docs.append(words)
    docs.append(text(60_000) + items[1][1])
    return docs, items


@pytest.fixture(scope="module")
def tables(spark):
    docs, items = made_up()
    rows = [(i, t, "x", None) for i, t in enumerate(docs)] + [(5, docs[5], "x", None)]
    return (
        docs,
        items,
        spark.createDataFrame(rows, "doc_id long, text string, item_ids string, others string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    )


@pytest.mark.parametrize("at_once", [decontamination.WINDOWS_AT_ONCE, 30])
def test_hits_equal_brute_force(tables, at_once):
    texts, items, docs, benchmark = tables
    rows = decontamination.scanned(docs, benchmark, windows_at_once=at_once).collect()
    assert sorted(r.row.doc_id for r in rows) == sorted([*range(len(texts)), 5])
    for r in rows:
        n, hit, ids = brute(texts[r.row.doc_id], items)
        assert (r.n_words, r.n_hit, r.item_ids) == (n, len(hit), ids)
        assert {i for p in r.passages for i in range(p.word, p.word + p.words)} == hit
        assert (r.row.text, r.row.item_ids) == (texts[r.row.doc_id], "x")


def test_passages_or_documents_are_removed(spark):
    item = "What is the capital of the country whose flag has a maple leaf?"
    clean = "Maple leaves turn red, said the capital's mayor."
    docs = spark.createDataFrame([(1, f"Début: {item.upper()} Ottawa."), (2, clean), (3, None), (4, item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    cut = {r.doc_id: r.text for r in decontamination.without_passages(docs, benchmark).collect()}
    assert cut == {1: "Début: ? Ottawa.", 2: clean, 3: None, 4: "?"}
    assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()) == [2, 3]


def test_empty_tables(spark, tables):
    _, _, docs, benchmark = tables
    assert decontamination.scanned(docs.limit(0), benchmark).collect() == []
    assert {r.n_hit for r in decontamination.scanned(docs, benchmark.limit(0)).collect()} == {0}
