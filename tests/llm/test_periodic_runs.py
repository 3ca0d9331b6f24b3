"""Runs against brute force and odd rows; all texts are made up."""

import random
import re

import pytest

from shopsight.llm import periodic_runs


def brute_runs(words):
    """All runs, straight from their definition."""
    runs = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            part = words[start:end]
            smaller = any(all(a == b for a, b in zip(part, part[p:])) for p in range(1, q))
            if end - start >= max(6, 4 * q) and not smaller:
                runs.append((start, end - start, q))
            start = end - q + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_texts():
    rng = random.Random(3)
    words = ["ab", "Ab", "ñ", "x-y", "1", "...", "long" * 9, "a"]
    texts = []
    for case in range(150):
        parts = [rng.choice(words[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            period = [rng.choice(words[: rng.randint(1, 8)]) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 12, 16, 17, 31, 33, 40]))]
            n = int(len(period) * rng.choice([3.9, 4, 4.3, 6])) + 1
            parts += (period * 7)[:n] + [rng.choice(words) for _ in range(rng.randint(0, 5))]
        texts.append("".join(w + rng.choice([" ", "\n", "\t ", "  "]) for w in parts)[: None if case % 2 else -1])
    return texts


@pytest.fixture(scope="module")
def found(spark):
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", *looping_texts(), "na " * 300_000, "a a " * 6]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(4, texts[4], "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, row string").repartition(3)
    return texts, periodic_runs.with_runs(docs).collect()


def test_runs_and_collapsed_texts_equal_brute_force(found):
    texts, rows = found
    assert sorted(r.row.doc_id for r in rows) == sorted([*range(len(texts)), 4])
    n_runs = 0
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.row.doc_id] or "")
        expected = [(0, 300_000, 1)] if len(words) == 300_000 else brute_runs(words)
        assert [tuple(x) for x in r.runs] == expected
        assert r.collapsed == collapsed(words, expected)
        assert r.row.runs == "x" and r.row.row is None
        n_runs += len(expected)
    assert n_runs > 150


def test_long_periods_are_found_and_need_four_repeats():
    rng = random.Random(4)
    for period in (100, 257, 1024, 3000):
        part = [rng.getrandbits(60) for _ in range(period)]
        around = [rng.getrandbits(60) for _ in range(500)]
        for n, expected in ((4 * period - 1, []), (4 * period, [(500, 4 * period, period)]), (4 * period + 7, [(500, 4 * period + 7, period)])):
            x = periodic_runs.np.array(around + (part * 5)[:n] + around, "uint64")
            assert periodic_runs.find_runs(x) == expected


def test_digests_of_texts_without_runs_and_of_no_texts(spark):
    docs = spark.createDataFrame([(1, "b  a\n"), (2, None)], "doc_id long, text string")
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    rows = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert tuple(rows[2]) == (2, 0, None, None, None, None, empty, empty)
    assert rows[1].runs_sha256 == empty != rows[1].collapsed_sha256
    assert periodic_runs.run_digests(docs.limit(0)).collect() == []


def test_the_longest_run_is_reported_and_ties_go_to_the_first(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 8 + "d " * 7)], "doc_id long, text string")
    r = periodic_runs.run_digests(docs).first()
    assert tuple(r)[1:6] == (3, 0, 8, 2, 4000)
