"""Corrected search terms against comparing every pair of words."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import sf
from shopsight.config import GROCERY_LINES
from shopsight.functions.text import clean_text
from shopsight.operators.corrections import changes, replacements
from shopsight.plans import marketplace, product_model


def brute(word, known):
    allowed = 0 if len(word) < 4 else 1 if len(word) < 8 else 2
    near = [(n, -known[k], k) for k in known if abs(len(k) - len(word)) <= allowed and 0 < (n := changes(word, k)) <= allowed]
    return min(near)[2] if near else None


def test_changes():
    cases = {("leche", "lehce"): 1, ("leche", "leche"): 0, ("ca", "abc"): 3, ("", "ab"): 2, ("pan", "pin"): 1, ("abcd", "badc"): 2}
    assert {pair: changes(*pair) for pair in cases} == cases


def test_replacements_equal_brute_force_on_made_up_words(spark):
    known = {"leche": 5, "lecha": 5, "lechon": 1, "mantecados": 2, "a" * 30 + "bcdefgh": 1, "pan": 9, "yogurtbebible": 3}
    unknown = ["lehce", "lech", "lecho", "mantecdaso", "amntecadso", "pna", "pann", "a" * 30 + "bcdegfhh", "a" * 28 + "bcdefgh", "yogurtbeible", "xyogurtbebiblex", "zzzzzzzz"]
    found = replacements(
        spark.createDataFrame([(w,) for w in unknown], "word string"), spark.createDataFrame(list(known.items()), "word string, n_texts long")
    )
    assert {r.word: r.right for r in found.collect()} == {w: k for w in unknown if (k := brute(w, known))}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_search_corrections(spark, scale):
    root = sf(scale)
    texts = [set(r.text.split()) for r in product_model.catalog_corpus(spark, root).collect()]
    known = Counter(word for words in texts for word in words)
    rows = marketplace.unified_searches(spark, root).where(F.col("vertical").isin(*GROCERY_LINES) & F.col("search").isNotNull())
    terms = Counter(r.term for r in rows.select(clean_text("search").alias("term")).collect() if r.term)
    expected = set()
    for term, n in terms.items():
        words = term.split()
        if not all(w in known for w in words):
            new = [w if w in known else brute(w, known) for w in words]
            corrected = None if None in new else " ".join(new)
            expected.add((term, n, corrected, sum(set(new) <= words for words in texts) if corrected else 0))
    found = [tuple(r) for r in product_model.search_corrections(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert any(row[3] for row in expected)
