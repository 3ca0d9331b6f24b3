"""Look-ups in the stored model against brute force over the stored vectors."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import sf
from shopsight.plans import marketplace
from shopsight.plans import product_model as pm

ROOT = sf("sf0.001")


def _unit(v):
    return np.array(v, float) / np.linalg.norm(v)


def _nearest(probe, items, k=10):
    """The k items with the greatest rounded cosine, ties by item."""
    return [i for _, i in sorted((-round(float(_unit(probe) @ _unit(v)), 6), i) for i, v in items.items() if np.any(v))][:k]


@pytest.fixture(scope="module")
def model(spark):
    words = {r.word: r.vector for r in pm.train_word_vectors(spark, ROOT).collect()}
    products = {r.product_id: r.vector for r in pm.product_vectors(spark, ROOT).collect()}
    return words, {i: v for i, v in products.items() if np.any(v)}


def test_probes_get_their_exact_neighbours(spark, model, monkeypatch):
    words, products = model
    monkeypatch.setattr(pm, "_train", None)  # what is stored must do
    word, text = sorted(words)[0], " ".join(sorted(words)[1:3])
    found = defaultdict(list)
    for r in pm.probe_neighbours(spark, ROOT, word=word, text=text).orderBy("probe_kind", "rank").collect():
        found[r.probe_kind, r.probe].append(r.neighbor)
        assert (r.product_name is None) == (r.probe_kind == "word")
    first = min(products)
    mean = sum(_unit(words[w]) for w in text.split())
    assert found == {
        ("word", word): _nearest(words[word], {w: v for w, v in words.items() if w != word}),
        ("product", str(first)): [str(i) for i in _nearest(products[first], products)],
        ("text", text): [str(i) for i in _nearest(mean, products)],
    }


def test_an_unknown_product_and_a_text_without_words_have_no_rows(spark, model):
    rows = pm.probe_neighbours(spark, ROOT, word=sorted(model[0])[0], product_id=-5, text=" ").collect()
    assert {r.probe_kind for r in rows} == {"word"}


def test_a_look_up_opens_only_its_own_cells(spark, model):
    words, products, folder = pm._stored_products(spark, ROOT, 1, pm.model_store(spark, ROOT))
    index = pm._stored_index(spark, products.where("exists(vector, x -> x != 0)"), folder, 10)
    probe = products.where(F.col("numeric_id") == min(model[1])).select(F.col("text").alias("probe"), "vector")
    plan = index.search(probe, 5, cells=1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(cell" in plan and "(cell#" in plan.split("PartitionFilters: [isnotnull(cell")[1][:80]


def test_recommendations_follow_from_the_searches(spark, model):
    words, products = model
    rows = pm.cohort_recommendations(spark, ROOT).orderBy("user_id", "rank").collect()
    vectors = {r.search: r.vector for r in pm._cohort_search_vectors(spark, ROOT, pm.DEFAULT_WINDOW, spark.createDataFrame([(w, [float(x) for x in v]) for w, v in words.items()], "word string, vector array<double>"), "test")[1].collect()}
    profiles = defaultdict(lambda: np.zeros(100))
    for r in marketplace.cohort_searches(spark, ROOT).where("search IS NOT NULL").collect():
        if np.any(vectors[r.search]):
            profiles[r.user_id] += _unit(vectors[r.search])
    assert {r.user_id for r in rows} == set(profiles)
    assert Counter(r.user_id for r in rows) == dict.fromkeys(profiles, min(10, len(products)))
    recall = []
    found = defaultdict(list)
    for r in rows:
        distance = np.sqrt(max(0, 2 - 2 * _unit(profiles[r.user_id]) @ _unit(products[r.product_id])))
        assert r.distance == pytest.approx(distance, abs=1e-5)
        found[r.user_id].append(r.distance)
    ids = sorted(products)
    matrix = np.array([_unit(products[i]) for i in ids])
    for user, distances in found.items():
        assert distances == sorted(distances)
        kth = np.sort(np.sqrt(np.maximum(0, 2 - 2 * matrix @ _unit(profiles[user]))))[len(distances) - 1]
        recall.append(np.mean([d <= kth + 1e-6 for d in distances]))
    assert np.mean(recall) >= 0.9
