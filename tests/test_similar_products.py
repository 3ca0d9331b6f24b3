"""Answers for given words, products and texts, reuse of a stored model, and the plan of exact search."""

import pytest

from helpers import sf
from shopsight.plans import product_model as pm

ROOT = sf("sf0.001")


def _rows(df):
    """All rows in order; a distance's last digits depend on how rows were grouped for the search."""
    return sorted(tuple(round(v, 5) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_exact_search_has_no_cross_join(spark):
    for job in (pm.nearest_items, pm.similar_words, pm.search_product_matches):
        plan = job(spark, ROOT)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_one_product_and_one_word_get_their_rows_of_the_full_job(spark):
    every = pm.nearest_items(spark, ROOT)
    probe = every.selectExpr("min(probe_id)").first()[0]
    assert _rows(pm.nearest_items(spark, ROOT, product_ids=[probe])) == _rows(every.where(every.probe_id == probe))
    words = pm.similar_words(spark, ROOT)
    word = words.selectExpr("min(word)").first()[0]
    assert _rows(pm.similar_words(spark, ROOT, words=[word])) == _rows(words.where(words.word == word))


def test_a_stored_model_is_searched_without_training(spark, scratch, monkeypatch):
    every = pm.similar_products(spark, ROOT, store=scratch)
    first = _rows(every)

    def fail(*args):
        raise AssertionError("trained again")

    monkeypatch.setattr(pm, "_train", fail)
    assert _rows(pm.similar_products(spark, ROOT, store=scratch)) == first
    probe = first[0][0]
    assert _rows(pm.similar_products(spark, ROOT, store=scratch, product_ids=[probe])) == [r for r in first if r[0] == probe]
    assert pm.learned_similar_words(spark, ROOT, store=scratch).count() > 0

    name = every.where((every.probe_id == every.product_id) & (every["rank"] == 1)).first()["product_name"]
    found = pm.products_like(spark, ROOT, [name], k=3, store=scratch).orderBy("rank").collect()
    assert [r["rank"] for r in found] == [1, 2, 3]
    assert found[0].distance <= found[1].distance <= found[2].distance
    with pytest.raises(ValueError):
        pm.products_like(spark, ROOT, [name], k=pm.INDEXED_IDS + 1, store=scratch)
