"""Learned vectors of words and letter sequences: what is in the table, and misspelt words."""

from collections import Counter

import numpy as np
import pytest

from helpers import sf
from shopsight.operators.subword_model import train_subword_vectors
from shopsight.plans import product_model as pm


def grams(word):
    w = f"<{word}>"
    return {w[i : i + n] for n in range(3, 7) for i in range(len(w) - n + 1)}


def check(rows, vocabulary):
    vectors = {(r.kind, r.piece): np.array(r.vector) for r in rows}
    assert len(vectors) == len(rows)
    assert set(vectors) == {("word", w) for w in vocabulary} | {("ngram", g) for w in vocabulary for g in grams(w)}
    assert all(len(v) == 100 and np.isfinite(v).all() and v.any() for v in vectors.values())
    return vectors


def found_again(vectors, vocabulary):
    """Share of long words that are among the ten nearest to their spelling with two middle letters swapped."""
    words = sorted(vocabulary)
    matrix = np.array([vectors["word", w] / np.linalg.norm(vectors["word", w]) for w in words])
    hits = []
    for word in words:
        m = len(word) // 2
        wrong = word[: m - 1] + word[m] + word[m - 1] + word[m + 1 :]
        if len(word) >= 8 and wrong != word:
            known = [vectors["ngram", g] for g in grams(wrong) if ("ngram", g) in vectors]
            hits.append(bool(known) and word in [words[i] for i in np.argsort(-matrix @ np.mean(known, axis=0))[:10]])
    return np.mean(hits), len(hits)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_misspelt_catalogue_words_lie_near_their_right_spelling(spark, scale):
    counts = Counter(word for r in pm.clean_text(spark, sf(scale)).collect() for word in r.clean.split())
    vocabulary = {word for word, n in counts.items() if n >= 5}
    vectors = check(pm.train_subword_vectors(spark, sf(scale)).collect(), vocabulary)
    share, n = found_again(vectors, vocabulary)
    print(scale, share, n)
    assert share >= 0.5


def test_shards_train_one_model(spark, scratch):
    """Made-up texts of two topics, dealt into many shards: words of a topic end up closer."""
    topics = ["perro gato hueso collar correa".split(), "harina azucar levadura manteca huevos".split()]
    rng = np.random.default_rng(1)
    texts = [(" ".join(rng.choice(topics[i % 2], 4)),) for i in range(3000)] + [("",), ("rare",), (None,)]

    def stage(df, name):
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    rows = train_subword_vectors(spark.createDataFrame(texts, "text string"), stage, texts_per_shard=500).collect()
    vectors = check(rows, set(topics[0] + topics[1]))
    unit = [np.array([vectors["word", w] / np.linalg.norm(vectors["word", w]) for w in topic]) for topic in topics]
    assert (unit[0] @ unit[0].T).mean() > (unit[0] @ unit[1].T).mean() + 0.2
