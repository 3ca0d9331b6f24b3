"""Vectors for words and their character sequences, learned together.

A word is the mean of a vector of its own and those of its 3 to 6 letter sequences, so a misspelt or unseen word
still gets a vector from the sequences that it shares with known ones. Each word learns to tell the words around
it from random others (skip-gram with negative sampling).

The model is a table with one row per piece, and no machine holds it whole. The corpus is dealt into shards
of a fixed size. In every pass over the corpus each shard is sent the vectors of its own words, trains on
its texts, and returns them; a piece then takes the mean over its shards, weighted by their share of its words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.text import tokens
from shopsight.operators.embeddings import weighted_means, wrapped_ngrams

TEXTS_PER_SHARD = 50_000
NEGATIVES = 5
FIRST_RATE = 0.05
CENTRES_AT_ONCE = 64


def _first_vector(piece: str, dim: int) -> np.ndarray:
    """Small random inputs, the same wherever the piece occurs, and zeros for its part as a neighbour."""
    start = np.random.default_rng(list(piece.encode())).uniform(-1 / dim, 1 / dim, dim)
    return np.concatenate([start, np.zeros(dim)]).astype(np.float32)


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each value to its row of the table.

    Values of the same row were found from the same state, so n of them move it by their sum over the root of n.
    """
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    repeats = np.diff(np.append(starts, len(rows))).astype(np.float32)
    table[rows[starts]] += np.add.reduceat(values[order], starts, axis=0) / np.sqrt(repeats)[:, None]


def train_pass(
    texts: list[np.ndarray], pieces: np.ndarray, counts: np.ndarray, inputs: np.ndarray, outputs: np.ndarray, rate: float, window: int, seed: int
) -> None:
    """One pass over texts of word numbers; changes inputs and outputs in place.

    Row w of pieces lists the rows of inputs that make up word w, filled up with the last row, which stays zero.
    """
    rng = np.random.default_rng(seed)
    words = np.concatenate(texts)
    text_of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    n_pieces = (pieces < len(inputs) - 1).sum(axis=1).astype(np.float32)
    chance = np.cumsum(counts**0.75)
    reach = np.concatenate([np.arange(-window, 0), np.arange(1, window + 1)])
    order = rng.permutation(len(words))
    for at in range(0, len(order), CENTRES_AT_ONCE):
        centre = order[at : at + CENTRES_AT_ONCE]
        near = centre[:, None] + reach
        inside = (near >= 0) & (near < len(words)) & (np.abs(reach) <= rng.integers(1, window + 1, len(centre))[:, None])
        inside &= text_of[np.clip(near, 0, len(words) - 1)] == text_of[centre][:, None]
        row, column = np.nonzero(inside)
        if not len(row):
            continue
        true = words[near[row, column]]
        drawn = np.searchsorted(chance, rng.random((len(row), NEGATIVES)) * chance[-1], "right")
        others = np.concatenate([true[:, None], np.minimum(drawn, len(counts) - 1)], axis=1)
        label = np.zeros(others.shape, np.float32)
        label[:, 0] = 1
        own = pieces[words[centre]]
        share = n_pieces[words[centre]][:, None]
        hidden = inputs[own].sum(axis=1) / share
        target = outputs[others]
        score = 1 / (1 + np.exp(-np.einsum("nd,nkd->nk", hidden[row], target)))
        step = (label - score) * np.float32(rate)
        step[:, 1:] *= drawn != true[:, None]
        change = np.zeros_like(hidden)
        _add_rows(change, row, np.einsum("nk,nkd->nd", step, target))
        _add_rows(outputs, others.ravel(), (step[:, :, None] * hidden[row][:, None]).reshape(-1, hidden.shape[1]))
        _add_rows(inputs, own.ravel(), np.repeat(change, own.shape[1], axis=0))
        inputs[-1] = 0


def _shard_trainer(dim: int, rate: float, window: int, seed: int):
    def train(key: tuple, texts: pd.DataFrame, words: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        number = {w: i for i, w in enumerate(words["word"])}
        place = {p: i for i, p in enumerate(zip(model["kind"], model["piece"]))}
        vectors = np.stack([_first_vector(p, dim) if v is None else v for p, v in zip(model["piece"], model["vector"])])
        inputs, outputs = np.vstack([vectors[:, :dim], np.zeros((1, dim), np.float32)]), np.zeros((len(words), dim), np.float32)
        own = np.array([place["word", w] for w in words["word"]])
        outputs[:] = vectors[own, dim:]
        rows = [[place["word", w], *(place["ngram", g] for g in grams)] for w, grams in zip(words["word"], words["grams"])]
        pieces = np.full((len(rows), max(map(len, rows))), len(place))
        for i, some in enumerate(rows):
            pieces[i, : len(some)] = some
        known = [np.array([number[w] for w in text if w in number], np.int64) for text in texts["tokens"]]
        counts = words["n"].to_numpy(np.float64)
        train_pass(known, pieces, counts, inputs, outputs, rate, window, seed + key[0])
        vectors = np.hstack([inputs[:-1], np.zeros((len(place), dim), np.float32)])
        vectors[own, dim:] = outputs
        weight = np.zeros(len(place) + 1)
        np.add.at(weight, pieces.ravel(), np.repeat(counts, pieces.shape[1]))
        return pd.DataFrame({"kind": model["kind"], "piece": model["piece"], "vector": list(vectors), "weight": weight[:-1]})

    return train


def train_subword_vectors(
    corpus: DataFrame,
    stage: Callable[[DataFrame, str], DataFrame],
    column: str = "text",
    dim: int = 100,
    window: int = 5,
    min_count: int = 5,
    epochs: int = 5,
    seed: int = 42,
    texts_per_shard: int = TEXTS_PER_SHARD,
) -> DataFrame:
    """Learn ``kind, piece, vector`` for every word seen ``min_count`` times and every letter sequence of one.

    ``stage`` stores a table under a name and reads it back; each pass goes on from the stored one before.
    """
    texts = corpus.select(tokens(column).alias("tokens")).where(F.size("tokens") > 0)
    shards = max(1, -(-texts.count() // texts_per_shard))
    texts = stage(texts.withColumn("shard", (F.monotonically_increasing_id() % shards).cast("int")), "texts")
    in_shard = texts.select("shard", F.explode("tokens").alias("word")).groupBy("shard", "word").agg(F.count("*").alias("n"))
    in_shard = stage(in_shard, "shard_words")
    vocabulary = in_shard.groupBy("word").agg(F.sum("n").alias("total")).where(F.col("total") >= min_count).select("word")
    vocabulary = stage(vocabulary.withColumn("grams", wrapped_ngrams("word")), "vocabulary")
    words = stage(in_shard.join(vocabulary, "word"), "known_words")

    def pieces_of(rows: DataFrame, *keys: str) -> DataFrame:
        own = F.struct(F.lit("word").alias("kind"), F.col("word").alias("piece"))
        grams = F.transform("grams", lambda g: F.struct(F.lit("ngram").alias("kind"), g.alias("piece")))
        return rows.select(*keys, F.explode(F.concat(F.array(own), grams)).alias("p")).select(*keys, "p.*")

    needed = stage(pieces_of(words, "shard").distinct(), "shard_pieces")
    model = None
    for epoch in range(epochs):
        wanted = needed.withColumn("vector", F.lit(None).cast("array<float>")) if model is None else needed.join(model, ["kind", "piece"])
        train = _shard_trainer(dim, FIRST_RATE * (1 - epoch / epochs), window, seed + 1000 * epoch)
        trained = _by_shard(texts, words, wanted, train)
        means = weighted_means(trained.withColumn("key", F.struct("kind", "piece")), "key", "vector", "weight")
        model = stage(means.select("key.*", F.col("vector").cast("array<float>").alias("vector")), f"pass_{epoch}")

    inputs = model.select("kind", "piece", F.slice("vector", 1, dim).alias("vector"))
    parts = pieces_of(vocabulary, "word").join(inputs, ["kind", "piece"]).withColumn("one", F.lit(1.0))
    whole = weighted_means(parts, "word", "vector", "one").select(F.lit("word").alias("kind"), F.col("word").alias("piece"), F.col("vector").cast("array<float>").alias("vector"))
    return whole.unionByName(inputs.where(F.col("kind") == "ngram"))


def _by_shard(texts: DataFrame, words: DataFrame, model: DataFrame, train) -> DataFrame:
    """Call train(key, texts, words, model) for every shard. Words and texts share one side of the cogroup."""
    side = texts.select("shard", "tokens").unionByName(words.select("shard", "word", "grams", "n"), allowMissingColumns=True)

    def call(key: tuple, rows: pd.DataFrame, pieces: pd.DataFrame) -> pd.DataFrame:
        known = rows["word"].notna()
        if pieces.empty:
            return pd.DataFrame({"kind": [], "piece": [], "vector": [], "weight": []})
        return train(key, rows[~known], rows[known], pieces)

    schema = "kind string, piece string, vector array<float>, weight double"
    return side.groupBy("shard").cogroup(model.groupBy("shard")).applyInPandas(call, schema)
