"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated to probabilities.

A lexicon of offensive words is learned from labelled texts: words that are far more frequent in toxic
ones. The features of a text are how densely and how variedly it uses the lexicon, how many of these
words stand near a second-person word, the rates of capitals and of exclamation and question marks,
and how many words are disguised with digits or symbols, also counted against the lexicon after
undoing the disguise. Labelled documents fall into three parts by id: one for the lexicon, one for the
trees, one for an isotonic regression that turns the trees' margin into a probability.

At most MAX_LABELLED rows train the model, a bound on the training's time and memory; every document
is scored over its whole text. Defined results: null and empty texts have zero features and still get
a score; without labels of both kinds in each part every score is the share of toxic labels, or 0;
repeated rows are scored one by one; an empty table stays empty; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm.labelled import held_out, sampled
from shopsight.llm.scratch import stored
from shopsight.sources.tables import input_path

MAX_LABELLED = 20_000
LEXICON_SIZE = 1000
#: A lexicon word occurs in so many toxic texts, at so many times the rate of other texts.
MIN_TEXTS, MIN_RATIO = 3, 12.0
TREES, DEPTH = 20, 3
NEAR = 5
TOXIC_FROM = 0.7
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted tus".split())
WORD = re.compile(r"\w+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[\d@$*!|]+[^\W\d_]+)+")
PLAIN_LETTERS = str.maketrans("013457@$!|", "oieastasil", "*")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The dense features of one text."""
    text = text or ""
    lower = text.lower()
    found = WORD.findall(lower)
    n, chars = max(1, len(found)), max(1, len(text))
    hits = [i for i, word in enumerate(found) if word in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(found[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    disguised = DISGUISED.findall(lower)
    undone = sum(word.translate(PLAIN_LETTERS) in lexicon for word in disguised)
    return [
        100.0 * len(hits) / n,
        float(len({found[i] for i in hits})),
        100.0 * near / n,
        sum(map(len, CAPITALS.findall(text))) / chars,
        100.0 * (text.count("!") + text.count("?")) / chars,
        100.0 * len(disguised) / n,
        float(undone),
    ]


def with_features(texts: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """texts with the array ``features`` in place of ``text``, which is their last column."""
    others = texts.columns[:-1]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[others].assign(features=[features(t, lexicon) for t in batch["text"]])

    schema = T.StructType([texts.schema[c] for c in others]).add("features", T.ArrayType(T.DoubleType()))
    return texts.mapInPandas(measure, schema)


def learned_lexicon(texts: DataFrame) -> frozenset[str]:
    """Words that mark toxic texts, from rows of ``text`` and ``label``."""
    totals = texts.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = totals.toxic or 0, totals.n - (totals.toxic or 0)
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)(\w+)")))
    counts = texts.select("label", F.explode(found).alias("word")).groupBy("word").agg(F.sum("label").alias("hits"), F.count("*").alias("n"))
    ratio = (F.col("hits") / (toxic + 1)) / ((F.col("n") - F.col("hits") + 0.5) / (clean + 1))
    best = counts.where((F.col("hits") >= MIN_TEXTS) & (ratio >= MIN_RATIO)).orderBy(F.desc("hits"), "word").limit(LEXICON_SIZE)
    return frozenset(row.word for row in best.collect())


def scored(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", most: int = MAX_LABELLED) -> DataFrame:
    """``id`` and ``score`` of every document."""
    sample = stored(sampled(docs, labels, "toxic", most, id, text), "labelled-texts")
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(10))
    lexicon = learned_lexicon(sample.where(part < 5))
    measured = with_features(sample.select("id", "label", part.alias("part"), "text"), lexicon)
    measured = stored(measured.repartition(4), "labelled-features").withColumn("vector", array_to_vector("features"))
    trees, calibration = measured.where("part BETWEEN 5 AND 7"), measured.where("part > 7")
    every = with_features(docs.select(docs[id].alias("id"), docs[text].alias("text")), lexicon)

    kinds = [part.select("label").distinct().count() for part in (trees, calibration)]
    if min(kinds) < 2:
        share = measured.agg(F.avg("label")).first()[0] or 0.0
        return every.select(F.col("id").alias(id), F.lit(float(share)).alias("score"))
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(trees)
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    curve = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(model.transform(calibration).select("label", margin))
    every = model.transform(every.withColumn("vector", array_to_vector("features"))).select(F.col("id").alias(id), margin)
    return curve.transform(every).select(id, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of the corpus; ``predicted`` marks the likely toxic ones."""
    docs, labels = (spark.read.parquet(input_path(root, t)) for t in ("documents", "labels"))
    scores = scored(docs, labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
