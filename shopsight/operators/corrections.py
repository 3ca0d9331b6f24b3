"""Spelling corrections for search terms, taken from the words of the catalogue.

Two words within d changes of each other become equal after deleting at most d letters from the first letters of
both. Words are therefore joined on what is left after such deletions, and only the pairs found that way are
compared. The number of deletions is limited by looking at the first ``PREFIX`` letters alone, so long words cost no more.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from shopsight.functions.text import tokens
from shopsight.operators.demand import answering_texts

PREFIX = 10
MOST_CHANGES = 2


def changes(a: str, b: str) -> int:
    """Fewest letters to insert, delete, replace or swap with their neighbour to turn a into b."""
    before, last = [], list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            least = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
            if i > 1 and j > 1 and x == b[j - 2] and y == a[i - 2]:
                least = min(least, before[j - 2] + 1)
            row.append(least)
        before, last = last, row
    return last[-1]


@F.pandas_udf(IntegerType())
def n_changes(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([changes(x, y) for x, y in zip(a, b)], dtype="int32")


def _left_over(word: str) -> Column:
    """What is left of a word's first letters after up to MOST_CHANGES deletions."""

    def without_one(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, PREFIX)))

    found = F.array(F.substring(word, 1, PREFIX))
    for _ in range(MOST_CHANGES):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def replacements(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``word, right``: the nearest known word, of those within one change for 4 to 7 letters, within two for more.

    ``known`` holds ``word`` and ``n_texts``; of equally near words the more frequent one wins, then the first one.
    """
    allowed = F.when(F.length("word") < 4, 0).when(F.length("word") < 8, 1).otherwise(MOST_CHANGES)
    wrong = unknown.select("word", allowed.alias("allowed")).where("allowed > 0").withColumn("part", F.explode(_left_over("word")))
    right = known.select(F.col("word").alias("right"), "n_texts", F.explode(_left_over("word")).alias("part"))
    near = F.abs(F.length("word") - F.length("right")) <= F.col("allowed")
    pairs = wrong.join(right, "part").where(near).select("word", "allowed", "right", "n_texts").distinct()
    pairs = pairs.withColumn("n", n_changes("word", "right")).where("n <= allowed")
    return pairs.groupBy("word").agg(F.min_by("right", F.struct("n", -F.col("n_texts"), "right")).alias("right"))


def search_corrections(terms: DataFrame, texts: DataFrame, stage) -> DataFrame:
    """Terms (``term, n_searches``) with a word that no text has, their corrected form and how many texts answer that.

    ``stage`` stores a table under a name and reads it back.
    """
    held = texts.groupBy(F.array_distinct(tokens("text")).alias("held")).agg(F.count("*").alias("n_rows"))
    listed = stage(held.select(F.explode("held").alias("word"), "held", "n_rows"), "listed_words")
    known = stage(listed.groupBy("word").agg(F.sum("n_rows").alias("n_texts")), "known_words")
    words = stage(terms.select("term", "n_searches", F.posexplode(tokens("term")).alias("at", "word")), "term_words")
    fixes = stage(replacements(words.select("word").distinct().join(known, "word", "left_anti"), known), "replacements")

    spelt = words.join(known, "word", "left").join(fixes, "word", "left")
    new = F.when(F.col("n_texts").isNotNull(), F.col("word")).otherwise(F.col("right"))
    in_order = F.array_sort(F.collect_list(F.struct("at", new.alias("new"))))
    fixed = spelt.groupBy("term").agg(F.first("n_searches").alias("n_searches"), in_order.alias("words"), F.bool_or(F.col("n_texts").isNull()).alias("wrong"))
    whole = F.when(~F.exists("words", lambda w: w["new"].isNull()), F.array_join(F.col("words.new"), " "))
    fixed = stage(fixed.where("wrong").select("term", "n_searches", whole.alias("corrected")), "corrected_terms")
    answers = answering_texts(fixed.where("corrected IS NOT NULL"), listed, "corrected")
    counts = answers.groupBy("corrected").agg(F.sum("n_rows").alias("n_products"))
    return fixed.join(counts, "corrected", "left").select("term", "n_searches", "corrected", F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"))
