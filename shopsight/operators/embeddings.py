"""Word vectors, subword vectors and text embeddings as table jobs.

A text's vector is the mean of its tokens' unit word vectors; it is computed
once per distinct text and joined back, so repeated names cost nothing extra
and every equal text gets a bit-identical vector. Means are taken with MLlib's
``Summarizer``, a partially aggregated JVM aggregate, so no group is collected.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.text import tokens
from shopsight.functions.vectors import is_zero, md5_vector, unit, zeros

MIN_N, MAX_N = 3, 6


def vocabulary(texts: DataFrame, column: str = "clean") -> DataFrame:
    """Distinct tokens (maximal non-white-space runs) of a text column."""
    return texts.select(F.explode(tokens(column)).alias("word")).distinct()


def stand_in_vectors(words: DataFrame) -> DataFrame:
    """Deterministic 16-value vectors from the MD5 digest of each word."""
    return words.select("word", md5_vector("word").alias("vector"))


def _mean(df: DataFrame, key: str, vector: str, out: str = "vector") -> DataFrame:
    return df.groupBy(key).agg(
        vector_to_array(Summarizer.mean(array_to_vector(F.col(vector))), "float64").alias(out)
    )


def weighted_means(df: DataFrame, key: str, vector: str, weight: str) -> DataFrame:
    """Per key, the mean of its vectors, each counted ``weight`` times."""
    mean = Summarizer.mean(array_to_vector(F.col(vector)), F.col(weight))
    return df.groupBy(key).agg(vector_to_array(mean, "float64").alias("vector"))


def text_vectors(texts: DataFrame, word_vectors: DataFrame, dim: int, column: str = "text") -> DataFrame:
    """One vector per distinct text: mean of its tokens' unit vectors, repeats counted.

    Tokens missing from ``word_vectors`` or with a zero vector are skipped; a
    text with no token left gets ``dim`` zeros.
    """
    distinct = texts.select(column).distinct()
    toks = distinct.select(column, F.explode(tokens(column)).alias("word"))
    unit_words = word_vectors.select("word", unit("vector").alias("_u")).where(~is_zero("_u"))
    means = _mean(toks.join(unit_words, "word", "inner"), column, "_u")
    return distinct.join(means, column, "left").select(
        column, F.coalesce("vector", zeros(dim)).alias("vector")
    )


def wrapped_ngrams(word: str, min_n: int = MIN_N, max_n: int = MAX_N) -> F.Column:
    """Distinct substrings of min_n..max_n code points of '<' + word + '>'."""
    w = F.concat(F.lit("<"), F.col(word), F.lit(">"))
    length = F.length(w)
    per_n = []
    for n in range(min_n, max_n + 1):
        grams = F.transform(F.sequence(F.lit(1), length - n + 1), lambda i: F.substring(w, i, n))
        per_n.append(F.when(length >= n, grams).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.flatten(F.array(*per_n)))


def subword_vectors(words: DataFrame, word_vectors: DataFrame, dim: int) -> DataFrame:
    """A vector for every word, known or not, from vocabulary vectors and n-grams.

    A vocabulary word keeps its unit vector. Any other word is wrapped in '<'
    and '>' and cut into its distinct 3- to 6-grams; an n-gram's vector is the
    mean unit vector of the vocabulary words whose wrapped form contains it,
    and the word's vector is the mean over its n-grams that some vocabulary
    word contains (zeros if none).
    """
    vocab = word_vectors.select("word", unit("vector").alias("_u"))
    known = words.join(vocab, "word", "inner").select("word", F.lit(True).alias("known"), F.col("_u").alias("vector"))
    unknown = words.join(vocab, "word", "left_anti")
    gram_vectors = _mean(
        vocab.select(F.explode(wrapped_ngrams("word")).alias("gram"), "_u"), "gram", "_u", "_gv"
    )
    unknown_grams = unknown.select("word", F.explode(wrapped_ngrams("word")).alias("gram"))
    guessed = _mean(unknown_grams.join(gram_vectors, "gram", "inner"), "word", "_gv")
    unknown_out = unknown.join(guessed, "word", "left").select(
        "word", F.lit(False).alias("known"), F.coalesce("vector", zeros(dim)).alias("vector")
    )
    return known.unionByName(unknown_out)


def query_vectors(
    texts: DataFrame, word_vectors: DataFrame, dim: int, column: str = "search", stage=None
) -> DataFrame:
    """One vector per distinct text as typed, through subword vectors.

    Each token takes its subword vector scaled to unit length; zero vectors
    are skipped and not counted; no token left gives zeros. ``stage``, when
    given, stores the per-word table and returns it read back, which cuts the
    lineage between the two halves of the job.
    """
    distinct = texts.where(F.col(column).isNotNull()).select(column).distinct()
    words = distinct.select(F.explode(tokens(column)).alias("word")).distinct()
    per_word = subword_vectors(words, word_vectors, dim)
    if stage is not None:
        per_word = stage(per_word, "subword_vectors")
    return text_vectors(distinct, per_word, dim, column)


def representative_rows(rows: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """One row per non-NULL key: the smallest by ``order`` (code-point order).

    ``min`` over a struct is an ordinary partially aggregated aggregate, so a
    key held by many rows is reduced on the map side.
    """
    picked = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*[F.col(c) for c in order + [c for c in keep if c not in order]])).alias("_r"))
    )
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in dict.fromkeys(order + keep)])


def smallest_ids(rows: DataFrame, group: str, id_col: str, k: int) -> DataFrame:
    """Per group, the k smallest ids as a sorted array, with the smallest one.

    The ``row_number() <= k`` filter is planned as a window group limit, which
    trims each group to k rows before and after the shuffle, so a name shared
    by a third of the catalogue still moves only k ids.
    """
    w = Window.partitionBy(group).orderBy(id_col)
    top = rows.select(group, id_col).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return top.groupBy(group).agg(F.array_sort(F.collect_list(id_col)).alias("ids")).select(
        group, "ids", F.col("ids")[0].alias("tie")
    )
