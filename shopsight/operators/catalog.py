"""Catalogue preparation for the product model, and catalogue quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import DEFAULT_COUNTRY_ID
from shopsight.functions.text import clean_text, fold_accents, full_text, numeric_id, tokens
from shopsight.sources.tables import read_catalog

CATALOG_COLUMNS = ("product_id", "product_name", "category", "country_id")


def catalog_scan(products: DataFrame, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    """All four columns of one country's catalogue rows, as stored."""
    return read_catalog(products, country_id).select(*CATALOG_COLUMNS)


def catalog_prepare(scan: DataFrame) -> DataFrame:
    """Blank-filled id, name and category plus the id parsed as a number."""
    return scan.select(
        F.coalesce("product_id", F.lit("")).alias("product_id"),
        numeric_id("product_id").alias("numeric_id"),
        F.coalesce("product_name", F.lit("")).alias("product_name"),
        F.coalesce("category", F.lit("")).alias("category"),
    )


def catalog_sample(scan: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement, repeatable for a seed.

    Equal rows are counted first and told apart by a copy number; a seeded hash
    of content and copy number is each row's random key, and the n smallest keys
    win. The sample therefore depends on the rows alone, not on their files or
    partitions.
    """
    columns = [F.col(c) for c in scan.columns]
    counted = scan.groupBy(*scan.columns).agg(F.count("*").alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.expr("sequence(1L, _copies)")))
    # The content is marked where it is null, since a hash skips nulls.
    content = [part for c in columns for part in (c.isNull(), c)]
    keyed = copies.withColumn("_key", F.xxhash64(F.lit(seed), F.col("_copy"), *content))
    return keyed.orderBy("_key", "_copy", *scan.columns).limit(n).select(*scan.columns)


def folded_names(prepared: DataFrame) -> DataFrame:
    return prepared.select("product_id", "product_name", fold_accents("product_name").alias("folded"))


def cleaned_names(prepared: DataFrame, max_replacements: int | None = None) -> DataFrame:
    return prepared.select(
        "product_id", "product_name", clean_text("product_name", max_replacements).alias("clean")
    )


def full_texts(prepared: DataFrame) -> DataFrame:
    return prepared.select("product_id", full_text("category", "product_name").alias("full_text"))


def corpus(prepared: DataFrame, max_replacements: int | None = None) -> DataFrame:
    """One cleaned name per catalogue row; empty names stay as empty texts."""
    return prepared.select(clean_text("product_name", max_replacements).alias("text"))


def id_problems(scan: DataFrame) -> DataFrame:
    """Rows whose id is missing, not numeric, or shared by several rows.

    Ids are counted with a grouped count joined back, so a hot id is
    partially aggregated instead of being sorted in one task.
    """
    rows = scan.select("product_id", numeric_id("product_id").alias("numeric_id"), "product_name")
    counts = (
        rows.where(F.col("numeric_id").isNotNull())
        .groupBy("numeric_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
    )
    joined = rows.join(counts, "numeric_id", "left")
    problem = (
        F.when(F.col("product_id").isNull(), F.lit("missing"))
        .when(F.col("numeric_id").isNull(), F.lit("not_numeric"))
        .when(F.col("_n").isNotNull(), F.lit("repeated"))
    )
    return (
        joined.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("product_id", "numeric_id", "product_name", "problem")
    )


def name_collisions(prepared: DataFrame) -> DataFrame:
    """Cleaned names held by two or more distinct numeric ids."""
    rows = prepared.select("numeric_id", clean_text("product_name").alias("clean")).where(
        (F.col("clean") != F.lit("")) & F.col("numeric_id").isNotNull()
    )
    return (
        rows.groupBy("clean")
        .agg(F.count_distinct("numeric_id").alias("n_products"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_products") >= 2)
    )


def _ngrams(toks: F.Column, n: int) -> F.Column:
    starts = F.sequence(F.lit(0), F.size(toks) - n)
    grams = F.transform(starts, lambda i: F.array_join(F.slice(toks, i + 1, n), " "))
    return F.when(F.size(toks) >= n, grams).otherwise(F.array().cast("array<string>"))


def ngram_counts(cleaned: DataFrame, max_n: int = 3, column: str = "clean") -> DataFrame:
    """Occurrences and containing rows of every 1- to max_n-word sequence.

    Each row turns its n-grams into (n-gram, count in row) pairs before the
    shuffle, so a row contributes one record per distinct n-gram.
    """
    toks = tokens(column)
    grams = F.flatten(F.array(*(_ngrams(toks, n) for n in range(1, max_n + 1))))
    per_row = cleaned.select(grams.alias("g")).select(
        F.explode(
            F.transform(
                F.array_distinct("g"),
                lambda x: F.struct(x.alias("ngram"), F.size(F.filter("g", lambda y: y == x)).alias("k")),
            )
        ).alias("e")
    )
    counts = per_row.groupBy(F.col("e.ngram").alias("ngram")).agg(
        F.sum("e.k").cast("bigint").alias("n_occurrences"), F.count(F.lit(1)).alias("n_rows")
    )
    return counts.select("ngram", F.size(F.split("ngram", " ")).alias("n"), "n_occurrences", "n_rows")
