"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes ``(spark, docs, folder of the tables)`` and works on all that the stage before it
kept: line cleaning, exact copies, nearly equal documents, the mix of sources, packing.

Null and empty texts leave with the first stage, and documents without a source form one source. Very long
texts are worked on whole. Of repeated rows and equal texts one stays. Extra columns, of any name, stay up to
packing. An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopsight.llm import exact_dedup, line_cleaning, mixing, packing, similar_sets
from shopsight.llm.scratch import stored
from shopsight.llm.tokens import word_vocabulary
from shopsight.sources.tables import input_path


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove failing lines, and documents that fail as a whole."""
    return line_cleaning.clean_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of nearly equal ones: five-word shingles, similarity 0.8."""
    return similar_sets.without_similar(docs, size=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, until the mix has its weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents' tokens into sequences."""
    return packing.piece_checksums(docs, word_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("clean", clean),
    ("drop copies", drop_copies),
    ("drop similar", drop_similar),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is written and read again."""
    docs = spark.read.parquet(input_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
