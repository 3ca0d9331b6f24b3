"""Exact duplicates by two-pass Bloom filtering.

Texts are equal when they are the same after deleting ASCII white space; a SHA-256 digest of what is
left stands for the text. The first pass counts, for every cell of a filter, whether two rows hit it.
The second pass sends only rows in such cells to a shuffle, where groups are settled by their full
digests. All other rows are certainly unique and pass straight through.

Of equal texts the one with the most characters stays, then the one with the smallest id (a null id
is the smallest). Defined results: null texts equal empty ones and each other; rows that repeat the
id and length of the row that stays are marked as kept by :func:`marked` but leave a single row in
:func:`without_copies`; very long texts are digested whole; an empty table stays empty; extra columns
pass through the latter untouched. Groups are summed up before
the shuffle and joined back from a stored table, so a text that fills a third of the corpus is split
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import bloom
from shopsight.llm.columns import WHITE
from shopsight.llm.scratch import stored
from shopsight.sources.tables import input_path

#: Filter bits for each document; one unique document in so many shuffles needlessly.
BITS_PER_ROW = 64


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text without ASCII white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE + "+", ""), 256)


def text_length(text: Column) -> Column:
    return F.length(F.coalesce(text, F.lit(""))).cast("long")


def _split(rows: DataFrame, keys: DataFrame, bits_per_row: int) -> tuple[DataFrame, DataFrame]:
    """Rows whose digest may be repeated, and the rows whose digest certainly is not."""
    blocks = bloom.blocks_for(keys.count(), bits_per_row)
    hashes = keys.select(F.xxhash64("text_sha256").alias("hash"))
    repeated = bloom.built_of_repeated(hashes, "hash", blocks)
    flagged = bloom.with_repeats(
        rows.withColumn("hash", F.xxhash64("text_sha256")), "hash", stored(repeated, "repeated-cells"), blocks, "maybe_repeated"
    ).drop("hash")
    return flagged.where("maybe_repeated").drop("maybe_repeated"), flagged.where("NOT maybe_repeated").drop("maybe_repeated")


def marked(docs: DataFrame, id: str = "doc_id", text: str = "text", bits_per_row: int = BITS_PER_ROW) -> DataFrame:
    """One row for each document: its id, the id that stays, the group's size and the text's digest."""
    rows = stored(
        docs.select(docs[id].alias("id"), text_length(docs[text]).alias("length"), digest(docs[text]).alias("text_sha256")),
        "digests",
    )
    maybe, unique = _split(rows, rows, bits_per_row)
    first = F.min(F.struct((-F.col("length")).alias("shortness"), "id"))
    groups = stored(maybe.groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("group_size")), "copy-groups")
    settled = maybe.join(groups, "text_sha256").select("id", F.col("first.id").alias("keep_id"), "group_size", "text_sha256")
    alone = unique.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return settled.unionByName(alone).select(
        F.col("id").alias(id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", bits_per_row: int = BITS_PER_ROW) -> DataFrame:
    """docs with one row for each distinct text; same columns."""
    rows = docs.select(F.struct("*").alias("row"), digest(docs[text]).alias("text_sha256"))
    maybe, unique = _split(rows, docs.select(digest(docs[text]).alias("text_sha256")), bits_per_row)
    order = F.struct((-text_length(F.col("row")[text])).alias("shortness"), F.col("row")[id].alias("id"))
    stays = maybe.groupBy("text_sha256").agg(F.min_by("row", order).alias("row"))
    return stays.select("row.*").unionByName(unique.select("row.*"))


def text_copies(spark: SparkSession, root: str) -> DataFrame:
    """Mark the exact copies among all documents of the corpus."""
    return marked(spark.read.parquet(input_path(root, "documents")))
