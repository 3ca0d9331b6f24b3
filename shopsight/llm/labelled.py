"""Bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id: Column) -> Column:
    """The third of all documents whose labels no model sees."""
    return F.crc32(id.cast("string").cast("binary")) % 3 == 1


def sampled(docs: DataFrame, labels: DataFrame, label: str, most: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``text`` and ``label`` of at most ``most`` labelled documents outside the held-out third.

    The sample has a fixed size limit and is broadcast, so no text is shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull() & ~held_out(F.col(id)))
    some = known.select(F.col(id).alias("id"), F.col(label).cast("double").alias("label")).orderBy(F.xxhash64("id")).limit(most)
    return docs.select(docs[id].alias("id"), docs[text].alias("text")).join(F.broadcast(some), "id")
