"""Importance resampling: pick documents that resemble a target text, by hashed n-gram models.

Two generative models share one table of hashed words and word pairs: one counts the n-grams of
labelled good documents, the other those of all documents. The log ratio of a document's likelihoods,
plus Gumbel noise keyed by its id, ranks it; taking the greatest ranks draws documents without
replacement in proportion to their importance.

The raw model counts every document; the target model counts at most MAX_TARGET labelled ones. Exactly
the given share of documents is taken: ranges of the ranking are counted, then the one at the border is
divided further, so the whole is never sorted. Defined results: null and empty texts have a ratio of 0;
very long texts are read whole; equal ids get equal noise, and of rows that tie at the border any may be
taken; an empty table stays empty; other columns than id and text are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm.labelled import sampled
from shopsight.llm.scratch import stored
from shopsight.llm.shingles import words
from shopsight.sources.tables import input_path

CELL_BITS = 14
MAX_TARGET = 50_000
#: Share of documents that are taken; below the share of good ones among the labelled.
TAKEN = 0.85
SEED = 11
#: Ranges of the ranking that are counted at once, and rows that are sorted at once.
RANGES = 1024


def _cells(hashes: np.ndarray) -> np.ndarray:
    """Table cells of all words and neighbouring pairs of a text."""
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[1:]
    return (np.concatenate([hashes, pairs]) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences in each cell over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for hashes in words(batch["text"]):
                np.add.at(total, _cells(hashes), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    counts = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "cell long, n long")
    found = counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << CELL_BITS, np.int64)
    total[found["cell"].to_numpy()] = found["n"].to_numpy()
    return total


def log_ratios(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``id`` and ``log_ratio`` of every row of docs (``id``, ``text``) against the target texts."""
    good, raw = ngram_counts(target) + 1.0, ngram_counts(docs) + 1.0
    weight = np.log(good / good.sum()) - np.log(raw / raw.sum())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [float(weight[_cells(hashes)].sum()) for hashes in words(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.float64())], ["id", "log_ratio"])

    schema = T.StructType([docs.schema["id"]]).add("log_ratio", "double")
    return docs.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(score, schema)


def last_taken(rows: DataFrame, column: str, wanted: int) -> tuple[float, int]:
    """The wanted-th greatest value of a column, and how many rows with that very value are among the wanted.

    Each pass counts rows in at most RANGES ranges and goes on in the one at the border, so no task and no
    collected result grows with the rows.
    """
    while True:
        low, high, n = rows.agg(F.min(column), F.max(column), F.count("*")).first()
        if low == high:
            return low, wanted
        if n <= RANGES:
            values = sorted((row[0] for row in rows.select(column).collect()), reverse=True)
            return values[wanted - 1], wanted - sum(v > values[wanted - 1] for v in values)
        part = F.least(F.floor((F.col(column) - F.lit(low)) / float(high - low) * RANGES), F.lit(RANGES - 1))
        bounds = F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        for border in rows.groupBy(part.alias("part")).agg(*bounds).orderBy(F.desc("part")).collect():
            if wanted <= border.n:
                break
            wanted -= border.n
        rows = rows.where(F.col(column).between(F.lit(border.low), F.lit(border.high)))


def resampled(scores: DataFrame, share: float = TAKEN) -> DataFrame:
    """scores with ``rank_key`` and ``kept``, true for exactly the share with the greatest keys."""
    uniform = (F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scores = scores.withColumn("rank_key", F.col("log_ratio") - F.log(-F.log(uniform)))
    scores = stored(scores.withColumn("_row", F.monotonically_increasing_id()), "importance")
    wanted = round(scores.count() * share)
    if not wanted:
        return scores.withColumn("kept", F.lit(False)).drop("_row")
    key, of_them = last_taken(scores, "rank_key", wanted)
    tied = scores.where(F.col("rank_key") == F.lit(key))
    row, _ = last_taken(tied, "_row", of_them)
    kept = (F.col("rank_key") > F.lit(key)) | ((F.col("rank_key") == F.lit(key)) & (F.col("_row") >= F.lit(row)))
    return scores.withColumn("kept", kept).drop("_row")


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document of the corpus, with those taken marked as kept."""
    docs, labels = (spark.read.parquet(input_path(root, t)) for t in ("documents", "labels"))
    target = sampled(docs, labels.where("quality = 1"), "quality", MAX_TARGET)
    scores = log_ratios(docs.select(F.col("doc_id").alias("id"), "text"), target)
    return resampled(scores).withColumnRenamed("id", "doc_id")
