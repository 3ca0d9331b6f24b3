"""Temperature mixing: how often each source is read, and which documents fill its last pass.

A source's weight is its share of all tokens raised to an exponent and normalised. The exponent is
found by bisection: the smallest between 0 (all sources equal) and 1 (as they are) for which no source
is read more than ``max_repeats`` times, or the one whose weights have a target entropy. The total is
set so that every document is read at least once. A source's budget is then spent in whole passes, and
the rest goes to a keyed permutation of its documents in blocks: whole blocks first, then the first
documents of the block at the border.

Token counts are words. Defined results: null texts count no tokens, null sources form one source with
the empty name, rows that repeat an id are taken together, an empty table stays empty, and extra
columns pass through; a very long text counts like many short ones. There are about as many blocks as a
block has documents. Only the blocks' sums and the documents of one border block for each source are
sorted, so what one task sorts grows with the square root of the documents. The table of sources, one
row each, is held by the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.columns import words
from shopsight.llm.scratch import stored
from shopsight.sources.tables import input_path

MAX_REPEATS = 2.0
SEED = 17


def weights(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """Normalised powers of the sources' token shares."""
    total = sum(tokens.values())
    powers = {s: (n / total) ** exponent for s, n in tokens.items() if n}
    return {s: p / sum(powers.values()) for s, p in powers.items()}


def passes(tokens: dict[str, int], mix: dict[str, float]) -> dict[str, float]:
    """How often each source is read when the least read one is read once."""
    rates = {s: mix[s] / tokens[s] for s in mix}
    return {s: rate / min(rates.values()) for s, rate in rates.items()}


def exponent_for(tokens: dict[str, int], max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> float:
    """The exponent in 0..1 that meets the target entropy (in bits), else the repetition limit."""

    def flat_enough(exponent: float) -> bool:
        mix = weights(tokens, exponent)
        if target_entropy is not None:
            return -sum(w * math.log2(w) for w in mix.values()) <= target_entropy
        return max(passes(tokens, mix).values(), default=1.0) <= max_repeats

    low, high = 0.0, 1.0
    if flat_enough(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if flat_enough(middle) else (middle, high)
    return high


def _order(*parts: Column) -> Column:
    return F.xxhash64(F.lit(SEED), *parts)


def mixed(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **target) -> DataFrame:
    """Every row of docs as ``row``, once for each ``epoch`` it is read in, with its source's weight."""
    name = F.coalesce(docs[source].cast("string"), F.lit(""))
    measured = docs.select(
        F.struct("*").alias("row"), name.alias("name"), F.size(words(docs[text])).cast("long").alias("n_tokens"), _order(docs[id]).alias("key")
    )
    sizes = stored(measured.select("name", "n_tokens", "key"), "source-sizes")
    blocks = max(1, math.isqrt(sizes.count()))

    def block(key: Column) -> Column:
        return F.pmod(key, F.lit(blocks))

    tokens = {r["name"]: r["n"] for r in sizes.groupBy("name").agg(F.sum("n_tokens").alias("n")).collect()}
    mix = weights(tokens, exponent_for(tokens, **target)) if any(tokens.values()) else {}
    reads = passes(tokens, mix)
    plan = [(s, mix.get(s, 0.0), int(reads.get(s, 1.0)), int(n * (reads.get(s, 1.0) % 1))) for s, n in tokens.items()]
    plan = docs.sparkSession.createDataFrame(plan, "name string, weight double, whole int, budget long")

    # The last pass takes the first blocks in a keyed order; the border block is cut by document.
    in_order = Window.partitionBy("name").orderBy("place", "block")
    sums = sizes.groupBy("name", block(F.col("key")).alias("block")).agg(F.sum("n_tokens").alias("n"))
    sums = sums.withColumn("place", _order(F.col("name"), F.col("block"))).withColumn("upto", F.sum("n").over(in_order))
    border = sums.join(F.broadcast(plan), "name").where("upto > budget").groupBy("name").agg(
        F.min(F.struct("upto", "place", "block", (F.col("budget") - F.col("upto") + F.col("n")).alias("left"))).alias("border")
    )
    inside = sizes.join(F.broadcast(border), "name").where(block(F.col("key")) == F.col("border.block"))
    inside = inside.withColumn("upto", F.sum("n_tokens").over(Window.partitionBy("name").orderBy("key")))
    last = inside.where(F.col("upto") <= F.col("border.left")).groupBy("name").agg(F.max("key").alias("last_key"))
    cuts = plan.join(border, "name", "left").join(last, "name", "left").select("name", "weight", "whole", "border.place", "border.block", "last_key")

    own_block = block(measured["key"])
    own_place = _order(F.col("name"), own_block)
    extra = F.when(own_block == F.col("block"), F.col("key") <= F.col("last_key")).otherwise(own_place < F.col("place"))
    read = measured.join(F.broadcast(stored(cuts, "source-cuts")), "name")
    times = F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")
    return read.select("row", "weight", "n_tokens", own_block.alias("block"), F.explode(F.sequence(F.lit(1), times)).alias("epoch"))


def mixed_documents(docs: DataFrame, **target) -> DataFrame:
    """docs in their mix: rows repeat as often as they are read, blocks of all sources side by side."""
    rows = mixed(docs, **target)
    return rows.repartition(_order(F.col("epoch"), F.col("block"))).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of the whole corpus: each document once for every epoch it is read in."""
    rows = mixed(spark.read.parquet(input_path(root, "documents")).select("doc_id", "text", "source"))
    return rows.select("row.doc_id", "row.source", "epoch", "block", "n_tokens", "weight")
