"""Blocked Bloom filters as small DataFrames, built and probed with SQL functions.

A filter is a table of blocks of 512 bits, stored as eight 64-bit lanes. Its number of blocks follows
the number of keys up to a fixed maximum, so the table that is broadcast for probing has a known
size limit (about 100 bytes a block). Beyond that, more keys pass by mistake; every user of a filter
checks the rows that pass exactly, so only speed depends on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 8
BLOCK_BITS = 64 * LANES
MAX_BLOCKS = 1 << 19
BLOCK = "_bloom_block"
BITS = "_bloom_bits"


def blocks_for(n_keys: int, bits_per_key: int, max_blocks: int = MAX_BLOCKS) -> int:
    """Blocks needed for n_keys, a power of two, at most max_blocks."""
    wanted = max(1, n_keys * bits_per_key // BLOCK_BITS)
    return min(max_blocks, 1 << (wanted - 1).bit_length())


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def _lane_bit(key: Column, lane: Column) -> Column:
    """The key's bit in one lane, from a second hash."""
    return _bit(F.call_function("shiftrightunsigned", F.xxhash64(key, F.lit("lanes")), lane * 6).bitwiseAND(63))


def _packed(bits: DataFrame) -> DataFrame:
    return bits.groupBy(BLOCK).agg(F.array(*[F.bit_or(f"lane{i}") for i in range(LANES)]).alias(BITS))


def built(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """Filter of all values of a 64-bit hash column; each key sets one bit in every lane of a block."""
    lanes = [_lane_bit(keys[key], F.lit(i)).alias(f"lane{i}") for i in range(LANES)]
    return _packed(keys.where(keys[key].isNotNull()).select(F.pmod(keys[key], F.lit(blocks)).alias(BLOCK), *lanes))


def built_of_repeated(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """Filter of the cells that two or more rows hit: one cell, hence one bit, for each key.

    Only cell numbers are shuffled. A key that occurs twice always sets its cell.
    """
    cells = keys.where(keys[key].isNotNull()).select(F.pmod(keys[key], F.lit(blocks * BLOCK_BITS)).alias("cell"))
    twice = cells.groupBy("cell").count().where("count > 1")
    cell = F.col("cell")
    lane = F.shiftright(cell, 6).bitwiseAND(LANES - 1)
    bit = _bit(cell.bitwiseAND(63))
    return _packed(
        twice.select(
            F.shiftright(cell, 9).alias(BLOCK),
            *[F.when(lane == i, bit).otherwise(F.lit(0).cast("long")).alias(f"lane{i}") for i in range(LANES)],
        )
    )


def _probed(rows: DataFrame, block: Column, filter_: DataFrame, hit: Column, flag: str) -> DataFrame:
    joined = rows.withColumn(BLOCK, block).join(F.broadcast(filter_), BLOCK, "left")
    return joined.select(*rows.columns, F.coalesce(hit, F.lit(False)).alias(flag))


def with_hits(rows: DataFrame, key: str, filter_: DataFrame, blocks: int, flag: str) -> DataFrame:
    """rows with a boolean: false only if the key is certainly not among those of :func:`built`."""
    hit = F.forall(
        F.sequence(F.lit(0), F.lit(LANES - 1)), lambda i: F.get(F.col(BITS), i).bitwiseAND(_lane_bit(F.col(key), i)) != 0
    )
    return _probed(rows, F.pmod(F.col(key), F.lit(blocks)), filter_, hit, flag)


def with_repeats(rows: DataFrame, key: str, filter_: DataFrame, blocks: int, flag: str) -> DataFrame:
    """rows with a boolean: false only if the key certainly occurs once in :func:`built_of_repeated`'s rows."""
    cell = F.pmod(F.col(key), F.lit(blocks * BLOCK_BITS))
    lane = F.get(F.col(BITS), F.shiftright(cell, 6).bitwiseAND(LANES - 1).cast("int"))
    return _probed(rows, F.shiftright(cell, 9), filter_, lane.bitwiseAND(_bit(cell.bitwiseAND(63))) != 0, flag)
