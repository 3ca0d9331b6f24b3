"""Training-order output: token sequences written as binary shards in one shuffled order.

A keyed Feistel permutation gives every sequence id a slot of its own. It works on the next power of
four and walks along its cycle until it lands below the number of sequences, so it needs no table and
no sort. Equal ranges of slots form the shards. Each shard is one file of records of a fixed stride:
the ids of one sequence as little-endian 16-bit numbers, then a line feed. Slot ``s`` therefore starts
at byte ``(s % per_shard) * stride`` of shard ``s // per_shard``, and a reader can go on from any slot.

Spark's own writer stores the shards, so a failed or repeated task leaves no partial file. A shard has
a fixed size, and a hot source or a very long text only adds sequences. The last sequence is filled up
with a padding id. An empty table writes no shard. Null texts are packed as empty ones,
repeated rows each on their own, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.packing import SEQUENCE_LENGTH, encoded, with_offsets
from shopsight.llm.scratch import scratch_path
from shopsight.llm.tokens import ID_TYPE, word_vocabulary
from shopsight.sources.tables import input_path

ROUNDS = 6
KEY = 20_240_229
#: 4,096 sequences of 2,048 ids are 16 MB.
SEQUENCES_PER_SHARD = 4096
PADDING_ID = 0
RECORD_END = "\n"
RECORDS_AT_ONCE = 256
#: Spark numbers the files of a folder by partition, which is the shard.
SHARD_NAME = r"/part-(\d+)-[^/]*$"


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    x = half * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def permuted(ids: np.ndarray, n: int, key: int = KEY) -> np.ndarray:
    """The slots in ``range(n)`` of ids in ``range(n)``; different ids get different slots."""
    bits = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(bits)) - 1)
    keys = _mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64), key % (1 << 64)).tolist()

    def step(x: np.ndarray) -> np.ndarray:
        left, right = x >> bits, x & mask
        for round_key in keys:
            left, right = right, left ^ (_mixed(right, round_key) & mask)
        return (left << bits) | right

    slots = step(ids.astype(np.uint64))
    while (outside := slots >= n).any():
        slots[outside] = step(slots[outside])
    return slots.astype(np.int64)


def placed_pieces(placed: DataFrame, n: int, length: int, per_shard: int, key: int, with_ids: bool = False) -> DataFrame:
    """Documents of :func:`with_offsets` cut at multiples of length, each piece with its slot and shard.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in its sequence. The
    pieces of a batch follow each other in its ids, so none is copied.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, sizes = (batch.column(i).to_numpy() for i in (1, 2))
            crossed = np.where(sizes > 0, (first + sizes - 1) // length - first // length + 1, 0)
            row = np.repeat(np.arange(len(first)), crossed)
            sequence = first[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(crossed) - crossed, crossed)
            begin = np.maximum(first[row], sequence * length)
            sizes = np.minimum((first + sizes)[row], (sequence + 1) * length) - begin
            slots = permuted(sequence, n, key)
            columns = [batch.column(0).take(pa.array(row)), begin - first[row], sizes, sequence, slots, slots // per_shard, begin % length]
            if with_ids:
                texts = batch.column(3)
                at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset] if len(texts) else 0
                bounds = at + np.concatenate([[0], np.cumsum(sizes)]) * ID_TYPE.itemsize
                buffers = [None, pa.py_buffer(bounds.astype(np.int32)), texts.buffers()[2]]
                columns.append(pa.Array.from_buffers(pa.binary(), len(sizes), buffers))
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    numbers = ["start", "length", "sequence_id", "slot", "shard", "offset"]
    names = ["id", *numbers, *(["ids"] if with_ids else [])]
    rows = placed.select("id", "first", "n_tokens", *(["ids"] if with_ids else []))
    schema = rows.select("id", *(F.lit(0).cast("long").alias(c) for c in numbers), *names[7:]).schema
    return rows.mapInArrow(cut, schema)


def records(pieces: DataFrame, shards: int, length: int = SEQUENCE_LENGTH, padding: int = PADDING_ID) -> DataFrame:
    """One binary record for each slot; partition k holds shard k in order.

    pieces hold ``shard``, ``slot``, ``offset`` and the 16-bit ``ids``.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = None
        held: list[bytes] = []
        done: list[bytes] = []

        def record() -> bytes:
            ids = np.full(length, padding, ID_TYPE)
            found = np.frombuffer(b"".join(held), ID_TYPE)
            ids[: len(found)] = found
            return ids.tobytes()

        for batch in batches:
            for new_slot, ids in zip(batch["slot"].to_pylist(), batch["ids"]):
                if held and new_slot != slot:
                    done.append(record())
                    held.clear()
                if len(done) == RECORDS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["record"])
                    done.clear()
                slot = new_slot
                held.append(ids.as_py())
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([*done, record()], pa.binary())], ["record"])

    placed = pieces.repartitionById(max(1, shards), F.col("shard").cast("int"))
    return placed.sortWithinPartitions("slot", "offset").select("slot", "ids").mapInArrow(join, "record binary")


def write_shards(
    docs: DataFrame, vocabulary: str, path: str, length: int = SEQUENCE_LENGTH, per_shard: int = SEQUENCES_PER_SHARD, key: int = KEY
) -> DataFrame:
    """Write all documents as shards under path; returns where each piece of a document lies.

    A piece is ``length`` ids of ``doc_id`` from ``start`` on; it begins at ``byte_offset`` of its shard.
    """
    placed = with_offsets(encoded(docs, vocabulary))
    n_tokens = placed.agg(F.sum("n_tokens")).first()[0] or 0
    n = -(-n_tokens // length)

    pieces = placed_pieces(placed, n, length, per_shard, key, with_ids=True).select("slot", "shard", "offset", "ids")
    lines = records(pieces, -(-n // per_shard), length).select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", RECORD_END).text(path)

    stride = length * ID_TYPE.itemsize + len(RECORD_END)
    return placed_pieces(placed, n, length, per_shard, key).select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        "sequence_id",
        "slot",
        "shard",
        ((F.col("slot") % per_shard) * stride + F.col("offset") * ID_TYPE.itemsize).alias("byte_offset"),
    )


def read_sequences(
    spark: SparkSession, path: str, first_slot: int = 0, length: int = SEQUENCE_LENGTH, per_shard: int = SEQUENCES_PER_SHARD
) -> DataFrame:
    """Slots and ids from first_slot on; earlier shards are not opened."""
    stride = length * ID_TYPE.itemsize + len(RECORD_END)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                rows = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, stride)
                slots = shard * per_shard + np.arange(len(rows))
                keep = slots >= first_slot
                ids = rows[keep, : length * ID_TYPE.itemsize].copy().view(ID_TYPE).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * length, pa.int32()), pa.array(ids.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(slots[keep]), lists], ["slot", "ids"])

    shard = F.regexp_extract("path", SHARD_NAME, 1).cast("long")
    found = spark.read.format("binaryFile").load(path).select("path").where(shard >= first_slot // per_shard).collect()
    files = spark.read.format("binaryFile").load([row.path for row in found])
    return files.select(shard.alias("shard"), "content").mapInArrow(cut, "slot long, ids array<int>")


def order_for_training(spark: SparkSession, root: str, tokenizers: str | None = None, path: str | None = None) -> DataFrame:
    """Write the whole corpus in training order; returns the place of every piece.

    path is the folder for the shards, by default a fresh one under the shared checkpoint folder.
    """
    docs = spark.read.parquet(input_path(root, "documents"))
    return write_shards(docs, word_vocabulary(tokenizers), path or scratch_path(spark, "training-shards"))
