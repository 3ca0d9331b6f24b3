"""Concatenate and cut: token sequences of one fixed length from documents laid end to end.

The first pass encodes every document, ends it with a separator id and stores the ids with their
place inside their partition. Prefix sums over the partitions' token totals then give every partition
its global offset, and the second pass cuts all documents at multiples of the sequence length. A
sequence that spans two partitions is made of boundary records: pieces with the same sequence id and
consecutive offsets. No document moves, none is padded, and only the very last sequence is short.

The stored ids are the only thing that the second pass reads, so lost executors can't change the cuts.
Defined results: a null or empty text is its separator alone; repeated rows are packed each on its
own; a very long text spans as many sequences as it fills; an empty table gives no pieces; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm.scratch import stored
from shopsight.llm.tokens import ID_TYPE, word_encoder, word_vocabulary
from shopsight.sources.tables import input_path

SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 1
PIECE_TYPE = np.dtype("<u4")
#: Bytes of ids that a task hands back at a time.
BATCH_BYTES = 4 << 20


def encoded(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text", separator: int = SEPARATOR_ID) -> DataFrame:
    """Stored ids of every document, with its partition and the ids before it there."""
    end = np.array([separator], ID_TYPE).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, encoder = TaskContext.get().partitionId(), 0, word_encoder(vocabulary)
        for batch in batches:
            texts = (t.as_py() or b"" for t in batch.column(1))
            ids = pa.array([found + end for found in encoder.encode(texts)], pa.binary())
            sizes = np.diff(np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1)) // ID_TYPE.itemsize
            places = at + np.cumsum(sizes, dtype=np.int64) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(places), pa.array(sizes.astype(np.int64)), ids],
                ["id", "part", "place", "n_tokens", "ids"],
            )

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id].dataType),
            T.StructField("part", T.IntegerType()),
            T.StructField("place", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return stored(docs.select(docs[id].alias("id"), docs[text].cast("binary").alias("text")).mapInArrow(encode, schema), "token-ids")


def with_offsets(documents: DataFrame) -> DataFrame:
    """documents of :func:`encoded` with ``first``, the number of ids before each in the whole corpus."""
    totals = documents.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    # One row for each input partition.
    return documents.join(F.broadcast(starts), "part").withColumn("first", F.col("part_start") + F.col("place"))


def packed(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row for each piece of a document, as :func:`cut_pieces` returns them."""
    return cut_pieces(with_offsets(encoded(docs, vocabulary, id, text)), length).withColumnRenamed("id", id)


def cut_pieces(placed: DataFrame, length: int = SEQUENCE_LENGTH, id_type: np.dtype = PIECE_TYPE) -> DataFrame:
    """Documents of :func:`with_offsets` cut at multiples of length, with their ids as bytes of id_type.

    ``start`` counts the document's ids before the piece; ``sequence_id`` and ``offset`` say where it lies.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for i, (first, total, data) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3))):
                ids = np.frombuffer(data.as_buffer(), ID_TYPE).astype(id_type)
                start = 0
                while start < total:
                    sequence, offset = divmod(first + start, length)
                    stop = min(total, start + length - offset)
                    rows.append((i, start, stop - start, total, sequence, offset, ids[start:stop].tobytes()))
                    held += (stop - start) * id_type.itemsize
                    start = stop
                    if held > BATCH_BYTES:
                        yield _pieces(batch.column(0), rows)
                        rows, held = [], 0
            if rows:
                yield _pieces(batch.column(0), rows)

    schema = T.StructType(
        [placed.schema["id"]]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("ids", T.BinaryType())]
    )
    return placed.select("id", "first", "n_tokens", "ids").mapInArrow(cut, schema)


def _pieces(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    at, *numbers, data = zip(*rows)
    columns = [ids.take(pa.array(at, pa.int32())), *(pa.array(n, pa.int64()) for n in numbers), pa.array(data, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack the whole corpus; every piece carries a checksum of its ids instead of the ids.

    tokenizers is the folder of the vocabulary file, by default that of the variable TOKENIZER_DIR.
    """
    return piece_checksums(spark.read.parquet(input_path(root, "documents")), word_vocabulary(tokenizers))


def piece_checksums(docs: DataFrame, vocabulary: str) -> DataFrame:
    return packed(docs, vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
