"""Exact set-similarity join on word shingles, with set relations used to skip work.

Documents whose shingle sets have a Jaccard similarity of at least the threshold are linked. Every
document gets the number of its links and the smallest document id that links reach. The steps:

1. Equal sets become one class, so copies are compared once.
2. Shingles are ordered from rare to frequent, by counts over all documents in a table of fixed size.
   Two similar sets share one of their first few shingles; only those are indexed.
3. Each index list has a pivot, its member with the fewest shingles of its own. Every member is
   compared with the pivots of its lists. Sets that are linked to one pivot are connected.
4. Lists that still hold several components are cut into blocks of equal set size and position.
   Sizes and positions bound the overlap, so whole pairs of blocks are skipped; only members of the
   remaining ones that are not yet connected are compared, exactly.
5. A set's links can only lead to sets that its pivots' links reach. Those are compared with it exactly,
   in tiles that count links and keep no pairs.

Before shingles are compared, a sketch of each set bounds how many a pair can share, so whole sets are
built and moved only for the pairs that can still be linked.

The order affects speed only. Defined results: a document without words has no shingles and is linked
with nothing; one with fewer words than a shingle has its whole text as its shingle; null texts are
empty; repeated rows and ties are copies; very long texts are compared whole; an empty table stays empty;
extra columns are ignored. Links of a hot list are split
over tasks by joins on stored tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm import bloom
from shopsight.llm.components import components
from shopsight.llm.scratch import stored
from shopsight.llm.shingles import shingle_sets
from shopsight.sources.tables import input_path

#: Counters for the frequency order; each stands for the shingles of one hash range.
CELL_BITS = 16
BITS_PER_KEY = 12
#: Most sets of a component in one tile, and columns of the matrix that counts their common shingles.
TILE = 128
COLUMNS = 8192
#: Counters in a set's sketch; each stands for the set's shingles of one hash range.
SKETCH_BITS = 8


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """For each cell, how many shingles of all documents fall into it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], size):
                total += np.bincount(_cells(shingles), minlength=len(total)) if len(shingles) > len(total) else 0
                if len(shingles) <= len(total):
                    np.add.at(total, _cells(shingles), 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    counts = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(1 << CELL_BITS, np.int64)
    result[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    return result


def _needed(size: Column, percent: int) -> Column:
    """Fewest common shingles of linked sets with ``size`` shingles in all."""
    return F.ceil(size * percent / (100 + percent))


def _sketch(shingles: np.ndarray) -> bytes:
    """The set's shingles in each hash range, counted up to 255."""
    ranges = (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    return np.minimum(np.bincount(ranges, minlength=1 << SKETCH_BITS), 255).astype(np.uint8).tobytes()


def signatures(docs: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """For each document its set's size, digest and sketch, and the rare shingles that stand for it in the index."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches, rare = [], [], [], []
            for shingles in shingle_sets(batch["text"], size):
                n = len(shingles)
                k = n - (percent * n + 99) // 100 + 1
                sizes.append(n)
                digests.append(_digest(shingles))
                sketches.append(_sketch(shingles))
                rare.append(shingles[np.lexsort((shingles, counts[_cells(shingles)]))[:k]].view(np.int64) if n else np.empty(0, np.int64))
            cuts = np.cumsum([0, *map(len, rare)])
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate(rare) if rare else [], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()), lists],
                ["id", "n", "digest", "sketch", "rare"],
            )

    schema = T.StructType([docs.schema["id"]]).add("n", "long").add("digest", "binary").add("sketch", "binary").add("rare", T.ArrayType(T.LongType()))
    return docs.mapInArrow(sign, schema)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents named in ids and few others, told apart by a Bloom filter."""
    blocks = bloom.blocks_for(ids.count(), BITS_PER_KEY)
    keys = bloom.built(ids.select(F.xxhash64("id").alias("key")), "key", blocks)
    return bloom.with_hits(docs.withColumn("key", F.xxhash64("id")), "key", keys, blocks, "wanted").where("wanted").select("id", "text")


def _sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Shingle sets of the documents named in ids; a Bloom filter spares most others the hashing."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"], size)]
            for at in range(0, len(sets), 256):
                some = sets[at : at + 256]
                cuts = pa.array(np.cumsum([0, *map(len, some)]), pa.int32())
                lists = pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(some), pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, 256), lists], ["id", "shingles"])

    schema = T.StructType([docs.schema["id"]]).add("shingles", T.ArrayType(T.LongType()))
    found = _likely(docs, ids).mapInArrow(hashed, schema)
    return stored(found.join(ids, "id", "left_semi").distinct(), "shingle-sets")


def _ids_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()


def _possible(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches do not rule out enough common shingles.

    Two sets differ by at least as many shingles as their counters do.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(-1, 1 << SKETCH_BITS).astype(np.int16)
                for name in ("sketch_a", "sketch_b")
            )
            sizes = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            twice_common = sizes - np.abs(a - b).sum(axis=1, dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(100 * twice_common >= percent * (2 * sizes - twice_common)))

    sketches = stored(signed.select("id", "n", "sketch").join(_ids_of(pairs), "id", "left_semi").distinct(), "sketches")
    both = pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
    return both.mapInArrow(check, pairs.schema).distinct()


def _linked(pairs: DataFrame, docs: DataFrame, signed: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough.

    An id that several different texts share is linked if one of them is.
    """
    pairs = stored(pairs.select("a", "b").distinct(), "candidate-pairs")
    pairs = stored(_possible(pairs, signed, percent), "possible-pairs")
    sets = _sets_of(docs, stored(_ids_of(pairs), "possible-ids"), size)
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = both.select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("common"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    return common.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def _may_overlap(a: str, b: str, percent: int) -> Column:
    """Whether two index entries can be the first common shingle of linked sets."""
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.pos"), F.col(f"{b}.n") - F.col(f"{b}.pos"))
    return rest >= _needed(F.col(f"{a}.n") + F.col(f"{b}.n"), percent)


def _index(classes: DataFrame) -> DataFrame:
    """Entries of all index lists with two or more members; ``own`` counts a set's shingles outside them."""
    entries = classes.select("id", "n", F.size("rare").alias("k"), F.posexplode("rare").alias("pos", "shingle"))
    shared = entries.groupBy("shingle").count().where("count > 1").select("shingle")
    entries = stored(entries.join(shared, "shingle"), "index-entries")
    in_lists = entries.groupBy("id").agg((F.first("k") - F.count("*")).alias("own"))
    return stored(entries.join(in_lists, "id").select("shingle", "id", "n", "pos", "own"), "index-lists")


def linked_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """Every document's id with ``n_shingles``, ``component_id`` and ``n_links``, the number of documents linked to it."""
    docs = docs.select(docs[id].alias("id"), docs[text].cast("binary").alias("text"))
    signed, classes = _components_of(docs, size, percent)
    counted = _with_links(classes, docs, size, percent).select("digest", "n_links")
    grouped = _with_components(signed, classes).join(counted, "digest", "left")
    n_links = F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long")
    return grouped.select(F.col("id").alias(id), "n_shingles", "component_id", n_links.alias("n_links"))


def _components_of(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The signatures of all documents, and the classes of equal sets with their ``component``."""
    signed = stored(signatures(docs, size, percent, shingle_counts(docs, size)), "signatures")
    classes = signed.where("n > 0 AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.count("*").alias("copies"), F.first("rare").alias("rare")
    )
    classes = stored(classes, "set-classes")
    index = _index(classes)

    pivots = stored(index.groupBy("shingle").agg(F.min(F.struct("own", "id", "n", "pos")).alias("pivot")), "pivots")
    near_pivot = index.alias("x").join(pivots, "shingle").where((F.col("x.id") != F.col("pivot.id")) & _may_overlap("x", "pivot", percent))
    links = stored(_linked(near_pivot.select(F.col("x.id").alias("a"), F.col("pivot.id").alias("b")), docs, signed, size, percent), "pivot-links")

    found = components(links)
    rest = stored(_linked(_unconnected(index, found, percent), docs, signed, size, percent), "other-links")
    if not rest.isEmpty():
        found = components(links.union(rest))
    named = classes.select("digest", "id", "copies").join(found.withColumnRenamed("node", "id"), "id", "left")
    return signed, stored(named.withColumn("component", F.coalesce("component", "id")), "class-components")


def without_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """docs with one row for each component, the one with the smallest id; same columns.

    Documents without an id, or without words, stay. Rows that repeat an id stay together.
    """
    found = _with_components(*_components_of(docs.select(docs[id].alias("id"), docs[text].cast("binary").alias("text")), size, percent))
    others = found.where("id != component_id").select(F.col("id").alias(id)).distinct()
    return docs.join(stored(others, "similar-ids"), id, "left_anti").select(docs.columns)


def _unconnected(index: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may be linked, found block by block."""
    entries = index.join(known.withColumnRenamed("node", "id"), "id", "left")
    entries = stored(entries.withColumn("component", F.coalesce("component", "id")), "labelled-lists")
    low, high = F.min("component").alias("low"), F.max("component").alias("high")
    blocks = entries.groupBy("shingle", "n", "pos").agg(low, high)
    mixed = blocks.groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high").select("shingle")
    blocks = stored(blocks.join(mixed, "shingle"), "blocks")
    a, b = blocks.alias("a"), blocks.alias("b")
    ordered = F.struct("a.n", "a.pos") <= F.struct("b.n", "b.pos")
    one_component = (F.col("a.low") == F.col("b.high")) & (F.col("b.low") == F.col("a.high"))
    open_ = a.join(b, F.col("a.shingle") == F.col("b.shingle")).where(ordered & ~one_component & _may_overlap("a", "b", percent))
    open_ = stored(
        open_.select("a.shingle", F.col("a.n").alias("n"), F.col("a.pos").alias("pos"), F.col("b.n").alias("n_b"), F.col("b.pos").alias("pos_b")),
        "open-blocks",
    )
    left = open_.join(entries.select("shingle", "n", "pos", F.col("id").alias("a"), F.col("component").alias("of_a")), ["shingle", "n", "pos"])
    right = entries.select("shingle", F.col("n").alias("n_b"), F.col("pos").alias("pos_b"), F.col("id").alias("b"), F.col("component").alias("of_b"))
    return left.join(right, ["shingle", "n_b", "pos_b"]).where("of_a != of_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _with_components(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """Give every document its class's component; documents without words keep to themselves."""
    joined = signed.join(classes.select("digest", "component"), "digest", "left")
    alone = (F.col("n") == 0) | F.col("component").isNull() | F.col("id").isNull()
    component = F.when(alone, F.col("id")).otherwise(F.col("component"))
    return joined.select("id", "digest", F.col("n").alias("n_shingles"), component.alias("component_id"))


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """For each pair of sets, how many shingles they share."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[columns] > 1
    rows, columns = rows[shared], (np.cumsum(uses > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    total = np.diag([len(s) for s in sets]).astype(np.int64)
    width = int(columns[-1]) + 1 if len(columns) else 0
    for low in range(0, width, COLUMNS):
        a, b = np.searchsorted(columns, [low, low + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, width - low)), np.float32)
        part[rows[a:b], columns[a:b] - low] = 1
        product = (part @ part.T).astype(np.int64)
        np.fill_diagonal(product, 0)
        total += product
    return total


def _with_links(classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each class's ``digest`` and ``n_links``, how many other documents its documents are linked to.

    The classes of a component are dealt into tiles, and each pair of tiles meets once. Small components
    share a task's group.
    """
    members = classes.groupBy("component").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(classes.join(members, "component"), "component-members")
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("digest"), tiles).cast("int")
    groups = members.count() // TILE + 1
    texts = _likely(docs, members.select("id").distinct()).join(members.withColumn("tiles", tiles).withColumn("tile", tile), "id")
    met = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    met = met.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    group = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(groups))).otherwise(F.xxhash64("component", "low", "high"))
    met = met.select(group.alias("group"), F.xxhash64("component", "low", "high").alias("pair"), "tile", (F.col("low") == F.col("high")).alias("inner"), "digest", "copies", "text")

    def count(table: pa.Table) -> pa.Table:
        digests, copies, tile, inner = (table[name].to_pylist() for name in ("digest", "copies", "tile", "inner"))
        pairs: dict[int, dict[bytes, tuple[int, np.ndarray]]] = {}
        at = 0
        for batch in table.select(["text"]).to_batches():
            for shingles in shingle_sets(batch["text"], size):
                # An id may stand for several texts; only the one of this class counts.
                if _digest(shingles) == digests[at]:
                    pairs.setdefault(table["pair"][at].as_py(), {})[digests[at]] = (at, shingles)
                at += 1
        found: list[tuple[bytes, int]] = []
        for sets in pairs.values():
            places = [k for k, _ in sets.values()]
            common = _common([s for _, s in sets.values()])
            sizes = np.diag(common)
            linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
            np.fill_diagonal(linked, False)
            if not inner[places[0]]:
                of = np.array([tile[k] for k in places])
                linked &= of[:, None] != of
            found += zip(sets, (linked @ np.array([copies[k] for k in places])).tolist())
        return pa.table({"digest": pa.array([d for d, _ in found], pa.binary()), "n": pa.array([n for _, n in found], pa.int64())})

    counts = met.groupBy("group").applyInArrow(count, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    return classes.join(stored(counts, "link-counts"), "digest", "left").select("digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of nearly equal documents in the whole corpus."""
    return linked_documents(spark.read.parquet(input_path(root, "documents")))
