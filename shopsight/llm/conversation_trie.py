"""The tree of shared beginnings of many conversations.

A node stands for a sequence of turns with which at least one conversation starts. Turns are replaced by
digests at once, so no text moves. Every four turns of a conversation form a block, and a block's key is a
running digest of all turns up to its end. Conversations are first grouped by these keys. Where all members of a
node go on with the same block, every turn of the block is a node with the same members and nothing more
is compared. Only where they go on with different blocks are those cut into turns and grouped again.

Sums over whole subtrees need no walk through the tree. Each node belongs to its smallest member, and a
member owns the last part of its own path. What the members of a node own, plus what its smallest member
holds above that, is the node's subtree.

Groups may be of any size: a very long conversation is spread over tasks, and shared beginnings are summed up
before they are shuffled. Defined results: turns follow each other by ``turn``, null first, and turns of the same number
by a digest of their content; repeated turns count as often as they occur; a null role or text equals an
empty one; a turn without a conversation id is left out; without conversations there is no node at all;
other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.running import with_running
from shopsight.llm.scratch import stored

BLOCK_TURNS = 4
#: Ids that are joined into one text before the texts are hashed in order.
IDS_AT_ONCE = 10_000
START, END = ["start1", "start2"], ["end1", "end2"]
KEY, PARENT = ["key1", "key2"], ["parent1", "parent2"]


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Two 64-bit hashes for each turn and its place, and the bytes of its text."""
    role, text = (F.coalesce(turns[c], F.lit("")) for c in (role, text))
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    digests = turns.where(turns[conversation].isNotNull()).select(
        turns[conversation].alias("conv"), turns[turn].alias("turn"), content.alias("digest"), F.octet_length(text).cast("long").alias("bytes")
    )
    placed = with_running(digests, "conv", ["turn", "digest"], {"place": ("sum", F.lit(1).cast("long"))})
    return placed.select(
        "conv", (F.col("place") - 1).alias("place"), "bytes", F.xxhash64("place", "digest").alias("hash1"), F.xxhash64("digest", "place").alias("hash2")
    )


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """Blocks of consecutive turns, with the keys and the bytes of all turns before and up to their end."""
    turn = F.struct("place", "hash1", "hash2", "bytes")
    blocks = turns.groupBy("conv", F.floor(F.col("place") / size).alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"),
        F.bit_xor("hash1").alias("own1"),
        F.bit_xor("hash2").alias("own2"),
        F.sum("bytes").alias("own_bytes"),
    )
    totals = {"end1": ("bit_xor", F.col("own1")), "end2": ("bit_xor", F.col("own2")), "end_bytes": ("sum", F.col("own_bytes"))}
    return with_running(blocks, "conv", ["block"], totals).select(
        "conv",
        "turns",
        *END,
        F.col("end1").bitwiseXOR(F.col("own1")).alias("start1"),
        F.col("end2").bitwiseXOR(F.col("own2")).alias("start2"),
        (F.col("end_bytes") - F.col("own_bytes")).alias("start_bytes"),
    )


def _cut(blocks: DataFrame, measures: list[str]) -> DataFrame:
    """One row for each turn of each block: the node that it ends, and the node before."""

    def key(number: int, turns: Column) -> Column:
        return F.aggregate(turns, F.col(f"start{number}"), lambda so_far, t: so_far.bitwiseXOR(t[f"hash{number}"]))

    def node(turn: Column, i: Column) -> Column:
        before, upto = F.slice("turns", 1, i), F.slice("turns", 1, i + 1)
        return F.struct(
            (turn["place"] + 1).alias("depth"),
            turn["bytes"].alias("bytes"),
            F.aggregate(before, F.col("start_bytes"), lambda n, t: n + t["bytes"]).alias("bytes_before"),
            *(key(n, before).alias(f"parent{n}") for n in (1, 2)),
            *(key(n, upto).alias(f"key{n}") for n in (1, 2)),
        )

    return blocks.select(F.explode(F.transform("turns", node)).alias("node"), *measures).select("node.*", *measures)


def _nodes(blocks: DataFrame, branching: DataFrame, measures: dict[str, tuple[str, str]]) -> DataFrame:
    """All nodes but the root, with measures over their members: name -> (aggregate, column of blocks).

    ``branching`` holds the keys after which members go on with different blocks.
    """
    found = [F.call_function(kind, F.col(value)).alias(name) for name, (kind, value) in measures.items()]
    again = [F.call_function(kind, F.col(name)).alias(name) for name, (kind, _) in measures.items()]
    content = [F.first(c).alias(c) for c in ("turns", "start_bytes")]
    shared = stored(blocks.groupBy(*START, *END).agg(*content, *found), "shared-blocks")
    same = _cut(shared.join(branching, START, "left_anti"), list(measures))
    apart = _cut(shared.join(branching, START, "left_semi"), list(measures))
    of_node = [c for c in apart.columns if c not in measures]
    return same.unionByName(apart.groupBy(*of_node).agg(*again))


def joined_digests(rows: DataFrame, keys: list[str], value: str, at_once: int = IDS_AT_ONCE) -> DataFrame:
    """SHA-256 of the ascending values of each key, as decimals joined by commas.

    A key may have any number of values. They are joined in stretches first, in many tasks; then the
    stretches of a key pass through one hash, which can't be computed in parts.
    """
    n = len(keys)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for key, same in groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda r: r[:n]):
                for some in batched((r[n] for r in same), at_once):
                    done.append((*key, some[0], ",".join(map(str, some))))
            yield _rows(done, [*batch.schema.types, pa.string()], [*batch.schema.names, "text"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, types = None, None, []
        for batch in batches:
            done, types = [], batch.schema.types[:n]
            for *key, text in zip(*(batch.column(i).to_pylist() for i in (*range(n), n + 1))):
                if key == last:
                    state.update(b"," + text.encode())
                else:
                    if state:
                        done.append((*last, state.hexdigest()))
                    last, state = key, hashlib.sha256(text.encode())
            yield _rows(done, [*types, pa.string()], [*keys, "sha256"])
        if state:
            yield _rows([(*last, state.hexdigest())], [*types, pa.string()], [*keys, "sha256"])

    ordered = rows.select(*keys, value).repartitionByRange(*keys, value).sortWithinPartitions(*keys, value)
    stretches = ordered.mapInArrow(join, ordered.withColumn("text", F.lit("")).schema)
    stretches = stretches.repartition(*keys).sortWithinPartitions(*keys, value)
    return stretches.mapInArrow(digest, rows.select(*keys, F.lit("").alias("sha256")).schema)


def _rows(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """One row for each distinct beginning, the empty one included.

    ``conversations`` may name further conversations in its first column; without turns they belong to
    the root alone. A node is known by its smallest member and its depth. Returned are also its parent's smallest
    member, its members, children and the childless nodes in its subtree; ``saved_tokens``, the bytes of text that
    its subtree's members would repeat if each kept its own copy; and a digest of the members that end there.
    """
    placed = stored(_turns(turns, conversation, turn, role, text), "turn-digests")
    blocks = stored(_blocks(placed, block_turns), "turn-blocks")

    zero = F.lit(0).cast("long")
    parts = placed.select("conv", "hash1", "hash2", "bytes")
    if conversations is not None:
        named = conversations.select(F.col(conversations.columns[0]).alias("conv")).dropna()
        parts = parts.unionByName(named.select("conv", *(zero.alias(c) for c in ("hash1", "hash2", "bytes"))))
    whole = parts.groupBy("conv").agg(F.bit_xor("hash1").alias("key1"), F.bit_xor("hash2").alias("key2"), F.sum("bytes").alias("total"))
    whole = stored(whole, "conversation-ends")

    # Nodes with their members, and the part of its path that each conversation owns.
    root = whole.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    at_root = {"depth": 0, "bytes": 0, "bytes_before": 0, "key1": 0, "key2": 0}
    root = root.withColumns({c: F.lit(n).cast("long") for c, n in at_root.items()})
    branching = stored(blocks.select(*START, *END).distinct().groupBy(*START).count().where("count > 1").drop("count"), "branching")
    nodes = _nodes(blocks.withColumn("one", F.lit(1).cast("long")), branching, {"conv_id": ("min", "conv"), "n_convs": ("sum", "one")})
    nodes = stored(nodes.unionByName(root, allowMissingColumns=True), "nodes")
    top = F.struct("depth", *PARENT)
    owned = nodes.groupBy("conv_id").agg(F.min(top).alias("top"), F.max("depth").alias("deepest"), F.sum("bytes").alias("owned"))
    owned = stored(owned.select("conv_id", "top.*", "deepest", "owned"), "owned").withColumnRenamed("depth", "top")

    # A conversation that owns nothing above its first node branches off from another one's node.
    branches = owned.where("top > 0").groupBy(*(F.col(p).alias(k) for p, k in zip(PARENT, KEY))).agg(F.count("*").alias("branches"))
    branches = stored(branches, "branches")
    owners = whole.join(owned.withColumnRenamed("conv_id", "conv"), "conv", "left").join(branches, KEY, "left")
    owners = owners.select(
        "conv",
        "total",
        F.coalesce("owned", zero).alias("owned"),
        F.when(F.col("owned").isNotNull() & F.col("branches").isNull(), 1).otherwise(0).cast("long").alias("leaf"),
    )
    owners = stored(owners, "owners")

    # Sums over the members of each node.
    sums = {"sum_total": ("sum", "total"), "sum_owned": ("sum", "owned"), "n_leaves": ("sum", "leaf")}
    of_members = _nodes(blocks.join(owners, "conv"), branching, sums).select(*KEY, *sums)
    of_all = owners.agg(*(F.sum(value).alias(name) for name, (_, value) in sums.items())).select(zero.alias("key1"), zero.alias("key2"), *sums)

    parents = nodes.select(*(F.col(k).alias(p) for p, k in zip(PARENT, KEY)), F.col("conv_id").alias("parent_of_top"))
    tops = owned.where("top > 0").join(parents, PARENT).select("conv_id", "parent_of_top")
    owned = stored(owned.join(tops, "conv_id", "left"), "paths").join(owners.select(F.col("conv").alias("conv_id"), "total"), "conv_id")
    ends = joined_digests(whole, KEY, "conv")
    found = (
        nodes.join(of_members.unionByName(of_all), KEY)
        .join(branches, KEY, "left")
        .join(ends, KEY, "left")
        .join(owned.select("conv_id", "top", "deepest", "owned", "total", "parent_of_top"), "conv_id")
    )
    # Bytes from the node's last turn on: of every member's own copy, and of the distinct nodes.
    copies = F.col("sum_total") - F.col("n_convs") * F.col("bytes_before")
    distinct = F.col("sum_owned") - F.col("owned") + F.col("total") - F.col("bytes_before")
    return found.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent_of_top")).alias("parent_conv_id"),
        "n_convs",
        (F.coalesce("branches", zero) + F.when(F.col("deepest") > F.col("depth"), 1).otherwise(0)).alias("n_children"),
        "n_leaves",
        (copies - distinct).alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
