"""The prefix tree against brute force and odd rows; all chat turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from shopsight.llm.conversation_trie import joined_digests, prefix_trie


def brute(conversations):
    """All nodes of a mapping from id to (role, text) turns."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    rows = set()
    for path, inside in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = sum(len(p) == len(path) + 1 for p in below)
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in inside if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        rows.add((inside[0], len(path), parent, len(inside), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed):
    rng = random.Random(seed)
    texts = ["hé", "hi", "", "bye", "ok then"]
    conversations = {}
    for c in rng.sample(range(-20, 900), 90):
        start = list(rng.choice(list(conversations.values()))) if conversations and rng.random() < 0.7 else []
        start = start[: rng.randint(0, len(start))]
        conversations[c] = start + [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.choice([0, 0, 1, 2, 5, 11]))]
    return conversations


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_brute_force(spark, seed):
    conversations = made_up(seed)
    rows = [(c, None if i == 0 else 3 * i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], "conv_id long, turn long, role string, text string, key1 string")
    ids = spark.createDataFrame([(c,) for c in conversations], "id long")
    assert sorted(map(str, map(tuple, prefix_trie(turns.repartition(5), ids).collect()))) == sorted(map(str, brute(conversations)))


def test_equal_conversations_and_one_long_one(spark):
    conversations = {c: [("user", "hello"), ("bot", "hi")] for c in range(300)}
    conversations[300] = [("user", "hello")] + [("bot", str(i % 3)) for i in range(150)]
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in prefix_trie(turns).collect()} == brute(conversations)


def test_turns_of_one_number_keep_one_order(spark):
    rows = [(c, 0, "user", text) for c, texts in ((1, "ab"), (2, "ba"), (3, "abb")) for text in texts]
    nodes = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert max(r.n_convs for r in nodes if r.depth == 2) >= 2


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).collect() == []


def test_digests_join_long_lists_in_stretches(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS k", "id").repartition(7)
    found = {r.k: r.sha256 for r in joined_digests(rows, ["k"], "id", at_once=16).collect()}
    assert found == {k: hashlib.sha256(",".join(map(str, range(k, 1000, 3))).encode()).hexdigest() for k in range(3)}
