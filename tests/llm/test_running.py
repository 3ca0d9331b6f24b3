"""Running totals against plain loops."""

import random
from collections import defaultdict
from functools import reduce
from operator import xor

from pyspark.sql import functions as F

from shopsight.llm.running import with_running


def test_totals_go_on_where_a_group_spans_many_partitions(spark):
    rng = random.Random(6)
    rows = [("hot", i, rng.getrandbits(62)) for i in range(3000)] + [(f"g{i % 40}", i, i) for i in range(500)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, at long, v long").repartition(5)
    found = defaultdict(list)
    for r in with_running(df, "g", ["at"], {"n": ("sum", F.lit(1).cast("long")), "x": ("bit_xor", F.col("v"))}).collect():
        found[r.g].append((r.at, r.v, r.n, r.x))
    assert sum(map(len, found.values())) == len(rows)
    for some in found.values():
        some.sort()
        assert [n for _, _, n, _ in some] == list(range(1, len(some) + 1))
        assert all(r[3] == reduce(xor, (v for _, v, _, _ in some[: i + 1])) for i, r in enumerate(some) if i % 97 == 0 or i == len(some) - 1)
