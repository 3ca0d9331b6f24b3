"""Running totals inside groups of any size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.scratch import stored

#: Of each kind of total: how to combine two, and how to take a first part off again.
KINDS = {"sum": (np.add, np.subtract), "bit_xor": (np.bitwise_xor, np.bitwise_xor)}


def with_running(rows: DataFrame, group: str, order: list[str], totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """rows with the total of each row and all before it in its group, in the given order (nulls first).

    ``totals`` maps a new column to a kind of total and a long column; neither that nor the group may be null. Rows
    are range partitioned and sorted, so a large group spans many tasks, each of which adds up its own part.
    At most one group goes on into each partition; what it held before is then added from a summary with
    one row for each partition. Rows equal in group and order follow each other in no fixed order.
    """

    kinds = {name: kind for name, (kind, _) in totals.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, last = TaskContext.get().partitionId(), 0, None
        held = dict.fromkeys(kinds, np.int64(0))
        for batch in filter(len, batches):
            groups, rank = batch.column(group), np.arange(len(batch))
            starts = np.ones(len(batch), bool)
            starts[0] = not seen or groups[0].as_py() != last
            starts[1:] = pc.not_equal(groups[1:], groups[:-1]).to_numpy(zero_copy_only=False)
            # The first row of each row's group; -1 if an earlier batch has it.
            first = np.maximum.accumulate(np.where(starts, rank, -1))
            columns = {name: batch.column(name) for name in batch.schema.names}
            for name, kind in kinds.items():
                combine, take_off = KINDS[kind]
                so_far = combine.accumulate(columns[name].to_numpy())
                value = take_off(so_far, np.where(first > 0, so_far[first - 1], 0))
                value[first < 0] = combine(value[first < 0], held[name])
                held[name], columns[name] = value[-1], pa.array(value)
            columns["_part"], columns["_row"] = pa.array(np.full(len(batch), part)), pa.array(seen + rank)
            seen, last = seen + len(batch), groups[-1].as_py()
            yield pa.RecordBatch.from_pydict(columns)

    valued = rows.withColumns({name: value for name, (_, value) in totals.items()})
    schema = valued.withColumns({c: F.lit(0).cast("long") for c in ("_part", "_row")}).schema
    placed = valued.repartitionByRange(group, *order).sortWithinPartitions(group, *order).mapInArrow(scan, schema)
    placed = stored(placed, "running")

    ends = placed.groupBy("_part").agg(F.min_by(group, "_row").alias("first"), F.max_by(F.struct(F.col(group).alias("group"), *totals), "_row").alias("last"))
    carried, before = [], None
    for part in ends.orderBy("_part").collect():
        if before and part.first == before[0]:
            carried.append((part["_part"], *before))
        goes_on = [before[1:]] if before and part.first == before[0] == part.last.group else []
        values = zip(*[tuple(part.last[name] for name in kinds), *goes_on])
        before = (part.last.group, *(int(reduce(KINDS[kind][0], map(np.int64, some))) for kind, some in zip(kinds.values(), values)))
    if not carried:
        return placed.drop("_part", "_row")
    fields = ", ".join(f"_{name} long" for name in kinds)
    earlier = rows.sparkSession.createDataFrame(carried, f"_of long, _group {rows.schema[group].dataType.simpleString()}, {fields}")
    joined = placed.join(F.broadcast(earlier), (F.col("_part") == F.col("_of")) & (F.col(group) == F.col("_group")), "left")
    added = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}
    whole = (added[kind](F.col(name), F.coalesce(f"_{name}", F.lit(0))).alias(name) for name, kind in kinds.items())
    return joined.select(*rows.columns, *whole)
