"""Joins of streams by way of stored rows.

The two sides of a join come as one stream of rows marked with their ``side``. Each micro-batch is stored, and its
rows are joined with those of all batches so far, so that every pair is found once, whichever side came first. These
are ordinary joins of tables: no row is kept in a state store.

A folder of a batch appears whole, under the number of the batch, or not at all. A batch that is repeated after a
failure keeps the folders that it has already.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.sources.storage import _filesystem, _list_names


def put_batch(rows: DataFrame, folder: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Store the rows of a batch in its own folder, unless it is there."""
    spark = rows.sparkSession
    fs, target = _filesystem(spark, f"{folder}/{batch_id:020d}")
    if fs.exists(target):
        return
    _, written = _filesystem(spark, f"{folder}-unfinished/{batch_id:020d}-{uuid4().hex[:12]}")
    rows.write.partitionBy(*by).parquet(written.toString())
    fs.mkdirs(target.getParent())
    if not fs.rename(written, target):
        raise OSError(f"cannot rename {written} to {target}")


class Arrivals:
    """The rows that have arrived on both sides of a join, by batch."""

    def __init__(self, folder: str, schema: T.StructType):
        self.folder = folder
        self.schema = schema

    def put(self, rows: DataFrame, batch_id: int) -> None:
        put_batch(rows, self.folder, batch_id, ("side",))

    def _read(self, spark: SparkSession, side: str, batches: list[str]) -> DataFrame:
        # The folder of a side is missing if a batch has no row of it.
        paths = [f"{self.folder}/{b}/side={side}" for b in batches if f"side={side}" in _list_names(spark, f"{self.folder}/{b}")]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def new(self, spark: SparkSession, side: str, batch_id: int) -> DataFrame:
        return self._read(spark, side, [f"{batch_id:020d}"])

    def pairs(self, spark: SparkSession, left: str, right: str, batch_id: int, join) -> DataFrame:
        """What ``join`` makes of the new rows of either side with all rows of the other."""
        batches = [b for b in _list_names(spark, self.folder) if b <= f"{batch_id:020d}"]
        found = join(self.new(spark, left, batch_id), self._read(spark, right, batches))
        if len(batches) == 1:
            return found
        return found.unionByName(join(self._read(spark, left, batches[:-1]), self.new(spark, right, batch_id)))
