"""A keyed table updated by micro-batches (merge on read).

Each micro-batch appends its changed rows as a new immutable attempt folder
and then creates a commit marker; readers take, per key, the row of the
greatest committed batch id. A batch replayed after a failure writes a new
attempt with the same rows, so reading is unaffected; nothing is ever
overwritten or deleted. :meth:`KeyedStore.compact` folds the committed
batches into a snapshot that later reads start from, which keeps reads cheap
on long-running streams.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.sources.storage import _list_names, _touch


class KeyedStore:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _markers(self, spark: SparkSession, folder: str) -> list[tuple[int, str]]:
        out = []
        for name in _list_names(spark, f"{self.path}/{folder}"):
            if not name.startswith("."):
                batch, attempt = name.split("-", 1)
                out.append((int(batch), attempt))
        return out

    def _commits(self, spark: SparkSession) -> list[tuple[int, str]]:
        return self._markers(spark, "_commits")

    def _live_paths(self, spark: SparkSession) -> list[str]:
        """The newest snapshot (if any) plus every batch committed after it."""
        snapshots = self._markers(spark, "_snapshots")
        paths, since = [], -1
        if snapshots:
            since, attempt = max(snapshots)
            paths.append(f"{self.path}/snapshots/batch={since:020d}/attempt={attempt}")
        for b, a in self._commits(spark):
            if b > since:
                paths.append(f"{self.path}/batches/batch={b:020d}/attempt={a}")
        return paths

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> str:
        """Record the new values of changed keys, by default on top of all that is stored; returns where."""
        if batch_id is None:
            batch_id = 1 + max((b for b, _ in self._commits(changes.sparkSession)), default=-1)
        attempt = uuid.uuid4().hex[:12]
        target = f"{self.path}/batches/batch={batch_id:020d}/attempt={attempt}"
        changes.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(target)
        _touch(changes.sparkSession, f"{self.path}/_commits/{batch_id:020d}-{attempt}")
        return target

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """Current rows: per key, the values of the latest committed batch."""
        paths = self._live_paths(spark)
        if not paths:
            return spark.createDataFrame([], schema)
        stored = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
        rows = spark.read.schema(stored).parquet(*paths)
        values = [c for c in schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*schema.fieldNames())

    def pending_batches(self, spark: SparkSession) -> int:
        return len(self._live_paths(spark))

    def compact(self, spark: SparkSession, schema) -> None:
        """Fold the live batches into one snapshot, so later reads skip them.

        The snapshot carries the newest committed batch id; batches committed
        afterwards are read on top of it. Nothing is deleted.
        """
        commits = self._commits(spark)
        if not commits:
            return
        newest = max(b for b, _ in commits)
        attempt = uuid.uuid4().hex[:12]
        target = f"{self.path}/snapshots/batch={newest:020d}/attempt={attempt}"
        current = self.read(spark, schema).withColumn("_batch", F.lit(newest).cast("long"))
        current.write.mode("errorifexists").parquet(target)
        _touch(spark, f"{self.path}/_snapshots/{newest:020d}-{attempt}")
