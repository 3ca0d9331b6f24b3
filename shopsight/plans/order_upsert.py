"""Keep a stored per-account order-history table current, a few days of orders at a time.

The stored table has one row per account with its order flags. Merging orders raises the flags of the accounts
that they belong to and adds new accounts; only these rows are written. Flags are maxima, so merging rows twice
changes nothing. The store also remembers how many orders of each day it has seen. A later run merges the
days whose number has changed, so orders that arrive late for an earlier day are not missed.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.config import DEFAULT_WINDOW, AnalysisWindow
from shopsight.operators.orders import ORDER_FLAGS, history_flags, qualifying_order
from shopsight.sources.storage import run_folder
from shopsight.sources.tables import read_input
from shopsight.streaming.jobs import ORDER_FLAG_SCHEMA
from shopsight.streaming.store import KeyedStore

DAYS_AT_ONCE = 365


class OrderFlagStore:
    """The stored tables ``order_flags``, keyed by ``user_id``, and ``merged_days`` under a folder."""

    def __init__(self, path: str, window: AnalysisWindow = DEFAULT_WINDOW):
        self.window = window
        self.flags = KeyedStore(f"{path}/order_flags", ["user_id"])
        self.days = KeyedStore(f"{path}/merged_days", ["date"])

    def merge(self, orders: DataFrame) -> None:
        """Raise the stored flags by the given orders."""
        new = orders.where(qualifying_order(self.window)).groupBy("user_id").agg(*history_flags(self.window))
        old = self.read(orders.sparkSession).withColumnsRenamed({c: f"_{c}" for c in ORDER_FLAGS})
        raised = new.join(old, "user_id", "left").select("user_id", *(F.greatest(c, f"_{c}").alias(c) for c in ORDER_FLAGS))
        self.flags.upsert(raised)

    def catch_up(self, orders: DataFrame, days_at_once: int = DAYS_AT_ONCE) -> list:
        """Merge all days that have other orders than when they were merged last, in their order; returns these days."""
        spark = orders.sparkSession
        counts = orders.groupBy("date").agg(F.count("*").alias("n_orders"))
        seen = self.days.read(spark, counts.schema)
        changed = [r.date for r in counts.join(seen, ["date", "n_orders"], "left_anti").orderBy("date").collect()]
        for days in batched(changed, days_at_once):
            self.merge(orders.where(F.col("date").isin(*days)))
        if changed:
            self.days.upsert(counts.where(F.col("date").isin(*changed)))
        return changed

    def read(self, spark: SparkSession) -> DataFrame:
        return self.flags.read(spark, ORDER_FLAG_SCHEMA)


def order_flags_upsert(spark: SparkSession, root: str, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Merge the orders of all days into a fresh store, day after day, and read it back."""
    store = OrderFlagStore(run_folder(spark, "order_flags_upsert"), window)
    store.catch_up(read_input(spark, root, "customer_orders"))
    return store.read(spark)
