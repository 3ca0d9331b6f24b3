"""Order history: window and earlier orders, per-account flags, sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.config import (
    ALL_DAYS,
    BUSINESS_LINES,
    COUNTER_PREFIX,
    DEFAULT_WINDOW,
    FOOD_LINES,
    GROCERY_LINES,
    NON_RETAIL_TYPE_IDS,
    PAST_EXCLUDED_TYPE_IDS,
    AnalysisWindow,
)
from shopsight.functions.codes import any_above_zero, before_window, flag, identified, in_window, type_allowed
from shopsight.sources.storage import reliable_checkpoint

ORDER_FLAGS = ("has_food", "has_qc", "had_qc", "had_market")

WINDOW_ORDER_COLUMNS = ("user_id", "ordered_at", "business_type_id", "order_id") + tuple(
    COUNTER_PREFIX + line for line in BUSINESS_LINES
)
PAST_ORDER_COLUMNS = ("user_id", "ordered_at", "business_type_id", "order_id") + tuple(
    COUNTER_PREFIX + line for line in GROCERY_LINES
)


def _counters(lines):
    return [COUNTER_PREFIX + line for line in lines]


def _is_window_order(window: AnalysisWindow, excluded=NON_RETAIL_TYPE_IDS):
    return in_window("date", window.start, window.end) & type_allowed("business_type_id", excluded)


def _is_past_order(window: AnalysisWindow, excluded=PAST_EXCLUDED_TYPE_IDS):
    return before_window("date", window.start) & type_allowed("business_type_id", excluded)


def window_orders(orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Distinct retail orders partitioned inside the window, nine counters kept."""
    return orders.where(_is_window_order(window)).select(*WINDOW_ORDER_COLUMNS).distinct()


def past_orders(orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Distinct grocery orders partitioned before the window, whole history."""
    return orders.where(_is_past_order(window)).select(*PAST_ORDER_COLUMNS).distinct()


def order_flags(orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per account with window retail orders: food and grocery 0/1 flags.

    Flags are maxima, which repeated rows cannot change, so the rows are not
    deduplicated first.
    """
    return _food_and_grocery(orders.where(_is_window_order(window)), "user_id")


def monthly_order_flags(orders: DataFrame) -> DataFrame:
    """As :func:`order_flags`, for every account and calendar month with retail orders."""
    month = F.trunc("date", "month").alias("month")
    return _food_and_grocery(orders.where(_is_window_order(ALL_DAYS)), "user_id", month)


def _food_and_grocery(orders: DataFrame, *keys) -> DataFrame:
    return orders.groupBy(*keys).agg(
        F.max(flag(any_above_zero(_counters(FOOD_LINES)))).alias("has_food"),
        F.max(flag(any_above_zero(_counters(GROCERY_LINES)))).alias("has_qc"),
    )


def past_order_flags(orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per account with grocery orders before the window: any grocery, and market."""
    return (
        orders.where(_is_past_order(window))
        .groupBy("user_id")
        .agg(
            F.max(flag(any_above_zero(_counters(GROCERY_LINES)))).alias("had_qc"),
            F.max(flag(any_above_zero(_counters(["market"])))).alias("had_market"),
        )
    )


def qualifying_order(window: AnalysisWindow = DEFAULT_WINDOW):
    """Orders that feed the history flags: retail in the window or grocery before it."""
    return _is_window_order(window) | _is_past_order(window)


def history_flags(window: AnalysisWindow = DEFAULT_WINDOW) -> list:
    """The four per-account flag aggregates over qualifying orders.

    Each row contributes to the flags of its own side only; all four are
    maxima, so repeated rows and re-delivered orders change nothing.
    """
    in_w = _is_window_order(window)
    past = _is_past_order(window)
    return [
        F.max(flag(in_w & any_above_zero(_counters(FOOD_LINES)))).alias("has_food"),
        F.max(flag(in_w & any_above_zero(_counters(GROCERY_LINES)))).alias("has_qc"),
        F.max(flag(past & any_above_zero(_counters(GROCERY_LINES)))).alias("had_qc"),
        F.max(flag(past & any_above_zero(_counters(["market"])))).alias("had_market"),
    ]


def order_history(orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Four order-history flags per account from one scan and one aggregation.

    Window and earlier orders are read together and an account without rows
    on a side gets 0 there. Orders after the window are pruned at the scan.
    """
    return (
        orders.where(F.col("date") <= F.lit(window.end))
        .where(qualifying_order(window))
        .groupBy("user_id")
        .agg(*history_flags(window))
    )


def order_sequence(orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW, partitions: int | None = None) -> DataFrame:
    """Window orders numbered per account, with days since the previous order.

    Ordered by order time, ties broken by order id; the latency is 0 for the
    first order and counts calendar days between the order days.

    The numbering never puts one account in one task. Orders are range
    partitioned on (account, time, id), so a heavy account spans several
    partitions in order; each (partition, account) piece is numbered locally,
    and a small summary of the pieces (their row counts and last order day)
    gives every piece its offset and the day of the order just before it.
    The pieces are checkpointed once, so both uses see the same partition ids.
    """
    spark = orders.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ["user_id", "ordered_at", "order_id"]
    rows = reliable_checkpoint(
        window_orders(orders, window)
        .select("user_id", "order_id", "ordered_at", "business_type_id")
        .repartitionByRange(n, *ordered)
        .withColumn("_piece", F.spark_partition_id())
        .withColumn("_day", F.to_date("ordered_at"))
    )
    local = Window.partitionBy("_piece", "user_id").orderBy("ordered_at", "order_id")
    numbered = rows.withColumn("_n", F.row_number().over(local)).withColumn("_prev", F.lag("_day").over(local))
    pieces = numbered.groupBy("user_id", "_piece").agg(
        F.count(F.lit(1)).alias("_rows"), F.max_by("_day", F.struct("ordered_at", "order_id")).alias("_last")
    )
    by_piece = Window.partitionBy("user_id").orderBy("_piece")
    offsets = pieces.select(
        "user_id",
        "_piece",
        F.coalesce(F.sum("_rows").over(by_piece.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(by_piece).alias("_before"),
    )
    return numbered.join(offsets, ["user_id", "_piece"], "inner").select(
        "user_id",
        "order_id",
        "ordered_at",
        "business_type_id",
        (F.col("_offset") + F.col("_n")).cast("int").alias("order_count"),
        F.datediff("_day", F.coalesce("_prev", "_before", "_day")).cast("int").alias("purchase_latency"),
    )


def purchase_latency_quantiles(sequence: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of repeat-order latency per type.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy), so a dominant business type costs no more than a small one.
    """
    return (
        sequence.where(F.col("order_count") > 1)
        .groupBy("business_type_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.percentile_approx("purchase_latency", 0.5, accuracy).cast("int").alias("p50"),
            F.percentile_approx("purchase_latency", 0.9, accuracy).cast("int").alias("p90"),
        )
    )


def transaction_check(funnel: DataFrame, orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Accounts per day and vertical with a tracked transaction, a confirmed order, or both.

    Both sides are appended and reduced to one row per account, day and vertical, so nothing is joined.
    """
    tracked = funnel.where(in_window("date", window.start, window.end) & identified("user_id") & (F.col("transaction_dummy") > 0))
    tracked = tracked.select("date", "vertical", "user_id", F.lit(True).alias("tracked"))
    ordered_lines = F.array_compact(F.array(*(F.when(F.col(COUNTER_PREFIX + line) > 0, F.lit(line)) for line in BUSINESS_LINES)))
    day = F.to_date("ordered_at")
    ordered = orders.where(in_window(day, window.start, window.end) & type_allowed("business_type_id", NON_RETAIL_TYPE_IDS)).select(
        day.alias("date"), F.explode(ordered_lines).alias("vertical"), F.col("user_id").cast("string").alias("user_id"), F.lit(False).alias("tracked")
    )
    accounts = tracked.unionByName(ordered).groupBy("date", "vertical", "user_id")
    accounts = accounts.agg(F.bool_or("tracked").alias("tracked"), F.bool_or(~F.col("tracked")).alias("ordered"))
    return accounts.groupBy("date", "vertical").agg(
        F.count_if(F.col("tracked") & F.col("ordered")).alias("n_both"),
        F.count_if(~F.col("ordered")).alias("n_funnel_only"),
        F.count_if(~F.col("tracked")).alias("n_orders_only"),
    )


def first_grocery_orders(orders: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """The first grocery order in the window of each account that had none before it."""
    is_grocery = _is_window_order(window) & any_above_zero(_counters(GROCERY_LINES))
    first = F.min(F.when(is_grocery, F.struct("ordered_at", "order_id", "business_type_id"))).alias("first")
    accounts = orders.where(qualifying_order(window)).groupBy("user_id").agg(*history_flags(window), first)
    return accounts.where("has_qc = 1 AND had_qc = 0").select("user_id", "first.*")
