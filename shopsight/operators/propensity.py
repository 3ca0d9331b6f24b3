"""How likely accounts are to order groceries next, learned from what earlier accounts did.

An account is described by what it did up to the end of a window, never by anything later. The same
description, taken one window earlier, is paired with what those accounts went on to do and teaches the model.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import (
    ALL_DAYS,
    BUSINESS_LINES,
    COUNTER_PREFIX,
    FUNNEL_FLAGS,
    GROCERIES_TRIBE,
    GROCERY_LINES,
    SESSION_KEY,
    AnalysisWindow,
)
from shopsight.functions.codes import any_above_zero, flag
from shopsight.operators.funnel import window_scan
from shopsight.operators.orders import order_flags, window_orders

#: Days after which an order counts half: one short span for current habits, one long for lasting ones.
HALF_LIVES = (30, 180)
REGULARISATION = 0.01


def order_habits(orders: DataFrame, until: _dt.date) -> DataFrame:
    """Per account: its retail orders up to a day, each counting the less the older it is, for groceries and for all lines."""
    age = F.datediff(F.lit(until), F.to_date("ordered_at"))
    history = window_orders(orders, AnalysisWindow(ALL_DAYS.start, until)).where(age >= 0)
    kinds = {"grocery": GROCERY_LINES, "any": BUSINESS_LINES}
    bought = {name: flag(any_above_zero([COUNTER_PREFIX + line for line in lines])) for name, lines in kinds.items()}
    counts = [F.sum(is_it * F.pow(F.lit(0.5), age / days)).alias(f"{name}_orders_{days}") for name, is_it in bought.items() for days in HALF_LIVES]
    return history.groupBy(F.col("user_id").cast("string").alias("user_id")).agg(*counts)


def visits(funnel: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Per account: days with visits in the window, grocery visits, and how many visits reached each funnel step."""
    grocery = F.col("tribe") == GROCERIES_TRIBE
    steps = [F.max(flag(F.col(c) > 0)).alias(c) for c in FUNNEL_FLAGS]
    sessions = window_scan(funnel, window).groupBy("user_id", *SESSION_KEY).agg(F.max(flag(grocery)).alias("grocery"), *steps)
    return sessions.groupBy("user_id").agg(
        F.count_distinct("date").alias("days"), F.sum("grocery").alias("grocery_visits"), *(F.sum(c).alias(c) for c in FUNNEL_FLAGS)
    )


def described(accounts: DataFrame, funnel: DataFrame, searches: DataFrame, orders: DataFrame, window: AnalysisWindow) -> DataFrame:
    """``accounts`` (one row per ``user_id``) with the vector ``features``, from rows up to the window's end."""
    parts = [order_habits(orders, window.end), visits(funnel, window), searches.groupBy("user_id").agg(F.count("*").alias("searches"))]
    for part in parts:
        accounts = accounts.join(part, "user_id", "left")
    names = [c for part in parts for c in part.columns if c != "user_id"]
    known = accounts.select("user_id", *(F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in names))
    return VectorAssembler(inputCols=names, outputCol="features").transform(known).select("user_id", "features")


def with_outcome(accounts: DataFrame, orders: DataFrame, window: AnalysisWindow) -> DataFrame:
    """``accounts`` with ``bought``: 1 where the account ordered groceries in the window, else 0."""
    buyers = order_flags(orders, window).where("has_qc = 1").select(F.col("user_id").cast("string").alias("user_id"), F.lit(1.0).alias("bought"))
    return accounts.join(buyers, "user_id", "left").fillna(0.0, ["bought"])


def chance_to_buy(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """``user_id`` and ``score`` of the current accounts, by a logistic model of the earlier ones.

    If the earlier accounts all did the same, every score is their share of buyers; without any, it is 0.
    """
    seen = earlier.agg(F.count("*").alias("n"), F.sum("bought").alias("buyers")).first()
    if not 0 < (seen.buyers or 0) < seen.n:
        return current.select("user_id", F.lit(float(seen.buyers or 0) / max(seen.n, 1)).alias("score"))
    model = LogisticRegression(labelCol="bought", regParam=REGULARISATION).fit(earlier)
    score = vector_to_array("probability")[1]
    return model.transform(current).select("user_id", score.alias("score"))
