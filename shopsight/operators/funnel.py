"""Funnel scans and the per-account rollup of funnel steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import (
    ANONYMOUS_USER_IDS,
    DEFAULT_WINDOW,
    FUNNEL_FLAGS,
    GROCERIES_TRIBE,
    ROLLUP_FLAGS,
    SESSION_KEY,
    AnalysisWindow,
)
from shopsight.functions.codes import any_above_zero, identified, in_window

ROLLUP_KEY = ("user_id", "country", "vertical")
ROLLUP_COLUMNS = ROLLUP_KEY + ROLLUP_FLAGS


def window_scan(df: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW, day: str = "date") -> DataFrame:
    """Rows whose day lies in the window; a partitioned table prunes to those days."""
    return df.where(in_window(day, window.start, window.end))


def active_sessions(
    funnel: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    tribe: str = GROCERIES_TRIBE,
    sentinels=ANONYMOUS_USER_IDS,
) -> DataFrame:
    """Funnel rows of one tribe, identified accounts and at least one step taken."""
    return window_scan(funnel, window).where(
        (F.col("tribe") == F.lit(tribe)) & identified("user_id", sentinels) & any_above_zero(FUNNEL_FLAGS)
    )


def search_keys(searches: DataFrame) -> DataFrame:
    """Distinct session key plus vertical of a search log."""
    return searches.select(*SESSION_KEY, "vertical").distinct()


def funnel_rollup(
    funnel: DataFrame,
    searches: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    tribe: str = GROCERIES_TRIBE,
) -> DataFrame:
    """Per account, country and vertical: the furthest steps and whether it searched.

    ``searched`` marks funnel rows with a search in the same session and
    vertical. The search log is reduced to its distinct keys before the join, so
    repeated searches never multiply funnel rows; every aggregate is a ``max``
    and partially aggregates before the shuffle, which keeps a hot account
    (such as an internal test account) to one row per map task.
    """
    active = active_sessions(funnel, window, tribe)
    marks = search_keys(searches).withColumn("_searched", F.lit(1))
    joined = active.join(marks, [*SESSION_KEY, "vertical"], "left")
    aggs = {flag: F.max(flag).alias(flag) for flag in FUNNEL_FLAGS}
    aggs["searched"] = F.max(F.coalesce(F.col("_searched"), F.lit(0))).alias("searched")
    return joined.groupBy(*ROLLUP_KEY).agg(*(aggs[c] for c in ROLLUP_FLAGS))
