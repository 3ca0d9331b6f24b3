"""Input validation and data-quality reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import DEFAULT_WINDOW, EXPORT_PLATFORMS, SESSION_KEY, AnalysisWindow
from shopsight.functions.codes import in_window
from shopsight.operators.searches import menu_searches_in_window


def column_profile(df: DataFrame, table_name: str | None = None, distinct: bool = True) -> DataFrame:
    """Per column: type, row count, non-null count and (optionally) exact distinct count.

    Without distinct counts one pass suffices. With them each column is counted
    by itself, which reads only that column and moves only its distinct values.
    """
    if distinct:
        return reduce(DataFrame.unionByName, [_distinct_profile(df, c, table_name) for c in df.columns])
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)]
    totals = df.agg(*aggs)
    entries = []
    for i, field in enumerate(df.schema.fields):
        parts = [
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("n_rows"),
            F.col(f"_nn_{i}").alias("n_non_null"),
        ]
        entries.append(F.struct(*parts))
    out = totals.select(F.explode(F.array(*entries)).alias("p")).select("p.*")
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def _distinct_profile(df: DataFrame, column: str, table_name: str | None) -> DataFrame:
    names = [] if table_name is None else [F.lit(table_name).alias("table_name")]
    counts = df.select(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_non_null"),
        F.count_distinct("value").alias("n_distinct"),
    )
    return counts.select(
        *names,
        F.lit(column).alias("column_name"),
        F.lit(df.schema[column].dataType.simpleString()).alias("data_type"),
        "n_rows",
        "n_non_null",
        "n_distinct",
    )


def input_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of several tables, one row per table and column."""
    parts = [column_profile(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def unmatched_menu_searches(
    menu: DataFrame, snapshots: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Shops whose window menu searches find no snapshot on their day."""
    searches = menu_searches_in_window(menu, window)
    days = snapshots.where(in_window("date", window.start, window.end)).select("shop_id", "date")
    return (
        searches.join(days, ["shop_id", "date"], "left_anti")
        .groupBy("shop_id")
        .agg(F.count(F.lit(1)).alias("n_searches"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )


def unmatched_nested_searches(
    nested: DataFrame, sessions: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Home-screen searches lost for want of a session header, per day and platform."""
    searches = nested.where(F.col("search").isNotNull() & in_window("date", window.start, window.end))
    headers = sessions.where(in_window("date", window.start, window.end)).select(*SESSION_KEY)
    return (
        searches.join(headers, list(SESSION_KEY), "left_anti")
        .groupBy("date", "platform")
        .agg(F.count(F.lit(1)).alias("n_searches"))
    )


def session_country_conflicts(sessions: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Sessions whose rows name two or more countries, with the sorted list."""
    return (
        sessions.where(in_window("date", window.start, window.end))
        .groupBy(*SESSION_KEY)
        .agg(F.array_sort(F.collect_set("country")).alias("countries"))
        .where(F.size("countries") >= 2)
        .select(*SESSION_KEY, F.size("countries").alias("n_countries"), "countries")
    )


def unknown_export_ids(
    sessions: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW, platforms=EXPORT_PLATFORMS
) -> DataFrame:
    """Session rows whose export id decodes to no platform, per export id."""
    known = F.col("export_id").isin(*platforms.keys())
    return (
        sessions.where(in_window("date", window.start, window.end) & (F.col("export_id").isNull() | ~known))
        .groupBy("export_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(*SESSION_KEY).alias("n_sessions"))
    )


def daily_search_volume(searches: DataFrame) -> DataFrame:
    """Searches and distinct searching sessions per day and vertical."""
    return searches.groupBy("date", "vertical").agg(
        F.count(F.lit(1)).alias("n_searches"), F.count_distinct(*SESSION_KEY).alias("n_sessions")
    )


def heavy_hitters(searches: DataFrame, report_share: float = 0.0015, tracked: int = 65536) -> DataFrame:
    """Texts making up a noticeable share of the non-NULL searches, with count estimates.

    One aggregation counts the searches and keeps a frequent-items sketch of at
    most ``tracked`` texts; its error is far below a thousandth of all searches.
    Texts whose estimate reaches ``report_share`` of the total are reported, so at
    most ``1 / report_share`` of them.
    """
    most = F.expr(f"approx_top_k(search, {int(1 / report_share) + 1}, {tracked})")
    found = searches.where(F.col("search").isNotNull()).agg(F.count("*").alias("n_total"), most.alias("top"))
    return found.select("n_total", F.inline("top")).where(F.col("count") >= F.col("n_total") * report_share).select(
        F.col("item").alias("search"), F.col("count").cast("bigint").alias("n_est")
    )
