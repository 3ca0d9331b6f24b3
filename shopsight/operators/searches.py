"""The unified search log and session headers.

Menu searches get the vertical of their shop on the day of the search;
home-screen searches get the account of their session header. Both parts are
appended into one log that the segment build and the search extract share.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import DEFAULT_WINDOW, EXPORT_PLATFORMS, SESSION_KEY, AnalysisWindow
from shopsight.functions.codes import decode_platform, in_window, recode_vertical

SEARCH_LOG_COLUMNS = ("date", "visitor_id", "visit_id", "platform", "user_id", "vertical", "search")


def _day_start(d: _dt.date) -> F.Column:
    return F.lit(_dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")


def menu_searches_in_window(menu: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Menu searches whose calendar day lies in the window, with that day as ``date``.

    The day test is written as a timestamp range so it reaches the Parquet
    scan as a pushed filter on ``searched_at``.
    """
    after_end = window.end + _dt.timedelta(days=1)
    return (
        menu.where((F.col("searched_at") >= _day_start(window.start)) & (F.col("searched_at") < _day_start(after_end)))
        .withColumn("date", F.to_date("searched_at"))
    )


def menu_search_verticals(
    menu: DataFrame, snapshots: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Each menu search with the lower-cased business type of its shop that day.

    Exact-day left join: no snapshot gives a NULL vertical, two equal snapshot
    rows give two rows.
    """
    searches = menu_searches_in_window(menu, window)
    shop_days = snapshots.where(in_window("date", window.start, window.end)).select(
        "shop_id", "date", F.lower("business_name").alias("vertical")
    )
    return searches.join(shop_days, ["shop_id", "date"], "left").select(
        "date", "visitor_id", "visit_id", "platform", "user_id", "shop_id", "vertical", "search"
    )


def nested_search_users(
    nested: DataFrame, sessions: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Home-screen searches with text, each given its session header's account id.

    Inner join on the exact session key: searches whose session has no header
    are dropped and a header stored twice repeats the search.
    """
    searches = nested.where(F.col("search").isNotNull() & in_window("date", window.start, window.end))
    headers = sessions.where(in_window("date", window.start, window.end)).select(*SESSION_KEY, "user_id")
    return searches.join(headers, list(SESSION_KEY), "inner").select(
        "date", "visitor_id", "visit_id", "platform", "user_id",
        recode_vertical("vertical").alias("vertical"), "search",
    )


def unified_searches(
    menu: DataFrame,
    snapshots: DataFrame,
    nested: DataFrame,
    sessions: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Every search of the window: menu part then home-screen part, repeats kept."""
    menu_part = menu_search_verticals(menu, snapshots, window).select(*SEARCH_LOG_COLUMNS)
    nested_part = nested_search_users(nested, sessions, window).select(*SEARCH_LOG_COLUMNS)
    return menu_part.unionByName(nested_part)


def session_headers(
    sessions: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW, platforms=EXPORT_PLATFORMS
) -> DataFrame:
    """One row per session of the window with the platform decoded from the export id.

    The decoded platform is projected before grouping; the session's country
    is the greatest non-NULL country among its rows.
    """
    return (
        sessions.where(in_window("date", window.start, window.end))
        .select("visitor_id", "visit_id", decode_platform("export_id", platforms).alias("platform"), "date", "country")
        .groupBy(*SESSION_KEY)
        .agg(F.max("country").alias("country"))
    )
