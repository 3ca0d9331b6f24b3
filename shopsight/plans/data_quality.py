"""Validation and data-quality jobs over the raw inputs and the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.config import DEFAULT_WINDOW, AnalysisWindow
from shopsight.operators import quality as q
from shopsight.plans.marketplace import unified_searches
from shopsight.sources.schemas import INPUT_SCHEMAS
from shopsight.sources.tables import read_input


def input_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, non-null and distinct counts of every column of the eight inputs.

    Reading goes through the declared schemas, so a missing or retyped column
    fails the run before any profile is computed.
    """
    return q.input_profile({name: read_input(spark, root, name) for name in INPUT_SCHEMAS})


def unmatched_menu_searches(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return q.unmatched_menu_searches(
        read_input(spark, root, "menu_searches"), read_input(spark, root, "partner_snapshots"), window
    )


def unmatched_nested_searches(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return q.unmatched_nested_searches(
        read_input(spark, root, "nested_searches"), read_input(spark, root, "sessions"), window
    )


def session_country_conflicts(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return q.session_country_conflicts(read_input(spark, root, "sessions"), window)


def unknown_export_ids(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return q.unknown_export_ids(read_input(spark, root, "sessions"), window)


def daily_search_volume(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return q.daily_search_volume(unified_searches(spark, root, window))


def top_search_terms_approx(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return q.heavy_hitters(unified_searches(spark, root, window))
