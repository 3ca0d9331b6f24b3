"""Marketplace jobs: search log, funnel rollup, order history, segments and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.config import DEFAULT_COUNTRY_ID, DEFAULT_WINDOW, GROCERY_LINES, AnalysisWindow
from shopsight.functions import text as tx
from shopsight.operators import catalog as cat
from shopsight.operators import demand as dm
from shopsight.operators import funnel as fn
from shopsight.operators import orders as od
from shopsight.operators import propensity
from shopsight.operators import searches as sr
from shopsight.operators import segments as sg
from shopsight.sources.storage import data_store, read_stored, replace_table
from shopsight.sources.tables import read_input

SEGMENT_INPUTS = ("funnel", "menu_searches", "partner_snapshots", "nested_searches", "sessions", "customer_orders")


def _searches(spark: SparkSession, root: str, window: AnalysisWindow) -> DataFrame:
    return sr.unified_searches(
        read_input(spark, root, "menu_searches"),
        read_input(spark, root, "partner_snapshots"),
        read_input(spark, root, "nested_searches"),
        read_input(spark, root, "sessions"),
        window,
    )


def window_scan(spark: SparkSession, root: str, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return fn.window_scan(read_input(spark, root, "funnel"), window)


def menu_search_verticals(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return sr.menu_search_verticals(
        read_input(spark, root, "menu_searches"), read_input(spark, root, "partner_snapshots"), window
    )


def nested_search_users(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return sr.nested_search_users(
        read_input(spark, root, "nested_searches"), read_input(spark, root, "sessions"), window
    )


def unified_searches(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return _searches(spark, root, window)


def session_headers(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return sr.session_headers(read_input(spark, root, "sessions"), window)


def active_sessions(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return fn.active_sessions(read_input(spark, root, "funnel"), window)


def funnel_rollup(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return fn.funnel_rollup(read_input(spark, root, "funnel"), _searches(spark, root, window), window)


def active_users(spark, root) -> DataFrame:
    return sg.active_users(read_input(spark, root, "users"))


def window_orders(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return od.window_orders(read_input(spark, root, "customer_orders"), window)


def past_orders(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return od.past_orders(read_input(spark, root, "customer_orders"), window)


def order_flags(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return od.order_flags(read_input(spark, root, "customer_orders"), window)


def past_order_flags(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return od.past_order_flags(read_input(spark, root, "customer_orders"), window)


def order_history(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return od.order_history(read_input(spark, root, "customer_orders"), window)


def order_sequence(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return od.order_sequence(read_input(spark, root, "customer_orders"), window)


def purchase_latency_quantiles(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return od.purchase_latency_quantiles(order_sequence(spark, root, window))


def user_segments(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    t = {name: read_input(spark, root, name) for name in SEGMENT_INPUTS}
    return sg.user_segments(
        t["funnel"], t["menu_searches"], t["partner_snapshots"], t["nested_searches"],
        t["sessions"], t["customer_orders"], window,
    )


def non_buyers(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return sg.non_buyers(user_segments(spark, root, window))


def cohort_users(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return sg.cohort_users(user_segments(spark, root, window))


def cohort_counts(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return sg.cohort_counts(user_segments(spark, root, window))


def cohort_counts_by_vertical(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return sg.cohort_counts(user_segments(spark, root, window), by=("country", "vertical"))


def cohort_counts_approx(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return sg.cohort_counts_approx(user_segments(spark, root, window))


def segment_sizes(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return sg.segment_sizes(user_segments(spark, root, window))


def segment_flag_counts(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return sg.segment_flag_counts(user_segments(spark, root, window))


def cohort_searches_from(
    spark: SparkSession, root: str, segments: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW, searches: DataFrame | None = None
) -> DataFrame:
    """The search extract for the cohort taken from a stored segment table."""
    headers = sr.session_headers(read_input(spark, root, "sessions"), window)
    searches = _searches(spark, root, window) if searches is None else searches
    return sg.cohort_searches(searches, sg.interested_rows(segments), headers)


def build_segments(spark, root, store: str, window: AnalysisWindow = DEFAULT_WINDOW) -> str:
    """Build the segmented base table and replace the stored ``user_segments``."""
    return replace_table(user_segments(spark, root, window), store, "user_segments")


def extract_cohort_searches(spark, root, store: str, window: AnalysisWindow = DEFAULT_WINDOW) -> str:
    """Read the stored segment table and replace the stored ``cohort_searches``.

    The window must be the one the segment table was built with; both jobs
    take it as the same run parameter.
    """
    segments = read_stored(spark, store, "user_segments")
    return replace_table(cohort_searches_from(spark, root, segments, window), store, "cohort_searches")


def stored_segments(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Build the segment table, replace the data set's stored copy whole, and read it back."""
    store = data_store(spark, root)
    build_segments(spark, root, store, window)
    return read_stored(spark, store, "user_segments")


def cohort_searches(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Segment build then search extract, each replacing the data set's stored table."""
    store = data_store(spark, root)
    build_segments(spark, root, store, window)
    extract_cohort_searches(spark, root, store, window)
    return read_stored(spark, store, "cohort_searches")


def cohort_study(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """The whole study in one run: accounts and searches per segment and product interest.

    The search log is built once and stored. The segments are built from it and replace the stored
    table; the counts and the cohort's searches, which are stored too, are taken from that table.
    """
    store = data_store(spark, root)
    replace_table(_searches(spark, root, window), store, "search_log")
    searches = read_stored(spark, store, "search_log")
    rollup = fn.funnel_rollup(read_input(spark, root, "funnel"), searches, window)
    replace_table(sg.attach_order_history(rollup, order_history(spark, root, window)), store, "user_segments")
    segments = read_stored(spark, store, "user_segments")
    replace_table(cohort_searches_from(spark, root, segments, window, searches), store, "cohort_searches")
    return sg.study_counts(segments, searches)


def cohort_funnel_dropoff(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return sg.funnel_dropoff(stored_segments(spark, root, window))


def segment_history(spark, root) -> DataFrame:
    return sg.segment_history(read_input(spark, root, "funnel"), read_input(spark, root, "customer_orders"))


def search_outcomes(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return dm.search_outcomes(_searches(spark, root, window), window_scan(spark, root, window))


def transaction_check(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return od.transaction_check(read_input(spark, root, "funnel"), read_input(spark, root, "customer_orders"), window)


def first_order_journeys(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    first = od.first_grocery_orders(read_input(spark, root, "customer_orders"), window)
    return sg.first_order_journeys(first, active_sessions(spark, root, window), _searches(spark, root, window))


def demand_by_category(
    spark, root, window: AnalysisWindow = DEFAULT_WINDOW, country_id: int = DEFAULT_COUNTRY_ID, verticals=GROCERY_LINES
) -> DataFrame:
    """What the interested non-buyers look for in the grocery verticals, by catalogue category."""
    rows = cohort_searches(spark, root, window).where(F.col("vertical").isin(*verticals) & F.col("search").isNotNull())
    replace_table(rows.select("user_id", tx.clean_text("search").alias("term")), data_store(spark, root), "searched_terms")
    terms = read_stored(spark, data_store(spark, root), "searched_terms").where(F.col("term") != "")
    return dm.demand_by_category(terms, _catalog_texts(spark, root, country_id))


def _catalog_texts(spark, root, country_id: int) -> DataFrame:
    """Cleaned name and category of every catalogue row, stored, as several steps look words up in them."""
    products = cat.catalog_prepare(cat.catalog_scan(read_input(spark, root, "products"), country_id))
    replace_table(products.select(tx.clean_text("product_name").alias("text"), "category"), data_store(spark, root), "catalog_texts")
    return read_stored(spark, data_store(spark, root), "catalog_texts")


def _cohort_search_rows(spark, root, window: AnalysisWindow) -> DataFrame:
    return cohort_searches_from(spark, root, stored_segments(spark, root, window), window)


def catalog_gaps(
    spark, root, window: AnalysisWindow = DEFAULT_WINDOW, country_id: int = DEFAULT_COUNTRY_ID, verticals=GROCERY_LINES
) -> DataFrame:
    """Grocery terms of the interested non-buyers that no catalogue product answers."""
    terms = cohort_search_terms(spark, root, window).where(F.col("vertical").isin(*verticals))
    replace_table(terms, data_store(spark, root), "grocery_terms")
    gaps = dm.unanswered(read_stored(spark, data_store(spark, root), "grocery_terms"), _catalog_texts(spark, root, country_id))
    return gaps.select("vertical", "term", "n_searches", "n_users", "unknown_words")


def cohort_top_searches(spark, root, window: AnalysisWindow = DEFAULT_WINDOW, k: int = 20) -> DataFrame:
    return sg.top_searches(_cohort_search_rows(spark, root, window), k)


def cohort_search_terms(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return sg.search_terms(_cohort_search_rows(spark, root, window))


def replace_user_segments(spark, root, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Store the segment table twice under one name and read it back from storage."""
    store = data_store(spark, root)
    build_segments(spark, root, store, window)
    build_segments(spark, root, store, window)
    return read_stored(spark, store, "user_segments")


SEPTEMBER_2022 = AnalysisWindow.of("2022-09-01", "2022-09-30")
OCTOBER_2022 = AnalysisWindow.of("2022-10-01", "2022-10-31")


def segment_transitions(
    spark, root, first: AnalysisWindow = SEPTEMBER_2022, second: AnalysisWindow = OCTOBER_2022
) -> DataFrame:
    """How accounts move between segments from one window to the next."""
    return sg.segment_transitions(user_segments(spark, root, first), user_segments(spark, root, second))


def likely_buyers(spark, root, earlier: AnalysisWindow = SEPTEMBER_2022, current: AnalysisWindow = OCTOBER_2022) -> DataFrame:
    """Chance that each interested non-buyer of the current window orders groceries in the next one.

    Learned from the cohort of the earlier window and its orders in the current one. Both windows should be
    equally long. The earlier cohort is stored, as the model passes over it many times.
    """
    funnel, orders = read_input(spark, root, "funnel"), read_input(spark, root, "customer_orders")

    def cohort(window: AnalysisWindow) -> DataFrame:
        accounts = cohort_users(spark, root, window)
        return propensity.described(accounts, funnel, _searches(spark, root, window), orders, window)

    store = data_store(spark, root)
    replace_table(propensity.with_outcome(cohort(earlier), orders, current), store, "earlier_non_buyers")
    return propensity.chance_to_buy(read_stored(spark, store, "earlier_non_buyers"), cohort(current))
