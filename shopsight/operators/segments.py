"""The segmented base table and the non-buyer cohort built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.config import (
    ALL_DAYS,
    ANONYMOUS_USER_IDS,
    BUYING_FLAGS,
    DEFAULT_WINDOW,
    INTEREST_FLAGS,
    NON_BUYER_SEGMENTS,
    ROLLUP_FLAGS,
    SESSION_KEY,
    AnalysisWindow,
)
from shopsight.functions.codes import any_above_zero, flag, segment
from shopsight.functions.text import clean_text
from shopsight.operators.funnel import ROLLUP_COLUMNS, active_sessions, funnel_rollup
from shopsight.operators.orders import ORDER_FLAGS, monthly_order_flags, order_history
from shopsight.operators.searches import unified_searches

SEGMENT_COLUMNS = ROLLUP_COLUMNS + ORDER_FLAGS + ("segment",)


def attach_order_history(rollup: DataFrame, history: DataFrame) -> DataFrame:
    """Adds the account's four order flags and its segment to every rollup row.

    The numeric order-side id is written as text before matching, so a funnel
    id such as '020' matches nothing. Accounts without orders get 0 flags, so
    the segment is never NULL. History is one row per account, so the left
    join cannot multiply rollup rows.
    """
    keyed = history.select(F.col("user_id").cast("string").alias("_order_user"), *ORDER_FLAGS)
    joined = rollup.join(keyed, rollup["user_id"] == keyed["_order_user"], "left")
    return joined.select(
        *(rollup[c] for c in ROLLUP_COLUMNS),
        *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ORDER_FLAGS),
    ).withColumn("segment", segment("has_food", "has_qc"))


def active_users(users: DataFrame) -> DataFrame:
    """Distinct (user, customer, registration day) rows not marked deleted."""
    return (
        users.where(F.col("is_deleted") == F.lit(False))
        .select("user_id", "customer_id", "registered_date")
        .distinct()
    )


def user_segments(
    funnel: DataFrame,
    menu: DataFrame,
    snapshots: DataFrame,
    nested: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Funnel rollup, search flag, order history and segment per account, country, vertical.

    Orders are reduced to one row per account before joining, instead of
    pairing every window order with every earlier order and grouping after.
    """
    searches = unified_searches(menu, snapshots, nested, sessions, window)
    rollup = funnel_rollup(funnel, searches, window)
    return attach_order_history(rollup, order_history(orders, window))


def non_buyers(segments: DataFrame) -> DataFrame:
    """Rows of the no-grocery segments that never reached cart or checkout.

    The test is per row; a NULL buying flag fails it. ``product_interaction``
    is 1 when the row searched, clicked a product or opened its choices.
    """
    keep = F.col("segment").isin(*NON_BUYER_SEGMENTS)
    for c in BUYING_FLAGS:
        keep = keep & (F.col(c) == F.lit(0))
    return segments.where(keep).withColumn("product_interaction", flag(any_above_zero(INTEREST_FLAGS)))


def interested_rows(segments: DataFrame) -> DataFrame:
    """The non-buyer rows with product interest; an account has one for each of its verticals."""
    return non_buyers(segments).where(F.col("product_interaction") == 1)


def cohort_users(segments: DataFrame) -> DataFrame:
    """Distinct accounts of the non-buyer rows with product interest."""
    return interested_rows(segments).select("user_id").distinct()


def cohort_counts(segments: DataFrame, by=()) -> DataFrame:
    """Exact distinct non-buying accounts per segment and product interest (and ``by``)."""
    return (
        non_buyers(segments)
        .groupBy("segment", "product_interaction", *by)
        .agg(F.count_distinct("user_id").alias("n_users"))
    )


def cohort_counts_approx(segments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the cohort counts, one fixed-size sketch per group."""
    return (
        non_buyers(segments)
        .groupBy("segment", "product_interaction")
        .agg(F.approx_count_distinct("user_id", rsd).alias("n_users_approx"))
    )


def cohort_searches(searches: DataFrame, cohort: DataFrame, headers: DataFrame) -> DataFrame:
    """Searches of cohort accounts with their session's country.

    A semi join keeps each search once however often the cohort names its account.
    If the cohort comes straight from a stored table, with no aggregation on
    either side, a busy account can be split over tasks. The
    header lookup matches the stored platform of the search against the
    decoded platform of the header, and headers are unique per key.
    """
    known = searches.where(~F.col("user_id").isin(*ANONYMOUS_USER_IDS))
    mine = known.join(cohort.select("user_id"), "user_id", "left_semi")
    return mine.join(headers, list(SESSION_KEY), "left").select("user_id", "country", "vertical", "search")


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Accounts and account-vertical rows per segment and country."""
    return segments.groupBy("segment", "country").agg(
        F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_rows")
    )


def segment_flag_counts(segments: DataFrame) -> DataFrame:
    """Rows per segment, and rows whose step flag is exactly 1 for each step."""
    names = {c: "n_" + c.removesuffix("_dummy") for c in ROLLUP_FLAGS}
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *(F.sum(flag(F.col(c) == 1)).cast("bigint").alias(names[c]) for c in ROLLUP_FLAGS),
    )


def top_searches(searches: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent exact search texts per vertical, ties by text.

    The rank filter becomes a window group limit, applied to partial counts
    before the shuffle as well as after it.
    """
    counts = (
        searches.where(F.col("search").isNotNull())
        .groupBy("vertical", "search")
        .agg(F.count(F.lit(1)).alias("n_searches"))
    )
    w = Window.partitionBy("vertical").orderBy(F.col("n_searches").desc(), F.col("search").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("vertical", "rank", "search", "n_searches")
    )


def search_terms(searches: DataFrame) -> DataFrame:
    """Searches grouped by vertical and cleaned term, with search and account counts."""
    terms = searches.where(F.col("search").isNotNull()).select(
        "user_id", "vertical", clean_text("search").alias("term")
    )
    return (
        terms.where(F.col("term") != F.lit(""))
        .groupBy("vertical", "term")
        .agg(F.count(F.lit(1)).alias("n_searches"), F.count_distinct("user_id").alias("n_users"))
    )


def account_segments(segments: DataFrame) -> DataFrame:
    """One row per account with its segment (the same on all its rows)."""
    return segments.groupBy("user_id").agg(F.max("segment").alias("segment"))


def segment_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Accounts per (earlier segment, later segment); NULL where absent from a run."""
    a = account_segments(before).withColumnRenamed("segment", "from_segment")
    b = account_segments(after).withColumnRenamed("segment", "to_segment")
    return (
        a.join(b, "user_id", "full_outer")
        .groupBy("from_segment", "to_segment")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )


def segment_history(funnel: DataFrame, orders: DataFrame) -> DataFrame:
    """The segment of every account in each calendar month in which it was active.

    The month is a grouping key, so one pass over each table serves all months.
    """
    months = active_sessions(funnel, ALL_DAYS).select("user_id", F.trunc("date", "month").alias("month")).distinct()
    flags = monthly_order_flags(orders).withColumn("user_id", F.col("user_id").cast("string"))
    known = (F.coalesce(c, F.lit(0)) for c in ("has_food", "has_qc"))
    return months.join(flags, ["user_id", "month"], "left").select("user_id", "month", segment(*known).alias("segment"))


def study_counts(segments: DataFrame, searches: DataFrame) -> DataFrame:
    """Non-buying accounts and their searches per segment and product interest.

    Searches are counted per account before they meet the segments.
    """
    accounts = non_buyers(segments).select("segment", "product_interaction", "user_id").distinct()
    counts = searches.groupBy("user_id").agg(F.count("*").alias("n"))
    return (
        accounts.join(counts, "user_id", "left")
        .groupBy("segment", "product_interaction")
        .agg(F.count("*").alias("n_users"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_searches"))
    )


def funnel_dropoff(segments: DataFrame) -> DataFrame:
    """Where interested non-buyers stop in each vertical: accounts and their share for every funnel step.

    An account stops at the last step that it took in the vertical, in any country.
    """
    mine = segments.join(interested_rows(segments).select("user_id"), "user_id", "left_semi")
    step = F.greatest(*(F.when(F.col(c) > 0, F.lit(i)).otherwise(F.lit(0)) for i, c in enumerate(ROLLUP_FLAGS, 1)))
    stops = mine.groupBy("vertical", "user_id").agg(F.max(step).alias("last"))
    steps = [
        F.struct(
            F.lit(i).alias("step_no"), F.lit(c.removesuffix("_dummy")).alias("step"), F.count_if(F.col("last") == i).alias("n_users")
        )
        for i, c in enumerate(ROLLUP_FLAGS, 1)
    ]
    counts = stops.groupBy("vertical").agg(F.count("*").alias("n_all"), F.array(*steps).alias("steps"))
    rows = counts.select("vertical", "n_all", F.explode("steps").alias("s")).select("vertical", "s.*", "n_all")
    return rows.withColumn("share", F.col("n_users") / F.col("n_all")).drop("n_all")


def first_order_journeys(first_orders: DataFrame, active: DataFrame, searches: DataFrame) -> DataFrame:
    """What each new buyer did up to the day of its first order: sessions, searches and the terms of these.

    Sessions and searches of other accounts, and later ones, are dropped before anything is counted.
    """
    buyers = first_orders.select(F.col("user_id").cast("string").alias("_buyer"), F.to_date("ordered_at").alias("_day"))

    def until_order(rows: DataFrame) -> DataFrame:
        return rows.join(buyers, (rows["user_id"] == buyers["_buyer"]) & (rows["date"] <= buyers["_day"]))

    visits = until_order(active.select("user_id", *SESSION_KEY)).distinct()
    visits = visits.groupBy("_buyer").agg(F.min("date").alias("first_date"), F.count("*").alias("n_sessions"))
    term = clean_text("search")
    looked_for = until_order(searches.select("user_id", "date", "search")).groupBy("_buyer").agg(
        F.count("*").alias("n_searches"), F.array_sort(F.collect_set(F.when(term != "", term))).alias("terms")
    )
    rows = first_orders.withColumn("_buyer", F.col("user_id").cast("string")).join(visits, "_buyer", "left").join(looked_for, "_buyer", "left")
    return rows.select(
        "user_id",
        "order_id",
        "ordered_at",
        "business_type_id",
        "first_date",
        F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
        F.coalesce("n_searches", F.lit(0)).cast("bigint").alias("n_searches"),
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
    )
