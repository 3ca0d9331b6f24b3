"""Run parameters and the fixed business vocabulary of the marketplace data.

Everything here is a parameter of the jobs; the defaults are the values the
analysis was designed with.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisWindow:
    """Inclusive range of days the segment build and the search extract look at."""

    start: _dt.date = _dt.date(2022, 9, 1)
    end: _dt.date = _dt.date(2022, 10, 31)

    @classmethod
    def of(cls, start: str | _dt.date, end: str | _dt.date) -> "AnalysisWindow":
        def as_date(v):
            return v if isinstance(v, _dt.date) else _dt.date.fromisoformat(v)

        return cls(as_date(start), as_date(end))


DEFAULT_WINDOW = AnalysisWindow()
# Every day with a four-digit year.
ALL_DAYS = AnalysisWindow(_dt.date(1000, 1, 1), _dt.date.max)

# Text ids the funnel uses for visitors that are not logged in.
ANONYMOUS_USER_IDS = ("0", "NOT_SET", "not_yet")

# The tribe whose funnel rows the segment build keeps.
GROCERIES_TRIBE = "Groceries"

# The eight 0/1 funnel step flags, in funnel order.
FUNNEL_FLAGS = (
    "shop_list_dummy",
    "shop_details_dummy",
    "product_clicked_dummy",
    "product_choice_opened_dummy",
    "add_to_cart_dummy",
    "cart_clicked_dummy",
    "checkout_loaded_dummy",
    "transaction_dummy",
)

# Column order of the rolled-up funnel: the search flag sits after the two shop steps.
ROLLUP_FLAGS = (
    "shop_list_dummy",
    "shop_details_dummy",
    "searched",
    "product_clicked_dummy",
    "product_choice_opened_dummy",
    "add_to_cart_dummy",
    "cart_clicked_dummy",
    "checkout_loaded_dummy",
    "transaction_dummy",
)

# Session key shared by sessions, funnel and both search tables (plus the day).
SESSION_KEY = ("visitor_id", "visit_id", "platform", "date")

# Order business types that are not retail and never count (0, 9, 10, 11, 13).
NON_RETAIL_TYPE_IDS = (0, 9, 10, 11, 13)
# Food types (1 restaurant, 7 coffee), also left out of the grocery history.
FOOD_TYPE_IDS = (1, 7)
PAST_EXCLUDED_TYPE_IDS = FOOD_TYPE_IDS + NON_RETAIL_TYPE_IDS

COUNTER_PREFIX = "nro_order_confirmed_"
# Business lines with one confirmed-order counter each, in table order.
BUSINESS_LINES = (
    "restaurant",
    "market",
    "pharmacy",
    "drinks",
    "pets",
    "shops",
    "flowers",
    "coffee",
    "kiosks",
)
FOOD_LINES = ("restaurant", "coffee")
GROCERY_LINES = ("market", "pharmacy", "drinks", "pets", "shops", "flowers", "kiosks")

# Analytics export id of each platform; other ids decode to NULL.
EXPORT_PLATFORMS = {
    "500100001": "Android",
    "500100002": "iOS",
    "500100003": "Web Desktop",
    "500100004": "Web Mobile",
}

# The home-screen search table names the market vertical "groceries".
VERTICAL_RECODE = {"groceries": "market"}

# Segment labels: food orders first, grocery orders second.
SEGMENT_Y_FOOD_Y_QC = "Y_Food_&_Y_QC"
SEGMENT_Y_FOOD_N_QC = "Y_Food_&_N_QC"
SEGMENT_N_FOOD_N_QC = "N_Food_&_N_QC"
SEGMENT_N_FOOD_Y_QC = "N_Food_&_Y_QC"
SEGMENTS = (SEGMENT_Y_FOOD_Y_QC, SEGMENT_Y_FOOD_N_QC, SEGMENT_N_FOOD_N_QC, SEGMENT_N_FOOD_Y_QC)

# Segments without grocery orders in the window: the non-buyer cohort.
NON_BUYER_SEGMENTS = (SEGMENT_Y_FOOD_N_QC, SEGMENT_N_FOOD_N_QC)
# Funnel steps a non-buyer must never have reached.
BUYING_FLAGS = ("add_to_cart_dummy", "cart_clicked_dummy", "checkout_loaded_dummy")
# Signals of product interest.
INTEREST_FLAGS = ("searched", "product_clicked_dummy", "product_choice_opened_dummy")

# Catalogue scope of the product model.
DEFAULT_COUNTRY_ID = 1
