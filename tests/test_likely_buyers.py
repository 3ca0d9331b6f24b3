"""Chances to buy: how well they rank real buyers, and what may bear on them."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import sf
from shopsight.config import AnalysisWindow
from shopsight.operators import propensity
from shopsight.plans import marketplace
from shopsight.sources.tables import read_input

NOVEMBER = AnalysisWindow.of("2022-11-01", "2022-11-30")


def test_buyers_of_the_next_month_rank_higher(spark):
    root = sf("sf0.1")
    scores = marketplace.likely_buyers(spark, root)
    rows = propensity.with_outcome(scores, read_input(spark, root, "customer_orders"), NOVEMBER).toPandas()
    buyers, others = (rows.bought == 1).sum(), (rows.bought == 0).sum()
    ranks = pd.Series(rows.score).rank()[rows.bought == 1].sum()
    assert buyers >= 100
    assert (ranks - buyers * (buyers + 1) / 2) / (buyers * others) >= 0.65


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_account_of_the_cohort_has_one_chance(spark, scale):
    found = marketplace.likely_buyers(spark, sf(scale)).collect()
    cohort = marketplace.cohort_users(spark, sf(scale), marketplace.OCTOBER_2022).collect()
    assert sorted(r.user_id for r in found) == sorted(r.user_id for r in cohort)
    assert all(0 <= r.score <= 1 for r in found)


def test_later_rows_have_no_bearing(spark):
    root, window = sf("sf0.001"), marketplace.SEPTEMBER_2022
    accounts = marketplace.cohort_users(spark, root, window)
    searches = marketplace.unified_searches(spark, root, window)
    funnel, orders = read_input(spark, root, "funnel"), read_input(spark, root, "customer_orders")
    known = [t.where(F.col("date") <= F.lit(window.end)) for t in (funnel, orders)]
    assert orders.count() > known[1].count()
    found, expected = (propensity.described(accounts, f, searches, o, window).toPandas() for f, o in ((funnel, orders), known))
    left, right = ({r.user_id: r.features.toArray().round(9).tolist() for r in df.itertuples()} for df in (found, expected))
    assert left == right and left


@pytest.mark.parametrize(("bought", "chance"), [([], 0.0), ([0.0, 0.0], 0.0), ([1.0, 1.0], 1.0)])
def test_without_both_outcomes_the_share_of_buyers_counts(spark, bought, chance):
    earlier = spark.createDataFrame([(b,) for b in bought], "bought double")
    current = spark.createDataFrame([("7",)], "user_id string")
    assert [tuple(r) for r in propensity.chance_to_buy(earlier, current).collect()] == [("7", chance)]
