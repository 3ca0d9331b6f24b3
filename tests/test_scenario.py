"""The hand-built marketplace gives the segments worked out by hand."""

import datetime as dt

import pytest

import scenario
from shopsight.plans import marketplace


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return scenario.write(spark, str(tmp_path_factory.mktemp("market")))


def test_user_segments(spark, root):
    rows = marketplace.user_segments(spark, root).collect()
    got = {(r.user_id, r.vertical): (r.searched, r.had_qc, r.had_market, r.segment) for r in rows}
    assert got == {
        ("1", "market"): (1, 0, 0, "Y_Food_&_N_QC"),
        ("1", "pharmacy"): (0, 0, 0, "Y_Food_&_N_QC"),
        ("2", "market"): (0, 1, 1, "N_Food_&_N_QC"),
        ("2", "drinks"): (0, 1, 1, "N_Food_&_N_QC"),
        ("3", "market"): (0, 0, 0, "N_Food_&_Y_QC"),
        ("4", "market"): (0, 0, 0, "Y_Food_&_Y_QC"),
        ("6", "market"): (0, 0, 0, "N_Food_&_N_QC"),
    }


def test_segment_grain_is_unique_and_never_null(spark, root):
    df = marketplace.user_segments(spark, root)
    assert df.count() == df.select("user_id", "country", "vertical").distinct().count()
    assert df.where("segment IS NULL").count() == 0


def test_cohort_counts(spark, root):
    rows = marketplace.cohort_counts(spark, root).collect()
    assert sorted((r.segment, r.product_interaction, r.n_users) for r in rows) == [
        ("N_Food_&_N_QC", 0, 1),
        ("N_Food_&_N_QC", 1, 1),
        ("Y_Food_&_N_QC", 0, 1),
        ("Y_Food_&_N_QC", 1, 1),
    ]


def test_cohort_searches(spark, root):
    rows = marketplace.cohort_searches(spark, root).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("1", "AR", "market", "leche"), ("2", "AR", "restaurant", "pizza"), ("2", "AR", None, None)], key=str
    )


def test_order_sequence_breaks_ties_on_order_id(spark, tmp_path):
    made_up = scenario.tables()
    late = dt.datetime(2022, 9, 1, 23, 50)
    early = dt.datetime(2022, 9, 2, 0, 10)
    made_up["customer_orders"] = [
        scenario._order(10, 7, "market", 2, day=dt.date(2022, 9, 1), at=late),
        scenario._order(10, 7, "market", 2, day=dt.date(2022, 9, 1), at=late),
        scenario._order(12, 7, "market", 2, day=dt.date(2022, 9, 2), at=early),
        scenario._order(11, 7, "market", 2, day=dt.date(2022, 9, 2), at=early),
    ]
    root = scenario.write(spark, str(tmp_path), made_up)
    rows = marketplace.order_sequence(spark, root).orderBy("order_count").collect()
    assert [(r.order_id, r.order_count, r.purchase_latency) for r in rows] == [(10, 1, 0), (11, 2, 1), (12, 3, 0)]


def test_duplicated_orders_and_users_change_nothing(spark, tmp_path):
    made_up = scenario.tables()
    made_up["customer_orders"] = made_up["customer_orders"] * 3
    made_up["users"] = []
    root = scenario.write(spark, str(tmp_path), made_up)
    base = scenario.write(spark, str(tmp_path / "base"))
    assert sorted(marketplace.user_segments(spark, root).collect()) == sorted(
        marketplace.user_segments(spark, base).collect()
    )


def test_order_sequence_splits_a_heavy_account(spark):
    # made-up orders: account 7 holds most of them, spread over many days with same-day ties
    rows = []
    for i in range(300):
        day = dt.date(2022, 9, 1) + dt.timedelta(days=i % 50)
        rows.append(scenario._order(1000 + i, 7, "market", 2, day=day, at=dt.datetime(day.year, day.month, day.day, 9)))
    for user in (8, 9):
        for i in range(20):
            day = dt.date(2022, 9, 3) + dt.timedelta(days=2 * i)
            rows.append(scenario._order(user * 100000 + i, user, "market", 2, day=day))
    orders = spark.createDataFrame(rows, scenario.INPUT_SCHEMAS["customer_orders"])
    from shopsight.operators.orders import order_sequence

    got = {r.order_id: (r.order_count, r.purchase_latency) for r in order_sequence(orders, partitions=6).collect()}
    pdf = orders.select("user_id", "order_id", "ordered_at").toPandas().sort_values(["user_id", "ordered_at", "order_id"])
    expected = {}
    for _, group in pdf.groupby("user_id"):
        previous = None
        for position, (_, row) in enumerate(group.iterrows(), start=1):
            day = row.ordered_at.date()
            expected[row.order_id] = (position, 0 if previous is None else (day - previous).days)
            previous = day
    assert got == expected
