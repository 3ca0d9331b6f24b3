"""A small hand-built marketplace, made up for the tests, written as Parquet tables.

Each user has one Android session on 2022-09-10 in country AR (export id
500100001); the analysis window is 2022-09-01 to 2022-10-31.
"""

import datetime as dt

from shopsight.sources.schemas import INPUT_SCHEMAS

DAY = dt.date(2022, 9, 10)
FLAGS = ["shop_list", "shop_details", "product_clicked", "product_choice_opened",
         "add_to_cart", "cart_clicked", "checkout_loaded", "transaction"]
LINES = ["restaurant", "market", "pharmacy", "drinks", "pets", "shops", "flowers", "coffee", "kiosks"]


def _funnel(user, vertical, *flags, tribe="Groceries"):
    values = [1 if f in flags else 0 for f in FLAGS]
    return (f"v{user}", 1, "Android", DAY, str(user), "AR", vertical, tribe, *values)


def _order(order_id, user, line, type_id, day=dt.date(2022, 9, 15), at=None):
    counters = [1 if line == name else None for name in LINES]
    at = at or dt.datetime(day.year, day.month, day.day, 12, 0)
    return (order_id, user, at, day, type_id, *counters)


def tables():
    sessions = [(f"v{u}", 1, "Android", DAY, str(u), "500100001", "AR") for u in (1, 2, 3, 4, 5)]
    funnel = [
        _funnel(1, "market", "shop_list"),
        _funnel(1, "pharmacy", "shop_details"),
        _funnel(2, "market", "product_clicked"),
        _funnel(2, "drinks", "add_to_cart"),
        _funnel(3, "market", "transaction"),
        _funnel(4, "market", "shop_list"),
        _funnel(5, "market"),
        _funnel(6, "market", "shop_list"),
        _funnel("NOT_SET", "market", "shop_list"),
    ]
    nested = [
        ("v1", 1, "Android", DAY, "groceries", "leche"),
        ("v5", 1, "Android", DAY, "groceries", "agua"),
        ("v6", 1, "Android", DAY, "groceries", "pan"),
    ]
    noon = dt.datetime(2022, 9, 10, 12, 0)
    menu = [
        ("v2", 1, "Android", noon, "2", 10, "pizza"),
        ("v2", 1, "Android", noon, "2", 99, None),
    ]
    snapshots = [(10, DAY, "Restaurant")]
    users = [(u, u, dt.date(2021, 1, 1), u == 2) for u in (1, 2, 3, 4, 5, 6)]
    orders = [
        _order(101, 1, "restaurant", 1),
        _order(102, 2, "market", 2, day=dt.date(2022, 8, 31)),
        _order(103, 3, "pharmacy", 3, day=dt.date(2022, 10, 31)),
        _order(104, 4, "coffee", 7),
        _order(105, 4, "kiosks", 5),
        _order(106, 6, "market", 9),
        _order(107, 6, "market", 2, day=dt.date(2022, 11, 1)),
    ]
    return {
        "sessions": sessions, "funnel": funnel, "nested_searches": nested, "menu_searches": menu,
        "partner_snapshots": snapshots, "users": users, "customer_orders": orders, "products": [],
    }


def write(spark, root: str, data=None) -> str:
    for name, rows in (data or tables()).items():
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root
