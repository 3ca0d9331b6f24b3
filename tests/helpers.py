"""Comparison helpers shared by the tests."""

import collections
import math
import os
from pathlib import Path

import duckdb

DATA = Path(os.environ["TEST_DATA_DIR"])
TABLES = ("sessions", "funnel", "nested_searches", "menu_searches", "partner_snapshots", "users", "customer_orders", "products")


def sf(name: str) -> str:
    return str(DATA / name)


def normalise(value, digits=6):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def bag(rows, digits=6):
    return collections.Counter(tuple(normalise(v, digits) for v in row) for row in rows)


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
