"""Declared schemas of the eight raw input tables.

Readers validate the stored schema against these before any job runs, so a
missing column or a changed type fails the run instead of silently reading
NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

from shopsight.config import BUSINESS_LINES, COUNTER_PREFIX, FUNNEL_FLAGS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _fields(*pairs):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
_TS = T.TimestampNTZType()

_SESSION_KEY = (("visitor_id", _S), ("visit_id", _L), ("platform", _S))

SESSIONS = _fields(*_SESSION_KEY, ("date", _D), ("user_id", _S), ("export_id", _S), ("country", _S))

FUNNEL = _fields(
    *_SESSION_KEY,
    ("date", _D),
    ("user_id", _S),
    ("country", _S),
    ("vertical", _S),
    ("tribe", _S),
    *((flag, _I) for flag in FUNNEL_FLAGS),
)

NESTED_SEARCHES = _fields(*_SESSION_KEY, ("date", _D), ("vertical", _S), ("search", _S))

MENU_SEARCHES = _fields(
    *_SESSION_KEY, ("searched_at", _TS), ("user_id", _S), ("shop_id", _L), ("search", _S)
)

PARTNER_SNAPSHOTS = _fields(("shop_id", _L), ("date", _D), ("business_name", _S))

USERS = _fields(
    ("user_id", _L), ("customer_id", _L), ("registered_date", _D), ("is_deleted", T.BooleanType())
)

CUSTOMER_ORDERS = _fields(
    ("order_id", _L),
    ("user_id", _L),
    ("ordered_at", _TS),
    ("date", _D),
    ("business_type_id", _L),
    *((COUNTER_PREFIX + line, _L) for line in BUSINESS_LINES),
)

PRODUCTS = _fields(("product_id", _S), ("product_name", _S), ("category", _S), ("country_id", _L))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "sessions": SESSIONS,
    "funnel": FUNNEL,
    "nested_searches": NESTED_SEARCHES,
    "menu_searches": MENU_SEARCHES,
    "partner_snapshots": PARTNER_SNAPSHOTS,
    "users": USERS,
    "customer_orders": CUSTOMER_ORDERS,
    "products": PRODUCTS,
}


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    have = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        got = have.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(
                f"column {field.name} is {got.simpleString()}, declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
