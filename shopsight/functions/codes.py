"""Predicates and code mappings as native column expressions."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsight.config import (
    ANONYMOUS_USER_IDS,
    EXPORT_PLATFORMS,
    SEGMENT_N_FOOD_N_QC,
    SEGMENT_N_FOOD_Y_QC,
    SEGMENT_Y_FOOD_N_QC,
    SEGMENT_Y_FOOD_Y_QC,
    VERTICAL_RECODE,
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_window(c: str | Column, start: _dt.date, end: _dt.date) -> Column:
    """Day column within [start, end], both ends included."""
    return col_of(c).between(F.lit(start), F.lit(end))


def before_window(c: str | Column, start: _dt.date) -> Column:
    """Day column strictly before the window start, with no lower bound."""
    return col_of(c) < F.lit(start)


def identified(c: str | Column = "user_id", sentinels=ANONYMOUS_USER_IDS) -> Column:
    """Logged-in user id: not NULL and not one of the anonymous sentinels."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(*sentinels)


def any_above_zero(cols) -> Column:
    """True when at least one column is above 0; NULL counts as not above."""
    return reduce(lambda a, b: a | b, [F.coalesce(col_of(c) > 0, F.lit(False)) for c in cols])


def type_allowed(c: str | Column, excluded_ids) -> Column:
    """Type id not NULL and not in the excluded list (``NOT IN`` semantics)."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(*excluded_ids)


def decode_platform(c: str | Column = "export_id", mapping=EXPORT_PLATFORMS) -> Column:
    """Export id to platform name; unknown or NULL ids give NULL."""
    c = col_of(c)
    out = None
    for code, name in mapping.items():
        out = (F.when(c == F.lit(code), F.lit(name))) if out is None else out.when(c == F.lit(code), F.lit(name))
    return out


def recode_vertical(c: str | Column = "vertical", mapping=VERTICAL_RECODE) -> Column:
    """Renames verticals by exact match; other values, NULL included, pass through."""
    c = col_of(c)
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def segment(has_food: str | Column = "has_food", has_qc: str | Column = "has_qc") -> Column:
    """Four-way food versus grocery segment from two 0/1 flags."""
    food, qc = col_of(has_food), col_of(has_qc)
    return (
        F.when((food == 1) & (qc == 1), F.lit(SEGMENT_Y_FOOD_Y_QC))
        .when((food == 1) & (qc == 0), F.lit(SEGMENT_Y_FOOD_N_QC))
        .when((food == 0) & (qc == 0), F.lit(SEGMENT_N_FOOD_N_QC))
        .when((food == 0) & (qc == 1), F.lit(SEGMENT_N_FOOD_Y_QC))
    )


def flag(condition: Column) -> Column:
    """Boolean condition as a 0/1 int; NULL becomes 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
