"""Column helpers that several text operators share."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = r"[\x20\x09-\x0D]"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Evaluate value once per row and use it any number of times in ``then``."""
    return F.transform(F.array(value), then)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE + "+"), "")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of text are among chars."""
    return F.regexp_count(text, F.lit("[" + re.escape(chars) + "]"))
