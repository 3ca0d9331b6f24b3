"""Vector column expressions over ``array<double>`` / ``array<float>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsight.functions.codes import col_of

STAND_IN_DIM = 16


def md5_vector(word: str | Column) -> Column:
    """16 values: byte j of the MD5 digest of the word's UTF-8 bytes, minus 127.5."""
    digest = F.md5(F.encode(col_of(word), "UTF-8"))
    parts = [
        (F.conv(F.substring(digest, 2 * j + 1, 2), 16, 10).cast("int") - F.lit(127.5)).cast("float")
        for j in range(STAND_IN_DIM)
    ]
    return F.array(*parts)


def norm(v: str | Column) -> Column:
    """Euclidean length, computed in double precision."""
    return F.sqrt(F.aggregate(col_of(v), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x))


def unit(v: str | Column) -> Column:
    """The vector divided by its length (as doubles); a zero vector stays zero.

    The length is computed once per row, outside any lambda, and then paired
    element-wise with the vector, so the cost stays linear in the width.
    """
    v = col_of(v)
    lengths = F.array_repeat(norm(v), F.size(v))
    return F.zip_with(v, lengths, lambda x, n: F.when(n > 0, x.cast("double") / n).otherwise(F.lit(0.0)))


def is_zero(v: str | Column) -> Column:
    return F.forall(col_of(v), lambda x: x == 0)


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0).cast("double"), dim)
