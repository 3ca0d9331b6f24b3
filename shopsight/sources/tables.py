"""Validated readers for the raw input tables.

Tables are Parquet, one dataset per name under a root folder. Every reader
checks the stored schema against the declaration and then projects the
declared columns, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.config import DEFAULT_COUNTRY_ID
from shopsight.sources.schemas import INPUT_SCHEMAS, check_schema


def input_path(root: str, name: str) -> str:
    """Location of a named table under a root folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan any Parquet table (base or derived) by path."""
    return spark.read.parquet(path)


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the eight raw inputs with its declared schema.

    The stored footer schema is checked first; a missing column or another
    type raises :class:`SchemaMismatch`. The result has exactly the declared
    columns, in declared order.
    """
    declared = INPUT_SCHEMAS[name]
    path = input_path(root, name)
    stored = spark.read.parquet(path).schema
    check_schema(name, stored, declared)
    return spark.read.schema(declared).parquet(path).select(*declared.fieldNames())


def read_catalog(products: DataFrame, country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    """All catalogue rows of one country; a NULL country never matches."""
    return products.where(F.col("country_id") == F.lit(country_id))
