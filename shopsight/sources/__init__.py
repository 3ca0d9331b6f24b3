"""Declared input schemas, validated table readers and result storage."""

from shopsight.sources.schemas import INPUT_SCHEMAS, SchemaMismatch
from shopsight.sources.tables import read_input, read_table, read_catalog, input_path

__all__ = ["INPUT_SCHEMAS", "SchemaMismatch", "read_input", "read_table", "read_catalog", "input_path"]
