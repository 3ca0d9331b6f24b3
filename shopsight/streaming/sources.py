"""Streaming readers of the raw inputs, with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopsight.sources.schemas import INPUT_SCHEMAS
from shopsight.sources.storage import _filesystem
from shopsight.sources.tables import input_path


def read_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream one input table in file order, at most ``files_per_batch`` files per micro-batch.

    A table stored as a folder of files is streamed from that folder; a single
    file is streamed through its parent folder with a name filter.
    """
    path = input_path(root, name)
    fs, jpath = _filesystem(spark, path)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
