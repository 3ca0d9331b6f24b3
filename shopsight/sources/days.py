"""A stored table that is replaced day by day.

Every write adds a folder with one partition for each day that it brings, then a commit marker. The
current rows of a day are those of the last committed write that has it. A write therefore touches no other day, a
stopped one changes nothing, and readers of some days open only these days' files. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopsight.sources.storage import VersionedTable, _list_names, _new_version, _touch


class DayTable:
    def __init__(self, root: str, name: str, schema: T.StructType, day: str = "date"):
        self.table = VersionedTable(root, name)
        self.schema = schema
        self.day = day

    def _folder(self, version: str) -> str:
        """Written like a partition too, so that the days of several writes can be read as one table."""
        return f"{self.table.base}/data/write={version}"

    def replace(self, rows: DataFrame) -> None:
        """Replace whole each day that rows hold. A day without any row keeps what it has."""
        spark, version = rows.sparkSession, _new_version()
        rows.hint("rebalance", self.day).write.partitionBy(self.day).parquet(self._folder(version))
        _touch(spark, f"{self.table.base}/_commits/{version}")

    def days(self, spark: SparkSession) -> dict[dt.date, str]:
        """The folder of each stored day."""
        folders = {}
        for version in self.table.versions(spark):
            path = self._folder(version)
            for name in _list_names(spark, path):
                if name.startswith(f"{self.day}="):
                    folders[dt.date.fromisoformat(name.partition("=")[2])] = f"{path}/{name}"
        return folders

    def read(self, spark: SparkSession, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Current rows, of the given days only if there are any given."""
        stored = self.days(spark)
        paths = [path for day, path in sorted(stored.items()) if days is None or day in set(days)]
        if not paths:
            return spark.createDataFrame([], self.schema)
        fields = [*self.schema.fields, T.StructField("write", T.StringType())]
        return spark.read.schema(T.StructType(fields)).option("basePath", f"{self.table.base}/data").parquet(*paths).select(*self.schema.fieldNames())
