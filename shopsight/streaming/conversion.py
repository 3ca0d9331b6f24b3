"""The daily conversion report, kept by day while the funnel arrives in deliveries.

Each micro-batch is one delivery. Its rows are reduced to one row per session, country and vertical and merged
with what is stored of the same days; then these days of the report are counted anew. Steps reached are
maxima, so repeated rows, repeated deliveries and another split into deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.config import SESSION_KEY
from shopsight.functions.codes import flag
from shopsight.sources.days import DayTable
from shopsight.sources.storage import run_folder
from shopsight.streaming.sources import read_stream

STEPS = {
    "n_clicked": "product_clicked_dummy",
    "n_carted": "add_to_cart_dummy",
    "n_checkout": "checkout_loaded_dummy",
    "n_ordered": "transaction_dummy",
}
GROUP = ("date", "country", "vertical")
VISIT = tuple(dict.fromkeys((*GROUP, *SESSION_KEY)))
_KEYS = [T.StructField("date", T.DateType()), T.StructField("country", T.StringType()), T.StructField("vertical", T.StringType())]
_VISITOR = [T.StructField("visitor_id", T.StringType()), T.StructField("visit_id", T.LongType()), T.StructField("platform", T.StringType())]
VISITS_SCHEMA = T.StructType([*_KEYS, *_VISITOR, *(T.StructField(c, T.IntegerType()) for c in STEPS)])
REPORT_SCHEMA = T.StructType(
    [*_KEYS, *(T.StructField(c, T.LongType()) for c in ("n_sessions", *STEPS)), T.StructField("conversion", T.DoubleType())]
)


def _tables(folder: str) -> tuple[DayTable, DayTable]:
    return DayTable(folder, "visits_by_day", VISITS_SCHEMA), DayTable(folder, "daily_conversion", REPORT_SCHEMA)


def merge_delivery(rows: DataFrame, folder: str) -> None:
    """Bring the report up to date with further funnel rows."""
    spark = rows.sparkSession
    visits, report = _tables(folder)
    days = [r.date for r in rows.select("date").distinct().collect()]
    if not days:
        return
    new = rows.select(*VISIT, *(flag(F.col(c) > 0).alias(name) for name, c in STEPS.items()))
    merged = new.unionByName(visits.read(spark, days)).groupBy(*VISIT).agg(*(F.max(c).alias(c) for c in STEPS))
    visits.replace(merged)
    counts = visits.read(spark, days).groupBy(*GROUP).agg(F.count("*").alias("n_sessions"), *(F.sum(c).alias(c) for c in STEPS))
    report.replace(counts.withColumn("conversion", F.col("n_ordered") / F.col("n_sessions")))


def run_daily_conversion(spark: SparkSession, root: str, folder: str, files_per_delivery: int = 1000) -> DataFrame:
    """Process all new files of the funnel, in order; returns the stored report."""
    query = (
        read_stream(spark, root, "funnel", files_per_delivery)
        .writeStream.foreachBatch(lambda rows, _: merge_delivery(rows, folder))
        .option("checkpointLocation", f"{folder}/_checkpoints/daily_conversion")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _tables(folder)[1].read(spark)


def daily_conversion(spark: SparkSession, root: str) -> DataFrame:
    return run_daily_conversion(spark, root, run_folder(spark, "daily_conversion"))
