"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that its links ``a, b`` reach.

    Labels spread along links and are then replaced by their own labels, so long chains shorten
    quickly. Each round is stored and read back, which lets busy nodes be split over tasks.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    edges = stored(both.toDF("node", "other").where("node != other").distinct(), "links")
    labels = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    labels = stored(labels.withColumn("changed", F.lit(True)), "labels")
    while not labels.where("changed").isEmpty():
        near = edges.join(labels.select(F.col("node").alias("other"), "component"), "other")
        spread = labels.select("node", "component", F.col("component").alias("old")).unionByName(near.select("node", "component"), allowMissingColumns=True)
        spread = spread.groupBy("node").agg(F.min("component").alias("component"), F.min("old").alias("old"))
        jump = spread.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = spread.join(jump, "component").select("node", F.col("next").alias("component"), (F.col("next") != F.col("old")).alias("changed"))
        labels = stored(labels, "labels")
    return labels.select("node", "component")
