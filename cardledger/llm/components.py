"""Connected components of a graph given as links, with the links and labels kept in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node in ``links(a, b)``; label is the smallest node reachable.

    Each round takes the smallest label among the neighbours and then the label of that label, which halves
    the way left; it ends when no label changes. An empty table of links gives an empty result.
    """
    shared_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().toDF("node", "near").checkpoint()
    labels = both.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        least = (both.join(labels.select(F.col("node").alias("near"), "label"), "near")
                 .groupBy("node").agg(F.min("label").alias("least")))
        hooked = labels.join(least, "node").select("node", F.col("label").alias("was"), F.least("label", "least").alias("label"))
        onward = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = hooked.join(onward, "label").select("node", "was", F.least("label", "next").alias("label")).checkpoint()
        if labels.where("was <> label").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")
