"""Connected components of an undirected graph by label spreading with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityreach.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (long columns a, b): label is the component's smallest node.

    Each round takes the smallest label among a node's neighbours and then the label of that label, so
    the number of rounds grows with the logarithm of a component's width, not with the width.
    No component is ever gathered in one place. An empty graph gives an empty result.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct()
    both = reliable_checkpoint(both)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = reliable_checkpoint(labels.select("node", F.least("node", "label").alias("label")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        step = labels.join(near, "node").select(
            "node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        over = labels.select(F.col("node").alias("label"), F.col("label").alias("over"))
        step = reliable_checkpoint(
            step.join(over, "label").select("node", "was", F.least("label", "over").alias("label")))
        labels = step.select("node", "label")
        if step.where("label <> was").isEmpty():
            return labels
