"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains close in a logarithmic number of
    rounds.  Labels and edges stay distributed; only the number of changed
    labels reaches the driver.  Lineage is cut with ``checkpoint``.
    """
    both = (edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where(F.col("a") != F.col("b")).distinct().checkpoint())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = labels.checkpoint()
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a")
                .agg(F.min("component").alias("near")))
        closer = (labels.join(near, labels["node"] == near["a"])
                  .select("node", F.col("component").alias("old"),
                          F.least("component", "near").alias("component")))
        jump = closer.select(F.col("node").alias("via"), F.col("component").alias("further"))
        moved = (closer.join(jump, closer["component"] == jump["via"], "left")
                 .select("node", "old", F.least("component", F.coalesce("further", "component")).alias("component"))
                 .checkpoint())
        labels = moved.select("node", "component")
        if moved.where(F.col("old") != F.col("component")).isEmpty():
            return labels
