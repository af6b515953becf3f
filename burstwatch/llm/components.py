"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstwatch.workspace import save_table


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    `links` has the columns x and y; direction and repeats don't matter.
    Returns node and component; no links give no rows.  Every round takes the
    smallest label among a node's neighbours and then the label of that label,
    so chains shorten by half or more.  Labels live in written tables, never on
    the driver.
    """
    both = save_table(links.select("x", "y").union(links.select("y", "x")).distinct(), "graph")
    labels = save_table(both.groupBy(F.col("x").alias("node")).agg(F.least("node", F.min("y")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.y == labels.node).groupBy(F.col("x").alias("node")).agg(F.min("component").alias("near"))
        nearer = save_table(
            labels.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("old")), "labels"
        )
        above = nearer.select(F.col("node").alias("component"), F.col("component").alias("root"))
        labels = save_table(
            nearer.join(above, "component").select("node", F.col("root").alias("component"), (F.col("root") != F.col("old")).alias("moved")),
            "labels",
        )
        moved = labels.where("moved").limit(1).count()
        labels = labels.drop("moved")
        if not moved:
            return labels
