"""Connected components of an undirected graph given as an edge table.

Each node starts labelled with itself.  Every round takes, for each node, the
smallest label among itself and its neighbours, then lets each node adopt
the label of its label (pointer jumping), which shortens long chains quickly.
The labels are checkpointed each round so the lineage stays short, and the
loop ends when a round changes no label.  Node labels are compared by their
natural order, so the final label of a component is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst``; ``nodes`` (column ``node``)
    adds isolated nodes.  Returns ``node``, ``component``.
    """
    und = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    all_nodes = und.select(F.col("src").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.union(nodes.select("node"))
    labels = all_nodes.distinct().select("node", F.col("node").alias("component")).checkpoint()

    while True:
        via_edges = und.join(labels, und.src == labels.node).select(F.col("dst").alias("node"), "component")
        hooked = labels.union(via_edges).groupBy("node").agg(F.min("component").alias("component"))
        parent = hooked.select(F.col("node").alias("_p"), F.col("component").alias("_pc"))
        jumped = (
            hooked.join(parent, hooked.component == parent._p, "left")
            .select("node", F.least("component", F.coalesce("_pc", "component")).alias("component"))
            .checkpoint()
        )
        changed = (
            jumped.join(labels.withColumnRenamed("component", "_old"), "node")
            .where(F.col("component") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels
