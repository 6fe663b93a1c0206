"""Connected components of an edge list, as a sequence of DataFrame rounds.

The rounds alternate the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): every round is two grouped minimums and
two joins, and the number of rounds grows with the logarithm of the component size rather
than its diameter. The edge table is checkpointed after each round to cut lineage, so a
lost executor re-reads the last round instead of replaying all of them.

Nodes may be of any orderable type (strings, structs); each component is labelled by its
smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("_m"))
    out = both.join(smallest, "src").filter(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.least(F.col("_m"), F.col("src")).alias("dst")
    )
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).filter(F.col("src") != F.col("dst"))
    smallest = oriented.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = oriented.join(smallest, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    own = smallest.select("src", F.col("_m").alias("dst"))
    return moved.unionByName(own).filter(F.col("src") != F.col("dst")).distinct()


def _is_settled(edges: DataFrame) -> bool:
    """Whether every source points at one target and no target points on."""
    degrees = edges.groupBy("src").agg(F.count("*").alias("targets"))
    if degrees.filter("targets > 1").limit(1).count():
        return False
    return edges.join(degrees.select(F.col("src").alias("dst")), "dst", "left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``src``, ``dst``) with its component's smallest node.

    Returns ``node, component``. Self-loops are allowed (a node alone forms its own
    component). Rounds go on until the labels are settled.
    """
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    current = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        if _is_settled(current):
            break
    labels = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
