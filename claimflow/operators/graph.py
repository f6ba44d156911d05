"""Connected components of a bipartite graph, by minimum-label propagation.

Nodes of one side (``left``) are linked through shared nodes of the other
side (``right``): two left nodes belong together when some right node is
linked to both, directly or through a chain of such links. Each round sends
every left node's label to its right nodes, keeps the smallest label per
right node, sends those back, and keeps the smallest per left node — two
grouped aggregations, never a pairing of the left nodes that share a right
node. Rounds repeat until no label changes, so the number of rounds follows
the graph's diameter, not its size.

Lineage is cut every round with a reliable checkpoint in the session's
checkpoint folder, so a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import checkpoint_dir


def bipartite_components(edges: DataFrame, left: str, right: str, max_rounds: int = 1000) -> DataFrame:
    """Label every ``left`` node with the smallest ``left`` value of its component.

    ``edges`` holds (left, right) links; repeats are harmless. Returns
    (left, component). Comparison is Spark's ordering of the column type —
    for text, by code point.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    links = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    links = links.checkpoint()
    labels = links.select(left).distinct().select(left, F.col(left).alias("component")).checkpoint()
    for _ in range(max_rounds):
        right_labels = links.join(labels, left).groupBy(right).agg(F.min("component").alias("rlabel"))
        proposed = links.join(right_labels, right).groupBy(left).agg(F.min("rlabel").alias("proposed"))
        updated = labels.join(proposed, left, "left").select(
            left,
            F.least(F.col("component"), F.coalesce(F.col("proposed"), F.col("component"))).alias("component"),
            (F.col("proposed") < F.col("component")).alias("changed"),
        ).checkpoint()
        labels = updated.select(left, "component")
        if updated.where(F.col("changed")).limit(1).count() == 0:
            return labels
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
