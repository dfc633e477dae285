"""Connected components of an edge list, by rounds of joins that draw every node to the least one it can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverflow.errors import ValidationError


def _to_least(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node that is larger than it to the least neighbour (or the node itself)."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    return both.filter("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()


def _lift_smaller(edges: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the least of these."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    lifted = edges.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low")).filter("node > low")
    return lifted.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) of every node of ``edges`` but the least of each component, which names it.

    ``edges`` has two columns of one orderable type, in any direction and order; repeated edges and loops do no harm.
    The rounds end when each node hangs on one that hangs on nothing; their number grows with the logarithm of a
    component's length. Each round is checkpointed, so a lost executor does not replay the earlier ones. No
    component is gathered in one place: the least neighbour is a partial aggregate, and its join may split hot nodes.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct().checkpoint()
    for _ in range(max_rounds):
        hanging = links.join(links.select(F.col("node").alias("low")), "low", "left_semi")
        if hanging.isEmpty() and links.groupBy("node").count().filter("count > 1").isEmpty():
            return links.withColumnRenamed("low", "component")
        links = _lift_smaller(_to_least(links)).checkpoint()
    raise ValidationError(f"components did not settle in {max_rounds} rounds")
