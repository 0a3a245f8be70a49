"""Connected components of an undirected graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.store import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges`` (``a``, ``b``); the component is its smallest node.

    Every round hangs each node on the smallest neighbour of its neighbourhood
    and replaces edges by their ends' new labels, so long chains halve. Rounds
    are written to shared storage; no node or edge reaches the driver.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = stored(
        edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node")),
        "labels",
    )
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lower = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")).select(F.col("a").alias("at"), "to")
        # One jump further: a node's choice may itself have chosen a smaller one.
        jumped = (
            lower.alias("x")
            .join(lower.alias("y"), F.col("x.to") == F.col("y.at"))
            .select(F.col("x.at").alias("at"), F.col("y.to").alias("to"))
        )
        moves = stored(jumped, "moves")
        labels = stored(
            labels.join(moves, F.col("component") == F.col("at"), "left").select(
                "node", F.coalesce("to", "component").alias("component")
            ),
            "labels",
        )
        a, b = moves.toDF("a", "new_a"), moves.toDF("b", "new_b")
        moved = edges.join(a, "a").join(b, "b").where("new_a <> new_b")
        edges = stored(
            moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "edges"
        )
    return labels
