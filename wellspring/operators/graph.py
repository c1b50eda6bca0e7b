"""Connected components of a graph given as DataFrames of nodes and undirected edges.

Each round, every node follows its smallest neighbours down to a node without a smaller one.
Edges are then redrawn between the nodes reached, and loops and repeated edges vanish; all other
nodes are settled. A node with very many edges costs no task more than others: its smallest
neighbour is a minimum with partial aggregation, and its edges are joined with a stored table of
one row per node, a join whose large partitions adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    """Each edge once as (smaller, larger), loops and edges without both ends dropped."""
    return (
        edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .where((F.col("src") != F.col("dst")) & F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def _local_roots(edges: DataFrame) -> DataFrame:
    """For each node with a smaller neighbour the node that its chain of smallest neighbours ends in.

    Every pass doubles the length of the chains followed.
    """
    step = edges.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("to")).checkpoint()
    while True:
        hop = step.select(F.col("node").alias("to"), F.col("to").alias("further"))
        longer = step.join(hop, "to", "left").checkpoint()
        step = longer.select("node", F.coalesce("further", "to").alias("to"))
        if longer.where("further IS NOT NULL").isEmpty():
            return step


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (undirected, any order,
    duplicates allowed). Returns ``node`` and ``component``. Each round's tables are
    checkpointed to the session's checkpoint folder, which cuts the lineage and lets a lost
    executor be recovered from storage instead of from the first round.
    """
    labels = nodes.select("node", F.col("node").alias("component"))
    current = _undirected(edges).checkpoint()
    while not current.isEmpty():
        step = _local_roots(current)
        labels = (
            labels.join(step.select(F.col("node").alias("component"), "to"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component"))
            .checkpoint()
        )
        current = _undirected(
            current.join(step.select(F.col("node").alias("src"), F.col("to").alias("a")), "src", "left")
            .join(step.select(F.col("node").alias("dst"), F.col("to").alias("b")), "dst", "left")
            .select(F.coalesce("a", "src").alias("src"), F.coalesce("b", "dst").alias("dst"))
        ).checkpoint()
    return labels
