"""Connected components of a graph held in a DataFrame, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.scratch import ScratchTables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of `edges`, whose two columns name the ends of each edge.

    Returns (node, component), with one of the component's nodes as the label. Nodes may have any
    one type that can be compared. Edges with a null end and edges from a node to itself are ignored,
    so a node that has no others isn't in the result. Repeated edges do no harm.

    Each round merges every node into the neighbour that comes first in some order, or keeps it if it
    comes first itself, and goes on with the graph of what is left. Rounds by the order of the nodes
    themselves, which clear stars around a least node at once, take turns with pseudo-random ones, so the
    number of rounds grows with the logarithm of the largest component. Nothing but the question whether edges are
    left reaches the driver.
    Each round is written to the shared folder, so lost executors cost one round at most.
    """
    a, b = edges.columns
    scratch = ScratchTables(edges.sparkSession, "components")
    left = scratch.keep(edges.select(F.col(a).alias("a"), F.col(b).alias("b"), F.lit(0).alias("round")).where("a <> b").distinct())
    merges: list[DataFrame] = []
    # The round is a column and not a literal, so that all rounds run the same generated code.
    rank = lambda node: F.struct(
        F.when(F.col("round") % 2 == 0, 0).otherwise(F.xxhash64("round", node)).alias("order"), F.col(node).alias("node"))
    while not left.isEmpty():
        into = scratch.keep(
            left.union(left.select("b", "a", "round"))
            .groupBy("a", "round")
            .agg(F.min(rank("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", rank("a"))["node"].alias("component"))
        )
        merges.append(into)
        left = scratch.keep(
            left.join(into.select(F.col("node").alias("a"), F.col("component").alias("a_into")), "a")
            .join(into.select(F.col("node").alias("b"), F.col("component").alias("b_into")), "b")
            .where("a_into <> b_into")
            .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"),
                    (F.col("round") + 1).alias("round"))
            .distinct()
        )
    labels = merges.pop() if merges else left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while merges:
        later = labels.select(F.col("node").alias("component"), F.col("component").alias("final"))
        labels = merges.pop().join(later, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component"))
    labels = labels.checkpoint()
    scratch.remove()
    return labels
