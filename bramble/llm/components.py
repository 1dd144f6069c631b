"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bramble.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b): columns node and root.

    Every node points to its smallest neighbour, pointers are followed to their ends by
    doubling, and each tree shrinks to one node of a smaller graph, until no edge is left. A
    round at least halves the nodes that still have edges. Nodes are joined and counted as
    tables; none of them reaches the driver.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "links")
    rounds = []
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = stored(both.groupBy(F.col("a").alias("node"))
                       .agg(F.least("node", F.min("b")).alias("root")), "roots")
        while True:
            up = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            further = stored(roots.join(up, "root").select(
                "node", F.col("next").alias("root"), (F.col("next") != F.col("root"))
                .alias("moved")), "roots")
            roots = further.select("node", "root")
            if further.where("moved").isEmpty():
                break
        rounds.append(roots)
        end = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
        edges = stored(edges.join(end("a"), "a").join(end("b"), "b")
                       .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
                       .where("a <> b").distinct(), "links")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = rounds.pop().join(later, "root", "left").select(
            "node", F.coalesce("last", "root").alias("root"))
    return found
