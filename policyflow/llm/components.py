"""Connected components of a graph of any size, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.llm.staging import staged


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named by its least node.

    A distributed union-find: in each round every node hangs its larger
    neighbours, then all its neighbours, on the least one it knows.  Trees become
    stars after about log(longest path) rounds.  Every round is written to the
    shared folder, and labels are joined, not collected, so a node with very many
    neighbours is split over tasks.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "component-edges")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = staged(both.groupBy("a").agg(F.min("b").alias("m"))
                       .select("a", F.least("a", "m").alias("m")), "component-minima")
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # The pairs a > b of the larger neighbours, and each node with its own minimum.
        hung = staged(large.unionByName(least.select("a", F.col("m").alias("b"))).filter("a > b").distinct(),
                      "component-edges")
        least = staged(hung.groupBy("a").agg(F.min("b").alias("m")), "component-minima")
        small = hung.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(small.unionByName(least.select("a", F.col("m").alias("b"))).filter("a > b").distinct(),
                       "component-edges")
        before, state = state, _state(edges)
        if state == before:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(roots.withColumn("component", F.col("node"))))
