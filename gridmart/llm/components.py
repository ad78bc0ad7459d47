"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart import runtime


def connected(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is named by its smallest node.

    Each pass hooks every node to the smallest node next to it, then lets labels jump to the label of
    their label, so a chain of n links takes about log n passes. Labels live in stored tables between
    passes: a lost executor costs a task, not the whole loop. All joins shuffle, so no table passes through
    the driver's memory.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = runtime.cut_lineage(both.distinct())
    labels = runtime.cut_lineage(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        around = both.join(labels.hint("merge"), both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("around"))
        lower = runtime.cut_lineage(labels.join(around.hint("merge"), labels["node"] == around["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "around").alias("component")))
        # A node's label is itself a node: the best label that any node found for it counts for it too.
        # Stored, as Spark splits the rows of a large component among tasks only if no aggregate is part of the join.
        hooks = runtime.cut_lineage(lower.groupBy(F.col("before").alias("root")).agg(F.min("component").alias("hook")))
        lower = runtime.cut_lineage(lower.join(hooks.hint("merge"), lower["before"] == hooks["root"]).select(
            "node", "before", F.least("component", "hook").alias("component")))
        jump = lower.select(F.col("node").alias("root"), F.col("component").alias("further"))
        labels = runtime.cut_lineage(lower.join(jump.hint("merge"), lower["component"] == jump["root"]).select(
            "node", "before", F.least("component", "further").alias("component")))
        if labels.filter(F.col("component") != F.col("before")).isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
