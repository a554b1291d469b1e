"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Component of each linked node: columns ``node`` and ``component`` (the smallest node reachable).

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and self-links don't matter.
    Each round gives a node the smallest label among its neighbours and then that label's own label,
    so stars settle in two rounds and chains in a number of rounds that grows with their length's
    logarithm. Each round is a written table; no neighbourhood is ever gathered in one place.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = cut_lineage(both)
    labels = cut_lineage(both.groupBy("a").agg(F.min("b").alias("m"))
                         .select(F.col("a").alias("node"), F.least("a", "m").alias("component")))
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("m"))
        step = labels.join(seen, labels.node == seen.a).select(
            "node", F.col("component").alias("old"), F.least("component", "m").alias("component"))
        roots = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        step = cut_lineage(step.join(roots, "component").select("node", "old", F.least("component", "root").alias("component")))
        labels = step.drop("old")
        if step.where("old <> component").isEmpty():
            return labels
