"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.session import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest reachable node.

    Each pass merges every node into the neighbour with the smallest
    pseudorandom priority, drawn anew per pass, and keeps only edges between
    different merged nodes.  A constant share of nodes goes in each pass, also
    on long chains, so the number of passes grows with the logarithm of the
    largest component.  Nothing but the test for remaining edges reaches the
    driver.
    """
    both = edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a"))
    left = stored(both.distinct(), "component-edges")
    labels = left.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not left.isEmpty():
        rank = F.struct(F.xxhash64("b", F.lit(turn)).alias("rank"), F.col("b").alias("node"))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("rank"), F.col("a").alias("node"))
        merged = stored(
            left.groupBy("a").agg(F.min(rank).alias("best"))
            .select("a", F.least("best", own)["node"].alias("into")), "component-merges")
        labels = (labels.join(merged, labels["label"] == merged["a"], "left")
                  .select("node", F.coalesce("into", "label").alias("label")))
        left = stored(
            left.join(merged, "a").select(F.col("into").alias("a"), "b")
            .join(merged.select(F.col("a").alias("b"), F.col("into").alias("b_into")), "b")
            .select("a", F.col("b_into").alias("b")).where("a != b").distinct(), "component-edges")
        turn += 1
    labels = stored(labels, "component-labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
