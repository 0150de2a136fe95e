"""Graphs of linked records: connected groups, and how central each record is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of edges (a, b), a > b, can reach.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Each pass is
    two shuffles on node ids and is written to the checkpoint folder; only a
    count and a checksum reach the driver.
    """
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        edges = small.union(lowest).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def centrality(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7, max_rounds: int = 200) -> DataFrame:
    """(node, score): PageRank of every node of the weighted edges (a, b, weight), 1 on average.

    A node passes `damping` of its score on, shared by weight, and a node without
    edges of its own to all alike. Repeated edges add up; weights are positive.
    Each round joins scores to edges, is written to the checkpoint folder and
    sends two sums to the driver. Stops once scores move by `tolerance` on average.
    """
    total = edges.groupBy("a").agg(F.sum("weight").alias("total"))
    shares = edges.join(total, "a").select("a", "b", (F.col("weight") / F.col("total")).alias("share")).checkpoint()
    ends = shares.select(F.col("a").alias("node"), F.lit(True).alias("passes_on"))
    ends = ends.unionByName(shares.select(F.col("b").alias("node"), F.lit(False).alias("passes_on")))
    scores = ends.groupBy("node").agg(F.max("passes_on").alias("passes_on")).withColumn("score", F.lit(1.0)).checkpoint()
    kept = F.coalesce(F.sum(F.when(~F.col("passes_on"), F.col("score"))), F.lit(0.0))
    n, spread = scores.agg(F.count(F.lit(1)), kept).first()
    for _ in range(max_rounds if n else 0):
        passed = shares.join(scores, F.col("a") == F.col("node")).groupBy("b").agg(F.sum(F.col("share") * F.col("score")).alias("passed"))
        after = 1 - damping + damping * (F.coalesce("passed", F.lit(0.0)) + spread / n)
        scores = scores.join(passed, F.col("node") == F.col("b"), "left").select(
            "node", "passes_on", after.alias("score"), F.abs(after - F.col("score")).alias("moved")
        ).checkpoint()
        moved, spread = scores.agg(F.sum("moved"), kept).first()
        if moved <= tolerance * n:
            break
    return scores.select("node", "score")
