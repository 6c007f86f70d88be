"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorqa.llm.common import materialised


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; equal components mean connected nodes.

    Each round merges every node into one neighbour and replaces the links by
    those between merged nodes, until none is left.  Odd rounds choose the
    smallest neighbour, which folds a star at once; even rounds choose by a
    hash, which shortens chains by a constant share.  Nodes are pre-aggregated
    before each shuffle, so a node with very many links is no hot key.  No
    links give an empty table.
    """
    links = links.select("a", "b").where("a <> b")
    rounds: list[DataFrame] = []
    while True:
        number = len(rounds)
        priority = (lambda c: F.col(c)) if number % 2 == 0 else (lambda c, n=number: F.xxhash64(c, F.lit(n)))
        both = links.union(links.select("b", "a"))
        chosen = F.min(F.struct(priority("b").alias("order"), F.col("b").alias("node")))
        own = F.struct(priority("node").alias("order"), F.col("node"))
        merged = materialised(
            both.groupBy(F.col("a").alias("node")).agg(chosen.alias("best"))
            .select("node", F.least("best", own)["node"].alias("into")), "components-merged")
        rounds.append(merged)
        links = materialised(
            links.join(merged.select(F.col("node").alias("a"), F.col("into").alias("into_a")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("into").alias("into_b")), "b")
            .where("into_a <> into_b")
            .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct(),
            "components-links")
        if links.isEmpty():
            break
    found = rounds.pop().select("node", F.col("into").alias("component"))
    while rounds:
        later = found.select(F.col("node").alias("into"), "component")
        found = rounds.pop().join(later, "into", "left").select(
            "node", F.coalesce("component", "into").alias("component"))
    return found
