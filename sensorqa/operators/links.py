"""Groups of keys that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorqa.workspace import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, group)`` for every node of ``links(a, b)``; a group is named by its smallest node.

    In each round every node takes the smallest group among itself and its
    neighbours, then that group's own group, so chains shorten quickly.  Rounds
    are checkpointed.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group"))
    while True:
        groups = groups.checkpoint()
        named = groups.select(F.col("node").alias("b"), F.col("group").alias("other"))
        nearest = both.join(named, "b").groupBy(F.col("a").alias("node")).agg(F.min("other").alias("near"))
        merged = groups.join(nearest, "node").select("node", F.least("group", "near").alias("via"), F.col("group").alias("old"))
        jump = groups.select(F.col("node").alias("via"), F.col("group").alias("further"))
        merged = merged.join(jump, "via").select("node", F.least("via", "further").alias("group"), "old").checkpoint()
        groups = merged.select("node", "group")
        if merged.where("group <> old").isEmpty():
            return groups
