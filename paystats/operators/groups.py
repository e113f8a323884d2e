"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystats.operators.stored import stored_once


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, group) for every row of ``nodes`` (node); a group's name is its smallest node.

    ``links`` (a, b) join nodes in both directions. In each pass a node takes the smallest name among
    its neighbours' and then the name that this one has, so names travel twice as far every time.
    """
    both = stored_once(links.union(links.select("b", "a")).where("a <> b").distinct(), "links")
    named = stored_once(nodes.select("node", F.col("node").alias("group")), "groups")
    while True:
        near = (both.join(named.select(F.col("node").alias("b"), "group"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("group").alias("near")))
        taken = named.join(near, "node", "left").select("node", F.col("group").alias("old"), F.least("group", "near").alias("near"))
        further = named.select(F.col("node").alias("near"), F.col("group").alias("far"))
        after = stored_once(taken.join(further, "near").select("node", "old", F.least("near", "far").alias("group")), "groups")
        if after.where(F.col("group") != F.col("old")).isEmpty():
            return after.select("node", "group")
        named = after.select("node", "group")
