"""Connected components of a graph given as rows of two node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paystats.llm.tables import stored


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect the neighbours of every node to the smallest of them and the node itself.

    ``larger`` takes only neighbours above the node; otherwise the node and those below it.
    """
    both = edges.union(edges.select("b", "a")) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = both.join(lowest, "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else (
        joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b"))))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; a root is the smallest node.

    Edges move to ever smaller neighbours until each component is a star. The number of edges
    never grows, and the number of passes grows with the logarithm of the longest chain. Each pass
    is stored in the shared work folder. An empty graph gives no rows.
    """
    def seal(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = stored(df, "links")
        row = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return df, tuple(row)

    now, mark = seal(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while mark[0]:
        before = mark
        now, mark = seal(_to_smallest(_to_smallest(now, larger=True), larger=False))
        if mark == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
