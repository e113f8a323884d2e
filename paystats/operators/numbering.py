"""Consecutive numbers in a global order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystats.operators.stored import stored_once


def numbered(df: DataFrame, order: list[Column], name: str, after: Column | int = 0) -> DataFrame:
    """``df`` with a column ``name`` that counts its rows in ``order``, starting at ``after`` + 1.

    Rows are dealt out by ranges of the order and sorted within each. A row's number is its place in
    its range plus the rows of all ranges before it, so only one count per range is ever in one task.
    The ranges are stored, so that a lost executor can't deal them out anew.
    """
    place = F.monotonically_increasing_id()
    ranges = stored_once(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .select("*", F.shiftright(place, 33).alias("_range"), place.bitwiseAND((1 << 33) - 1).alias("_place")), "ranges")
    before = Window.partitionBy().orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("rows"))
    offsets = sizes.select("_range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_before"))
    start = F.lit(after) if isinstance(after, int) else after
    return (ranges.join(F.broadcast(offsets), "_range")
            .withColumn(name, (start + F.col("_before") + F.col("_place") + 1).cast("long")).drop("_range", "_before", "_place"))
