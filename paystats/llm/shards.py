"""Distributing documents over shards of nearly equal size, with equal texts kept together.

Best-fit decreasing: groups of equal texts, largest first, go to the bin with the least free space
that still holds them, found in a balanced tree of free spaces. It runs twice. First, tasks fill
parcels of a small fixed capacity with groups; a larger group is a parcel of its own. Then the
parcels, few and of known number, are packed into the shards, whose capacity is the smallest with
which all of them fit.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paystats.llm.tables import prepare_workers, read_table, stored

SHARDS = 16
# A shard's capacity is that of so many parcels; a task packs about LANE_GROUPS groups.
PARCELS_PER_SHARD = 64
LANE_GROUPS = 100_000


class FreeSpaceTree:
    """Bins ordered by free space: a two-level tree of sorted leaves, split when they grow."""

    LEAF = 512

    def __init__(self):
        self._leaves: list[list[tuple[int, int]]] = [[]]

    def add(self, free: int, number: int) -> None:
        at = self._leaf((free, number))
        leaf = self._leaves[at]
        insort(leaf, (free, number))
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self._leaves[at:at + 1] = [leaf[:half], leaf[half:]]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (free space, number) of the tightest bin with room for ``size``."""
        at = self._leaf((size, -1))
        leaf = self._leaves[at]
        i = bisect_left(leaf, (size, -1))
        if i == len(leaf):
            return None
        found = leaf.pop(i)
        if not leaf and len(self._leaves) > 1:
            del self._leaves[at]
        return found

    def _leaf(self, key: tuple[int, int]) -> int:
        """The first leaf whose last entry is not below ``key``, or the last leaf."""
        return min(bisect_left(self._leaves, key, key=lambda leaf: leaf[-1] if leaf else key), len(self._leaves) - 1)


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size. A size above ``capacity`` gets a bin of its own."""
    tree, bins, count = FreeSpaceTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        free, number = tree.take(sizes[i]) or (capacity, count)
        count += number == count
        bins[i] = number
        if free > sizes[i]:
            tree.add(free - sizes[i], number)
    return bins


def balanced_bins(sizes: list[int], count: int) -> list[int]:
    """Best-fit decreasing into ``count`` bins of the smallest capacity that suffices.

    A size above an equal share fills a bin alone, and the others share the remaining bins.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    bins, rest, left = [0] * len(sizes), sum(sizes), count
    while order and left > 1 and sizes[order[0]] * left >= rest:
        left -= 1
        rest -= sizes[order[0]]
        bins[order.pop(0)] = left
    if order:
        chosen = [sizes[i] for i in order]
        low, high = max(chosen[0], -(-rest // left)) - 1, 2 * max(chosen[0], -(-rest // left))
        best = best_fit_decreasing(chosen, high)
        while high - low > 1:
            middle = (low + high) // 2
            tried = best_fit_decreasing(chosen, middle)
            if max(tried) < left:
                high, best = middle, tried
            else:
                low = middle
        for i, number in zip(order, best):
            bins[i] = number
    return bins


def _fill_parcels(capacity: int):
    def run(lane: pd.DataFrame) -> pd.DataFrame:
        lane = lane.sort_values("group_id")
        bins = best_fit_decreasing(lane["bytes"].tolist(), capacity)
        return pd.DataFrame({"group_id": lane["group_id"], "bytes": lane["bytes"], "parcel": lane["lane"] * 2**32 + bins})
    return run


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into a shard from 0 to ``shards`` - 1.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and slot (the row's
    place in its shard, without gaps). Rows with equal texts share a shard; a null text counts as
    empty. Shards are nearly equal in bytes, unless one text's copies exceed an equal share; these
    then fill a shard alone.
    """
    prepare_workers(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.xxhash64(text).alias("group_id")).withColumn("row_id", F.monotonically_increasing_id()), "sizes")
    groups = rows.groupBy("group_id").agg(F.sum("size").alias("bytes"))
    total, n_groups = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    lanes = max(1, -(-n_groups // LANE_GROUPS))
    parcels = stored(groups.withColumn("lane", F.pmod(F.xxhash64("group_id"), F.lit(lanes))).groupBy("lane").applyInPandas(
        _fill_parcels(max(1, total // (shards * PARCELS_PER_SHARD))), "group_id long, bytes long, parcel long"), "parcels")
    # At most twice as many parcels as fit by capacity, and one for each task
    sizes = parcels.groupBy("parcel").agg(F.sum("bytes").alias("bytes")).orderBy("parcel").collect()
    chosen = balanced_bins([r["bytes"] for r in sizes], shards)
    shard_of = docs.sparkSession.createDataFrame(
        [(r["parcel"], s) for r, s in zip(sizes, chosen)], "parcel long, shard int")
    placed = stored(rows.join(parcels.join(F.broadcast(shard_of), "parcel").select("group_id", "shard"), "group_id")
                    .withColumn("block", F.pmod(F.xxhash64("row_id"), F.lit(max(16, -(-n_groups // LANE_GROUPS))))), "placed")
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = placed.groupBy("block", "shard").count().select("block", "shard", F.coalesce(before, F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("block", "shard").orderBy("row_id"))
    return placed.withColumn("nth", nth).join(offsets, ["block", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("nth") - 1).alias("slot"))


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the ``documents`` table, balanced by bytes; adding a shard would place all rows anew."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
