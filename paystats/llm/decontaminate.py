"""Find short test items (benchmark passages) inside long documents.

An item is inside a document when the document holds at least three quarters of the item's distinct
five-word shingles. Comparing every item with every passage is avoided by minimum hashes: items are
parted by size, documents are cut into windows about half as long as the items of a part, and a
window is a candidate for an item when one of their ``MINIMA`` minimum hashes agrees. (The item's
minimum, where the document holds it, is as a rule the minimum of its window too; at the least
containment all of them miss with a chance below 1e-7.) Candidates are then verified exactly
over the whole document.

Items are searched in blocks of at most ``ITEM_BLOCK`` items and about ``BLOCK_CHARS`` characters. Documents
are read once per block and never shuffled. The items of one block are sent to every executor, and its
matches are stored before the next block follows, so memory doesn't grow with the number of items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paystats.llm.shingles import Shingler
from paystats.llm.tables import prepare_workers, read_table, sized_broadcast, stored

ITEM_BLOCK, BLOCK_CHARS = 10_000, 50_000_000
MINIMA = 20
_TABLE_BITS = 17
_RANDOM = np.random.default_rng(10)
_SCALE = _RANDOM.integers(1, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFT = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint32)

MATCHES = "array<struct<item_id:long,item_shingles:long,shared:long>>"


class ItemIndex:
    """The shingle sets of some items, searchable by the minimum hashes of document windows."""

    def __init__(self, items: list[tuple[int | None, str | None]], width: int, containment: Fraction):
        self.shingler, self.containment = Shingler(width), containment
        sets = self.shingler.sets([text for _, text in items])
        self.items = [(i, s) for (i, _), s in zip(items, sets) if len(s)]
        by_window: dict[int, list[int]] = defaultdict(list)
        for n, (_, shingles) in enumerate(self.items):
            by_window[max(1, 1 << (len(shingles).bit_length() - 2)) if len(shingles) > 1 else 1].append(n)
        # For each window length and hash function: a table of possible minima, and the items of each
        self.parts = []
        for window in sorted(by_window):
            tables, owners = [], []
            for a, b in zip(_SCALE, _SHIFT):
                of = defaultdict(list)
                for n in by_window[window]:
                    of[int((self.items[n][1].astype(np.uint32) * a + b).min())].append(n)
                table = np.zeros(1 << _TABLE_BITS, bool)
                table[np.array(list(of), np.uint32) >> np.uint32(32 - _TABLE_BITS)] = True
                tables.append(table)
                owners.append(dict(of))
            self.parts.append((window, tables, owners))

    def search(self, texts: list[str | None]) -> list[list[tuple[int | None, int, int]]]:
        """For each text, the items inside it as (item id, its shingles, those shared)."""
        found: list[list] = [[] for _ in texts]
        runs = list(self.shingler.sequences(texts))
        lengths = np.array([len(r) for r in runs], int)
        if not self.items or not lengths.sum():
            return found
        low = np.concatenate(runs).astype(np.uint32)
        pairs: set[tuple[int, int]] = set()
        ends = np.cumsum(lengths)
        plans = []
        for window, tables, owners in self.parts:
            per_text = -(-lengths // window)
            owner = np.repeat(np.arange(len(runs)), per_text)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
            plans.append(((ends - lengths)[owner] + nth * window, owner, tables, owners))
        for k, (a, b) in enumerate(zip(_SCALE, _SHIFT)):
            hashed = low * a + b
            for starts, owner, tables, owners in plans:
                least = np.minimum.reduceat(hashed, starts)
                for w in np.flatnonzero(tables[k][least >> np.uint32(32 - _TABLE_BITS)]).tolist():
                    pairs.update((int(owner[w]), n) for n in owners[k].get(int(least[w]), ()))
        held: dict[int, np.ndarray] = {}
        for d, n in sorted(pairs):
            item_id, shingles = self.items[n]
            if d not in held:
                held[d] = np.unique(runs[d])
            at = np.minimum(np.searchsorted(held[d], shingles), len(held[d]) - 1)
            shared = int((held[d][at] == shingles).sum())
            if shared >= self.containment * len(shingles):
                found[d].append((item_id, len(shingles), shared))
        return found


def _matches_udf(index):
    @F.pandas_udf(MATCHES)
    def matches(texts: pd.Series) -> pd.Series:
        out = []
        for lo in range(0, len(texts), 500):
            out += index.value.search(texts.iloc[lo:lo + 500].tolist())
        return pd.Series([[dict(zip(("item_id", "item_shingles", "shared"), m)) for m in row] for row in out])
    return matches


def _item_blocks(items: DataFrame) -> list[DataFrame]:
    """The items (item_id, text) in blocks of bounded size; always at least one."""
    items = items.select(F.col("item_id").cast("long"), "text")
    count, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // ITEM_BLOCK), -(-chars // BLOCK_CHARS))
    if blocks == 1:
        return [items]
    numbered = stored(items.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks))), "items")
    return [numbered.where(F.col("block") == block).drop("block") for block in range(blocks)]


def _searched(docs: DataFrame, items: DataFrame, width: int, containment: Fraction) -> Iterator[Column]:
    """For each block of items, a column with the matches of each text of ``docs``; use it before taking the next."""
    prepare_workers(docs.sparkSession)
    for block in _item_blocks(items):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in block.collect()], width, containment))
        yield _matches_udf(index)(docs["text"])


def find_benchmark_items(docs: DataFrame, items: DataFrame, width: int = 5, containment: Fraction = Fraction(3, 4)) -> DataFrame:
    """One row for each document and item (item_id, text) inside it: doc_id, item_id, item_shingles, shared, containment.

    Null and empty texts hold nothing. Items without words match nothing; one with fewer than ``width``
    words matches only a text of just these words. Repeated items match repeatedly.
    """
    found = None
    for matches in _searched(docs, items, width, containment):
        part = stored(docs.select("doc_id", F.explode(matches).alias("match")).select("doc_id", "match.*"), "matches")
        found = part if found is None else found.union(part)
    return found.withColumn("containment", F.col("shared") / F.col("item_shingles"))


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item. All columns and clean rows stay."""
    hits = None
    for matches in _searched(docs, items, 5, Fraction(3, 4)):
        part = stored(docs.where(F.size(matches) > 0).select("doc_id", F.xxhash64("text").alias("text_key")).distinct(), "hits")
        hits = part if hits is None else hits.union(part)
    hits = sized_broadcast(hits)
    same = docs["doc_id"].eqNullSafe(hits["doc_id"]) & (F.xxhash64(docs["text"]) == hits["text_key"])
    return docs.join(hits, same, "left_anti")


def decontaminate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which ``documents`` hold which items of the ``benchmark`` table."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
