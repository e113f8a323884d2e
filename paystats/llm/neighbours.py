"""Approximate nearest neighbours by shifted space-filling curves.

Each of ``CURVES`` random projections to ``DIMENSIONS`` numbers orders all vectors along a Hilbert
curve. Vectors near each other are often near on some of the curves. Each curve is cut into
``BLOCKS`` ranges of equal size; a query is compared with the rows of its own range and of the two
beside it, and the best of all curves are merged. Up to ``TASK_ROWS`` vectors of a width are one range.

``BLOCKS`` and ``CURVES`` trade recall for work. Vectors spread evenly over many dimensions need wide
ranges; the lower their real dimension, the more blocks keep the same recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paystats.llm.tables import prepare_workers, read_table, stored

CURVES, DIMENSIONS, BITS = 24, 6, 4
BLOCKS = 64
NEAREST = 5
# Rows of a range that one task compares at a time; a longer range is split.
TASK_ROWS = 5_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of grid cells, an (n, dimensions) array of ``bits``-bit numbers."""
    axes = [c.astype(np.int64) for c in cells.T]
    for level in reversed(range(1, bits)):
        bit, below = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            up = (axis & bit) != 0
            swap = np.where(up, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(up, below, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for level in reversed(range(1, bits)):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | ((axis ^ turn) >> level & 1)
    return index


def curve_keys(unit: np.ndarray) -> np.ndarray:
    """An (n, CURVES) array of curve positions of unit vectors. It depends on their width alone."""
    width, keys = unit.shape[1], []
    for curve in range(CURVES):
        random = np.random.default_rng([curve, width])
        axes = np.linalg.qr(random.normal(size=(width, min(DIMENSIONS, width))))[0]
        # A coordinate of a random unit vector has about this spread, so cells are about equally full
        spread = unit @ axes * np.sqrt(width)
        shifted = spread + random.uniform(-0.25, 0.25, axes.shape[1])
        keys.append(hilbert_index((2 ** BITS / (1 + np.exp(-1.7 * shifted))).clip(0, 2 ** BITS - 1), BITS))
    return np.stack(keys, axis=1)


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for width, rows in batch.groupby(batch["embedding"].map(len)):
            vectors = np.stack(rows["embedding"].to_list()).astype(np.float64)
            unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            yield pd.DataFrame({"vec_id": rows["vec_id"], "is_query": rows["is_query"], "is_candidate": rows["is_candidate"], "width": width,
                                "unit": [u.tobytes() for u in unit], "keys": list(curve_keys(unit))})


def _nearest(count: int):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(queries):
            ids = rows["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], np.frombuffer(b"".join(rows["unit"].iloc[order]), np.float64).reshape(len(ids), -1)
            for query, unit in zip(queries["query_id"], queries["query_unit"]):
                score = vectors @ np.frombuffer(unit, np.float64)
                score[ids == query] = -np.inf
                floor = np.partition(score, -count)[-count] if len(score) > count else -np.inf
                near = np.flatnonzero(score >= floor)
                near = near[np.argsort(-score[near], kind="stable")][:count]
                out += [(query, ids[i], score[i]) for i in near if score[i] > -np.inf]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    return run


def nearest_neighbours(vectors: DataFrame, is_query, count: int = NEAREST) -> DataFrame:
    """The ``count`` nearest found for each query row of ``vectors`` (vec_id, embedding), by cosine.

    Returns query_id, rank, vec_id and score; ties go to the smaller vec_id, and a query never finds
    its own id. Rows take no part whose vec_id or vector is null, or whose vector is empty, zero or
    holds a null, NaN or infinite number. Vectors are compared with those of their own width.
    """
    prepare_workers(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct()
    # Of equal vectors only the smallest ids can be among the nearest; one more, as a query skips itself
    copy = F.row_number().over(Window.partitionBy(F.xxhash64("embedding")).orderBy("vec_id"))
    candidates = valid.withColumn("copy", copy).where(F.col("copy") <= count + 1).drop("copy")
    columns = "vec_id long, is_query boolean, is_candidate boolean, width int, unit binary, keys array<long>"
    keyed = stored(candidates.select("*", F.lit(False).alias("is_query"), F.lit(True).alias("is_candidate"))
                   .union(valid.where(is_query).select("*", F.lit(True), F.lit(False))).mapInPandas(_keyed, columns), "curves")
    on_curves = keyed.select("vec_id", "is_query", "is_candidate", "width", "unit", F.posexplode("keys").alias("curve", "key"))
    ranks = F.percentile_approx("key", [i / BLOCKS for i in range(1, BLOCKS)], 20 * BLOCKS)
    # Few vectors of a width are all compared, which takes a single curve. Repeated cuts would leave ranges without rows between others
    few = F.count("*") <= TASK_ROWS
    cuts = on_curves.where("is_candidate").groupBy("width", "curve").agg(
        F.when(few, F.array().cast("array<bigint>")).otherwise(F.array_distinct(ranks)).alias("cuts"))
    blocks = on_curves.join(F.broadcast(cuts.where("curve = 0 or size(cuts) > 0")), ["width", "curve"]).withColumn(
        "block", F.size(F.filter("cuts", lambda cut: cut < F.col("key")))).drop("cuts", "key")
    splits = max(1, -(-keyed.where("is_candidate").count() // (BLOCKS * TASK_ROWS)))
    group = ["width", "curve", "block", "split"]
    rows = blocks.where("is_candidate").withColumn("split", F.pmod(F.xxhash64("vec_id"), F.lit(splits)))
    queries = blocks.where("is_query").withColumn("block", F.explode(F.array(*[F.col("block") + i for i in (-1, 0, 1)]))).withColumn(
        "split", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long"))))
    query_group = [f"query_{name}" for name in group]
    queries = queries.select(*[F.col(name).alias(f"query_{name}") for name in group], F.col("vec_id").alias("query_id"), F.col("unit").alias("query_unit"))
    found = rows.select(*group, "vec_id", "unit").groupBy(*group).cogroup(queries.groupBy(*query_group)).applyInPandas(
        _nearest(count), "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", best)
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every fiftieth row of the ``embeddings`` table among all its rows."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
