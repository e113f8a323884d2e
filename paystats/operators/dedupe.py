"""First-row-wins de-duplication by an explicit order, as a partial aggregation.

``min(struct(order..., payload...))`` per key keeps the first row without a per-key sort, and
the map-side combine keeps a hot key from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows that are compared in one task. Its memory holds them all.
PART_ROWS = 250_000


def distinct_rows(df: DataFrame, place: list[str]) -> DataFrame:
    """``df`` without repeated rows. Rows are dealt out by the columns of their ``place``, into more parts
    the more rows there are, so that the memory of a task doesn't grow with the table."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // PART_ROWS)
    return df.repartition(parts, *place).distinct()


def first_per_key(df: DataFrame, keys: list[str], order: list[str],
                  payload: list[str] | None = None, rare: bool = False) -> DataFrame:
    """One row per ``keys`` (NULL keys equal): the row smallest in ``order``.

    Returns ``keys + order + payload`` columns. Rows with a NULL in an ``order`` column sort
    first, so callers pass non-null ordering columns.

    Spark sorts rows for such a minimum, also before it deals them out by key. ``rare`` says that few
    rows share a key, so that this first sort would drop hardly any; they are then dealt out as they are.
    """
    payload = [c for c in (payload if payload is not None else df.columns)
               if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + payload]).alias("_first")
    if rare:
        df = df.select(*keys, *order, *payload).repartition(*keys)
    return (df.groupBy(*keys).agg(F.min(packed).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + payload]))
