"""Joins of large row sets to small per-file or per-sheet summaries.

A summary (one row per sheet, table or file) is tiny next to the rows it describes, but Spark's
planner only sees compressed file sizes and can pick the raw rows as the side to broadcast. The
join is therefore a shuffled hash join that builds its tables from the summary: it needs no sort,
holds a summary of any size, and adaptive execution splits skewed partitions such as one very long
sheet. Nothing is cached, so files that land later in a session are always seen.

A summary that is cheap to read can be counted first. If it is short, it goes to where the rows are,
and these aren't moved at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Summaries of up to so many rows are sent to every executor.
SHORT_ROWS = 50_000


def join_summary(rows: DataFrame, summary: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join large ``rows`` to a small ``summary``, never broadcasting the rows."""
    return rows.join(summary.hint("shuffle_hash"), on, how)


def join_counted(rows: DataFrame, summary: DataFrame, on, how: str = "inner") -> DataFrame:
    """``join_summary`` for a summary that is stored or read from a table: one of up to ``SHORT_ROWS``
    rows is broadcast, so that the large ``rows`` stay where they are."""
    if summary.limit(SHORT_ROWS + 1).count() > SHORT_ROWS:
        return join_summary(rows, summary, on, how)
    return rows.join(F.broadcast(summary), on, how)
