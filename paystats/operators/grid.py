"""Workbook grids: choose a sheet, find its header row and lay data rows out under the header.

Grid rows are ``path, sheet_idx, sheet, row_idx, cells``. Everything here is expressed as
aggregations and joins, never as per-sheet windows, so one very large sheet never lands in a
single task: the per-sheet summary is a partial (map-side) aggregation of the few rows that look like
a header, and data rows meet their header through a size-checked join (see ``operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystats.functions.text import has_any
from paystats.operators.joins import join_counted


def sheet_headers(rows: DataFrame, header_test: Column | None) -> DataFrame:
    """Per ``(path, sheet_idx)``: the sheet name and the first row passing ``header_test``.

    ``header_test`` None means the sheet's lowest row is its header. Output columns:
    ``path, sheet_idx, sheet, header_row_idx, header`` (header fields NULL when no row passes).
    """
    sheets = rows.select("path", "sheet_idx", "sheet").distinct().groupBy("path", "sheet_idx").agg(F.min("sheet").alias("sheet"))
    # Spark sorts the rows of such a minimum, so those that can't be a header are left out before
    headers = ((rows if header_test is None else rows.where(header_test)).groupBy("path", "sheet_idx")
               .agg(F.min(F.struct("row_idx", "cells")).alias("h")))
    return sheets.join(headers, ["path", "sheet_idx"], "left").select(
        "path", "sheet_idx", "sheet", F.col("h.row_idx").alias("header_row_idx"), F.col("h.cells").alias("header"))


def choose_sheet(summary: DataFrame, name_words, default_idx: int | None) -> DataFrame:
    """Per path, the lowest ``sheet_idx`` whose lower-cased name holds any of ``name_words``.

    When no sheet qualifies the path takes ``default_idx`` (or is dropped when it is None).
    Returns the summary rows of the chosen sheets, plus files whose default sheet is missing
    with NULL header fields.
    """
    low = F.lower(F.col("sheet"))
    chosen = (summary.groupBy("path")
              .agg(F.min(F.when(has_any(low, name_words), F.col("sheet_idx"))).alias("sheet_idx")))
    if default_idx is None:
        chosen = chosen.where(F.col("sheet_idx").isNotNull())
    else:
        chosen = chosen.select("path", F.coalesce("sheet_idx", F.lit(default_idx)).alias("sheet_idx"))
    return chosen.join(summary, ["path", "sheet_idx"], "left")


def rows_below_header(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Data rows strictly below their sheet's header row, with the header's columns attached
    (every column of ``headers`` except the sheet name). ``headers`` are read twice, so they should be stored."""
    h = headers.where(F.col("header_row_idx").isNotNull())
    if "sheet" in h.columns:
        h = h.drop("sheet")
    return (join_counted(rows, h, ["path", "sheet_idx"])
            .where(F.col("row_idx") > F.col("header_row_idx")))
