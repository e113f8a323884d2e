"""PDF report pages: month records in free text and the ruled tables found on pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystats.functions.headers import PAGE_TABLE_RULES, map_header
from paystats.functions.months import MONTH_ABBREVIATIONS
from paystats.functions.text import clean_key, has_any

# Month abbreviations as printed in reports (exact case), January first.
PRINTED_MONTHS = [m.capitalize() for m in MONTH_ABBREVIATIONS]

# A text record: month, hyphen or en dash, 2-4 year digits, then banks, volume and value, each
# after white space. Banks are digits and commas; volume and value may carry a fraction.
RECORD_PATTERN = ("(" + "|".join(PRINTED_MONTHS) + ")[-–]([0-9]{2,4})"
                  r"\s+([0-9,]+)\s+([0-9,]+(?:\.[0-9]+)?)\s+([0-9,]+(?:\.[0-9]+)?)")


# Reference SQL (DuckDB, over ``page_text`` registered as a view) stating what text_records
# returns, with the same record pattern; tests compare the Spark job with it.
TEXT_RECORDS_SQL = f"""
WITH found AS (
  SELECT path, page, regexp_extract_all(text, '{RECORD_PATTERN}') AS recs FROM page_text
), each_rec AS (
  SELECT path, page, unnest(recs) AS rec, generate_subscripts(recs, 1) AS pos FROM found
), kept AS (
  SELECT path, page, rec, pos,
         regexp_extract(rec, '{RECORD_PATTERN}', 2) AS ytext
  FROM each_rec
  WHERE length(regexp_extract(rec, '{RECORD_PATTERN}', 2)) <> 3
)
SELECT path, page,
       CAST(row_number() OVER (PARTITION BY path, page ORDER BY pos) AS INTEGER) AS seq,
       make_date(CASE WHEN length(ytext) = 2 THEN CAST(ytext AS INTEGER) + 2000
                      ELSE CAST(ytext AS INTEGER) END,
                 list_position({PRINTED_MONTHS!r}, regexp_extract(rec, '{RECORD_PATTERN}', 1)), 1) AS month,
       TRY_CAST(replace(regexp_extract(rec, '{RECORD_PATTERN}', 3), ',', '') AS BIGINT) AS banks_live,
       TRY_CAST(replace(regexp_extract(rec, '{RECORD_PATTERN}', 4), ',', '') AS DOUBLE) AS volume_mn,
       TRY_CAST(replace(regexp_extract(rec, '{RECORD_PATTERN}', 5), ',', '') AS DOUBLE) AS value_cr
FROM kept
"""


def _no_commas(c):
    return F.regexp_replace(c, ",", "")


def text_records(pages: DataFrame) -> DataFrame:
    """Every record in each page's text, left to right without overlap, numbered from 1.

    Two-digit years are 20yy and four-digit years are taken as written; a three-digit year gives
    no record. Columns: ``path, page, seq, month, banks_live, volume_mn, value_cr``.
    """
    matches = F.regexp_extract_all(F.col("text"), F.lit(RECORD_PATTERN), 0)
    kept = F.filter(matches, lambda m: F.length(F.regexp_extract(m, RECORD_PATTERN, 2)) != 3)
    exploded = pages.select("path", "page", F.posexplode(kept).alias("pos", "rec"))

    def g(i):
        return F.regexp_extract(F.col("rec"), RECORD_PATTERN, i)

    ytext = g(2)
    year = F.when(F.length(ytext) == 2, ytext.try_cast("int") + 2000).otherwise(ytext.try_cast("int"))
    month = F.array_position(F.array(*[F.lit(m) for m in PRINTED_MONTHS]), g(1)).cast("int")
    return exploded.select(
        "path", "page", (F.col("pos") + 1).cast("int").alias("seq"),
        F.make_date(year, month, F.lit(1)).alias("month"),
        _no_commas(g(3)).try_cast("long").alias("banks_live"),
        _no_commas(g(4)).try_cast("double").alias("volume_mn"),
        _no_commas(g(5)).try_cast("double").alias("value_cr"))


# Words one of which a statistics table's header must hold.
TABLE_HEADER_WORDS = ["month", "volume", "transaction", "value", "bank"]


def table_headers(tables: DataFrame) -> DataFrame:
    """Per table (path, page, table_idx): its row count, header row and header mapping.

    The header is the lowest row with a non-null cell; blank header cells are named ``col_<i>``.
    A table is accepted with 2+ rows, a header word and a cell mapped to month.
    """
    has_cell = F.exists("cells", lambda c: c.isNotNull())
    agg = tables.groupBy("path", "page", "table_idx").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.when(has_cell, F.struct("row_idx", "cells"))).alias("h"))
    cleaned = F.transform(F.col("h.cells"), lambda c, i: F.when(
        c.isNull() | (clean_key(c) == ""), F.concat(F.lit("col_"), i.cast("string")))
        .otherwise(clean_key(c)))
    out = agg.select("path", "page", "table_idx", "rows",
                     F.col("h.row_idx").alias("header_row_idx"), cleaned.alias("header"))
    out = out.withColumn("mapped", map_header(F.col("header"), PAGE_TABLE_RULES, cleaned=True))
    accepted = ((F.col("rows") >= 2) & has_any(F.array_join("header", " "), TABLE_HEADER_WORDS)
                & F.array_contains("mapped", "month"))
    return out.withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def page_table_gate(tables: DataFrame) -> DataFrame:
    return table_headers(tables).select("path", "page", "table_idx", F.col("rows").cast("long"),
                                        "accepted", "mapped")
