"""Portal CSV downloads: normalise loose headers and month formats, then choose a source.

Each file picks its own month format: the first candidate that reads every non-empty month field
of the file. The vote is a per-file aggregation joined back to the file's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystats.functions.headers import CSV_RULES, map_header, pick
from paystats.functions.months import CSV_FORMATS, month_parts, parse_parts
from paystats.functions.numbers import RUPEE, parse_number, truncate_int
from paystats.functions.text import strip_edges
from paystats.operators.joins import join_summary
from paystats.sources.csv_lines import csv_scan
from paystats.sources.landing import Landing, portal_source

NORMAL_COLUMNS = ["path", "line_no", "month", "banks_live", "volume_mn", "value_cr"]
# Download sources from most to least preferred.
SOURCE_PRIORITY = ["portal", "mirror", "archive"]
MIN_ACCEPTABLE_ROWS = 10


def portal_fields(lines: DataFrame) -> DataFrame:
    """Data lines with month text, number texts and the split month parts."""
    scanned = csv_scan(lines).withColumn("mapped", map_header(F.col("header"), CSV_RULES))

    def cell(name):
        return pick(F.col("fields"), F.col("mapped"), name)

    month_text = strip_edges(cell("month"))
    return scanned.select(
        "path", "line_no", month_text.alias("month_text"),
        month_parts(month_text).alias("_p"),
        cell("banks_live").alias("banks_text"), cell("volume_mn").alias("volume_text"),
        cell("value_cr").alias("value_text"))


def file_formats(fields: DataFrame, formats=CSV_FORMATS) -> DataFrame:
    """Per file: position (1-based) of the first format reading all its non-empty month fields,
    0 when none does."""
    present = F.col("month_text").isNotNull() & (F.col("month_text") != "")
    counts = fields.groupBy("path").agg(
        F.count(F.when(present, 1)).alias("_n"),
        *[F.count(F.when(present, parse_parts(F.col("_p"), f))).alias(f"_v{i}")
          for i, f in enumerate(formats)])
    choice = F.lit(0)
    for i in reversed(range(len(formats))):
        choice = F.when(F.col(f"_v{i}") == F.col("_n"), F.lit(i + 1)).otherwise(choice)
    return counts.select("path", choice.alias("format_pos"))


def normalise_csv(lines: DataFrame) -> DataFrame:
    """Canonical ``path, line_no, month, banks_live, volume_mn, value_cr`` rows of every file
    whose month fields fit one format; repeated lines are kept."""
    fields = portal_fields(lines)
    chosen = join_summary(fields, file_formats(fields).where(F.col("format_pos") > 0), "path")
    month = F.lit(None).cast("date")
    for i in reversed(range(len(CSV_FORMATS))):
        month = F.when(F.col("format_pos") == i + 1, parse_parts(F.col("_p"), CSV_FORMATS[i])).otherwise(month)
    out = chosen.select(
        "path", "line_no", month.alias("month"),
        truncate_int(parse_number(F.col("banks_text"), RUPEE)).alias("banks_live"),
        parse_number(F.col("volume_text"), RUPEE).alias("volume_mn"),
        parse_number(F.col("value_text"), RUPEE).alias("value_cr"))
    return out.where(F.col("month").isNotNull())


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files whose month fields fit no single format, which give no rows."""
    return file_formats(portal_fields(lines)).where(F.col("format_pos") == 0).select("path")


def source_fallback(normal: DataFrame, priority=SOURCE_PRIORITY,
                    min_rows: int = MIN_ACCEPTABLE_ROWS) -> DataFrame:
    """Rows of the acceptable files (``min_rows`` or more rows) of the first source in
    ``priority`` that has one; no acceptable file anywhere gives no rows."""
    rank = F.array_position(F.array(*[F.lit(s) for s in priority]), portal_source(F.col("path")))
    per_file = (normal.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_rows)
                .select("path", rank.cast("int").alias("rank")).where(F.col("rank") > 0))
    best = per_file.agg(F.min("rank")).scalar()
    chosen = per_file.where(F.col("rank") == best).select("path")
    return (normal.join(chosen, "path", "left_semi")
            .select(portal_source(F.col("path")).alias("source"), *NORMAL_COLUMNS))


def csv_scan_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return csv_scan(Landing(spark, landing_dir).portal_lines())


def normalise_csv_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return normalise_csv(Landing(spark, landing_dir).portal_lines())


def source_fallback_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return source_fallback(normalise_csv(Landing(spark, landing_dir).portal_lines()))
