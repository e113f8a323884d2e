"""Monthly national figures from PDF reports: a page's accepted ruled tables, or the records in
its text when the page has no table at all."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystats.functions.headers import pick
from paystats.functions.months import let, month_parts, parse_parts
from paystats.functions.text import clean_key
from paystats.functions.numbers import PLAIN, parse_number, truncate_int
from paystats.operators.dedupe import first_per_key
from paystats.operators.joins import join_summary
from paystats.plans import flat, portal, star
from paystats.operators.loads import TableStore
from paystats.session import work_dir
from paystats.sources.landing import Landing
from paystats.sources.pages import page_table_gate, table_headers, text_records

logger = logging.getLogger(__name__)

REPORT_COLUMNS = ["path", "month", "banks_live", "volume_mn", "value_cr"]


def table_rows(tables: DataFrame) -> DataFrame:
    """Data rows of accepted tables with parsed month and numbers.

    Per table, months parse as ``MMM-yy`` when that format reads at least one of the table's
    month cells, otherwise as ``MMMM yyyy``.
    """
    heads = (table_headers(tables).where("accepted")
             .select("path", "page", "table_idx", "header_row_idx", "mapped"))
    data = (join_summary(tables, heads, ["path", "page", "table_idx"])
            .where(F.col("row_idx") > F.col("header_row_idx")))

    def cell(name):
        return pick(F.col("cells"), F.col("mapped"), name)

    parts = data.select("path", "page", "table_idx", "row_idx",
                        clean_key(cell("month")).alias("_t"),
                        truncate_int(parse_number(cell("banks_live"), PLAIN)).alias("banks_live"),
                        parse_number(cell("volume_mn"), PLAIN).alias("volume_mn"),
                        parse_number(cell("value_cr"), PLAIN).alias("value_cr"))

    def parsed(fmt, century=None):
        return let(F.col("_t"), lambda t: let(month_parts(t, cleaned=True),
                                              lambda p: parse_parts(p, fmt, century)))

    short, long = parsed("MMM-yy", 2000), parsed("MMMM yyyy")
    votes = (parts.groupBy("path", "page", "table_idx")
             .agg((F.count(short) > 0).alias("_short")))
    chosen = join_summary(parts, votes, ["path", "page", "table_idx"])
    return (chosen.withColumn("month", F.when(F.col("_short"), short).otherwise(long))
            .where(F.col("month").isNotNull())
            .select("path", "page", F.col("table_idx").alias("o1"), F.col("row_idx").cast("long").alias("o2"),
                    "month", "banks_live", "volume_mn", "value_cr"))


def report_pages(pages: DataFrame, tables: DataFrame) -> DataFrame:
    """One row per (path, month): the first figure in page, table and row (or text) order."""
    table_pages = tables.select("path", "page").distinct()
    text_only = pages.join(table_pages, ["path", "page"], "left_anti")
    records = text_records(text_only).select(
        "path", "page", F.lit(0).alias("o1"), F.col("seq").cast("long").alias("o2"), "month",
        F.col("banks_live").try_cast("int").alias("banks_live"), "volume_mn", "value_cr")
    both = table_rows(tables).unionByName(records)
    first = first_per_key(both, ["path", "month"], ["page", "o1", "o2"],
                          ["banks_live", "volume_mn", "value_cr"])
    return first.select(*REPORT_COLUMNS)


def report_pages_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    return report_pages(landing.page_text(), landing.page_tables())


def text_records_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return text_records(Landing(spark, landing_dir).page_text())


def page_table_gate_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return page_table_gate(Landing(spark, landing_dir).page_tables())


def source_agreement(flat_monthly: DataFrame, star_monthly: DataFrame, pdf_rows: DataFrame,
                     portal_rows: DataFrame) -> DataFrame:
    """Each month's national volume from the four kinds of report, and how far they disagree.

    The PDF figure is the one of the smallest path, the portal figure the one of the smallest
    (path, line_no). The four inputs are stacked and grouped once instead of outer-joined.
    """
    pdf = first_per_key(pdf_rows.select("month", "path", "volume_mn"), ["month"], ["path"], ["volume_mn"])
    web = first_per_key(portal_rows.select("month", "path", "line_no", "volume_mn"), ["month"],
                        ["path", "line_no"], ["volume_mn"])
    stacked = (flat_monthly.select("month", F.lit("flat").alias("src"), "volume_mn")
               .unionByName(star_monthly.select("month", F.lit("star").alias("src"), "volume_mn"))
               .unionByName(pdf.select("month", F.lit("pdf").alias("src"), "volume_mn"))
               .unionByName(web.select("month", F.lit("portal").alias("src"), "volume_mn")))

    def value(src):
        return F.max(F.when(F.col("src") == src, F.col("volume_mn")))

    agg = stacked.groupBy("month").agg(
        value("flat").alias("flat_vol_mn"), value("star").alias("star_vol_mn"),
        value("pdf").alias("pdf_vol_mn"), value("portal").alias("portal_vol_mn"),
        F.count("volume_mn").cast("int").alias("sources"),
        F.max("volume_mn").alias("_max"), F.min("volume_mn").alias("_min"))
    rel = F.when((F.col("sources") >= 2) & (F.col("_max") != 0),
                 F.try_divide(F.col("_max") - F.col("_min"), F.col("_max")))
    return agg.withColumn("max_rel_diff", rel).drop("_max", "_min")


def source_agreement_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    return source_agreement(
        flat.monthly_table(landing), star.star_monthly_extract(landing),
        report_pages(landing.page_text(), landing.page_tables()),
        portal.source_fallback(portal.normalise_csv(landing.portal_lines())))


def national_series(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """The national monthly series without avoidable gaps: each month's figures from the first of
    the named ``sources`` that has a volume for it.

    Sources have ``month, banks_live, volume_mn, value_cr`` and, where they hold several rows for a
    month, ``path`` and ``line_no``; the smallest of these wins. All figures of a month come from one
    row, and months that no source knows are not made up.
    """
    stacked = None
    for rank, (name, df) in enumerate(sources):
        order = [F.coalesce(c, F.lit(none)).alias(c) if c in df.columns else F.lit(none).alias(c)
                 for c, none in (("path", ""), ("line_no", 0))]
        part = df.where(F.col("volume_mn").isNotNull() & F.col("month").isNotNull()).select(
            "month", F.lit(rank).alias("rank"), *order, F.lit(name).alias("source"),
            F.col("banks_live").cast("int").alias("banks_live"), "volume_mn", "value_cr")
        stacked = part if stacked is None else stacked.unionByName(part)
    first = first_per_key(stacked, ["month"], ["rank", "path", "line_no"], ["banks_live", "volume_mn", "value_cr", "source"])
    return flat.with_fiscal(first).select("month", "fy", "banks_live", "volume_mn", "value_cr", "source")


def national_series_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Yearly workbooks first, then product workbooks, PDF reports and CSV downloads."""
    landing = Landing(spark, landing_dir)
    return national_series([
        ("yearly", flat.monthly_table(landing)), ("product", star.star_monthly_extract(landing)),
        ("pdf", report_pages(landing.page_text(), landing.page_tables())),
        ("csv", portal.source_fallback(portal.normalise_csv(landing.portal_lines())))])


def pdf_star_load(landing: Landing, store_dir: str) -> DataFrame:
    """Load the star model from PDF reports alone and return the stored monthly overview.

    The report with the smallest path gives a month's figures. Reports carry neither bank figures
    nor a P2P and P2M split, so the bank tables stay empty and each month has a Total row only.
    """
    spark = landing.spark
    rows = report_pages(landing.page_text(), landing.page_tables())
    first = first_per_key(rows, ["month"], ["path"], ["banks_live", "volume_mn", "value_cr"])
    monthly = first.select(*[F.col(c) if c in first.columns else F.lit(None).cast("double").alias(c)
                             for c in star.STAR_MONTHLY_COLUMNS])
    counts = star.store_star(monthly, spark.createDataFrame([], star.BANK_EXTRACT_SCHEMA), store_dir)
    logger.info("rows per table: %s", {r.table_name: r.row_count for r in counts.collect()})
    store = TableStore(spark, store_dir, star.SCHEMAS)
    return star.monthly_overview(store.read("fact_transactions"), store.read("dim_date"), store.read("dim_payment_type"))


def pdf_star_load_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pdf_star_load(Landing(spark, landing_dir), work_dir(spark, "pdf_star_load"))
