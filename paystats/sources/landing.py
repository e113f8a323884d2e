"""The landing zone as Spark tables.

A landing folder holds one Parquet table per kind of landed data:

* ``report_files``: the manifest, one row per landed file (path, modified_at, length_bytes,
  decode_error);
* ``sheet_rows``: decoded workbook cells, one row per spreadsheet row;
* ``page_text`` and ``page_tables``: text and ruled tables extracted from PDF reports;
* ``portal_lines``: raw lines of downloaded CSV files;
* ``rollout``: announcements of the payment system going live abroad.

Path filters written with ``startswith`` reach the Parquet scan as pushed filters, so a job only
reads the row groups of its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystats.functions.text import file_name

TABLES = ["report_files", "sheet_rows", "page_text", "page_tables", "portal_lines", "rollout"]

MONTHLY_DIR = "landing/monthly/"
BANK_DIR = "landing/bank/"
STAR_DIR = "landing/star/"
PDF_DIR = "landing/pdf/"
PORTAL_DIR = "landing/portal/"


class Landing:
    """Typed access to the tables of one landing folder."""

    def __init__(self, spark: SparkSession, root: str | None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.frames = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Landing":
        """A landing made of given DataFrames, such as one micro-batch of a stream."""
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.root is None:
            raise KeyError(f"no table {name} in this landing")
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def report_files(self) -> DataFrame:
        return self.table("report_files")

    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    def page_text(self) -> DataFrame:
        return self.table("page_text")

    def page_tables(self) -> DataFrame:
        return self.table("page_tables")

    def portal_lines(self) -> DataFrame:
        return self.table("portal_lines")

    def rollout(self) -> DataFrame:
        return self.table("rollout")


def is_xlsx(path: Column) -> Column:
    return F.lower(path).endswith(".xlsx")


def monthly_file(path: Column) -> Column:
    """A yearly monthly-statistics workbook: ``.xlsx`` under the monthly folder whose file name
    holds neither ``ecosystem`` nor ``bank``."""
    name = F.lower(file_name(path))
    return (path.startswith(MONTHLY_DIR) & is_xlsx(path)
            & ~name.contains("ecosystem") & ~name.contains("bank"))


def bank_file(path: Column) -> Column:
    """A member-bank performance workbook."""
    return path.startswith(BANK_DIR) & is_xlsx(path)


def star_file(path: Column) -> Column:
    """A product-statistics workbook (including the consolidated archive)."""
    return path.startswith(STAR_DIR) & is_xlsx(path)


def route(path: Column, decode_error: Column) -> Column:
    """The load a landed file feeds: failed, monthly, bank, star, pdf, csv or ignored."""
    low = F.lower(path)
    return (F.when(decode_error.isNotNull(), "failed")
            .when(monthly_file(path), "monthly")
            .when(path.startswith(MONTHLY_DIR), "ignored")
            .when(bank_file(path), "bank")
            .when(star_file(path), "star")
            .when(path.startswith(PDF_DIR) & low.endswith(".pdf"), "pdf")
            .when(path.startswith(PORTAL_DIR) & low.endswith(".csv"), "csv")
            .otherwise("ignored"))


def portal_source(path: Column) -> Column:
    """The download source of a portal file: the folder right after ``landing/portal/``."""
    return F.when(path.startswith(PORTAL_DIR),
                  F.regexp_extract(path, r"^landing/portal/([^/]+)/", 1))
