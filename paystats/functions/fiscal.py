"""Calendar and April-to-March fiscal fields of a first-of-month date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month in which the fiscal year starts (April).
FISCAL_START_MONTH = 4


def fiscal_start_year(month: Column, start: int = FISCAL_START_MONTH) -> Column:
    return F.year(F.add_months(month, -(start - 1)))


def fiscal_columns(month: Column, start: int = FISCAL_START_MONTH) -> dict[str, Column]:
    """``month_name, month_num, quarter, year, fy, fy_num, fy_month`` for a month column.

    ``quarter`` is the calendar quarter (April is 2). ``fy`` is ``FY<start>-<yy of start+1>``,
    ``fy_num`` the year the fiscal year ends in, ``fy_month`` 1 for April to 12 for March.
    """
    s = fiscal_start_year(month, start)
    return {
        "month_name": F.date_format(month, "MMM"),
        "month_num": F.month(month),
        "quarter": F.quarter(month),
        "year": F.year(month),
        "fy": F.concat(F.lit("FY"), s.cast("string"), F.lit("-"),
                       F.lpad(((s + 1) % 100).cast("string"), 2, "0")),
        "fy_num": (s + 1).cast("int"),
        "fy_month": F.month(F.add_months(month, -(start - 1))),
    }


def fy_label(month: Column, start: int = FISCAL_START_MONTH) -> Column:
    return fiscal_columns(month, start)["fy"]


def month_index(month: Column) -> Column:
    """Months since year 0, so calendar distances can be taken with range windows."""
    return F.year(month) * 12 + F.month(month) - 1
