"""Time-series measures over monthly rows: row-based growth, moving average and calendar growth.

The windows are partitioned by the series keys (a bank, a payment type) when there are any. The
national series has one row per month, so its unpartitioned window holds a few hundred rows at
most however large the landed data is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystats.functions.fiscal import month_index
from paystats.functions.ratios import growth_pct, round_half_away


def with_row_growth(df: DataFrame, value: str = "volume_mn", order: str = "month",
                    keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``mom_growth_pct`` (previous row), ``yoy_growth_pct`` (row 12 back) and
    ``vol_3m_avg`` (mean of the non-null values of this and up to two earlier rows).

    Rows count, not calendar months: a missing month is not filled.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    v = F.col(value)
    return (df.withColumn("mom_growth_pct", growth_pct(v, F.lag(v, 1).over(w)))
              .withColumn("yoy_growth_pct", growth_pct(v, F.lag(v, 12).over(w)))
              .withColumn("vol_3m_avg", round_half_away(F.avg(v).over(w.rowsBetween(-2, 0)), 2)))


def with_calendar_growth(df: DataFrame, value: str = "volume_mn", order: str = "month",
                         keys: tuple[str, ...] = ()) -> DataFrame:
    """Growth on the calendar month just before and on the same month a year earlier.

    A range window over a month index finds exactly that month, so a gap gives NULL instead of
    reaching further back. Expects one row per month (and key).
    """
    idx = "_month_idx"
    w = Window.partitionBy(*keys).orderBy(idx)
    v = F.col(value)
    prev = F.max(v).over(w.rangeBetween(-1, -1))
    prev12 = F.max(v).over(w.rangeBetween(-12, -12))
    return (df.withColumn(idx, month_index(F.col(order)))
              .withColumn("mom_growth_pct", growth_pct(v, prev))
              .withColumn("yoy_growth_pct", growth_pct(v, prev12))
              .drop(idx))
