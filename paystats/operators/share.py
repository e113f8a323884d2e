"""Share of a total and rank within a group (a report month, a fiscal year)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystats.functions.numbers import exact_sum
from paystats.functions.ratios import pct_share


def with_share_and_rank(df: DataFrame, value: str = "volume_mn", by: tuple[str, ...] = (),
                        share_name: str = "vol_share_pct", rank_name: str = "rank",
                        digits: int = 2) -> DataFrame:
    """Add the row's percentage of the group's total and its rank by value, descending.

    The total is summed through decimals so shares do not depend on partitioning. Ties share a
    rank and leave a gap; NULL values rank after all others and share one rank.
    """
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    total = exact_sum(F.col(value), group)
    order = group.orderBy(F.col(value).desc_nulls_last())
    return (df.withColumn(share_name, pct_share(F.col(value), total, digits))
              .withColumn(rank_name, F.rank().over(order).cast("int")))
