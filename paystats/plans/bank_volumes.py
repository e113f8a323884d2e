"""Member-bank volumes at every level of the dashboard, as known at earlier dates, and in doubtful units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystats.functions.banks import classify_bank
from paystats.functions.fiscal import fiscal_columns
from paystats.functions.numbers import exact_sum
from paystats.operators.stored import stored_once
from paystats.plans.bank_metrics import dated, weighted_rate
from paystats.plans.flat import bank_table
from paystats.plans.loads import bank_figure_history, landed_bank_rows
from paystats.sources.landing import Landing

# The drill-down's levels and the columns that group them.
LEVELS = {"type_month": ["fy", "report_month", "bank_type"], "month": ["fy", "report_month"], "type_year": ["fy", "bank_type"],
          "year": ["fy"], "type": ["bank_type"], "total": []}
# A volume this many times above or below what is expected was probably printed in another unit.
UNIT_ERROR = 30
# With fewer rows a bank's usual size isn't known.
LEAST_ROWS = 3


def volume_rollup(bank: DataFrame) -> DataFrame:
    """Banks, volume and weighted approval rate of every group of every level, in one pass over the rows.

    Columns that a level doesn't group by are NULL. Banks are counted once for each group, so their
    numbers don't add up over months.
    """
    rows = dated(bank).select("report_month", "bank_name", "volume_mn", "approved_pct", fiscal_columns(F.col("report_month"))["fy"].alias("fy"),
                              classify_bank(F.col("bank_name")).alias("bank_type"))
    columns = LEVELS["type_month"]
    level = F.create_map(*[F.lit(x) for name, of in LEVELS.items()
                           for x in (sum(1 << 2 - i for i, c in enumerate(columns) if c not in of), name)])
    return (rows.groupingSets([[F.col(c) for c in of] for of in LEVELS.values()], *columns)
            .agg(F.grouping_id().cast("int").alias("grouped"), F.countDistinct("bank_name").alias("banks"),
                 exact_sum(F.col("volume_mn")).alias("volume_mn"), weighted_rate("approved_pct").alias("approval_pct"))
            .select(level[F.col("grouped")].alias("level"), *columns, "banks", "volume_mn", "approval_pct"))


def volume_misprints(bank: DataFrame) -> DataFrame:
    """Every dated volume above 0 with the one expected for its bank and month, and a verdict.

    A bank's usual size is the median of its volumes, each divided by its month's median. Both medians
    ignore a few figures in a wrong unit, and a whole month in another unit changes no verdict.
    """
    rows = stored_once(dated(bank).where("volume_mn > 0").select("report_month", "bank_name", "volume_mn"), "volumes")
    months = rows.groupBy("report_month").agg(F.median("volume_mn").alias("month_median"))
    # One row per calendar month
    sized = rows.join(F.broadcast(months), "report_month").withColumn("relative", F.col("volume_mn") / F.col("month_median"))
    usual = sized.groupBy("bank_name").agg(F.when(F.count("*") >= LEAST_ROWS, F.median("relative")).alias("usual"))
    ratio = F.col("volume_mn") / F.col("expected_mn")
    verdict = (F.when(F.col("ratio").isNull(), "unknown").when(F.col("ratio") >= UNIT_ERROR, "too_high")
               .when(F.col("ratio") <= 1 / UNIT_ERROR, "too_low").otherwise("ok"))
    return (sized.join(usual, "bank_name").withColumn("expected_mn", F.col("usual") * F.col("month_median"))
            .withColumn("ratio", ratio).select("report_month", "bank_name", "volume_mn", "expected_mn", "ratio", verdict.alias("verdict")))


def _next_month_start(moment: Column) -> Column:
    """The first day of a month at or after a moment."""
    start = F.trunc(moment, "month")
    return F.when(start.cast("timestamp") == moment, start).otherwise(F.add_months(start, 1))


def bank_volume_vintages(history: DataFrame) -> DataFrame:
    """Each report month's banks and volume as known at the start of every calendar month.

    ``history`` holds the versions of ``bank_figure_history``. A version adds its figures where it
    begins and takes them away where it ends; running sums of these changes give all dates at once,
    however long a version holds.
    """
    versions = stored_once(history.where("report_month is not null and valid_from is not null").select(
        "report_month", F.col("volume_mn").cast("decimal(30,8)").alias("volume"), _next_month_start(F.col("valid_from")).alias("begins"),
        _next_month_start(F.col("valid_to")).alias("ends")), "versions")
    one = F.lit(1)
    changes = versions.where("ends is null or begins < ends").select("report_month", F.inline(F.array(*[
        F.struct(F.col(at).alias("as_of"), (sign * one).alias("banks"), (sign * F.col("volume").isNotNull().cast("int")).alias("known"),
                 (sign * F.coalesce("volume", F.lit(0).cast("decimal(30,8)"))).alias("volume")) for at, sign in (("begins", 1), ("ends", -1))])))
    steps = changes.where("as_of is not null").groupBy("report_month", "as_of").agg(*[F.sum(c).alias(c) for c in ("banks", "known", "volume")])
    series = Window.partitionBy("report_month").orderBy("as_of")
    last = versions.agg(F.max("begins")).scalar()
    until = F.coalesce(F.add_months(F.lead("as_of").over(series), -1), last)
    held = steps.select("report_month", "as_of", until.alias("until"), *[F.sum(c).over(series).alias(c) for c in ("banks", "known", "volume")])
    return (held.where("banks > 0 and as_of <= until")
            .select(F.explode(F.sequence("as_of", "until", F.expr("interval 1 month"))).alias("as_of"), "report_month", F.col("banks").cast("long").alias("banks"),
                    F.when(F.col("known") > 0, F.col("volume").cast("double")).alias("volume_mn")))


def volume_rollup_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return volume_rollup(bank_table(Landing(spark, landing_dir)))


def volume_misprints_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return volume_misprints(bank_table(Landing(spark, landing_dir)))


def bank_volume_vintages_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bank_volume_vintages(bank_figure_history(landed_bank_rows(Landing(spark, landing_dir))))
