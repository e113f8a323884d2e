"""Calendar views: the fiscal calendar of every loaded month, calendar-true growth of the
national series, and the roll-out timeline of the payment system abroad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystats.functions.text import clean_key, file_name
from paystats.operators.series import with_calendar_growth
from paystats.plans.flat import bank_table, monthly_table, with_fiscal
from paystats.plans.star import star_bank_extract, star_monthly_extract
from paystats.sources.landing import Landing, monthly_file

# Reference SQL (DuckDB, over the ``rollout`` table registered as a view) stating what
# go_live_timeline returns; tests compare the Spark job with it.
GO_LIVE_TIMELINE_SQL = """
WITH firsts AS (
  SELECT lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country,
         min(go_live_date) AS go_live_date
  FROM rollout
  WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'live' AND go_live_date IS NOT NULL
  GROUP BY 1
), per_day AS (
  SELECT go_live_date, count(*) AS new_countries FROM firsts GROUP BY go_live_date
)
SELECT go_live_date, new_countries,
       CAST(sum(new_countries) OVER (ORDER BY go_live_date ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS live_countries
FROM per_day
"""

CALENDAR_COLUMNS = ["month", "month_name", "month_num", "quarter", "year", "fy", "fy_num", "fy_month"]


def fiscal_calendar(months: list[DataFrame]) -> DataFrame:
    """One row per distinct non-null month among the given single-column frames."""
    union = months[0]
    for m in months[1:]:
        union = union.unionByName(m)
    distinct = union.where(F.col("month").isNotNull()).distinct()
    return with_fiscal(distinct).select(*CALENDAR_COLUMNS)


def calendar_growth(monthly: DataFrame) -> DataFrame:
    """Growth on the true previous calendar month and on the same month a year earlier."""
    return with_calendar_growth(monthly.select("month", "volume_mn"), "volume_mn", "month")


def go_live_timeline(rollout: DataFrame) -> DataFrame:
    """Per go-live date: countries first live that day and the running total of live countries.

    Countries are compared trimmed and lower-cased; each counts once, at its earliest live date.
    """
    live = rollout.where((clean_key(F.col("status")) == "live") & F.col("go_live_date").isNotNull())
    firsts = (live.groupBy(clean_key(F.col("country")).alias("country"))
              .agg(F.min("go_live_date").alias("go_live_date")))
    per_day = firsts.groupBy("go_live_date").agg(F.count(F.lit(1)).alias("new_countries"))
    running = Window.partitionBy().orderBy("go_live_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("live_countries", F.sum("new_countries").over(running).cast("long"))


def national_month_gaps(monthly: DataFrame, report_files: DataFrame) -> DataFrame:
    """Calendar months missing between the first and last month of the monthly table, with the
    yearly workbooks that could have carried them.

    ``files`` names the workbooks of the month's fiscal year (``fy`` and its first year in the file
    name), ``undated_files`` those whose name gives no year.
    """
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull())
    every = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    gaps = with_fiscal(every.join(monthly.select("month"), "month", "left_anti")).select("month", "fy", "fy_num")
    names = report_files.where(monthly_file(F.col("path"))).select("path").distinct().withColumn(
        "first_year", F.regexp_extract(F.lower(file_name(F.col("path"))), "fy([0-9]{4})", 1).try_cast("int"))
    listed = F.array_sort(F.collect_list("path"))
    dated = names.where("first_year is not null").groupBy((F.col("first_year") + 1).alias("fy_num")).agg(listed.alias("files"))
    undated = names.where("first_year is null").agg(listed.alias("undated_files"))
    return (gaps.join(dated, "fy_num", "left").join(F.broadcast(undated))
            .select("month", "fy", F.coalesce("files", F.array().cast("array<string>")).alias("files"), "undated_files"))


def national_month_gaps_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    return national_month_gaps(monthly_table(landing), landing.report_files())


def fiscal_calendar_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    return fiscal_calendar([
        monthly_table(landing).select("month"),
        bank_table(landing).select(F.col("report_month").alias("month")),
        star_monthly_extract(landing).select("month"),
        star_bank_extract(landing).select("month")])


def calendar_growth_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return calendar_growth(monthly_table(Landing(spark, landing_dir)))


def go_live_timeline_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return go_live_timeline(Landing(spark, landing_dir).rollout())
