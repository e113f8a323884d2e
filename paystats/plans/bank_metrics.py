"""Member-bank analytics over the bank table: classification, shares and ranks per month, growth
per bank, presence and churn, fiscal-year summaries, quantiles and data-quality reports.

Per-bank series are windows partitioned by bank, each bounded by the number of report months;
per-month shares and ranks are windows partitioned by month, each bounded by the number of banks.
Set-style measures (first appearance, drop-outs, distinct counts) are aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystats.functions.banks import classify_bank
from paystats.functions.fiscal import fiscal_columns
from paystats.functions.headers import MEMBER_BANK_RULES, map_header
from paystats.functions.numbers import PERCENT, exact_sum, is_bad_number
from paystats.functions.ratios import pct_share, round_half_away, safe_div
from paystats.functions.months import filename_token, month_from_token
from paystats.functions.text import clean_key, file_name, squash_spaces
from paystats.operators.series import with_row_growth
from paystats.operators.share import with_share_and_rank
from paystats.operators.stored import stored_once
from paystats.plans.flat import (BANK_MEASURES, bank_cells, bank_layouts, bank_market_share,
                                 bank_table, monthly_table)
from paystats.plans.star import star_bank_extract
from paystats.sources.landing import Landing, bank_file

# Canonical columns a member-bank header needs for the dashboard's bank pages.
REQUIRED_BANK_COLUMNS = ["bank_name", "volume_mn", "approved_pct", "bd_pct", "td_pct"]


def dated(bank: DataFrame) -> DataFrame:
    return bank.where(F.col("report_month").isNotNull())


def bank_classify(bank: DataFrame, star_bank: DataFrame) -> DataFrame:
    """Every distinct bank name of both loads with its type."""
    names = bank.select("bank_name").unionByName(star_bank.select("bank_name")).distinct()
    return names.where(F.col("bank_name").isNotNull()).select(
        "bank_name", classify_bank(F.col("bank_name")).alias("bank_type"))


def weighted_rate(rate: str, weight: str = "volume_mn"):
    """``sum(rate x weight) / sum(weight)`` over rows where both are present."""
    both = F.col(rate).isNotNull() & F.col(weight).isNotNull()
    return safe_div(F.sum(F.when(both, F.col(rate) * F.col(weight))),
                    F.sum(F.when(both, F.col(weight))))


def approval_vs_decline(bank: DataFrame) -> DataFrame:
    """Volume-weighted approval and business-decline rates per bank over all its months."""
    return bank.groupBy("bank_name").agg(
        F.count("report_month").alias("months"),
        exact_sum(F.col("volume_mn")).alias("volume_mn"),
        weighted_rate("approved_pct").alias("approval_pct"),
        weighted_rate("bd_pct").alias("bd_pct_weighted"))


def bank_type_split(bank: DataFrame) -> DataFrame:
    """Volume and share of the month's volume per bank type."""
    typed = dated(bank).withColumn("bank_type", classify_bank(F.col("bank_name")))
    per_type = typed.groupBy("report_month", "bank_type").agg(
        F.count(F.lit(1)).alias("banks"), exact_sum(F.col("volume_mn")).alias("volume_mn"))
    total = exact_sum(F.col("volume_mn"), Window.partitionBy("report_month"))
    return per_type.withColumn("share_pct", pct_share(F.col("volume_mn"), total))


def top_n_share(share_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest banks of the latest month with their share and running share.

    The top ``n`` are taken with a sort-and-limit, which each partition answers with its own
    ``n`` best rows before one small merge, so only ``n`` rows reach the running-share window.
    """
    total = share_rows.agg(exact_sum(F.col("volume_mn"))).scalar()
    by_volume = [F.col("volume_mn").desc(), F.col("bank_name").asc()]
    top = (share_rows.where(F.col("volume_mn").isNotNull())
           .select("bank_name", "volume_mn").orderBy(*by_volume).limit(n))
    order = Window.orderBy(*by_volume)
    share = safe_div(F.col("volume_mn") * F.lit(100.0), total)
    ranked = (top.withColumn("position", F.row_number().over(order).cast("int"))
              .withColumn("_share", share)
              .withColumn("_cum", F.sum("_share").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return ranked.select("position", "bank_name", "volume_mn",
                         round_half_away(F.col("_share"), 2).alias("share_pct"),
                         round_half_away(F.col("_cum"), 2).alias("cum_share_pct"))


def market_share_history(bank: DataFrame) -> DataFrame:
    """Each bank's share of the month's volume and its volume rank, for every month."""
    rows = dated(bank).select("report_month", "bank_name", "volume_mn")
    return with_share_and_rank(rows, "volume_mn", ("report_month",))


def bank_growth_momentum(bank: DataFrame) -> DataFrame:
    """Row-based growth and three-row moving average within each bank's own series."""
    rows = dated(bank).select("bank_name", "report_month", "volume_mn")
    return with_row_growth(rows, "volume_mn", "report_month", ("bank_name",))


def bank_type_growth(split: DataFrame) -> DataFrame:
    """Row-based growth and three-row moving average of volume within each bank type."""
    rows = split.select("bank_type", "report_month", "volume_mn")
    return with_row_growth(rows, "volume_mn", "report_month", ("bank_type",))


def bank_rank_movers(history: DataFrame, n: int = 10) -> DataFrame:
    """Per report month, the banks whose volume rank changed most since their previous month.

    Rises and falls have their own top ``n``; ties share a position, so there may be more. A
    bank's first month has no earlier rank and is left out, like unchanged ranks.
    """
    series = Window.partitionBy("bank_name").orderBy("report_month")
    moved = (history.where(F.col("volume_mn").isNotNull())
             .withColumn("previous_month", F.lag("report_month").over(series))
             .withColumn("previous_rank", F.lag("rank").over(series))
             .withColumn("rank_change", F.col("previous_rank") - F.col("rank"))
             .where(F.col("rank_change") != 0)
             .withColumn("direction", F.when(F.col("rank_change") > 0, "up").otherwise("down")))
    by_size = Window.partitionBy("report_month", "direction").orderBy(F.abs("rank_change").desc())
    return (moved.withColumn("position", F.rank().over(by_size).cast("int")).where(F.col("position") <= n)
            .select("report_month", "bank_name", "direction", "position", "previous_month", "previous_rank",
                    "rank", "rank_change"))


def bank_presence(bank: DataFrame) -> DataFrame:
    """Per bank: first and last month reported and the calendar months missing in between."""
    agg = dated(bank).groupBy("bank_name").agg(
        F.min("report_month").alias("first_month"), F.max("report_month").alias("last_month"),
        F.countDistinct("report_month").alias("months_reported"))
    span = (F.months_between(F.col("last_month"), F.col("first_month")).cast("long") + 1)
    return agg.withColumn("months_missing", (span - F.col("months_reported")).cast("long"))


def bank_churn(bank: DataFrame) -> DataFrame:
    """Per report month: banks reporting, banks new to the data and banks that dropped out
    since the previous report month. Names compare exactly."""
    pairs = dated(bank).select("report_month", "bank_name").distinct()
    months = pairs.select("report_month").distinct()
    order = Window.partitionBy().orderBy("report_month")
    chain = months.withColumn("next_month", F.lead("report_month").over(order))
    counts = pairs.groupBy("report_month").agg(F.count(F.lit(1)).alias("banks"))
    firsts = (pairs.groupBy("bank_name").agg(F.min("report_month").alias("report_month"))
              .groupBy("report_month").agg(F.count(F.lit(1)).alias("new_banks")))
    carried = (pairs.join(F.broadcast(chain), "report_month")
               .where(F.col("next_month").isNotNull())
               .select("bank_name", F.col("next_month").alias("report_month")))
    dropped = (carried.join(pairs, ["report_month", "bank_name"], "left_anti")
               .groupBy("report_month").agg(F.count(F.lit(1)).alias("dropped_banks")))
    return (counts.join(firsts, "report_month", "left").join(dropped, "report_month", "left")
            .select("report_month", F.col("banks").cast("long"),
                    F.coalesce("new_banks", F.lit(0)).cast("long").alias("new_banks"),
                    F.coalesce("dropped_banks", F.lit(0)).cast("long").alias("dropped_banks")))


def fy_bank_summary(bank: DataFrame) -> DataFrame:
    """Per fiscal year and bank: months, volume, weighted approval rate and rank in the year."""
    rows = dated(bank).withColumn("fy", fiscal_columns(F.col("report_month"))["fy"])
    agg = rows.groupBy("fy", "bank_name").agg(
        F.count(F.lit(1)).alias("months"), exact_sum(F.col("volume_mn")).alias("volume_mn"),
        weighted_rate("approved_pct").alias("approval_pct"))
    order = Window.partitionBy("fy").orderBy(F.col("volume_mn").desc_nulls_last())
    return agg.withColumn("rank", F.rank().over(order).cast("int"))


def bank_name_variants(bank: DataFrame, star_bank: DataFrame) -> DataFrame:
    """Names that differ only in case or white space, grouped under their canonical form."""
    per_name = (bank.select("bank_name").unionByName(star_bank.select("bank_name"))
                .where(F.col("bank_name").isNotNull())
                .groupBy("bank_name").agg(F.count(F.lit(1)).alias("n")))
    grouped = (per_name.withColumn("canonical", squash_spaces(F.col("bank_name")))
               .groupBy("canonical").agg(F.array_sort(F.collect_list("bank_name")).alias("variants"),
                                         F.sum("n").cast("long").alias("rows")))
    return grouped.where(F.size("variants") > 1)


def approx_volume_quantiles(bank: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per report month: bank count and approximate median and 90th-percentile volume."""
    rows = dated(bank).where(F.col("volume_mn").isNotNull())
    q = F.percentile_approx("volume_mn", [0.5, 0.9], accuracy)
    return (rows.groupBy("report_month")
            .agg(F.count(F.lit(1)).alias("banks"), q.alias("q"))
            .select("report_month", "banks", F.col("q")[0].alias("p50_vol_mn"),
                    F.col("q")[1].alias("p90_vol_mn")))


def member_reconciliation(monthly: DataFrame, bank: DataFrame) -> DataFrame:
    """National monthly volume against the sum of member-bank volumes for the same month."""
    members = dated(bank).groupBy("report_month").agg(
        exact_sum(F.col("volume_mn")).alias("member_vol_mn"), F.count(F.lit(1)).alias("banks"))
    national = monthly.select("month", F.col("volume_mn").alias("national_vol_mn"))
    j = national.join(members.withColumnRenamed("report_month", "month"), "month")
    return j.select("month", "national_vol_mn", "member_vol_mn", "banks",
                    pct_share(F.col("member_vol_mn"), F.col("national_vol_mn")).alias("coverage_pct"))


def header_layout_census(landing: Landing) -> DataFrame:
    """Distinct header layouts of member-bank workbooks, with files using each and the mapping."""
    layouts = (bank_layouts(landing).where(F.col("header_row_idx").isNotNull())
               .select("path", F.transform("header", clean_key).alias("layout")))
    grouped = layouts.groupBy("layout").agg(F.countDistinct("path").alias("files"))
    mapped = map_header(F.col("layout"), MEMBER_BANK_RULES, cleaned=True)
    out = grouped.withColumn("mapped", mapped)
    complete = F.lit(True)
    for c in REQUIRED_BANK_COLUMNS:
        complete = complete & F.array_contains(F.col("mapped"), c)
    return out.withColumn("complete", F.coalesce(complete, F.lit(False)))


def bad_cell_quarantine(landing: Landing) -> DataFrame:
    """Member-bank number cells that cannot be read, with where they are and the raw text."""
    cells = bank_cells(landing)
    entries = F.array(*[F.struct(F.lit(m).alias("column"),
                                 F.get(F.col("cells"), F.array_position("mapped", F.lit(m)).cast("int") - 1)
                                 .alias("raw")) for m in BANK_MEASURES])
    exploded = cells.select("path", "sheet_idx", "row_idx", F.inline(entries))
    return (exploded.where(is_bad_number(F.col("raw"), PERCENT))
            .dropDuplicates(["path", "sheet_idx", "row_idx", "column", "raw"]))


# Reference SQL (DuckDB, over ``report_files`` registered as a view) stating what
# month_from_filename returns; tests compare the Spark job with it.
MONTH_FROM_FILENAME_SQL = """
WITH bank AS (
  SELECT path, lower(regexp_extract(path, '[^/]*$', 0)) AS name
  FROM report_files
  WHERE starts_with(path, 'landing/bank/') AND ends_with(lower(path), '.xlsx')
), tok AS (
  SELECT path,
         CASE WHEN regexp_matches(name, '_([a-z]{3}|[0-9]{2})_([0-9]{4})')
              THEN regexp_extract(name, '_([a-z]{3}|[0-9]{2})_([0-9]{4})', 1) || '_'
                   || regexp_extract(name, '_([a-z]{3}|[0-9]{2})_([0-9]{4})', 2) END AS token
  FROM bank
), parts AS (
  SELECT path, token, split_part(token, '_', 1) AS head,
         TRY_CAST(split_part(token, '_', 2) AS INTEGER) AS yr
  FROM tok
), num AS (
  SELECT path, token, yr,
         CASE WHEN list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun',
                                  'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], head) IS NOT NULL
              THEN list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun',
                                  'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], head)
              WHEN regexp_matches(head, '^[0-9]{2}$') AND CAST(head AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(head AS INTEGER) END AS mon
  FROM parts
)
SELECT path, token,
       CASE WHEN mon IS NOT NULL AND yr BETWEEN 1 AND 9999 THEN make_date(yr, mon, 1) END AS report_month,
       CASE WHEN token IS NULL THEN 'no_token'
            WHEN mon IS NULL OR NOT (yr BETWEEN 1 AND 9999) THEN 'not_a_month'
            ELSE 'ok' END AS status
FROM num
"""


def month_from_filename(files: DataFrame) -> DataFrame:
    """Report month read from each member-bank file name, and whether its token is a month."""
    rows = files.where(bank_file(F.col("path")))
    token = filename_token(file_name(F.col("path")))
    return (rows.select("path", token.alias("token"))
            .withColumn("report_month", month_from_token(F.col("token")))
            .withColumn("status", F.when(F.col("token").isNull(), "no_token")
                        .when(F.col("report_month").isNull(), "not_a_month").otherwise("ok")))


# ------------------------------------------------------------------------------------- jobs


def bank_classify_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    return bank_classify(bank_table(landing), star_bank_extract(landing))


def approval_vs_decline_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return approval_vs_decline(bank_table(Landing(spark, landing_dir)))


def bank_type_split_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bank_type_split(bank_table(Landing(spark, landing_dir)))


def top_n_share_job(spark: SparkSession, landing_dir: str, n: int = 10) -> DataFrame:
    bank = stored_once(bank_table(Landing(spark, landing_dir)), "bank_table")
    return top_n_share(bank_market_share(bank), n)


def market_share_history_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return market_share_history(bank_table(Landing(spark, landing_dir)))


def bank_growth_momentum_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bank_growth_momentum(bank_table(Landing(spark, landing_dir)))


def bank_type_growth_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bank_type_growth(bank_type_split(bank_table(Landing(spark, landing_dir))))


def bank_rank_movers_job(spark: SparkSession, landing_dir: str, n: int = 10) -> DataFrame:
    return bank_rank_movers(market_share_history(bank_table(Landing(spark, landing_dir))), n)


def bank_presence_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bank_presence(bank_table(Landing(spark, landing_dir)))


def bank_churn_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bank_churn(stored_once(bank_table(Landing(spark, landing_dir)), "bank_table"))


def fy_bank_summary_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return fy_bank_summary(bank_table(Landing(spark, landing_dir)))


def bank_name_variants_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    return bank_name_variants(bank_table(landing), star_bank_extract(landing))


def approx_volume_quantiles_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return approx_volume_quantiles(bank_table(Landing(spark, landing_dir)))


def member_reconciliation_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    return member_reconciliation(monthly_table(landing), bank_table(landing))


def header_layout_census_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return header_layout_census(Landing(spark, landing_dir))


def bad_cell_quarantine_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bad_cell_quarantine(Landing(spark, landing_dir))


def month_from_filename_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return month_from_filename(Landing(spark, landing_dir).report_files())
