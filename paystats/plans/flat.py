"""The flat model: yearly workbooks -> monthly table, member-bank workbooks -> bank table, and the
dashboard views over them (fiscal-year summary, growth momentum, latest market share).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystats.functions.fiscal import fiscal_columns
from paystats.functions.headers import MEMBER_BANK_RULES, YEARLY_MONTHLY_RULES, map_header, pick, pick_numbers
from paystats.functions.months import (YEARLY_FORMATS, filename_token, first_matching_month,
                                       month_from_token, month_parts, parse_parts, parts_by_choice)
from paystats.functions.numbers import PERCENT, PLAIN, exact_sum, parse_number, truncate_int
from paystats.functions.ratios import round_half_away, ticket_inr
from paystats.functions.text import file_name, has_all, joined_lower, strip_edges
from paystats.operators.dedupe import first_per_key
from paystats.operators.joins import join_summary
from paystats.operators.grid import choose_sheet, rows_below_header, sheet_headers
from paystats.operators.series import with_row_growth
from paystats.operators.share import with_share_and_rank
from paystats.operators.stored import stored_once
from paystats.sources.landing import Landing, bank_file, monthly_file

MONTHLY_COLUMNS = ["id", "month", "month_name", "quarter", "year", "fy", "fy_num", "fy_month",
                   "banks_live", "volume_mn", "value_cr"]
BANK_COLUMNS = ["report_month", "bank_name", "volume_mn", "approved_pct", "bd_pct", "td_pct",
                "reversal_count_mn", "reversal_success_pct"]
BANK_MEASURES = BANK_COLUMNS[2:]

# Sheet-name words that mark the member-bank sheet of a workbook.
BANK_SHEET_WORDS = ["member", "bank", "remitter", "beneficiary", "performance"]

# ---------------------------------------------------------------- yearly workbooks -> monthly


def monthly_candidates(landing: Landing) -> DataFrame:
    """Rows below the header of each yearly workbook's first sheet that carry month text.

    Columns: ``path, row_idx, month_text, banks_text, volume_text, value_text``.
    """
    rows = landing.sheet_rows().where(monthly_file(F.col("path")) & (F.col("sheet_idx") == 0))
    headers = stored_once(sheet_headers(rows, None).withColumn("mapped", map_header(F.col("header"), YEARLY_MONTHLY_RULES)),
                          "yearly_headers")
    data = rows_below_header(rows, headers.select("path", "sheet_idx", "header_row_idx",
                                                   F.col("mapped").alias("header")))
    out = data.select(
        "path", "row_idx",
        pick(F.col("cells"), F.col("header"), "month").alias("month_text"),
        pick(F.col("cells"), F.col("header"), "banks_live").alias("banks_text"),
        pick(F.col("cells"), F.col("header"), "volume_mn").alias("volume_text"),
        pick(F.col("cells"), F.col("header"), "value_cr").alias("value_text"))
    return out.where(F.col("month_text").isNotNull())


def format_vote(candidates: DataFrame, formats=YEARLY_FORMATS, threshold: float = 0.7) -> DataFrame:
    """One row per format: how many candidate texts it parses, the share, and whether it wins.

    The winner is the first format that parses more than ``threshold`` of all candidates.
    """
    split = candidates.select(month_parts(F.col("month_text")).alias("_p"))
    counts = split.agg(
        F.count(F.lit(1)).alias("candidates"),
        *[F.count(parse_parts(F.col("_p"), f)).alias(f"n{i}") for i, f in enumerate(formats)])
    per_format = counts.select("candidates", F.inline(F.array(*[
        F.struct(F.lit(f).alias("format"), F.lit(i + 1).alias("position"),
                 F.col(f"n{i}").alias("parsed")) for i, f in enumerate(formats)])))
    share = F.when(F.col("candidates") > 0, F.col("parsed") / F.col("candidates"))
    w = Window.partitionBy().orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.coalesce(share > threshold, F.lit(False))
    earlier = F.coalesce(F.max(passes.cast("int")).over(w), F.lit(0))
    return (per_format.withColumn("share", share)
            .withColumn("chosen", passes & (earlier == 0))
            .select("format", F.col("position").cast("int"), F.col("parsed").cast("long"),
                    F.col("candidates").cast("long"), F.col("share").cast("double"), "chosen"))


def chosen_format(candidates: DataFrame, formats=YEARLY_FORMATS, threshold: float = 0.7) -> int:
    """1-based position of the winning format, 0 when none wins.

    The vote is one small aggregate; its single number is fetched so that the parse expression
    built afterwards holds only the winning format.
    """
    vote = format_vote(candidates, formats, threshold)
    row = vote.agg(F.coalesce(F.min(F.when(F.col("chosen"), F.col("position"))), F.lit(0))).first()
    return int(row[0])


def monthly_rows(landing: Landing, per_file_vote: bool = False) -> DataFrame:
    """Parsed yearly-workbook rows with a month, before de-duplication: ``path, row_idx, month,
    banks_live, volume_mn, value_cr``.

    The month format is voted once over all files together (the default), or per file.
    """
    cands = stored_once(monthly_candidates(landing), "monthly_candidates")
    if per_file_vote:
        votes = (cands.select("path", month_parts(F.col("month_text")).alias("_p"))
                 .groupBy("path").agg(F.count(F.lit(1)).alias("_n"), *[
                     F.count(parse_parts(F.col("_p"), f)).alias(f"_v{i}")
                     for i, f in enumerate(YEARLY_FORMATS)]))
        choice = F.lit(0)
        for i in reversed(range(len(YEARLY_FORMATS))):
            choice = F.when(F.col(f"_v{i}") > F.col("_n") * 0.7, F.lit(i + 1)).otherwise(choice)
        cands = join_summary(cands, votes.select("path", choice.alias("_choice")), "path")
        month = parts_by_choice(F.col("_p"), YEARLY_FORMATS, F.col("_choice"))
    else:
        winner = chosen_format(cands)
        month = (parse_parts(F.col("_p"), YEARLY_FORMATS[winner - 1]) if winner
                 else first_matching_month(F.col("month_text"), YEARLY_FORMATS, iso=True))
    cands = cands.withColumn("_p", month_parts(F.col("month_text")))
    parsed = cands.select(
        "path", "row_idx", month.alias("month"),
        truncate_int(parse_number(F.col("banks_text"), PLAIN)).alias("banks_live"),
        parse_number(F.col("volume_text"), PLAIN).alias("volume_mn"),
        parse_number(F.col("value_text"), PLAIN).alias("value_cr"))
    return parsed.where(F.col("month").isNotNull())


def with_fiscal(df: DataFrame, month: str = "month") -> DataFrame:
    cols = fiscal_columns(F.col(month))
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def monthly_table(landing: Landing, rows: DataFrame | None = None) -> DataFrame:
    """One row per month: the first parsed row by (path, row_idx), with fiscal fields and an id
    numbering months from 1. The id window sees one row per month, a bounded set.

    ``rows`` are the workbooks' ``monthly_rows``, if these are known already.
    """
    first = first_per_key(monthly_rows(landing) if rows is None else rows, ["month"], ["path", "row_idx"],
                          ["banks_live", "volume_mn", "value_cr"])
    numbered = with_fiscal(first).withColumn(
        "id", F.row_number().over(Window.partitionBy().orderBy("month")).cast("long"))
    return numbered.select(*MONTHLY_COLUMNS)


# ------------------------------------------------------------- member-bank workbooks -> banks


def bank_layouts(landing: Landing) -> DataFrame:
    """Per member-bank workbook: chosen sheet, header row and mapping, and the file-name month.

    Columns: ``path, sheet_idx, header_row_idx, header, mapped, token, report_month,
    token_status`` where ``token_status`` is ``ok``, ``not_a_month`` or ``no_token``. The few rows are
    stored, as every row of the workbooks is joined to them.
    """
    rows = landing.sheet_rows().where(bank_file(F.col("path")))
    test = has_all(joined_lower(F.col("cells")), ["bank", "volume"])
    chosen = choose_sheet(sheet_headers(rows, test), BANK_SHEET_WORDS, 0)
    token = filename_token(file_name(F.col("path")))
    layouts = (chosen
               .withColumn("mapped", F.when(F.col("header").isNotNull(),
                                            map_header(F.col("header"), MEMBER_BANK_RULES)))
               .withColumn("token", token)
               .withColumn("report_month", month_from_token(F.col("token")))
               .withColumn("token_status", F.when(F.col("token").isNull(), "no_token")
                           .when(F.col("report_month").isNull(), "not_a_month").otherwise("ok")))
    return stored_once(layouts, "bank_layouts")


def bank_cells(landing: Landing, layouts: DataFrame | None = None) -> DataFrame:
    """Rows below the chosen header of accepted bank files with a bank name of 3+ characters.

    Columns: ``path, sheet_idx, row_idx, cells, mapped, report_month, bank_name``.
    """
    rows = landing.sheet_rows().where(bank_file(F.col("path")))
    layouts = bank_layouts(landing) if layouts is None else layouts
    layouts = (layouts.where(F.col("token_status") != "not_a_month")
               .select("path", "sheet_idx", "header_row_idx", F.col("mapped").alias("header"),
                       "report_month"))
    data = rows_below_header(rows, layouts)
    name = strip_edges(pick(F.col("cells"), F.col("header"), "bank_name"))
    return (data.select("path", "sheet_idx", "row_idx", "cells", F.col("header").alias("mapped"),
                        "report_month", name.alias("bank_name"))
            .where(F.length("bank_name") > 2))


def bank_rows(landing: Landing, layouts: DataFrame | None = None) -> DataFrame:
    """Parsed member-bank rows before de-duplication: ``path, row_idx`` plus the bank columns."""
    cells = bank_cells(landing, layouts)
    place = ["path", "row_idx", "report_month", "bank_name"]
    numbers = pick_numbers(F.col("cells"), F.col("mapped"), BANK_MEASURES, PERCENT)
    return cells.select(*place, numbers.alias("numbers")).select(
        *place, *[F.get("numbers", F.lit(i)).alias(m) for i, m in enumerate(BANK_MEASURES)])


def bank_table(landing: Landing, rows: DataFrame | None = None) -> DataFrame:
    """One row per (report_month, bank_name), NULL months equal: the first by (path, row_idx).

    ``rows`` are the workbooks' ``bank_rows``, if these are known already.
    """
    first = first_per_key(bank_rows(landing) if rows is None else rows, ["report_month", "bank_name"], ["path", "row_idx"],
                          BANK_MEASURES)
    return first.select(*BANK_COLUMNS)


def load_rejects(landing: Landing, contributing: DataFrame | None = None, layouts: DataFrame | None = None) -> DataFrame:
    """Landed monthly and bank files that add no row to the flat load, with the reason.

    ``contributing`` names the paths that add rows, and ``layouts`` are the ``bank_layouts``, if they are
    known already.
    """
    files = landing.report_files().where(monthly_file(F.col("path")) | bank_file(F.col("path")))
    has_grid = landing.sheet_rows().where(
        monthly_file(F.col("path")) | bank_file(F.col("path"))).select("path").distinct()
    found = bank_layouts(landing) if layouts is None else layouts
    if contributing is None:
        contributing = monthly_rows(landing).select("path").unionByName(bank_rows(landing, found).select("path"))
    layouts = found.select("path", "token_status", F.col("header_row_idx").isNotNull().alias("has_header"))
    contributing = contributing.distinct().withColumn("contributes", F.lit(True))
    j = (files.join(has_grid.withColumn("has_grid", F.lit(True)), "path", "left")
         .join(layouts, "path", "left").join(contributing, "path", "left"))
    is_bank = bank_file(F.col("path"))
    reason = (F.when(F.col("decode_error").isNotNull(), "decode_error")
              .when(is_bank & (F.col("token_status") == "not_a_month"), "bad_month_token")
              .when(F.col("has_grid").isNull(), "no_rows")
              .when(is_bank & ~F.coalesce(F.col("has_header"), F.lit(False)), "no_header")
              .otherwise("no_rows"))
    return (j.where(F.col("contributes").isNull())
            .select("path", reason.alias("reason"),
                    F.when(F.col("decode_error").isNotNull(), F.col("decode_error")).alias("detail")))


# ----------------------------------------------------------------------------------- views


def fy_summary(monthly: DataFrame) -> DataFrame:
    """Per fiscal year: total volume and value, average ticket from unrounded sums, peak banks."""
    agg = monthly.groupBy("fy", "fy_num").agg(
        exact_sum(F.col("volume_mn")).alias("vol"), exact_sum(F.col("value_cr")).alias("val"),
        F.max("banks_live").alias("peak_banks_live"))
    return agg.select("fy", F.col("fy_num").cast("int"),
                      round_half_away(F.col("vol"), 1).alias("total_vol_mn"),
                      round_half_away(F.col("val"), 2).alias("total_val_cr"),
                      ticket_inr(F.col("val"), F.col("vol"), 0).alias("avg_ticket_inr"),
                      F.col("peak_banks_live").cast("int"))


def growth_momentum(monthly: DataFrame) -> DataFrame:
    """Row-based month-on-month and year-on-year growth and a three-row moving average."""
    base = monthly.select("month", "month_name", "fy", "fy_month", "volume_mn", "value_cr")
    return with_row_growth(base, "volume_mn", "month")


def latest_month_rows(bank: DataFrame) -> DataFrame:
    """Rows at the greatest non-null report_month of the whole table (a scalar subquery)."""
    return bank.where(F.col("report_month") == bank.agg(F.max("report_month")).scalar())


def bank_market_share(bank: DataFrame) -> DataFrame:
    """Latest month's banks with their rates, share of that month's volume and volume rank."""
    latest = latest_month_rows(bank).select(
        "report_month", "bank_name", "volume_mn", "approved_pct", "bd_pct", "td_pct",
        "reversal_success_pct")
    ranked = with_share_and_rank(latest, "volume_mn", ("report_month",))
    return ranked.drop("report_month")


# ------------------------------------------------------------------------------------- jobs


def monthly_table_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return monthly_table(Landing(spark, landing_dir))


def bank_table_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bank_table(Landing(spark, landing_dir))


def month_format_vote_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return format_vote(monthly_candidates(Landing(spark, landing_dir)))


def load_rejects_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return load_rejects(Landing(spark, landing_dir))


def fy_summary_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return fy_summary(monthly_table(Landing(spark, landing_dir)))


def growth_momentum_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return growth_momentum(monthly_table(Landing(spark, landing_dir)))


def bank_market_share_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bank_market_share(stored_once(bank_table(Landing(spark, landing_dir)), "bank_table"))
