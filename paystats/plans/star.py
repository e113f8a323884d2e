"""The star model: product-statistics workbooks -> date, bank and payment-type dimensions, a
monthly transactions fact (Total, P2P and P2M rows) and a bank-performance fact, with its views.

Dimension joins are broadcast where the dimension's size is bounded by construction: one row per
calendar month for dates and five seed rows for payment types. The bank dimension is joined
without a hint, so adaptive execution broadcasts it when its measured size is small and falls
back to a shuffled join otherwise.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

from paystats.functions.banks import PAYMENT_TYPES, classify_bank
from paystats.functions.headers import (PRODUCT_BANK_RULES, PRODUCT_MONTHLY_RULES, map_header,
                                        mapped_count, pick, pick_numbers)
from paystats.functions.months import REPORT_FORMATS, first_matching_month
from paystats.functions.numbers import PLAIN, exact_sum, parse_number, truncate_int, truncate_long
from paystats.functions.text import has_any, joined_lower, strip_edges
from paystats.operators.dedupe import distinct_rows, first_per_key
from paystats.operators.grid import choose_sheet, rows_below_header, sheet_headers
from paystats.functions.ratios import pct_share, ticket_inr
from paystats.operators.loads import TableStore, staged
from paystats.operators.numbering import numbered
from paystats.operators.series import with_row_growth
from paystats.operators.stored import stored_once
from paystats.plans.flat import with_fiscal
from paystats.session import work_dir
from paystats.sources.landing import Landing, star_file

STAR_MONTHLY_COLUMNS = ["month", "banks_live", "volume_mn", "value_cr",
                        "p2p_vol_mn", "p2p_val_cr", "p2m_vol_mn", "p2m_val_cr"]
STAR_BANK_VALUES = ["remitter_vol_mn", "remitter_val_cr", "beneficiary_vol_mn", "ben_val_cr"]

# Summaries of bank names have 2 ** 14 registers, which gives a standard error of 0.8 %.
SKETCH_BITS = 14

MONTHLY_SHEET_WORDS = ["month", "statistics"]
BANK_SHEET_WORDS = ["bank", "performance", "remitter", "beneficiary"]

SCHEMAS = {
    "dim_date": StructType([
        StructField("date_id", LongType()), StructField("month", DateType()),
        StructField("month_name", StringType()), StructField("month_num", IntegerType()),
        StructField("quarter", IntegerType()), StructField("year", IntegerType()),
        StructField("fy", StringType()), StructField("fy_num", IntegerType()),
        StructField("fy_month", IntegerType())]),
    "dim_bank": StructType([
        StructField("bank_id", LongType()), StructField("bank_name", StringType()),
        StructField("bank_type", StringType()), StructField("is_active", BooleanType())]),
    "dim_payment_type": StructType([
        StructField("ptype_id", LongType()), StructField("type_name", StringType()),
        StructField("category", StringType())]),
    "fact_transactions": StructType([
        StructField("date_id", LongType()), StructField("ptype_id", LongType()),
        StructField("banks_live", IntegerType()), StructField("volume_mn", DoubleType()),
        StructField("value_cr", DoubleType())]),
    "fact_bank_performance": StructType([
        StructField("date_id", LongType()), StructField("bank_id", LongType()),
        StructField("remitter_vol", LongType()), StructField("beneficiary_vol", LongType()),
        StructField("remitter_val_cr", DoubleType()), StructField("ben_val_cr", DoubleType())]),
}
STAR_TABLES = list(SCHEMAS)
BANK_EXTRACT_SCHEMA = StructType([
    StructField("path", StringType()), StructField("sheet_idx", IntegerType()), StructField("row_idx", LongType()),
    StructField("bank_name", StringType()), StructField("month", DateType()),
    *[StructField(c, DoubleType()) for c in STAR_BANK_VALUES]])

# ----------------------------------------------------------------------------- extracts


def _cell(name: str):
    """The data cell under the header mapped to ``name``."""
    return pick(F.col("cells"), F.col("header"), name)


def _report_month(text):
    return first_matching_month(text, REPORT_FORMATS, century=2000)


def star_monthly_rows(landing: Landing) -> DataFrame:
    """National monthly figures of every product workbook, with optional P2P/P2M splits and where
    they stand: ``path, sheet_idx, row_idx``."""
    rows = landing.sheet_rows().where(star_file(F.col("path")))
    cells = F.col("cells")
    test = (has_any(joined_lower(cells), ["month", "volume", "transaction", "value"])
            & (mapped_count(map_header(cells, PRODUCT_MONTHLY_RULES)) >= 2))
    chosen = choose_sheet(sheet_headers(rows, test), MONTHLY_SHEET_WORDS, None)
    headers = stored_once(chosen.withColumn("header", map_header(F.col("header"), PRODUCT_MONTHLY_RULES)), "product_headers")
    data = rows_below_header(rows, headers)
    parsed = data.select(
        "path", "sheet_idx", "row_idx", _report_month(_cell("month")).alias("month"),
        truncate_int(parse_number(_cell("banks_live"), PLAIN)).alias("banks_live"),
        *[parse_number(_cell(c), PLAIN).alias(c) for c in STAR_MONTHLY_COLUMNS[2:]])
    return parsed.where(F.col("month").isNotNull())


def star_monthly_extract(landing: Landing) -> DataFrame:
    """National monthly figures of the product workbooks, one row per month (first by path,
    sheet_idx, row_idx)."""
    first = first_per_key(star_monthly_rows(landing), ["month"],
                          ["path", "sheet_idx", "row_idx"], STAR_MONTHLY_COLUMNS[1:])
    return first.select(*STAR_MONTHLY_COLUMNS)


def star_bank_lines(landing: Landing) -> DataFrame:
    """Distinct rows below the header of each product workbook's bank sheet, with the month and bank
    name read from them: ``path, sheet_idx, row_idx, cells, header, month, bank_name``.

    The consolidated archive holds one very long sheet; its rows are dealt out by their place before
    repeated ones are dropped, so no single task receives the sheet. Headers are looked up afterwards,
    so that they aren't moved and compared with every row.
    """
    rows = landing.sheet_rows().where(star_file(F.col("path")))
    low = joined_lower(F.col("cells"))
    test = low.contains("bank") & has_any(low, ["remitter", "beneficiary"])
    chosen = choose_sheet(sheet_headers(rows, test), BANK_SHEET_WORDS, None)
    headers = stored_once(chosen.withColumn("header", map_header(F.col("header"), PRODUCT_BANK_RULES)), "product_headers")
    place = ["path", "sheet_idx", "row_idx"]
    data = rows_below_header(distinct_rows(rows.select(*place, "cells"), place), headers)
    return data.select("path", "sheet_idx", "row_idx", "cells", "header",
                       first_matching_month(_cell("month"), ["MMM-yy"], century=2000).alias("month"),
                       strip_edges(_cell("bank_name")).alias("bank_name"))


def star_bank_extract(landing: Landing) -> DataFrame:
    """Remitter and beneficiary figures per bank and month, one row per distinct input row."""
    place = ["path", "sheet_idx", "row_idx", "bank_name", "month"]
    numbers = pick_numbers(F.col("cells"), F.col("header"), STAR_BANK_VALUES, PLAIN)
    out = star_bank_lines(landing).select(*place, numbers.alias("numbers")).select(
        *place, *[F.get("numbers", F.lit(i)).alias(c) for i, c in enumerate(STAR_BANK_VALUES)])
    return out.where(F.col("month").isNotNull() & F.col("bank_name").isNotNull()
                     & (F.col("bank_name") != ""))


def star_bank_rejects(landing: Landing, dates: DataFrame) -> DataFrame:
    """Bank rows of product workbooks that no fact can take, as found, with the first reason that
    applies: ``no_month``, ``no_bank`` or ``unknown_month`` (not in the date dimension).

    Rows without any cell text are not listed.
    """
    lines = star_bank_lines(landing).where(F.exists("cells", lambda c: c.isNotNull()))
    known = F.broadcast(dates.select("month", F.lit(True).alias("known")))  # one row per calendar month
    reason = (F.when(F.col("month").isNull(), "no_month")
              .when(F.coalesce("bank_name", F.lit("")) == "", "no_bank")
              .when(F.col("known").isNull(), "unknown_month"))
    return (lines.join(known, "month", "left").withColumn("reason", reason).where("reason is not null")
            .select("path", "sheet_idx", "row_idx", "cells", "reason", "month"))


# --------------------------------------------------------------------------- dimensions


def dim_date(star_monthly: DataFrame) -> DataFrame:
    """One row per observed month (gaps stay gaps), numbered from 1 in month order."""
    months = star_monthly.select("month").where(F.col("month").isNotNull()).distinct()
    numbered = with_fiscal(months).withColumn(
        "date_id", F.row_number().over(Window.partitionBy().orderBy("month")).cast("long"))
    return numbered.select(*[f.name for f in SCHEMAS["dim_date"].fields])


def dim_bank(star_bank: DataFrame) -> DataFrame:
    """One row per distinct (case-sensitive) bank name, numbered in binary name order."""
    names = star_bank.select("bank_name").where(F.col("bank_name").isNotNull()).distinct()
    return numbered(names, [F.col("bank_name")], "bank_id").select(
        "bank_id", "bank_name", classify_bank(F.col("bank_name")).alias("bank_type"),
        F.lit(True).alias("is_active"))


def dim_payment_type(spark: SparkSession) -> DataFrame:
    """The five payment types, numbered in seed order."""
    rows = [(i + 1, name, cat) for i, (name, cat) in enumerate(PAYMENT_TYPES)]
    return spark.createDataFrame(rows, SCHEMAS["dim_payment_type"])


# -------------------------------------------------------------------------------- facts


def unpivot_types(star_monthly: DataFrame) -> DataFrame:
    """A Total row per month, plus a P2P and a P2M row where that type's volume is present."""
    null_int = F.lit(None).cast("int")

    def row(name, banks, volume, value):
        return F.struct(F.lit(name).alias("type_name"), banks.alias("banks_live"),
                        F.col(volume).alias("volume_mn"), F.col(value).alias("value_cr"))

    kinds = F.array(row("Total", F.col("banks_live"), "volume_mn", "value_cr"),
                    row("P2P", null_int, "p2p_vol_mn", "p2p_val_cr"),
                    row("P2M", null_int, "p2m_vol_mn", "p2m_val_cr"))
    long = star_monthly.select("month", F.inline(kinds))
    return long.where((F.col("type_name") == "Total") | F.col("volume_mn").isNotNull())


def fact_transactions(star_monthly: DataFrame, dates: DataFrame, ptypes: DataFrame) -> DataFrame:
    """Monthly facts resolved to ``date_id`` and ``ptype_id``; months outside ``dates`` drop out."""
    long = unpivot_types(star_monthly)
    j = (long.join(F.broadcast(dates.select("month", "date_id")), "month")
         .join(F.broadcast(ptypes.select("type_name", "ptype_id")), "type_name"))
    return j.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["fact_transactions"].fields])


def fact_bank_performance(star_bank: DataFrame, dates: DataFrame, banks: DataFrame) -> DataFrame:
    """Bank facts per (date_id, bank_id): volumes truncated to whole numbers, first row by
    (path, sheet_idx, row_idx) kept.

    Repeated rows of a month and bank are dropped before the ids are looked up, so large banks,
    which appear in every report, don't skew that join."""
    rows = star_bank.select(
        "month", "bank_name", "path", "sheet_idx", "row_idx",
        truncate_long(F.col("remitter_vol_mn")).alias("remitter_vol"),
        truncate_long(F.col("beneficiary_vol_mn")).alias("beneficiary_vol"),
        "remitter_val_cr", "ben_val_cr")
    first = first_per_key(rows, ["month", "bank_name"], ["path", "sheet_idx", "row_idx"],
                          ["remitter_vol", "beneficiary_vol", "remitter_val_cr", "ben_val_cr"])
    resolved = (first.join(F.broadcast(dates.select("month", "date_id")), "month")
                .join(banks.select("bank_name", "bank_id"), "bank_name"))
    return resolved.select(*[f.name for f in SCHEMAS["fact_bank_performance"].fields])


def dropped_bank_rows(star_bank: DataFrame, dates: DataFrame) -> DataFrame:
    """Bank rows whose month is absent from the date dimension, which the fact leaves out."""
    unknown = star_bank.join(F.broadcast(dates.select("month")), "month", "left_anti")
    return first_per_key(unknown, ["path", "sheet_idx", "row_idx"], ["month", "bank_name"], ["month", "bank_name"])


# -------------------------------------------------------------------------------- views


def monthly_overview(facts: DataFrame, dates: DataFrame, ptypes: DataFrame,
                     all_types: bool = False) -> DataFrame:
    """National totals per month from the Total rows (P2P and P2M are parts of Total).

    ``all_types=True`` adds every payment type together instead.
    """
    j = (facts.join(F.broadcast(dates), "date_id")
         .join(F.broadcast(ptypes.select("ptype_id", "type_name")), "ptype_id"))
    if not all_types:
        j = j.where(F.col("type_name") == "Total")
    return (j.groupBy("month", "month_name", "fy", "fy_num", "fy_month")
            .agg(exact_sum(F.col("volume_mn")).alias("total_vol_mn"),
                 exact_sum(F.col("value_cr")).alias("total_val_cr"),
                 F.max("banks_live").cast("int").alias("banks_live")))


def bank_totals(bank_facts: DataFrame, banks: DataFrame) -> DataFrame:
    """All-time remitter and beneficiary volume per bank and bank type."""
    return (bank_facts.join(banks, "bank_id").groupBy("bank_name", "bank_type")
            .agg(F.sum("remitter_vol").cast("long").alias("remitter_total"),
                 F.sum("beneficiary_vol").cast("long").alias("beneficiary_total")))


def payment_type_split(facts: DataFrame, dates: DataFrame, ptypes: DataFrame) -> DataFrame:
    """Each month's volume and value per payment type, Total included."""
    return (facts.join(F.broadcast(dates.select("date_id", "month")), "date_id")
            .join(F.broadcast(ptypes.select("ptype_id", "type_name")), "ptype_id")
            .select("month", "type_name", "volume_mn", "value_cr"))


def p2p_p2m_mix(split: DataFrame) -> DataFrame:
    """Per month with a Total row: P2P and P2M volume and value, share of Total volume, ticket.

    One partial-aggregated shuffle on month turns the long split back into one row per month.
    """
    def part(type_name: str, column: str):
        return F.max(F.when(F.col("type_name") == type_name, F.col(column)))

    wide = split.groupBy("month").agg(
        F.max((F.col("type_name") == "Total").cast("int")).alias("_has_total"),
        part("Total", "volume_mn").alias("_total_vol"),
        part("P2P", "volume_mn").alias("p2p_vol_mn"), part("P2P", "value_cr").alias("p2p_val_cr"),
        part("P2M", "volume_mn").alias("p2m_vol_mn"), part("P2M", "value_cr").alias("p2m_val_cr"))
    total = F.col("_total_vol")
    return wide.where(F.col("_has_total") == 1).select(
        "month", "p2p_vol_mn", "p2p_val_cr", "p2m_vol_mn", "p2m_val_cr",
        pct_share(F.col("p2p_vol_mn"), total).alias("p2p_share_pct"),
        pct_share(F.col("p2m_vol_mn"), total).alias("p2m_share_pct"),
        ticket_inr(F.col("p2p_val_cr"), F.col("p2p_vol_mn")).alias("p2p_ticket_inr"),
        ticket_inr(F.col("p2m_val_cr"), F.col("p2m_vol_mn")).alias("p2m_ticket_inr"))


def fy_payment_type_mix(split: DataFrame) -> DataFrame:
    """Per fiscal year with a Total row: P2P and P2M volume, value, share of Total and ticket.

    Shares and tickets use only the months in which both of their figures are known, so a month
    without a split changes neither.
    """
    def of(type_name: str, value: str, alias: str) -> Column:
        return F.max(F.when(F.col("type_name") == type_name, F.col(value).cast("double"))).alias(alias)

    months = with_fiscal(split.groupBy("month").agg(
        F.bool_or(F.col("type_name") == "Total").alias("has_total"), of("Total", "volume_mn", "total_vol"),
        *[of(t.upper(), value, f"{t}_{short}") for t in ("p2p", "p2m")
          for value, short in (("volume_mn", "vol"), ("value_cr", "val"))]))

    def both(value: str, other: str) -> Column:
        return exact_sum(F.when(F.col(other).isNotNull(), F.col(value)))

    figures = []
    for t in ("p2p", "p2m"):
        vol, val = f"{t}_vol", f"{t}_val"
        figures += [exact_sum(F.col(vol)).alias(f"{t}_vol_mn"), exact_sum(F.col(val)).alias(f"{t}_val_cr"),
                    pct_share(both(vol, "total_vol"), both("total_vol", vol)).alias(f"{t}_share_pct"),
                    ticket_inr(both(val, vol), both(vol, val)).alias(f"{t}_ticket_inr")]
    return (months.groupBy("fy", "fy_num").agg(F.bool_or("has_total").alias("has_total"), *figures)
            .where("has_total").drop("has_total"))


def payment_type_growth(split: DataFrame) -> DataFrame:
    """Row-based growth and three-row moving average of volume within each payment type."""
    base = split.select("type_name", "month", F.col("volume_mn").cast("double"))
    return with_row_growth(base, "volume_mn", "month", keys=("type_name",))


# --------------------------------------------------------------------------- the model


class StarModel:
    """The star model computed from a landing folder, without a store. The workbooks are read once."""

    def __init__(self, landing: Landing):
        self.landing = landing

    @cached_property
    def monthly(self) -> DataFrame:
        return stored_once(star_monthly_extract(self.landing), "star_monthly")

    @cached_property
    def banks_raw(self) -> DataFrame:
        return stored_once(star_bank_extract(self.landing), "star_bank")

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.monthly)

    @cached_property
    def dim_bank(self) -> DataFrame:
        return dim_bank(self.banks_raw)

    @cached_property
    def dim_payment_type(self) -> DataFrame:
        return dim_payment_type(self.landing.spark)

    def fact_transactions(self) -> DataFrame:
        return fact_transactions(self.monthly, self.dim_date, self.dim_payment_type)

    def fact_bank_performance(self) -> DataFrame:
        return fact_bank_performance(self.banks_raw, self.dim_date, self.dim_bank)

    def payment_type_split(self) -> DataFrame:
        return payment_type_split(self.fact_transactions(), self.dim_date, self.dim_payment_type)


DROPPED_SCHEMA = StructType([
    StructField("path", StringType()), StructField("sheet_idx", IntegerType()), StructField("row_idx", LongType()),
    StructField("month", DateType()), StructField("bank_name", StringType())])


class StarNoMonthlyRows(RuntimeError):
    """Raised when the reports yield no monthly row: no table is stored then."""


def star_load(landing: Landing, store_dir: str) -> DataFrame:
    """Load the star model from product workbooks; see ``store_star``."""
    return store_star(star_monthly_extract(landing), star_bank_extract(landing), store_dir)


def store_star(monthly: DataFrame, banks_raw: DataFrame, store_dir: str) -> DataFrame:
    """Store dimensions (stable ids), then facts, register the views, count rows.

    ``monthly`` and ``banks_raw`` have the columns of ``star_monthly_extract`` and
    ``star_bank_extract``. Stored rows win on key conflicts, so a second run inserts nothing; facts
    are resolved against the stored dimensions, which makes a re-run after a partial load complete
    it consistently. Each input is computed once, into the store's staging area. Bank rows of months
    that the date dimension doesn't know are listed in the stored table ``dropped_bank_rows``.
    """
    spark = monthly.sparkSession
    monthly = staged(monthly, store_dir, "star_monthly")
    if monthly.isEmpty():
        raise StarNoMonthlyRows("no monthly row could be extracted from the reports")
    banks_raw = staged(banks_raw, store_dir, "star_bank")
    store = TableStore(spark, store_dir, SCHEMAS | {"dropped_bank_rows": DROPPED_SCHEMA})
    store.create_missing()
    store.insert_if_absent("dim_date", dim_date(monthly).drop("date_id"), ["month"], "date_id")
    store.insert_if_absent("dim_bank", dim_bank(banks_raw).drop("bank_id"), ["bank_name"], "bank_id")
    seeds = dim_payment_type(spark)
    stored_types = store.read("dim_payment_type")
    fresh = seeds.join(stored_types.select("type_name"), "type_name", "left_anti")
    top = stored_types.agg(F.coalesce(F.max("ptype_id"), F.lit(0))).scalar()
    fresh = fresh.withColumn("ptype_id", (F.col("ptype_id") + top).cast("long"))
    fresh.select(*[f.name for f in SCHEMAS["dim_payment_type"].fields]).write.mode("append") \
        .parquet(store.path("dim_payment_type"))
    dates, banks, ptypes = (store.read("dim_date"), store.read("dim_bank"),
                            store.read("dim_payment_type"))
    store.insert_if_absent("fact_transactions", fact_transactions(monthly, dates, ptypes),
                           ["date_id", "ptype_id"])
    store.insert_if_absent("fact_bank_performance", fact_bank_performance(banks_raw, dates, banks),
                           ["date_id", "bank_id"])
    dropped = dropped_bank_rows(banks_raw, dates)
    store.insert_if_absent("dropped_bank_rows", dropped, ["path", "sheet_idx", "row_idx"])
    register_star_views(store)
    return store.counts(STAR_TABLES)


def register_star_views(store: TableStore) -> None:
    dates, banks, ptypes = store.read("dim_date"), store.read("dim_bank"), store.read("dim_payment_type")
    facts, bank_facts = store.read("fact_transactions"), store.read("fact_bank_performance")
    for name in STAR_TABLES:
        store.read(name).createOrReplaceTempView(name)
    monthly_overview(facts, dates, ptypes).createOrReplaceTempView("v_monthly_overview")
    bank_totals(bank_facts, banks).createOrReplaceTempView("v_bank_totals")
    payment_type_split(facts, dates, ptypes).createOrReplaceTempView("v_payment_type_split")


# ------------------------------------------------------------------------------------- jobs


def star_monthly_extract_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return star_monthly_extract(Landing(spark, landing_dir))


def star_bank_extract_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return star_bank_extract(Landing(spark, landing_dir))


def star_bank_rejects_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    return star_bank_rejects(landing, star_monthly_extract(landing))


def dim_date_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return StarModel(Landing(spark, landing_dir)).dim_date


def dim_bank_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dim_bank(star_bank_extract(Landing(spark, landing_dir)))


def fact_transactions_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return StarModel(Landing(spark, landing_dir)).fact_transactions()


def fact_bank_performance_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return StarModel(Landing(spark, landing_dir)).fact_bank_performance()


def monthly_overview_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    m = StarModel(Landing(spark, landing_dir))
    return monthly_overview(m.fact_transactions(), m.dim_date, m.dim_payment_type)


def bank_totals_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    m = StarModel(Landing(spark, landing_dir))
    return bank_totals(m.fact_bank_performance(), m.dim_bank)


def payment_type_split_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return StarModel(Landing(spark, landing_dir)).payment_type_split()


def p2p_p2m_mix_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return p2p_p2m_mix(StarModel(Landing(spark, landing_dir)).payment_type_split())


def fy_payment_type_mix_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return fy_payment_type_mix(StarModel(Landing(spark, landing_dir)).payment_type_split())


def payment_type_growth_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return payment_type_growth(StarModel(Landing(spark, landing_dir)).payment_type_split())


def approx_banks_per_month(star_bank: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct bank names per month (HyperLogLog++, relative error about ``rsd``)."""
    return (star_bank.groupBy("month")
            .agg(F.approx_count_distinct("bank_name", rsd).cast("double").alias("banks_approx")))


def store_bank_sketches(star_bank: DataFrame, store_dir: str) -> DataFrame:
    """Store a mergeable summary of the bank names of each file and month: ``path, month, sketch``."""
    sketches = star_bank.groupBy("path", "month").agg(F.hll_sketch_agg("bank_name", F.lit(SKETCH_BITS)).alias("sketch"))
    return staged(sketches, store_dir, "bank_sketches")


def approx_active_banks(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct banks of the ``months`` up to each month, from stored summaries alone.

    Only months that a summary has get a row. The standard error is under one percent.
    """
    merged = sketches.groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch"))
    periods = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month")))
    reached = merged.select("sketch", periods.alias("month")).join(merged.select("month"), "month", "left_semi")
    return reached.groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("banks_approx"))


def approx_active_banks_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return approx_active_banks(store_bank_sketches(star_bank_extract(Landing(spark, landing_dir)), work_dir(spark, "active_banks")))


def approx_banks_per_month_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return approx_banks_per_month(star_bank_extract(Landing(spark, landing_dir)))
