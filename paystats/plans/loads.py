"""End-to-end loads into stored tables: the flat load, the star load, CSV exports, the star
model's constraint report and the resumable, file-by-file member-bank load.

Every load is insert-only (stored rows win), so it can be re-run after a stop and a second run
over the same input inserts nothing.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from paystats.functions.numbers import exact_sum
from paystats.operators.dedupe import first_per_key
from paystats.operators.export import export_csv
from paystats.operators.joins import join_counted
from paystats.operators.loads import TableStore, null_safe_keys, staged
from paystats.plans import flat, star
from paystats.session import work_dir
from paystats.sources.landing import Landing, bank_file
from paystats.sources.workbook import landed_workbooks

logger = logging.getLogger(__name__)

_BANK_FIELDS = [StructField("report_month", DateType()), StructField("bank_name", StringType())] + [
    StructField(m, DoubleType()) for m in flat.BANK_MEASURES]

FLAT_SCHEMAS = {
    "upi_monthly": StructType([
        StructField("id", LongType()), StructField("month", DateType()),
        StructField("month_name", StringType()), StructField("quarter", IntegerType()),
        StructField("year", IntegerType()), StructField("fy", StringType()),
        StructField("fy_num", IntegerType()), StructField("fy_month", IntegerType()),
        StructField("banks_live", IntegerType()), StructField("volume_mn", DoubleType()),
        StructField("value_cr", DoubleType())]),
    "upi_bank_performance": StructType(list(_BANK_FIELDS)),
    "load_rejects": StructType([StructField(c, StringType()) for c in ("path", "reason", "detail")]),
}
BANK_KEYS = ["report_month", "bank_name"]


class NoMonthlyRows(RuntimeError):
    """Raised when the yearly workbooks give no usable monthly row."""


# ------------------------------------------------------------------------------ flat load


def flat_validation(monthly: DataFrame, bank: DataFrame) -> DataFrame:
    """One row: monthly rows, month range, fiscal years, bank rows, banks in the latest month."""
    latest = bank.agg(F.max("report_month")).scalar()
    latest_banks = bank.where(F.col("report_month") == latest).agg(F.count(F.lit(1))).scalar()
    return monthly.agg(
        F.count(F.lit(1)).alias("monthly_rows"), F.min("month").alias("first_month"),
        F.max("month").alias("last_month"), F.countDistinct("fy").alias("fiscal_years"),
    ).select("*", bank.agg(F.count(F.lit(1))).scalar().alias("bank_rows"),
             F.coalesce(latest_banks, F.lit(0)).alias("latest_month_banks"))


def register_flat_views(store: TableStore) -> None:
    monthly, bank = store.read("upi_monthly"), store.read("upi_bank_performance")
    monthly.createOrReplaceTempView("upi_monthly")
    bank.createOrReplaceTempView("upi_bank_performance")
    flat.fy_summary(monthly).createOrReplaceTempView("v_fy_summary")
    flat.growth_momentum(monthly).createOrReplaceTempView("v_growth_momentum")
    flat.bank_market_share(bank).createOrReplaceTempView("v_bank_market_share")


def flat_load(landing: Landing, store_dir: str) -> DataFrame:
    """Create the flat tables, insert unseen months and bank keys, record skipped files, register
    the views and return the validation row over the stored tables."""
    spark = landing.spark
    monthly_rows = staged(flat.monthly_rows(landing), store_dir, "monthly_rows")
    monthly = flat.monthly_table(landing, monthly_rows)
    if monthly.isEmpty():
        raise NoMonthlyRows("no usable monthly row in the yearly workbooks")
    store = TableStore(spark, store_dir, FLAT_SCHEMAS)
    store.create_missing()
    store.insert_if_absent("upi_monthly", monthly.drop("id"), ["month"], "id")
    layouts = flat.bank_layouts(landing)
    bank_rows = staged(flat.bank_rows(landing, layouts), store_dir, "bank_rows")
    store.insert_if_absent("upi_bank_performance", flat.bank_table(landing, bank_rows), BANK_KEYS)
    contributing = monthly_rows.select("path").unionByName(bank_rows.select("path"))
    store.insert_if_absent("load_rejects", flat.load_rejects(landing, contributing, layouts), ["path", "reason"])
    register_flat_views(store)
    return flat_validation(store.read("upi_monthly"), store.read("upi_bank_performance"))


def csv_export(landing: Landing, store_dir: str, out_dir: str) -> DataFrame:
    """Load the flat model, then export its two tables and three views as CSV folders."""
    flat_load(landing, store_dir)
    store = TableStore(landing.spark, store_dir, FLAT_SCHEMAS)
    return export_csv(landing.spark, [
        ("upi_monthly", lambda: store.read("upi_monthly")),
        ("upi_bank_performance", lambda: store.read("upi_bank_performance")),
        ("v_fy_summary", lambda: flat.fy_summary(store.read("upi_monthly")).orderBy("fy")),
        ("v_growth_momentum", lambda: flat.growth_momentum(store.read("upi_monthly")).orderBy("month")),
        ("v_bank_market_share", lambda: flat.bank_market_share(store.read("upi_bank_performance"))),
    ], out_dir).drop("error")


def month_report(monthly: DataFrame, bank: DataFrame) -> DataFrame:
    """One row per month of either flat table: the national figures, and the number of member banks
    and their summed volume. Bank rows without a month form a row of their own."""
    members = bank.groupBy(F.col("report_month").alias("month")).agg(
        F.count("*").alias("member_banks"), exact_sum(F.col("volume_mn")).alias("member_vol_mn"))
    national = monthly.select("month", "banks_live", "volume_mn", "value_cr")
    return national.join(members, "month", "full").select(
        "month", "banks_live", "volume_mn", "value_cr", F.coalesce("member_banks", F.lit(0)).cast("long").alias("member_banks"), "member_vol_mn")


def dashboard_refresh(spark: SparkSession, folder: str, store_dir: str, out_dir: str) -> DataFrame:
    """Load a folder of real workbooks into the flat tables below ``store_dir``, export them as CSV
    below ``out_dir`` and report what each month now holds (see ``month_report``).

    Files that can't be read, or give no row, are listed in the stored table ``load_rejects``.
    """
    outcome = csv_export(landed_workbooks(spark, folder), store_dir, out_dir)
    logger.info("exported: %s", {r.object: r.status for r in outcome.collect()})
    store = TableStore(spark, store_dir, FLAT_SCHEMAS)
    return month_report(store.read("upi_monthly"), store.read("upi_bank_performance"))


# ------------------------------------------------------------------------------ star load


def star_export(landing: Landing, store_dir: str, out_dir: str) -> DataFrame:
    """Load the star model, then export its five tables and three views as CSV folders."""
    star.star_load(landing, store_dir)
    s = TableStore(landing.spark, store_dir, star.SCHEMAS)

    def view(build):
        return lambda: build(s)

    objects = [(name, view(lambda st, n=name: st.read(n))) for name in star.STAR_TABLES] + [
        ("v_monthly_overview", view(lambda st: star.monthly_overview(
            st.read("fact_transactions"), st.read("dim_date"), st.read("dim_payment_type")))),
        ("v_bank_totals", view(lambda st: star.bank_totals(
            st.read("fact_bank_performance"), st.read("dim_bank")))),
        ("v_payment_type_split", view(lambda st: star.payment_type_split(
            st.read("fact_transactions"), st.read("dim_date"), st.read("dim_payment_type")).orderBy("month", "type_name"))),
    ]
    return export_csv(landing.spark, objects, out_dir).drop("error")


# Not-null, unique and foreign-key rules of the star model.
NOT_NULL = {
    "dim_date": [f.name for f in star.SCHEMAS["dim_date"].fields],
    "dim_bank": [f.name for f in star.SCHEMAS["dim_bank"].fields],
    "dim_payment_type": [f.name for f in star.SCHEMAS["dim_payment_type"].fields],
    "fact_transactions": ["date_id", "ptype_id"],
    "fact_bank_performance": ["date_id", "bank_id"],
}
UNIQUE = {
    "dim_date": ["month"],
    "dim_bank": ["bank_name"],
    "dim_payment_type": ["type_name"],
    "fact_transactions": ["date_id", "ptype_id"],
    "fact_bank_performance": ["date_id", "bank_id"],
}
FOREIGN = {
    "fact_transactions": [("date_id", "dim_date"), ("ptype_id", "dim_payment_type")],
    "fact_bank_performance": [("date_id", "dim_date"), ("bank_id", "dim_bank")],
}


def constraint_check(store: TableStore) -> DataFrame:
    """Violation counts per rule over the stored star tables; zero counts are listed too."""
    parts = []
    for table, cols in NOT_NULL.items():
        t = store.read(table)
        agg = t.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(f"not_null:{c}").alias("rule"),
                     F.col(c).cast("long").alias("violations")) for c in cols]))))
    for table, keys in UNIQUE.items():
        dupes = (store.read(table).groupBy(*keys).count()
                 .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations")))
        parts.append(dupes.select(F.lit(table).alias("table_name"),
                                  F.lit("unique:" + "+".join(keys)).alias("rule"), "violations"))
    for table, links in FOREIGN.items():
        for col, dim in links:
            t = store.read(table).where(F.col(col).isNotNull()).select(col)
            missing = t.join(store.read(dim).select(col), col, "left_anti")
            parts.append(missing.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(f"fk:{col}").alias("rule"), "violations"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- incremental bank load

INCREMENTAL_SCHEMA = StructType(list(_BANK_FIELDS) + [
    StructField("loaded_from", StringType()), StructField("landed_at", TimestampType())])


def landed_bank_rows(landing: Landing, measures: list[str] = flat.BANK_MEASURES) -> DataFrame:
    """Bank rows of accepted files, de-duplicated within each file (lowest row_idx wins), with
    the file's landing time.

    ``measures`` are the first of ``BANK_MEASURES``; these decide between rows of one ``row_idx``."""
    per_file = first_per_key(flat.bank_rows(landing), ["path"] + BANK_KEYS, ["row_idx"], measures, rare=True)
    files = landing.report_files().where(bank_file(F.col("path"))).select("path", "modified_at")
    return join_counted(per_file, files, "path", "left")


_COMMIT = StructField("commit_id", StringType())
BANK_STORE = {
    "bank_rows": StructType(list(INCREMENTAL_SCHEMA) + [_COMMIT]),
    "bank_files": StructType([StructField("path", StringType()), StructField("modified_at", TimestampType()),
                              StructField("reason", StringType()), StructField("detail", StringType()),
                              StructField("file_keys", LongType()), _COMMIT]),
    "bank_commits": StructType([_COMMIT]),
}


def _committed(store: TableStore, name: str) -> DataFrame:
    """Rows of a stored table that belong to a finished commit."""
    return store.read(name).join(store.read("bank_commits"), "commit_id", "left_semi").drop("commit_id")


def applied_bank_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Files that the incremental load has applied or rejected, with the reason for a rejection, the
    rows each added, and how many of its keys were stored already."""
    store = TableStore(spark, store_dir, BANK_STORE)
    added = _committed(store, "bank_rows").groupBy(F.col("loaded_from").alias("path")).agg(F.count("*").alias("new_rows"))
    rejected, new = F.col("reason").isNotNull(), F.coalesce("new_rows", F.lit(0))
    return _committed(store, "bank_files").join(added, "path", "left").select(
        "path", F.col("modified_at").alias("landed_at"), F.when(rejected, "rejected").otherwise("applied").alias("status"), "reason", "detail",
        new.alias("new_rows"), (F.col("file_keys") - new).alias("known_rows"))


# So many files are applied in one commit: a load that stops loses the work on these at most.
COMMIT_FILES = 1_000


def incremental_bank_load(landing: Landing, store_dir: str, max_files: int | None = None,
                          commit_files: int = COMMIT_FILES) -> DataFrame:
    """Add the member-bank files that landed since the last load to the stored table, in landing
    order (``modified_at``, then ``path``), inserting only unseen keys (NULL months equal).

    Files are applied in commits of up to ``commit_files``. After a stop, the next load resumes at the
    first file that no finished commit holds. ``max_files`` takes only the first new files.
    """
    if commit_files < 1:
        raise ValueError("commit_files must be at least 1")
    store = TableStore(landing.spark, store_dir, BANK_STORE)
    store.create_missing()
    left = max_files
    while left is None or left > 0:
        wanted = commit_files if left is None else min(left, commit_files)
        applied = _apply_next_bank_files(landing, store, wanted)
        if applied < wanted:
            break
        left = None if left is None else left - applied
    return _committed(store, "bank_rows")


def _apply_next_bank_files(landing: Landing, store: TableStore, limit: int) -> int:
    """Apply the first ``limit`` new files as one commit, and return how many there were.

    This gives the same table as applying them one by one: per key the row of the earliest file is
    kept. The commit's rows and files are written first, and its id last. Readers see finished commits
    only, so a load that stops within a commit leaves nothing of it.
    """
    spark, commit_id = landing.spark, uuid.uuid4().hex
    new = (landing.report_files().where(bank_file(F.col("path")))
           .join(_committed(store, "bank_files").select("path"), "path", "left_anti"))
    new = staged(new.orderBy("modified_at", "path").limit(limit), store.root, "new_files")
    count, first, last = new.agg(F.count("*"), F.min("path"), F.max("path")).first()
    if not count:
        return 0
    # The range of paths is pushed down to the scan, which skips files of other landings
    batch = Landing.of(spark, report_files=new, sheet_rows=join_counted(
        landing.sheet_rows().where(F.col("path").between(first, last)), new.select("path"), "path", "left_semi"))
    per_file = staged(landed_bank_rows(batch), store.root, "landed_rows")
    keys = per_file.groupBy("path").agg(F.count("*").alias("file_keys"))
    files = (new.select("path", "modified_at").join(flat.load_rejects(batch, per_file.select("path")), "path", "left")
             .join(keys, "path", "left").withColumn("file_keys", F.coalesce("file_keys", F.lit(0))))
    rows = first_per_key(per_file, BANK_KEYS, ["modified_at", "path", "row_idx"], flat.BANK_MEASURES, rare=True)
    stored = _committed(store, "bank_rows").select(*BANK_KEYS)
    rows = rows.join(stored, null_safe_keys(rows, stored, BANK_KEYS), "left_anti").select(
        *flat.BANK_COLUMNS, F.col("path").alias("loaded_from"), F.col("modified_at").alias("landed_at"))
    for name, part in (("bank_rows", rows), ("bank_files", files),
                       ("bank_commits", spark.range(1))):
        part.withColumn("commit_id", F.lit(commit_id)).select(BANK_STORE[name].names).write.mode("append").parquet(store.path(name))
    return count


BANK_HISTORY = StructType([*_BANK_FIELDS, StructField("path", StringType()), StructField("row_idx", LongType())])


def append_bank_history(landing: Landing, store_dir: str) -> DataFrame:
    """Append every member-bank row to the stored table ``bank_history``, repeated keys and copies
    included, and return how many rows each file added: ``path, rows_added``.

    Nothing is compared with stored rows. A file that is rejected or has no usable row adds none.
    """
    store = TableStore(landing.spark, store_dir, {"bank_history": BANK_HISTORY})
    store.create_missing()
    rows = staged(flat.bank_rows(landing).select(BANK_HISTORY.names), store_dir, "history_batch")
    rows.write.mode("append").parquet(store.path("bank_history"))
    files = landing.sheet_rows().where(bank_file(F.col("path"))).select("path").distinct()
    added = rows.groupBy("path").agg(F.count("*").alias("rows_added"))
    return files.join(added, "path", "left").select("path", F.coalesce("rows_added", F.lit(0)).alias("rows_added"))


def ignored_restatements(landing: Landing, stored: DataFrame) -> DataFrame:
    """Keys whose stored volume is restated differently by other files of the load."""
    per_file = landed_bank_rows(landing, ["volume_mn"]).select("path", *BANK_KEYS, F.col("volume_mn").alias("later_vol"))
    s = stored.select(*BANK_KEYS, "volume_mn", "loaded_from")
    j = per_file.join(s, null_safe_keys(per_file, s, BANK_KEYS)).where(
        (F.col("path") != F.col("loaded_from")) & ~F.col("later_vol").eqNullSafe(F.col("volume_mn")))
    j = j.select(*[s[k] for k in BANK_KEYS], "volume_mn", "loaded_from", "later_vol")
    return (j.groupBy(*BANK_KEYS, "volume_mn", "loaded_from")
            .agg(F.count(F.lit(1)).alias("later_rows"),
                 F.max(F.abs(F.col("later_vol") - F.col("volume_mn"))).alias("max_abs_diff")))


def bank_figure_history(per_file: DataFrame) -> DataFrame:
    """Every version of each bank's monthly figures, with the file that started it and the time it
    held (``valid_to`` is NULL for the current one).

    ``per_file`` holds one row per file and key, as ``landed_bank_rows`` gives. Files count in
    landing order. A NULL never replaces a figure, so a version is made of the latest figures known,
    and a new one starts where any of them changes.
    """
    by_time = Window.partitionBy(*BANK_KEYS).orderBy("modified_at", "path")
    known = per_file.select(*BANK_KEYS, "path", "modified_at", *[
        F.last(m, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias(m)
        for m in flat.BANK_MEASURES])
    state = F.struct(*flat.BANK_MEASURES)
    changed = known.withColumn("before", F.lag(state).over(by_time)).where(
        F.col("before").isNull() | ~state.eqNullSafe(F.col("before")))
    return changed.select(
        "report_month", "bank_name", F.row_number().over(by_time).cast("int").alias("version"), *flat.BANK_MEASURES,
        F.col("path").alias("loaded_from"), F.col("modified_at").alias("valid_from"),
        F.lead("modified_at").over(by_time).alias("valid_to"))


def restatement_audit(monthly_rows: DataFrame) -> DataFrame:
    """Per month: files publishing it, distinct volumes, their range and spread in percent."""
    rows = monthly_rows.distinct()
    agg = rows.groupBy("month").agg(
        F.countDistinct("path").alias("files"), F.countDistinct("volume_mn").alias("versions"),
        F.min("volume_mn").alias("min_volume_mn"), F.max("volume_mn").alias("max_volume_mn"))
    spread = F.when(F.col("min_volume_mn") != 0, F.try_divide(
        (F.col("max_volume_mn") - F.col("min_volume_mn")) * F.lit(100.0), F.col("min_volume_mn")))
    return agg.withColumn("spread_pct", spread)


# ------------------------------------------------------------------------------------- jobs


def flat_load_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return flat_load(Landing(spark, landing_dir), work_dir(spark, "flat_load"))


def csv_export_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    run = work_dir(spark, "csv_export")
    return csv_export(Landing(spark, landing_dir), f"{run}/store", f"{run}/csv")


def star_load_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return star.star_load(Landing(spark, landing_dir), work_dir(spark, "star_load"))


def star_export_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    run = work_dir(spark, "star_export")
    return star_export(Landing(spark, landing_dir), f"{run}/store", f"{run}/csv")


def constraint_check_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store_dir = work_dir(spark, "star_store")
    star.star_load(Landing(spark, landing_dir), store_dir)
    return constraint_check(TableStore(spark, store_dir, star.SCHEMAS))


def incremental_bank_load_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return incremental_bank_load(Landing(spark, landing_dir), work_dir(spark, "bank_incremental"))


def applied_bank_files_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store_dir = work_dir(spark, "bank_incremental")
    incremental_bank_load(Landing(spark, landing_dir), store_dir)
    return applied_bank_files(spark, store_dir)


def append_bank_history_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return append_bank_history(Landing(spark, landing_dir), work_dir(spark, "bank_history"))


def ignored_restatements_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    stored = incremental_bank_load(landing, work_dir(spark, "bank_incremental"))
    return ignored_restatements(landing, stored)


def bank_figure_history_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bank_figure_history(landed_bank_rows(Landing(spark, landing_dir)))


def restatement_audit_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return restatement_audit(flat.monthly_rows(Landing(spark, landing_dir)))
