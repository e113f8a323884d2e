"""Streaming ingestion of landed workbooks, PDF pages, CSV downloads and the file manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from paystats.functions.months import YEARLY_FORMATS, first_matching_month
from paystats.functions.numbers import PLAIN, parse_number, truncate_int
from paystats.operators.dedupe import first_per_key
from paystats.operators.joins import join_summary
from paystats.operators.loads import TableStore
from paystats.plans import flat, loads, portal
from paystats.plans.inventory import FILE_ROUTING_SQL, file_inventory
from paystats.session import work_dir
from paystats.sources.landing import Landing, bank_file, monthly_file
from paystats.sources.pages import text_records
from paystats.streaming import files

# One row per file and key, as read from a file's rows.
MONTHLY_SCHEMA = StructType([
    StructField("path", StringType()), StructField("row_idx", LongType()), StructField("month", DateType()),
    StructField("banks_live", IntegerType()), StructField("volume_mn", DoubleType()), StructField("value_cr", DoubleType())])
BANK_SCHEMA = StructType([
    StructField("path", StringType()), StructField("row_idx", LongType()), StructField("report_month", DateType()),
    StructField("bank_name", StringType()), *[StructField(m, DoubleType()) for m in flat.BANK_MEASURES]])
PAGE_RECORD_SCHEMA = StructType([
    StructField("path", StringType()), StructField("page", IntegerType()),
    StructField("seq", IntegerType()), StructField("month", DateType()),
    StructField("banks_live", LongType()), StructField("volume_mn", DoubleType()),
    StructField("value_cr", DoubleType())])
NORMAL_SCHEMA = StructType([
    StructField("path", StringType()), StructField("line_no", LongType()),
    StructField("month", DateType()), StructField("banks_live", IntegerType()),
    StructField("volume_mn", DoubleType()), StructField("value_cr", DoubleType())])
REJECT_SCHEMA = StructType([StructField("path", StringType()), StructField("reason", StringType())])
AUDIT_SCHEMA = StructType([
    StructField("route", StringType()), StructField("files", LongType()),
    StructField("failed", LongType()), StructField("bytes", LongType()),
    StructField("first_landed", TimestampType()), StructField("last_landed", TimestampType())])
AUDIT_LOG_SCHEMA = StructType([*AUDIT_SCHEMA.fields, StructField("batch_id", LongType())])

# Reference SQL (DuckDB, over ``report_files`` registered as a view) stating the audit table the
# stream ends with after reading the whole manifest; tests compare the streaming job with it.
STREAM_LANDING_AUDIT_SQL = f"""
WITH routing AS ({FILE_ROUTING_SQL})
SELECT r.route, count(*) AS files, count(f.decode_error) AS failed,
       CAST(sum(f.length_bytes) AS BIGINT) AS bytes,
       min(f.modified_at) AS first_landed, max(f.modified_at) AS last_landed
FROM routing r JOIN report_files f ON f.path = r.path
GROUP BY r.route
"""


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def landing_stream(spark: SparkSession, landing_dir: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one landing table.

    When the table is a folder, every Parquet file landing in it is new input; when it is a single
    file, the landing folder is watched for files of that name.
    """
    root = landing_dir.rstrip("/")
    path = f"{root}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(stream: DataFrame, process, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.foreachBatch(process).outputMode(output_mode)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---------------------------------------------------------------------- yearly workbooks


def monthly_file_rows(rows: DataFrame) -> DataFrame:
    """Workbook rows -> one row per file and month, the first in sheet order.

    Without the whole input to vote on, each month text takes the first yearly format that fits
    it whole, else an ISO date.
    """
    cands = flat.monthly_candidates(Landing.of(rows.sparkSession, sheet_rows=rows))
    parsed = cands.select(
        "path", "row_idx",
        first_matching_month(F.col("month_text"), YEARLY_FORMATS, iso=True).alias("month"),
        truncate_int(parse_number(F.col("banks_text"), PLAIN)).alias("banks_live"),
        parse_number(F.col("volume_text"), PLAIN).alias("volume_mn"),
        parse_number(F.col("value_text"), PLAIN).alias("value_cr")).where(F.col("month").isNotNull())
    return first_per_key(parsed, ["path", "month"], ["row_idx"], ["banks_live", "volume_mn", "value_cr"])


def no_rejects(rows: DataFrame) -> DataFrame:
    return rows.sparkSession.createDataFrame([], REJECT_SCHEMA)


def start_monthly_ingest(rows: DataFrame, store_dir: str, checkpoint: str) -> StreamingQuery:
    """Read arriving rows of yearly workbooks; ``ingested_months`` gives the result."""
    return files.start_file_ingest(rows, monthly_file(F.col("path")), monthly_file_rows, MONTHLY_SCHEMA,
                                   store_dir, checkpoint, no_rejects)


def ingested_months(spark: SparkSession, store_dir: str, manifest: DataFrame) -> DataFrame:
    """One row per month, from the file that landed first by the ``manifest`` (path, modified_at)."""
    rows = join_summary(files.ingested_rows(spark, store_dir, MONTHLY_SCHEMA), manifest.select("path", "modified_at"), "path", "left")
    first = first_per_key(rows, ["month"], ["modified_at", "path", "row_idx"], ["banks_live", "volume_mn", "value_cr"])
    return first.select("month", "banks_live", "volume_mn", "value_cr", F.col("path").alias("loaded_from"))


# -------------------------------------------------------------------- member-bank workbooks


def bank_file_rows(rows: DataFrame) -> DataFrame:
    """Workbook rows -> one row per file, report month and bank, the first in sheet order."""
    return first_per_key(flat.bank_rows(Landing.of(rows.sparkSession, sheet_rows=rows)),
                         ["path", *loads.BANK_KEYS], ["row_idx"], flat.BANK_MEASURES)


def undated_bank_files(rows: DataFrame) -> DataFrame:
    """Bank workbooks rejected because the month in their name is none: ``path, reason``."""
    layouts = flat.bank_layouts(Landing.of(rows.sparkSession, sheet_rows=rows))
    return (layouts.where(F.col("token_status") == "not_a_month")
            .select("path", F.lit("bad_month_token").alias("reason")).distinct())


def start_bank_ingest(rows: DataFrame, store_dir: str, checkpoint: str) -> StreamingQuery:
    """Read arriving rows of member-bank workbooks; ``ingested_banks`` gives the result and
    ``files.rejected_files`` the workbooks left out."""
    return files.start_file_ingest(rows, bank_file(F.col("path")), bank_file_rows, BANK_SCHEMA,
                                   store_dir, checkpoint, undated_bank_files)


def ingested_banks(spark: SparkSession, store_dir: str, manifest: DataFrame) -> DataFrame:
    """One row per report month and bank, from the file that landed first by the ``manifest``."""
    rows = join_summary(files.ingested_rows(spark, store_dir, BANK_SCHEMA), manifest.select("path", "modified_at"), "path", "left")
    first = first_per_key(rows, loads.BANK_KEYS, ["modified_at", "path", "row_idx"], flat.BANK_MEASURES)
    return first.select(*flat.BANK_COLUMNS, F.col("path").alias("loaded_from"), F.col("modified_at").alias("landed_at"))


# ---------------------------------------------------------------------------- PDF pages


def start_page_records(spark: SparkSession, pages: DataFrame, store_dir: str,
                       checkpoint: str) -> StreamingQuery:
    """Text records of each arriving page; a page delivered again adds no rows."""
    store = TableStore(spark, store_dir, {"page_records": PAGE_RECORD_SCHEMA})
    store.create_missing()

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["path", "page"])
        store.insert_if_absent("page_records", text_records(fresh), ["path", "page", "seq"])

    return _start(pages, process, checkpoint)


# ------------------------------------------------------------------------- CSV downloads


def start_portal_normalise(lines: DataFrame, store_dir: str, checkpoint: str) -> StreamingQuery:
    """Normalise arriving lines of CSV files; ``normalised_lines`` gives the result and
    ``files.rejected_files`` the downloads whose month texts fit no single format."""
    return files.start_file_ingest(
        lines, F.col("path").isNotNull(), portal.normalise_csv, NORMAL_SCHEMA, store_dir, checkpoint,
        lambda whole: portal.rejected_files(whole).select("path", F.lit("no_month_format").alias("reason")))


def normalised_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per accepted line of the downloads read so far."""
    return first_per_key(files.ingested_rows(spark, store_dir, NORMAL_SCHEMA), ["path", "line_no"],
                         ["month"], ["banks_live", "volume_mn", "value_cr"])


# ----------------------------------------------------------------------- manifest audit


def start_landing_audit(spark: SparkSession, manifest: DataFrame, store_dir: str,
                        checkpoint: str) -> StreamingQuery:
    """Running per-route file counts, failures, bytes and landing range (stateful aggregation).

    Each trigger appends the complete current counts under its number; ``landing_audit`` reads the
    latest."""
    store = TableStore(spark, store_dir, {"landing_audit": AUDIT_LOG_SCHEMA})
    store.create_missing()

    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).select(AUDIT_LOG_SCHEMA.names)
         .write.mode("append").parquet(store.path("landing_audit")))

    return _start(file_inventory(manifest), process, checkpoint, output_mode="complete")


def landing_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """The counts of the latest trigger; a trigger repeated after a stop counts once."""
    log = TableStore(spark, store_dir, {"landing_audit": AUDIT_LOG_SCHEMA}).read("landing_audit")
    return log.where(F.col("batch_id") == log.agg(F.max("batch_id")).scalar()).drop("batch_id").distinct()


# ------------------------------------------------------------------------------- jobs


def _run(spark: SparkSession, name: str):
    run = work_dir(spark, name)
    return f"{run}/store", f"{run}/checkpoint"


def stream_monthly_ingest_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store_dir, checkpoint = _run(spark, "stream_monthly")
    run_to_end(start_monthly_ingest(landing_stream(spark, landing_dir, "sheet_rows"), store_dir, checkpoint))
    return ingested_months(spark, store_dir, Landing(spark, landing_dir).report_files())


def stream_bank_ingest_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store_dir, checkpoint = _run(spark, "stream_bank")
    run_to_end(start_bank_ingest(landing_stream(spark, landing_dir, "sheet_rows"), store_dir, checkpoint))
    return ingested_banks(spark, store_dir, Landing(spark, landing_dir).report_files())


def stream_page_records_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store_dir, checkpoint = _run(spark, "stream_pages")
    run_to_end(start_page_records(spark, landing_stream(spark, landing_dir, "page_text"),
                                  store_dir, checkpoint))
    return TableStore(spark, store_dir, {"page_records": PAGE_RECORD_SCHEMA}).read("page_records")


def stream_portal_normalise_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store_dir, checkpoint = _run(spark, "stream_portal")
    run_to_end(start_portal_normalise(landing_stream(spark, landing_dir, "portal_lines"), store_dir, checkpoint))
    return normalised_lines(spark, store_dir)


def stream_landing_audit_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store_dir, checkpoint = _run(spark, "stream_audit")
    run_to_end(start_landing_audit(spark, landing_stream(spark, landing_dir, "report_files"), store_dir, checkpoint))
    return landing_audit(spark, store_dir)
