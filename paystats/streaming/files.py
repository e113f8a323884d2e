"""Streams of files whose rows may arrive over several micro-batches.

A workbook's rows mean nothing without its header, and a download's month format follows from the
whole file, so a file can't be read one batch at a time. Each batch therefore stores its rows as
they are, then reads every file it touched again from all rows that have arrived of it. Results
carry the number of their batch, and readers take each file's latest. A batch that is repeated
after a stop writes the same rows under the same number, which readers see once.

No table is rewritten: three grow by appending. ``arrived`` holds raw rows, ``extracted`` the rows
read from them, and ``files`` one row per file and batch, written last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paystats.operators.joins import join_summary
from paystats.operators.loads import TableStore

_BATCH = StructField("batch_id", LongType())
FILE_SCHEMA = StructType([StructField("path", StringType()), StructField("reason", StringType()), _BATCH])


def start_file_ingest(rows: DataFrame, wanted: Column, extract: Callable[[DataFrame], DataFrame], schema: StructType,
                      store_dir: str, checkpoint: str,
                      rejected: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Read a stream of raw file rows (``path`` and others) to the end of what has landed.

    ``wanted`` chooses rows by path, ``extract`` turns all rows of some files into rows of
    ``schema`` (with ``path``), and ``rejected`` gives ``path, reason`` for unusable files.
    """
    store = TableStore(rows.sparkSession, store_dir, {
        "arrived": StructType([*rows.schema.fields, _BATCH]), "extracted": StructType([*schema.fields, _BATCH]),
        "files": FILE_SCHEMA})
    store.create_missing()

    def append(df: DataFrame, name: str, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).select(store.schemas[name].names).write.mode(
            "append").parquet(store.path(name))

    def process(batch: DataFrame, batch_id: int) -> None:
        append(batch.where(wanted), "arrived", batch_id)
        arrived = store.read("arrived").where(F.col("batch_id") <= batch_id)
        touched = arrived.where(F.col("batch_id") == batch_id).select("path").distinct()
        first, last = touched.agg(F.min("path"), F.max("path")).first()
        if first is None:
            return
        # The range of paths is pushed down to the scan, which skips most files of earlier landings
        whole = join_summary(arrived.where(F.col("path").between(first, last)).drop("batch_id"), touched, "path", "left_semi")
        append(extract(whole), "extracted", batch_id)
        append(touched.join(rejected(whole), "path", "left"), "files", batch_id)

    return (rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _latest(spark: SparkSession, store_dir: str) -> DataFrame:
    files = TableStore(spark, store_dir, {"files": FILE_SCHEMA}).read("files")
    return files.groupBy("path").agg(F.max("batch_id").alias("batch_id"), F.max_by("reason", "batch_id").alias("reason"))


def ingested_rows(spark: SparkSession, store_dir: str, schema: StructType) -> DataFrame:
    """The rows read from each file in its latest batch; a repeated batch can repeat rows."""
    rows = TableStore(spark, store_dir, {"extracted": StructType([*schema.fields, _BATCH])}).read("extracted")
    return join_summary(rows, _latest(spark, store_dir).drop("reason"), ["path", "batch_id"], "left_semi").drop("batch_id")


def rejected_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Files that could not be used so far: ``path, reason``."""
    return _latest(spark, store_dir).where("reason is not null").select("path", "reason")
