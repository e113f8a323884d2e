"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

import ctypes
import ctypes.util

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paystats.session import ship_package, work_dir

# Up to this many 8-byte ids (8 MB) are sent to every executor; more go through a shuffle.
BROADCAST_IDS = 1_000_000

# Whole texts can be long, so fewer rows than Spark's default go to a Python worker at a time.
BATCH_ROWS = 1_000


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, and send them texts in batches that fit their memory."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task.

    Python workers live on between stages, and what they keep adds up beside the executor's own memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(ctypes.util.find_library("c")), "malloc_trim", None)
    if trim:
        trim(0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and never repeat the work.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_broadcast(ids: DataFrame) -> DataFrame:
    """``ids`` (rows of one to four numbers), marked for broadcast if they are few enough.

    ``ids`` should be stored or cheap to count. The mark changes the join's plan, not its result.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
