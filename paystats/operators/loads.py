"""Stored Parquet tables with repeatable, insert-only loads.

A :class:`TableStore` is a folder with one Parquet table per name. Loads never rewrite stored
rows: a batch is anti-joined to the stored keys (NULL keys matching each other) and only unseen
keys are appended, so running a load twice inserts nothing the second time and a retried load
after a failure only adds what is missing. Dimension members get ids after the stored maximum,
numbered in natural-key order, and existing ids never change.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystats.operators.numbering import numbered


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def staged(df: DataFrame, store_dir: str, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the store's staging area and read it back, so that the steps
    of a load share one extraction."""
    path = f"{store_dir.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class TableStore:
    """Parquet tables under one root folder, each with a fixed schema."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def create_missing(self) -> list[str]:
        """Create every table that does not exist yet, empty with its schema; returns the names."""
        made = []
        for name, schema in self.schemas.items():
            if not self.exists(name):
                self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))
                made.append(name)
        return made

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))

    def insert_if_absent(self, name: str, batch: DataFrame, keys: list[str],
                         id_col: str | None = None) -> int:
        """Append the batch rows whose key is not stored yet; returns how many were inserted.

        The batch must hold one row per key. With ``id_col``, new rows are numbered after the
        stored maximum in ascending key order.
        """
        stored = self.read(name)
        fresh = batch.join(stored.select(*keys), null_safe_keys(batch, stored, keys), "left_anti")
        if id_col is not None:
            top = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
            fresh = numbered(fresh, [F.col(k).asc_nulls_first() for k in keys], id_col, after=top)
        fresh = fresh.select(*[F.col(f.name).cast(f.dataType) for f in self.schemas[name].fields])
        obs = Observation(f"insert_{name}")
        fresh.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(self.path(name))
        return int(obs.get["rows"])

    def counts(self, names: list[str]) -> DataFrame:
        """One row per table, in the given order: ``table_name, row_count``."""
        parts = [self.read(n).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias("table_name"), F.lit(i).alias("_ord"), "row_count")
                 for i, n in enumerate(names)]
        return reduce(DataFrame.unionByName, parts).orderBy("_ord").drop("_ord")
