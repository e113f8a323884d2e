"""The landing zone's manifest: which load each file feeds, and per-route totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystats.sources.landing import Landing, portal_source, route

# Reference SQL (DuckDB, over the landing tables registered as views under their names) stating
# what file_routing and file_inventory return; tests compare the Spark jobs with it.
FILE_ROUTING_SQL = """
WITH f AS (
  SELECT path, decode_error, lower(path) AS low, lower(regexp_extract(path, '[^/]*$', 0)) AS name
  FROM report_files
), routed AS (
  SELECT path,
         CASE
           WHEN decode_error IS NOT NULL THEN 'failed'
           WHEN starts_with(path, 'landing/monthly/') AND ends_with(low, '.xlsx')
                AND NOT contains(name, 'ecosystem') AND NOT contains(name, 'bank') THEN 'monthly'
           WHEN starts_with(path, 'landing/monthly/') THEN 'ignored'
           WHEN starts_with(path, 'landing/bank/') AND ends_with(low, '.xlsx') THEN 'bank'
           WHEN starts_with(path, 'landing/star/') AND ends_with(low, '.xlsx') THEN 'star'
           WHEN starts_with(path, 'landing/pdf/') AND ends_with(low, '.pdf') THEN 'pdf'
           WHEN starts_with(path, 'landing/portal/') AND ends_with(low, '.csv') THEN 'csv'
           ELSE 'ignored'
         END AS route
  FROM f
)
SELECT path, route,
       CASE WHEN route = 'csv'
            THEN nullif(regexp_extract(path, '^landing/portal/([^/]+)/', 1), '') END AS source
FROM routed
"""

FILE_INVENTORY_SQL = f"""
WITH routing AS ({FILE_ROUTING_SQL})
SELECT r.route, count(*) AS files, CAST(sum(f.length_bytes) AS BIGINT) AS bytes,
       min(f.modified_at) AS first_landed, max(f.modified_at) AS last_landed
FROM routing r JOIN report_files f ON f.path = r.path
GROUP BY r.route
"""


def file_routing(files: DataFrame) -> DataFrame:
    """Every landed file with its route and, for CSV downloads, its source folder."""
    r = route(F.col("path"), F.col("decode_error"))
    src = portal_source(F.col("path"))
    return files.select("path", r.alias("route"),
                        F.when((r == "csv") & (src != ""), src).alias("source"))


def file_inventory(files: DataFrame) -> DataFrame:
    """Per route: files, bytes, first and last landing time, and files that failed to decode."""
    routed = files.select("*", route(F.col("path"), F.col("decode_error")).alias("route"))
    return routed.groupBy("route").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length_bytes").cast("long").alias("bytes"),
        F.min("modified_at").alias("first_landed"), F.max("modified_at").alias("last_landed"),
        F.count("decode_error").alias("failed"))


def file_routing_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return file_routing(Landing(spark, landing_dir).report_files())


def file_inventory_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return file_inventory(Landing(spark, landing_dir).report_files()).drop("failed")
