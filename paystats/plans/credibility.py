"""The national volume of each month, estimated from all reports that publish it.

Nobody says which report is right. A report is trusted by how well it agrees with the estimates, and the
estimates are means weighted by trust; both are renewed in turn until they settle. A report in the wrong
unit disagrees everywhere and loses its say, also for months that few others cover.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystats.operators.dedupe import first_per_key
from paystats.operators.stored import stored_once
from paystats.plans.flat import monthly_rows
from paystats.plans.portal import normalise_csv
from paystats.plans.reports import report_pages
from paystats.plans.star import star_monthly_rows
from paystats.session import work_dir
from paystats.sources.landing import Landing

logger = logging.getLogger(__name__)

# Keeps the weight of a report that agrees perfectly finite.
LEAST_ERROR = 1e-6
# Estimates have settled when none changes by more than this share of itself.
SETTLED = 1e-6
MOST_ROUNDS = 500


class NotSettled(RuntimeError):
    """Raised when weights and estimates keep changing each other."""


def volume_claims(landing: Landing) -> DataFrame:
    """(path, month, volume_mn): what every report of any kind says about a month, one figure each."""
    parts = [(report_pages(landing.page_text(), landing.page_tables()), F.lit(0)), (normalise_csv(landing.portal_lines()), F.col("line_no")),
             (monthly_rows(landing), F.col("row_idx")), (star_monthly_rows(landing), F.col("row_idx"))]
    claims = None
    for rows, place in parts:
        part = rows.where("month is not null and volume_mn > 0").select("path", "month", place.cast("long").alias("place"), "volume_mn")
        claims = part if claims is None else claims.unionByName(part)
    return first_per_key(claims, ["path", "month"], ["place", "volume_mn"], []).select("path", "month", "volume_mn")


def credible_volumes(claims: DataFrame, store_dir: str) -> DataFrame:
    """Each month's number of reports and estimated volume; the reports' final weights are stored in
    ``store_dir/report_weights`` (path, weight, claims).

    Estimates start as medians. They are one row per calendar month, so every round sends them to
    where the claims lie.
    """
    spark, claims = claims.sparkSession, stored_once(claims, "volume_claims")

    def months(estimate: Column, rows: DataFrame) -> dict:
        return {r.month: (r.reports, r.estimate) for r in rows.groupBy("month").agg(F.count("*").alias("reports"), estimate.alias("estimate")).collect()}

    def frame(found: dict) -> DataFrame:
        return spark.createDataFrame([(m, *row) for m, row in found.items()], "month date, reports bigint, volume_mn double")

    now, weights = months(F.median("volume_mn"), claims), None
    for rounds in range(1, MOST_ROUNDS + 1):
        estimates = F.broadcast(frame(now).select("month", F.col("volume_mn").alias("estimate")))
        error = F.avg(F.pow(F.col("volume_mn") / F.col("estimate") - 1, 2))
        weights = claims.join(estimates, "month").groupBy("path").agg((1 / (LEAST_ERROR + error)).alias("weight"), F.count("*").alias("claims"))
        before, now = now, months(F.sum(F.col("volume_mn") * F.col("weight")) / F.sum("weight"), claims.join(weights, "path"))
        if all(abs(now[m][1] / before[m][1] - 1) <= SETTLED for m in now):
            break
    else:
        raise NotSettled(f"estimates still change after {MOST_ROUNDS} rounds")
    logger.info("estimates settled after %d rounds", rounds)
    weights.write.parquet(f"{store_dir}/report_weights")
    return frame(now)


def credible_volumes_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return credible_volumes(volume_claims(Landing(spark, landing_dir)), work_dir(spark, "credible_volumes"))
