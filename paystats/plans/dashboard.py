"""The dashboard's measures, exported page by page as sorted CSV folders."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystats.operators.export import export_csv
from paystats.operators.loads import staged
from paystats.plans import bank_metrics, calendar, flat, star
from paystats.session import work_dir
from paystats.sources.landing import Landing


class DashboardTables:
    """The three tables behind the dashboard, each computed once when an object first needs it."""

    def __init__(self, landing: Landing, store_dir: str):
        self.landing, self.store_dir = landing, store_dir

    @cached_property
    def monthly(self) -> DataFrame:
        return staged(flat.monthly_table(self.landing), self.store_dir, "monthly")

    @cached_property
    def banks(self) -> DataFrame:
        return staged(flat.bank_table(self.landing), self.store_dir, "banks")

    @cached_property
    def split(self) -> DataFrame:
        return staged(star.StarModel(self.landing).payment_type_split(), self.store_dir, "split")


def dashboard_export(landing: Landing, store_dir: str, out_dir: str) -> DataFrame:
    """Export the measures of all four pages: national growth (1), banks (2), payment types (3) and
    the roll-out abroad (4).

    Each object is one headed CSV folder below ``out_dir``, sorted across its files in name order.
    Returns ``page, object, rows, status, error``; an object that fails doesn't stop the others.
    """
    t = DashboardTables(landing, store_dir)
    pages = {
        "growth_momentum": (1, lambda: flat.growth_momentum(t.monthly).orderBy("month")),
        "calendar_growth": (1, lambda: calendar.calendar_growth(t.monthly).orderBy("month")),
        "fy_summary": (1, lambda: flat.fy_summary(t.monthly).orderBy("fy_num")),
        "top_n_share": (2, lambda: bank_metrics.top_n_share(flat.bank_market_share(t.banks)).orderBy("position")),
        "bank_type_split": (2, lambda: bank_metrics.bank_type_split(t.banks).orderBy("report_month", "bank_type")),
        "approval_vs_decline": (2, lambda: bank_metrics.approval_vs_decline(t.banks)),
        "p2p_p2m_mix": (3, lambda: star.p2p_p2m_mix(t.split).orderBy("month")),
        "fy_payment_type_mix": (3, lambda: star.fy_payment_type_mix(t.split).orderBy("fy_num")),
        "go_live_timeline": (4, lambda: calendar.go_live_timeline(landing.rollout()).orderBy("go_live_date")),
    }
    report = export_csv(landing.spark, [(name, build) for name, (_, build) in pages.items()], out_dir)
    page = F.create_map(*[F.lit(x) for name, (number, _) in pages.items() for x in (name, number)])
    return report.select(page[F.col("object")].alias("page"), "object", "rows", "status", "error")


def dashboard_export_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    run = work_dir(spark, "dashboard_export")
    return dashboard_export(Landing(spark, landing_dir), f"{run}/store", f"{run}/csv")
