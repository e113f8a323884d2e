import datetime as dt

import pytest

from paystats.plans import reports, star
from paystats.sources.landing import Landing

D = dt.date
TEXT = "path string, page int, text string"
TABLES = "path string, page int, table_idx int, row_idx int, cells array<string>"


def pdf_landing(spark, texts):
    header = ["Month", "Banks Live", "Volume (Mn)", "Value (Cr)"]
    table = [("landing/pdf/b.pdf", 1, 0, 0, header), ("landing/pdf/b.pdf", 1, 0, 1, ["May-24", "600", "14,035.84", "20,44,937.05"])]
    return Landing.of(spark, page_text=spark.createDataFrame(texts, TEXT), page_tables=spark.createDataFrame(table if texts else [], TABLES))


def test_star_load_from_pdf_reports(spark, scratch):
    landing = pdf_landing(spark, [
        ("landing/pdf/a.pdf", 1, "Sep-24  611  15,042.30  21,08,377.45"), ("landing/pdf/b.pdf", 1, "see table"),
        ("landing/pdf/c.pdf", 1, "Sep-24  612  15,000.00  21,00,000.00")])
    for _ in range(2):  # the second load adds nothing
        rows = sorted(reports.pdf_star_load(landing, scratch).collect())
        assert [(r.month, r.month_name, r.fy, r.total_vol_mn, r.total_val_cr, r.banks_live) for r in rows] == [
            (D(2024, 5, 1), "May", "FY2024-25", 14035.84, 2044937.05, 600),
            (D(2024, 9, 1), "Sep", "FY2024-25", 15042.3, 2108377.45, 611)]
    assert spark.read.parquet(f"{scratch}/dim_payment_type").count() == 5
    assert spark.read.parquet(f"{scratch}/fact_bank_performance").count() == 0


def test_star_load_without_months_stores_no_table(spark, scratch):
    with pytest.raises(star.StarNoMonthlyRows):
        reports.pdf_star_load(pdf_landing(spark, []), scratch)


def test_national_series_takes_whole_rows_by_preference(spark):
    plain = "month date, banks_live int, volume_mn double, value_cr double"
    yearly = spark.createDataFrame([(D(2020, 4, 1), None, 1.0, None), (D(2020, 5, 1), 5, None, 5.0)], plain)
    pdf = spark.createDataFrame([("b", D(2020, 5, 1), 7, 7.0, 7.0), ("a", D(2020, 5, 1), 6, 6.0, None),
                                 ("a", D(2020, 4, 1), 9, 9.0, 9.0)], f"path string, {plain}")
    web = spark.createDataFrame([("x", 3, D(2020, 7, 1), 3, 3.0, 3.0), ("x", 2, D(2020, 7, 1), 2, 2.0, 2.0),
                                 ("x", 4, D(2020, 8, 1), 4, None, 4.0)], f"path string, line_no long, {plain}")
    got = sorted(map(tuple, reports.national_series([("yearly", yearly), ("pdf", pdf), ("csv", web)]).collect()))
    assert got == [(D(2020, 4, 1), "FY2020-21", None, 1.0, None, "yearly"), (D(2020, 5, 1), "FY2020-21", 6, 6.0, None, "pdf"),
                   (D(2020, 7, 1), "FY2020-21", 2, 2.0, 2.0, "csv")]
