import datetime as dt

import pytest
from pyspark.sql import functions as F

from paystats.functions.banks import classify_bank
from paystats.functions.fiscal import fiscal_columns
from paystats.functions.months import (CSV_FORMATS, YEARLY_FORMATS, filename_token,
                                       first_matching_month, month_from_token, parse_month)
from paystats.functions.numbers import PERCENT, PLAIN, RUPEE, parse_number, truncate_int
from paystats.functions.ratios import growth_pct, pct_share, ticket_inr


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,fmt,expected", [
    ("April-2023", "MMMM-yyyy", dt.date(2023, 4, 1)),
    ("Apr-2023", "MMM-yyyy", dt.date(2023, 4, 1)),
    ("April 2023", "MMMM yyyy", dt.date(2023, 4, 1)),
    ("APR 2023", "MMM yyyy", dt.date(2023, 4, 1)),
    ("april-23", "MMMM-yy", dt.date(2023, 4, 1)),
    ("Apr-23", "MMM-yy", dt.date(2023, 4, 1)),
    ("4/2023", "M/yyyy", dt.date(2023, 4, 1)),
    ("04/2023", "M/yyyy", dt.date(2023, 4, 1)),
    ("2023-4", "yyyy-M", dt.date(2023, 4, 1)),
    ("Apr-68", "MMM-yy", dt.date(2068, 4, 1)),
    ("Apr-69", "MMM-yy", dt.date(1969, 4, 1)),
    ("Apr-95", "MMM-yy", dt.date(1995, 4, 1)),
    ("May-23", "MMM-yy", dt.date(2023, 5, 1)),
    ("May-23", "MMMM-yy", dt.date(2023, 5, 1)),
    ("  Apr-23\t", "MMM-yy", dt.date(2023, 4, 1)),
    ("April-23", "MMM-yy", None),
    ("Apr-2023", "MMM-yy", None),
    ("13/2023", "M/yyyy", None),
    ("Apr-23 x", "MMM-yy", None),
    ("Total", "MMM-yy", None),
    ("31-4-2023", "d-M-yyyy", None),
    ("30-4-2023", "d-M-yyyy", dt.date(2023, 4, 1)),
])
def test_month_formats(spark, text, fmt, expected):
    assert one(spark, parse_month(F.col("v"), fmt), text) == expected


def test_first_matching_with_iso_and_fixed_century(spark):
    assert one(spark, first_matching_month(F.col("v"), YEARLY_FORMATS, iso=True), "2018-04-01") == dt.date(2018, 4, 1)
    assert one(spark, first_matching_month(F.col("v"), YEARLY_FORMATS), "2018-04-01") is None
    assert one(spark, first_matching_month(F.col("v"), ["MMM-yy"], century=2000), "Apr-95") == dt.date(2095, 4, 1)
    assert one(spark, first_matching_month(F.col("v"), CSV_FORMATS), "5-4-2016") == dt.date(2016, 4, 1)


@pytest.mark.parametrize("name,token,month", [
    ("x_jan_2026.xlsx", "jan_2026", dt.date(2026, 1, 1)),
    ("x_01_2026.xlsx", "01_2026", dt.date(2026, 1, 1)),
    ("x_13_2026.xlsx", "13_2026", None),
    ("x_upi_2026.xlsx", "upi_2026", None),
    ("upi_member_performance.xlsx", None, None),
])
def test_file_name_month(spark, name, token, month):
    assert one(spark, filename_token(F.col("v")), name) == token
    assert one(spark, month_from_token(filename_token(F.col("v"))), name) == month


@pytest.mark.parametrize("text,drop,expected", [
    ("14,07,676.12", PLAIN, 1407676.12),
    ("₹ 1,200", RUPEE, 1200.0),
    ("91.5%", PERCENT, 91.5),
    ("-", PLAIN, None),
    ("", PLAIN, None),
    ("NaN", PLAIN, None),
    ("n.a.", PLAIN, None),
    ("1d", PLAIN, None),
    (None, PLAIN, None),
    ("-12.9", PLAIN, -12.9),
])
def test_numbers(spark, text, drop, expected):
    assert one(spark, parse_number(F.col("v"), drop), text) == expected


def test_truncation_toward_zero(spark):
    assert one(spark, truncate_int(parse_number(F.col("v"))), "-12.9") == -12
    assert one(spark, truncate_int(parse_number(F.col("v"))), "703.99") == 703


def test_fiscal_boundary(spark):
    df = spark.createDataFrame([(dt.date(2017, 3, 1),), (dt.date(2017, 4, 1),), (dt.date(2000, 1, 1),)], "m date")
    rows = df.select(*[c.alias(n) for n, c in fiscal_columns(F.col("m")).items()]).collect()
    assert (rows[0].fy, rows[0].fy_num, rows[0].fy_month, rows[0].quarter) == ("FY2016-17", 2017, 12, 1)
    assert (rows[1].fy, rows[1].fy_num, rows[1].fy_month, rows[1].quarter) == ("FY2017-18", 2018, 1, 2)
    assert rows[1].month_name == "Apr"
    assert rows[2].fy == "FY1999-00"


@pytest.mark.parametrize("name,kind", [
    ("IDBI Bank", "PSU"),
    ("Idbi Bank Ltd.", "Private"),
    ("Maharashtra Gramin Bank", "RRB"),
    ("City Union Bank", "PSU"),
    ("RUTANMA GRAMEENA BANK", "Private"),
    ("Tarang Payments Bank", "Payment Bank"),
    ("Unnati Small Finance Bank", "SFB"),
    ("Sahyog Co-operative Bank", "Co-op"),
    ("HDFC Bank", "Private"),
    ("Paytm Payments Bank", "Payment Bank"),
])
def test_bank_classify(spark, name, kind):
    assert one(spark, classify_bank(F.col("v")), name) == kind


def test_ratios(spark):
    df = spark.createDataFrame([(0.0, 0.09, 6952.14, 17.86)], "a double, b double, val double, vol double")
    r = df.select(growth_pct(F.col("b"), F.col("a")).alias("g0"), growth_pct(F.col("b"), F.col("b")).alias("g1"),
                  pct_share(F.col("b"), F.col("a")).alias("s"), ticket_inr(F.col("val"), F.col("vol")).alias("t")).first()
    assert r.g0 is None and r.g1 == 0.0 and r.s is None
    assert r.t == 3893.0
