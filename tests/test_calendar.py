import datetime as dt

from paystats.plans import calendar, star

D = dt.date


def test_fiscal_calendar_fields_and_distinct_months(spark):
    a = spark.createDataFrame([(D(2017, 3, 1),), (D(2017, 4, 1),), (None,)], "month date")
    b = spark.createDataFrame([(D(2017, 4, 1),), (D(2000, 1, 1),), (D(2016, 12, 1),)], "month date")
    got = {r.month: r for r in calendar.fiscal_calendar([a, b]).collect()}
    assert sorted(got) == [D(2000, 1, 1), D(2016, 12, 1), D(2017, 3, 1), D(2017, 4, 1)]
    for month, r in got.items():
        start = month.year if month.month >= 4 else month.year - 1
        assert r.fy == f"FY{start}-{(start + 1) % 100:02d}" and r.fy_num == start + 1
        assert r.fy_month == (month.month - 4) % 12 + 1
        assert (r.month_num, r.quarter, r.year) == (month.month, (month.month - 1) // 3 + 1, month.year)
        assert r.month_name == month.strftime("%b")
    assert (got[D(2017, 3, 1)].fy, got[D(2017, 3, 1)].fy_month) == ("FY2016-17", 12)
    assert got[D(2000, 1, 1)].fy == "FY1999-00"


def test_go_live_timeline_counts_each_country_once(spark):
    rows = [(" Singapore", D(2021, 11, 1), "Live"), ("singapore", D(2022, 3, 1), "live "),
            ("France", D(2024, 2, 2), "LIVE"), ("UAE", D(2024, 2, 2), "live"),
            ("Nepal", None, "live"), ("Oman", D(2023, 1, 1), "announced")]
    df = spark.createDataFrame(rows, "country string, go_live_date date, status string")
    got = [(r.go_live_date, r.new_countries, r.live_countries)
           for r in calendar.go_live_timeline(df).orderBy("go_live_date").collect()]
    assert got == [(D(2021, 11, 1), 1, 1), (D(2024, 2, 2), 2, 3)]


def test_month_gaps_name_the_files_that_could_fill_them(spark):
    monthly = spark.createDataFrame([(dt.date(2020, 12, 1),), (dt.date(2021, 3, 1),), (dt.date(2021, 5, 1),)], "month date")
    names = ["statistics_fy2020_21", "b_FY2020", "no_year", "ecosystem_fy2020", "fy20_x"]
    paths = spark.createDataFrame([(f"landing/monthly/r/{n}.xlsx",) for n in names] + [("landing/bank/fy2020.xlsx",)], "path string")
    got = {r.month.month: (r.fy, [f.split("/")[-1] for f in r.files], [f.split("/")[-1] for f in r.undated_files])
           for r in calendar.national_month_gaps(monthly, paths).collect()}
    undated = ["fy20_x.xlsx", "no_year.xlsx"]
    this_year = ("FY2020-21", ["b_FY2020.xlsx", "statistics_fy2020_21.xlsx"], undated)
    assert got == {1: this_year, 2: this_year, 4: ("FY2021-22", [], undated)}
    assert calendar.national_month_gaps(monthly.limit(0), paths).count() == 0


def test_fiscal_year_mix_ignores_months_without_a_split(spark):
    rows = [(4, "Total", 100.0, 10.0), (4, "P2P", 60.0, 8.0), (4, "P2M", 40.0, None), (5, "Total", 900.0, 90.0), (5, "P2M", None, 1.0), (6, "P2P", 5.0, 1.0)]
    split = spark.createDataFrame([(dt.date(2020, m, 1), t, v, c) for m, t, v, c in rows], "month date, type_name string, volume_mn double, value_cr double")
    [r] = star.fy_payment_type_mix(split).collect()
    assert (r.fy, r.fy_num, r.p2p_vol_mn, r.p2p_val_cr, r.p2p_share_pct, r.p2p_ticket_inr) == ("FY2020-21", 2021, 65.0, 9.0, 60.0, 1.0)
    assert (r.p2m_vol_mn, r.p2m_val_cr, r.p2m_share_pct, r.p2m_ticket_inr) == (40.0, 1.0, 40.0, None)
