import datetime as dt

from paystats.plans import bank_metrics, calendar, flat
from paystats.sources.landing import Landing

from helpers import files, grid, sheet

D = dt.date
HEADER = ["Month", "No. of banks", "Volume (Mn)", "Value (Cr)"]


def landing(spark, rows, paths=None, errors=None):
    paths = paths or sorted({r[0] for r in rows})
    return Landing.of(spark, sheet_rows=grid(spark, rows), report_files=files(spark, paths, errors))


def test_monthly_table_vote_dedupe_and_fiscal(spark):
    a = "landing/monthly/r0/upi_statistics_fy2016_17.xlsx"
    b = "landing/monthly/r1/upi_statistics_fy2016_17.xlsx"
    rows = sheet(a, [HEADER, ["Apr-16", "26", "0.00", "0.00"], ["May-16", "29.7", "1,234.5", "-"],
                     ["Total", None, "99", None], [None, "x", "1", "1"]])
    rows += sheet(b, [["Value (Cr)", "Month", "Volume (Mn)", "Banks Live"], ["7.5", "May-16", "2", "30"],
                      ["8", "Jun-16", "3", "31"], ["9", "2016-07-01", "4", "32"]])
    rows += sheet("landing/monthly/r1/upi_ecosystem_bank_list.xlsx", [HEADER, ["Jul-16", "1", "1", "1"]])
    out = {r.month: r for r in flat.monthly_table(landing(spark, rows)).collect()}
    # 4 of 6 candidate texts are MMM-yy (under 70%), so no format wins and each row takes its
    # first matching format or an ISO date.
    assert sorted(out) == [D(2016, 4, 1), D(2016, 5, 1), D(2016, 6, 1), D(2016, 7, 1)]
    may = out[D(2016, 5, 1)]
    assert (may.banks_live, may.volume_mn, may.value_cr) == (29, 1234.5, None)
    assert out[D(2016, 6, 1)].value_cr == 8.0 and out[D(2016, 6, 1)].id == 3
    assert (may.fy, may.fy_num, may.fy_month, may.quarter, may.month_name) == ("FY2016-17", 2017, 2, 2, "May")


def test_vote_at_exactly_seventy_percent_loses(spark):
    p = "landing/monthly/r0/upi_statistics_fy2020_21.xlsx"
    texts = ["Apr-20"] * 7 + ["2020-11-01", "2020-12-01", "Total"]
    rows = sheet(p, [HEADER] + [[t, "1", str(i), "1"] for i, t in enumerate(texts)])
    vote = {r.format: r for r in flat.format_vote(flat.monthly_candidates(landing(spark, rows))).collect()}
    assert vote["MMM-yy"].parsed == 7 and vote["MMM-yy"].candidates == 10
    assert not any(r.chosen for r in vote.values())
    months = {r.month for r in flat.monthly_table(landing(spark, rows)).collect()}
    assert months == {D(2020, 4, 1), D(2020, 11, 1), D(2020, 12, 1)}


BANK_HEADER = ["Sr. No.", "Bank Name", "Volume (Mn)", "Approved %", "BD%", "TD%", "Reversal Count (Mn)",
               "Reversal Success Rate %"]


def bank_book(path, body, title_like_header=False):
    notes = sheet(path, [["Figures are provisional."]], 0, "Notes")
    titles = [["UPI Ecosystem Statistics", None], [None, None]]
    if title_like_header:
        titles.insert(0, ["Bank-wise Volume Report", None])
    return notes + sheet(path, titles + [BANK_HEADER] + body, 1, "Bank-wise Performance")


def test_bank_table_rules(spark):
    a = "landing/bank/r0/0000/upi_member_performance_jun_2026.xlsx"
    b = "landing/bank/r0/0001/upi_member_performance_06_2026.xlsx"
    bad = "landing/bank/r0/0002/upi_member_performance_13_2026.xlsx"
    none = "landing/bank/r0/0003/upi_member_performance.xlsx"
    rows = bank_book(a, [["1", " State Bank of India\t", "4,484.43", "96.45%", "1.63%", "1.92%", "11.3", "97.7%"],
                         ["2", "NA", "1", "1", "1", "1", "1", "1"],
                         ["3", "Nilgiri Bank Ltd.", "1d", "n.a.", "-", "", None, "90%"]])
    rows += bank_book(b, [["1", "State Bank of India", "9999", "1", "1", "1", "1", "1"],
                          ["2", "Coastal Union Bank", "512.26", "88.35%", "11.51%", "0.15%", "0.9", "99%"]])
    rows += bank_book(bad, [["1", "Any Bank", "1", "1", "1", "1", "1", "1"]])
    rows += bank_book(none, [["1", "Undated Bank", "5", "1", "1", "1", "1", "1"]])
    rows += sheet("landing/bank/r0/0004/upi_member_performance_may_2026.xlsx", [["no header here"]], 0, "Banks")
    land = landing(spark, rows)
    out = {(r.report_month, r.bank_name): r for r in flat.bank_table(land).collect()}
    assert set(out) == {(D(2026, 6, 1), "State Bank of India"), (D(2026, 6, 1), "Nilgiri Bank Ltd."),
                        (D(2026, 6, 1), "Coastal Union Bank"), (None, "Undated Bank")}
    sbi = out[(D(2026, 6, 1), "State Bank of India")]
    assert (sbi.volume_mn, sbi.approved_pct, sbi.reversal_success_pct) == (4484.43, 96.45, 97.7)
    nil = out[(D(2026, 6, 1), "Nilgiri Bank Ltd.")]
    assert (nil.volume_mn, nil.approved_pct, nil.bd_pct, nil.td_pct, nil.reversal_success_pct) == (None, None, None, None, 90.0)
    rejects = {r.path: r.reason for r in flat.load_rejects(land).collect()}
    assert rejects == {bad: "bad_month_token", "landing/bank/r0/0004/upi_member_performance_may_2026.xlsx": "no_header"}
    bad_cells = {(r.row_idx, r.column, r.raw) for r in bank_metrics.bad_cell_quarantine(land).collect()}
    assert bad_cells == {(5, "volume_mn", "1d"), (5, "approved_pct", "n.a."), (5, "bd_pct", "-")}


def test_decode_errors_and_missing_rows_are_rejects(spark):
    ok = "landing/monthly/r0/upi_statistics_fy2016_17.xlsx"
    broken = "landing/monthly/r0/damaged_0001.xlsx"
    empty = "landing/monthly/r0/upi_statistics_fy2017_18.xlsx"
    rows = sheet(ok, [HEADER, ["Apr-16", "1", "1", "1"]]) + sheet(empty, [HEADER, ["Total", "", "", ""]])
    land = landing(spark, rows, [ok, broken, empty], {broken: "Bad magic number for file header"})
    rejects = {r.path: (r.reason, r.detail) for r in flat.load_rejects(land).collect()}
    assert rejects == {broken: ("decode_error", "Bad magic number for file header"), empty: ("no_rows", None)}


def monthly_frame(spark, rows):
    df = spark.createDataFrame(rows, "month date, volume_mn double, value_cr double, banks_live int")
    return flat.with_fiscal(df)


def test_fy_summary_known_answers(spark):
    m = monthly_frame(spark, [(D(2026, 4, 1), 22346.8, 2902988.05, 600), (D(2026, 5, 1), 23201.93, 2990424.21, 610),
                              (D(2016, 4, 1), 17.86, 6952.14, 44)])
    out = {r.fy: r for r in flat.fy_summary(m).collect()}
    r = out["FY2026-27"]
    assert (r.fy_num, r.total_vol_mn, r.total_val_cr, r.avg_ticket_inr, r.peak_banks_live) == (2027, 45548.7, 5893412.26, 1294.0, 610)
    assert (out["FY2016-17"].total_vol_mn, out["FY2016-17"].avg_ticket_inr) == (17.9, 3893.0)


def test_growth_momentum_zero_divisor_and_gap(spark):
    vols = [0.0, 0.0, 0.0, 0.09, 0.09]
    rows = [(D(2016, 4 + i, 1), v, 1.0, 1) for i, v in enumerate(vols)]
    rows += [(D(2021, 3, 1), 2731.68, 1.0, 1), (D(2022, 4, 1), 5583.05, 1.0, 1)]
    out = flat.growth_momentum(monthly_frame(spark, rows)).orderBy("month").collect()
    assert [r.mom_growth_pct for r in out[:5]] == [None, None, None, None, 0.0]
    assert [r.vol_3m_avg for r in out[:5]] == [0.0, 0.0, 0.0, 0.03, 0.06]
    assert out[6].mom_growth_pct == 104.4
    cal = {r.month: r for r in calendar.calendar_growth(monthly_frame(spark, rows)).collect()}
    assert cal[D(2022, 4, 1)].mom_growth_pct is None and cal[D(2016, 8, 1)].mom_growth_pct == 0.0


def bank_frame(spark, rows):
    return spark.createDataFrame(
        [(m, n, v, 90.0, 5.0, 1.0, None, 99.0) for m, n, v in rows],
        "report_month date, bank_name string, volume_mn double, approved_pct double, bd_pct double, "
        "td_pct double, reversal_count_mn double, reversal_success_pct double")


def test_market_share_ties_nulls_and_latest_month(spark):
    bank = bank_frame(spark, [(D(2026, 6, 1), "A", 167.31), (D(2026, 6, 1), "B", 167.07), (D(2026, 6, 1), "C", 167.07),
                              (D(2026, 6, 1), "D", None), (D(2026, 5, 1), "E", 1000.0), (None, "F", 5000.0)])
    out = {r.bank_name: r for r in flat.bank_market_share(bank).collect()}
    assert set(out) == {"A", "B", "C", "D"}
    assert (out["A"].rank, out["B"].rank, out["C"].rank, out["D"].rank) == (1, 2, 2, 4)
    assert out["D"].vol_share_pct is None
    assert round(sum(r.vol_share_pct or 0 for r in out.values())) == 100
    top = bank_metrics.top_n_share(flat.bank_market_share(bank), 2).collect()
    assert [(r.position, r.bank_name) for r in top] == [(1, "A"), (2, "B")]
    # The running share adds unrounded shares.
    assert top[1].cum_share_pct == round((167.31 + 167.07) * 100 / (167.31 + 2 * 167.07), 2)


def test_churn_presence_and_history(spark):
    bank = bank_frame(spark, [(D(2026, 1, 1), "A", 1.0), (D(2026, 1, 1), "B", 2.0), (D(2026, 3, 1), "A", 3.0),
                              (D(2026, 3, 1), "C", 4.0), (D(2026, 4, 1), "C", 4.0)])
    churn = {r.report_month: (r.banks, r.new_banks, r.dropped_banks) for r in bank_metrics.bank_churn(bank).collect()}
    assert churn == {D(2026, 1, 1): (2, 2, 0), D(2026, 3, 1): (2, 1, 1), D(2026, 4, 1): (1, 0, 1)}
    presence = {r.bank_name: (r.months_reported, r.months_missing) for r in bank_metrics.bank_presence(bank).collect()}
    assert presence == {"A": (2, 1), "B": (1, 0), "C": (2, 0)}
    grow = {(r.bank_name, r.report_month): r.mom_growth_pct for r in bank_metrics.bank_growth_momentum(bank).collect()}
    assert grow[("A", D(2026, 3, 1))] == 200.0 and grow[("C", D(2026, 4, 1))] == 0.0
