"""Bank analytics compared with direct Python computations over a small hand-built bank table."""

import datetime as dt
import math

import pytest

from paystats.plans import bank_metrics

D = dt.date
SCHEMA = ("report_month date, bank_name string, volume_mn double, approved_pct double, bd_pct double, "
          "td_pct double, reversal_count_mn double, reversal_success_pct double")

# (month, bank, volume, approved %, business-decline %)
ROWS = [
    (D(2026, 3, 1), "State Bank of India", 400.0, 95.0, 2.0),
    (D(2026, 3, 1), "HDFC Bank", 200.0, 97.0, 1.0),
    (D(2026, 3, 1), "Kerala Gramin Bank", 100.0, None, 3.0),
    (D(2026, 4, 1), "State Bank of India", 420.0, 96.0, 2.5),
    (D(2026, 4, 1), "HDFC Bank", 210.0, 98.0, None),
    (D(2026, 4, 1), "hdfc  bank", 10.0, 90.0, 5.0),
    (D(2026, 4, 1), "Tarang Payments Bank", 210.0, 99.0, 0.5),
    # No volume: counted as present, left out of weighted rates and shares.
    (D(2026, 4, 1), "Sahyog Co-operative Bank", None, 91.0, 4.0),
    (D(2026, 6, 1), "State Bank of India", 450.0, 96.5, 2.0),
    (D(2026, 6, 1), "Kerala Gramin Bank", 120.0, 93.0, 3.5),
    # An undated row: dropped by the per-month reports, kept by the all-time ones.
    (None, "Undated Bank", 5.0, 80.0, 10.0),
]


@pytest.fixture()
def bank(spark):
    return spark.createDataFrame([(m, b, v, a, d, None, None, None) for m, b, v, a, d in ROWS], SCHEMA)


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


def weighted(rows, rate_idx):
    pairs = [(r[rate_idx], r[2]) for r in rows if r[rate_idx] is not None and r[2] is not None]
    weight = sum(w for _, w in pairs)
    return None if not pairs or weight == 0 else sum(x * w for x, w in pairs) / weight


def test_approval_vs_decline_is_volume_weighted(bank):
    got = {r.bank_name: r for r in bank_metrics.approval_vs_decline(bank).collect()}
    assert set(got) == {r[1] for r in ROWS}
    for name, r in got.items():
        mine = [x for x in ROWS if x[1] == name]
        assert r.months == sum(1 for x in mine if x[0] is not None)
        assert close(r.approval_pct, weighted(mine, 3)) and close(r.bd_pct_weighted, weighted(mine, 4))
    assert got["Sahyog Co-operative Bank"].approval_pct is None


def test_market_share_history_ranks_every_month(bank):
    got = {(r.report_month, r.bank_name): r for r in bank_metrics.market_share_history(bank).collect()}
    april = {k[1]: v for k, v in got.items() if k[0] == D(2026, 4, 1)}
    # Two banks tie at 210, so the next rank is 4 and the NULL volume ranks last.
    assert {n: r.rank for n, r in april.items()} == {
        "State Bank of India": 1, "HDFC Bank": 2, "Tarang Payments Bank": 2, "hdfc  bank": 4,
        "Sahyog Co-operative Bank": 5}
    assert april["State Bank of India"].vol_share_pct == round(420 * 100 / 850, 2)
    assert april["Sahyog Co-operative Bank"].vol_share_pct is None
    assert all(k[0] is not None for k in got)


def test_bank_type_split_shares_add_up(bank):
    got = bank_metrics.bank_type_split(bank).collect()
    by_month = {}
    for r in got:
        by_month.setdefault(r.report_month, {})[r.bank_type] = r
    assert sorted(by_month) == [D(2026, 3, 1), D(2026, 4, 1), D(2026, 6, 1)]
    april = by_month[D(2026, 4, 1)]
    assert april["Private"].volume_mn == 220.0 and april["Private"].banks == 2
    assert april["Payment Bank"].share_pct == round(210 * 100 / 850, 2)
    assert april["Co-op"].volume_mn is None and april["Co-op"].share_pct is None
    assert by_month[D(2026, 3, 1)]["RRB"].share_pct == round(100 * 100 / 700, 2)


def test_presence_and_churn_match_a_direct_count(bank):
    presence = {r.bank_name: r for r in bank_metrics.bank_presence(bank).collect()}
    sbi = presence["State Bank of India"]
    assert (sbi.first_month, sbi.last_month, sbi.months_reported, sbi.months_missing) == (
        D(2026, 3, 1), D(2026, 6, 1), 3, 1)
    assert "Undated Bank" not in presence
    churn = {r.report_month: (r.banks, r.new_banks, r.dropped_banks)
             for r in bank_metrics.bank_churn(bank).collect()}
    months = sorted({r[0] for r in ROWS if r[0] is not None})
    seen, previous = set(), set()
    for m in months:
        names = {r[1] for r in ROWS if r[0] == m}
        assert churn[m] == (len(names), len(names - seen), len(previous - names))
        seen |= names
        previous = names


def test_fy_bank_summary_ranks_within_each_fiscal_year(bank):
    got = {(r.fy, r.bank_name): r for r in bank_metrics.fy_bank_summary(bank).collect()}
    sbi_26 = got[("FY2026-27", "State Bank of India")]
    assert (sbi_26.months, sbi_26.volume_mn, sbi_26.rank) == (2, 870.0, 1)
    assert got[("FY2025-26", "State Bank of India")].volume_mn == 400.0
    assert got[("FY2026-27", "Sahyog Co-operative Bank")].rank == 6


def test_name_variants_group_case_and_spacing(spark, bank):
    star_bank = spark.createDataFrame([("HDFC BANK ",), ("State Bank of India",)], "bank_name string")
    got = {r.canonical: r for r in bank_metrics.bank_name_variants(bank, star_bank).collect()}
    assert set(got) == {"hdfc bank"}
    assert got["hdfc bank"].variants == ["HDFC BANK ", "HDFC Bank", "hdfc  bank"]
    assert got["hdfc bank"].rows == 4


def test_volume_quantiles_match_nearest_rank_on_small_months(bank):
    got = {r.report_month: r for r in bank_metrics.approx_volume_quantiles(bank).collect()}
    for month, r in got.items():
        vols = sorted(x[2] for x in ROWS if x[0] == month and x[2] is not None)
        assert r.banks == len(vols)
        assert r.p50_vol_mn == vols[math.ceil(0.5 * len(vols)) - 1]
        assert r.p90_vol_mn == vols[math.ceil(0.9 * len(vols)) - 1]


def test_member_reconciliation_matches_a_direct_sum(spark, bank):
    monthly = spark.createDataFrame(
        [(D(2026, 3, 1), 1400.0), (D(2026, 4, 1), 0.0), (D(2026, 5, 1), 900.0), (D(2026, 6, 1), None)],
        "month date, volume_mn double")
    got = {r.month: r for r in bank_metrics.member_reconciliation(monthly, bank).collect()}
    # May has no bank rows, so only months present in both tables appear.
    assert sorted(got) == [D(2026, 3, 1), D(2026, 4, 1), D(2026, 6, 1)]
    for month, r in got.items():
        rows = [x for x in ROWS if x[0] == month]
        vols = [x[2] for x in rows if x[2] is not None]
        assert r.banks == len(rows) and r.member_vol_mn == (sum(vols) if vols else None)
    assert got[D(2026, 3, 1)].coverage_pct == 50.0
    # A zero or NULL national volume gives no coverage.
    assert got[D(2026, 4, 1)].coverage_pct is None and got[D(2026, 6, 1)].coverage_pct is None


def test_rank_movers_and_type_growth(spark):
    rows = [(D(2026, m, 1), b, float(v)) for m, day in ((4, {"A": 30, "B": 20, "C": 10}), (5, {"A": 5, "B": 20, "C": 10}), (7, {"A": 50, "C": 10}))
            for b, v in day.items()] + [(D(2026, 7, 1), "B", None)]
    history = bank_metrics.market_share_history(spark.createDataFrame(rows, "report_month date, bank_name string, volume_mn double"))
    got = {(r.report_month.month, r.bank_name): (r.direction, r.position, r.previous_month.month, r.previous_rank, r["rank"], r.rank_change)
           for r in bank_metrics.bank_rank_movers(history).collect()}
    assert got == {(5, "A"): ("down", 1, 4, 1, 3, -2), (5, "B"): ("up", 1, 4, 2, 1, 1), (5, "C"): ("up", 1, 4, 3, 2, 1),
                   (7, "A"): ("up", 1, 5, 3, 1, 2)}
    assert {r.position for r in bank_metrics.bank_rank_movers(history, 1).collect()} == {1}
    split = spark.createDataFrame([("PSU", D(2026, 4, 1), 10.0), ("PSU", D(2026, 6, 1), 15.0), ("RRB", D(2026, 6, 1), 1.0)],
                                  "bank_type string, report_month date, volume_mn double")
    growth = {(r.bank_type, r.report_month.month): (r.mom_growth_pct, r.vol_3m_avg) for r in bank_metrics.bank_type_growth(split).collect()}
    assert growth == {("PSU", 4): (None, 10.0), ("PSU", 6): (50.0, 12.5), ("RRB", 6): (None, 1.0)}
