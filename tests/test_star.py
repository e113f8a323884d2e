import datetime as dt

from pyspark.sql import functions as F

from paystats.operators import dedupe
from paystats.operators.loads import TableStore
from paystats.plans import loads, star
from paystats.sources.landing import Landing

from helpers import files, grid, sheet

D = dt.date
BOOK = "landing/star/r0/upi_product_statistics_2020.xlsx"
ARCHIVE = "landing/star/r0/upi_bank_history_archive.xlsx"
MONTHLY_HEADER = ["Month", "Banks Live", "Total Volume (Mn)", "Total Value (Cr)", "P2P Volume (Mn)",
                  "P2P Value (Cr)", "P2M Volume (Mn)", "P2M Value (Cr)"]
BANK_HEADER = ["Bank Name", "Month", "Remitter Vol (Mn)", "Remitter Val (Cr)", "Beneficiary Vol (Mn)",
               "Beneficiary Val (Cr)"]


def star_rows():
    monthly = sheet(BOOK, [
        ["UPI Product Statistics"],
        MONTHLY_HEADER,
        ["Apr-20", "150", "1000", "2000", "600", "1500", "400", "500"],
        # A zero total and no P2P split.
        ["May-20", "151", "0", "10", None, None, "5", "1"],
        ["June 2020", "152", "1200", "2400", "700", "1700", "500", "700"],
        # The total volume cannot be read.
        ["Jul-20", "153", "-", "2500", "800", "1800", "450", "800"],
        # A repeated month: the first row wins.
        ["Apr-20", "999", "1", "1", "1", "1", "1", "1"],
        ["Note: figures are provisional", None, None, None, None, None, None, None],
    ], 0, "Monthly Statistics")
    banks = sheet(BOOK, [
        BANK_HEADER,
        ["State Bank of India", "Apr-20", "10.9", "20", "11", "21"],
        ["  HDFC Bank ", "Apr-20", "5", "6", "7", "8"],
        ["State Bank of India", "Jun-20", "12", "22", "13", "23"],
        # A bank-month outside the monthly sheet has no date id.
        ["Paytm Payments Bank", "Aug-20", "1", "1", "1", "1"],
        [None, "Apr-20", "1", "1", "1", "1"],
    ], 1, "Bank-wise Remitter Beneficiary")
    archive = sheet(ARCHIVE, [
        BANK_HEADER,
        ["Kerala Gramin Bank", "May-20", "2", "3", "4", "5"],
        ["State Bank of India", "Apr-20", "99", "99", "99", "99"],
    ], 0, "Bank Remitter Beneficiary History")
    return monthly + banks + archive


def star_landing(spark):
    return Landing.of(spark, sheet_rows=grid(spark, star_rows()), report_files=files(spark, [BOOK, ARCHIVE]))


def test_extract_dimensions_and_facts(spark):
    model = star.StarModel(star_landing(spark))
    monthly = {r.month: r for r in model.monthly.collect()}
    assert sorted(monthly) == [D(2020, 4, 1), D(2020, 5, 1), D(2020, 6, 1), D(2020, 7, 1)]
    assert monthly[D(2020, 4, 1)].banks_live == 150 and monthly[D(2020, 7, 1)].volume_mn is None
    dates = {r.month: r.date_id for r in model.dim_date.collect()}
    assert dates == {D(2020, 4, 1): 1, D(2020, 5, 1): 2, D(2020, 6, 1): 3, D(2020, 7, 1): 4}
    banks = {r.bank_name: r.bank_type for r in model.dim_bank.collect()}
    assert banks == {"HDFC Bank": "Private", "Kerala Gramin Bank": "RRB",
                     "Paytm Payments Bank": "Payment Bank", "State Bank of India": "PSU"}
    facts = model.payment_type_split().collect()
    per_type = {}
    for r in facts:
        per_type.setdefault(r.type_name, []).append(r.month)
    # Total rows for every month; P2P and P2M only where the split is present.
    assert sorted(per_type["Total"]) == sorted(dates)
    assert D(2020, 5, 1) not in per_type["P2P"] and len(per_type["P2M"]) == 4
    bank_facts = model.fact_bank_performance().collect()
    # Aug-20 has no date id, so it drops out; of the two SBI April rows the archive's wins, as its
    # path sorts first.
    assert len(bank_facts) == 4
    sbi_april = [r for r in bank_facts if r.date_id == 1 and r.remitter_vol in (10, 99)]
    assert [r.remitter_vol for r in sbi_april] == [99]


def test_p2p_p2m_mix_matches_a_direct_computation(spark):
    split = star.StarModel(star_landing(spark)).payment_type_split()
    got = {r.month: r.asDict() for r in star.p2p_p2m_mix(split).collect()}

    def div(a, b):
        return None if a is None or b in (None, 0) else a / b

    def rnd(x, d):
        return None if x is None else float(round(x, d))

    by_month = {}
    for r in split.collect():
        by_month.setdefault(r.month, {})[r.type_name] = (r.volume_mn, r.value_cr)
    assert sorted(got) == sorted(m for m, t in by_month.items() if "Total" in t)
    for month, types in by_month.items():
        total = types["Total"][0]
        row = got[month]
        for t in ("p2p", "p2m"):
            vol, val = types.get(t.upper(), (None, None))
            share = div(None if vol is None else vol * 100, total)
            ticket = div(None if val is None else val * 1e7, None if vol is None else vol * 1e6)
            assert row[f"{t}_vol_mn"] == vol and row[f"{t}_val_cr"] == val
            assert row[f"{t}_share_pct"] == rnd(share, 2)
            assert row[f"{t}_ticket_inr"] == (None if ticket is None else float(int(ticket + 0.5)))
    april = got[D(2020, 4, 1)]
    # 500 crore over 400 million is 12.5 rupees, rounded half away from zero.
    assert (april["p2p_share_pct"], april["p2m_share_pct"], april["p2m_ticket_inr"]) == (60.0, 40.0, 13.0)
    assert got[D(2020, 5, 1)]["p2m_share_pct"] is None
    assert got[D(2020, 7, 1)]["p2p_share_pct"] is None


def test_payment_type_growth_runs_within_each_type(spark):
    split = star.StarModel(star_landing(spark)).payment_type_split()
    rows = star.payment_type_growth(split).collect()
    p2p = sorted((r for r in rows if r.type_name == "P2P"), key=lambda r: r.month)
    # P2P has no May row, so June's previous row is April.
    assert [r.month for r in p2p] == [D(2020, 4, 1), D(2020, 6, 1), D(2020, 7, 1)]
    assert [r.mom_growth_pct for r in p2p] == [None, 16.7, 14.3]
    assert [r.vol_3m_avg for r in p2p] == [600.0, 650.0, 700.0]
    total = sorted((r for r in rows if r.type_name == "Total"), key=lambda r: r.month)
    # A zero or unreadable earlier volume gives no growth.
    assert [r.mom_growth_pct for r in total] == [None, -100.0, None, None]
    assert total[3].vol_3m_avg == round((0 + 1200) / 2, 2)


def test_star_load_is_repeatable_and_constraints_hold(spark, scratch):
    landing = star_landing(spark)
    first = {r.table_name: r.row_count for r in star.star_load(landing, scratch).collect()}
    second = {r.table_name: r.row_count for r in star.star_load(landing, scratch).collect()}
    assert first == second
    assert first["dim_date"] == 4 and first["dim_payment_type"] == 5 and first["fact_bank_performance"] == 4
    checks = loads.constraint_check(TableStore(spark, scratch, star.SCHEMAS)).collect()
    assert checks and all(r.violations == 0 for r in checks)


def test_star_views_sum_totals_and_bank_figures(spark):
    model = star.StarModel(star_landing(spark))
    overview = {r.month: r for r in star.monthly_overview(
        model.fact_transactions(), model.dim_date, model.dim_payment_type).collect()}
    april = overview[D(2020, 4, 1)]
    # Only the Total rows count, so P2P and P2M are not added twice.
    assert (april.total_vol_mn, april.total_val_cr, april.banks_live, april.fy) == (1000.0, 2000.0, 150, "FY2020-21")
    assert overview[D(2020, 7, 1)].total_vol_mn is None
    totals = {r.bank_name: r for r in star.bank_totals(model.fact_bank_performance(), model.dim_bank).collect()}
    # Paytm's only row has no date id, so it has no facts to total.
    assert set(totals) == {"State Bank of India", "HDFC Bank", "Kerala Gramin Bank"}
    sbi = totals["State Bank of India"]
    assert (sbi.bank_type, sbi.remitter_total, sbi.beneficiary_total) == ("PSU", 99 + 12, 99 + 13)


def test_star_load_lists_bank_rows_of_unknown_months(spark, scratch):
    counts = {r.table_name: r.row_count for r in star.star_load(star_landing(spark), scratch).collect()}
    assert counts["fact_bank_performance"] == 4
    dropped = spark.read.parquet(f"{scratch}/dropped_bank_rows").collect()
    assert [(r.bank_name, r.month) for r in dropped] == [("Paytm Payments Bank", D(2020, 8, 1))]


def test_constraint_check_counts_planted_violations(spark, scratch):
    star.star_load(star_landing(spark), scratch)
    store = TableStore(spark, scratch, star.SCHEMAS)
    types = store.read("dim_payment_type")
    spark.createDataFrame(types.limit(1).collect(), types.schema).write.mode("append").parquet(store.path("dim_payment_type"))
    facts = star.SCHEMAS["fact_bank_performance"]
    spark.createDataFrame([(None, 999, 1, 1, 1.0, 1.0)], facts).write.mode("append").parquet(store.path("fact_bank_performance"))
    found = {(r.table_name, r.rule): r.violations for r in loads.constraint_check(store).collect() if r.violations}
    assert found == {("dim_payment_type", "unique:type_name"): 1, ("fact_bank_performance", "not_null:date_id"): 1,
                     ("fact_bank_performance", "fk:bank_id"): 1}


def test_bank_rejects_name_the_first_reason(spark):
    landing = star_landing(spark)
    extra = sheet(BOOK, [["Axis Bank", "soon", "1"], [None, None, None], BANK_HEADER, ["  ", "Apr-20", "1"]], 1,
                  "Bank-wise Remitter Beneficiary", start=100)
    landing = Landing.of(spark, sheet_rows=grid(spark, star_rows() + extra + extra), report_files=landing.report_files())
    rejects = star.star_bank_rejects(landing, star.star_monthly_extract(landing)).collect()
    assert sorted((r.row_idx, r.reason, r.month) for r in rejects) == [
        (4, "unknown_month", D(2020, 8, 1)), (5, "no_bank", D(2020, 4, 1)), (100, "no_month", None),
        (102, "no_month", None), (103, "no_bank", D(2020, 4, 1))]


def test_more_rows_are_compared_in_more_tasks_not_in_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "PART_ROWS", 5)
    rows = sheet("landing/star/a/upi_product_statistics_2026_06.xlsx", [[f"Bank {i}"] for i in range(500)])
    found = dedupe.distinct_rows(grid(spark, rows + rows[:300]), ["path", "sheet_idx", "row_idx"])
    assert sorted(tuple(r) for r in found.collect()) == sorted(rows)
    sizes = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 80 and max(r["count"] for r in sizes) < 30
