import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from paystats.functions.numbers import exact_sum
from paystats.operators.dedupe import first_per_key
from paystats.operators.export import export_csv
from paystats.plans import dashboard, flat, loads
from paystats.sources.landing import Landing
from paystats.streaming import ingest

from helpers import GRID, files, grid, sheet

D = dt.date
MONTHLY_HEADER = ["Month", "No. of banks", "Volume (Mn)", "Value (Cr)"]
BANK_HEADER = ["Sr. No.", "Bank Name", "Volume (Mn)", "Approved %", "BD%", "TD%", "Reversal Count (Mn)",
               "Reversal Success Rate %"]
YEAR_A = "landing/monthly/r0/upi_statistics_fy2020_21.xlsx"
YEAR_B = "landing/monthly/r1/upi_statistics_fy2021_22.xlsx"
BANK_FILES = [f"landing/bank/r0/{i:04d}/upi_member_performance_{m}_2026.xlsx"
              for i, m in enumerate(["apr", "may", "may", "jun"])]


def bank_sheet(path, body):
    return sheet(path, [["UPI Ecosystem Statistics"], BANK_HEADER] + body, 0, "Bank-wise Performance")


def flat_rows():
    rows = sheet(YEAR_A, [MONTHLY_HEADER, ["Apr-20", "150", "1000", "2000"], ["Mar-21", "200", "2731.68", "5000"]])
    # The later workbook restates March and adds April.
    rows += sheet(YEAR_B, [MONTHLY_HEADER, ["Mar-21", "200", "2800", "5000"], ["Apr-21", "210", "2900", "5100"]])
    rows += bank_sheet(BANK_FILES[0], [["1", "State Bank of India", "100", "96%", "1%", "2%", "1", "97%"]])
    rows += bank_sheet(BANK_FILES[1], [["1", "State Bank of India", "110", "96%", "1%", "2%", "1", "97%"],
                                       ["2", "HDFC Bank", "50", "95%", "1%", "2%", "1", "97%"]])
    # A second May file restates SBI; the insert-only loads keep the first landed figure.
    rows += bank_sheet(BANK_FILES[2], [["1", "State Bank of India", "111", "96%", "1%", "2%", "1", "97%"]])
    rows += bank_sheet(BANK_FILES[3], [["1", "State Bank of India", "120", "96%", "1%", "2%", "1", "97%"],
                                       ["2", "hdfc bank", "55", "95%", "1%", "2%", "1", "97%"]])
    return rows


def flat_landing(spark):
    return Landing.of(spark, sheet_rows=grid(spark, flat_rows()),
                      report_files=files(spark, [YEAR_A, YEAR_B] + BANK_FILES))


def test_flat_load_is_repeatable(spark, scratch):
    land = flat_landing(spark)
    first = loads.flat_load(land, scratch).collect()
    second = loads.flat_load(land, scratch).collect()
    assert first == second
    v = first[0]
    assert (v.monthly_rows, v.first_month, v.last_month, v.fiscal_years) == (3, D(2020, 4, 1), D(2021, 4, 1), 2)
    assert (v.bank_rows, v.latest_month_banks) == (5, 2)


def test_incremental_load_resumes_to_the_same_table(spark, scratch):
    land = flat_landing(spark)
    whole = os.path.join(scratch, "whole")
    stopped = os.path.join(scratch, "stopped")
    expected = sorted(loads.incremental_bank_load(land, whole).collect())
    partial = loads.incremental_bank_load(land, stopped, max_files=2).collect()
    assert {r.report_month for r in partial} == {D(2026, 4, 1), D(2026, 5, 1)}
    resumed = sorted(loads.incremental_bank_load(land, stopped).collect())
    assert resumed == expected
    sbi_may = [r for r in expected if r.report_month == D(2026, 5, 1) and r.bank_name == "State Bank of India"]
    assert [(r.volume_mn, r.loaded_from) for r in sbi_may] == [(110.0, BANK_FILES[1])]
    # A re-run after the end inserts nothing.
    again = sorted(loads.incremental_bank_load(land, stopped).collect())
    assert again == expected
    ignored = loads.ignored_restatements(land, spark.createDataFrame(expected)).collect()
    assert [(r.bank_name, r.volume_mn, r.later_rows, r.max_abs_diff) for r in ignored] == [
        ("State Bank of India", 110.0, 1, 1.0)]


def test_a_stopped_load_keeps_its_finished_commits(spark, scratch, monkeypatch):
    land, stopped = flat_landing(spark), os.path.join(scratch, "stopped")
    expected = sorted(loads.incremental_bank_load(land, os.path.join(scratch, "whole")).collect())
    extract, calls = loads.landed_bank_rows, []

    def stop_at_third(landing):
        calls.append(landing)
        if len(calls) == 3:
            raise InterruptedError("stopped for the test")
        return extract(landing)

    monkeypatch.setattr(loads, "landed_bank_rows", stop_at_third)
    with pytest.raises(InterruptedError):
        loads.incremental_bank_load(land, stopped, commit_files=1)
    assert {r.path for r in loads.applied_bank_files(spark, stopped).collect()} == set(BANK_FILES[:2])
    assert sorted(loads.incremental_bank_load(land, stopped, commit_files=1).collect()) == expected
    assert [r.path for c in calls[3:] for r in c.report_files().collect()] == list(BANK_FILES[2:])


def test_restatement_audit_measures_spread(spark):
    rows = flat.monthly_rows(flat_landing(spark))
    out = {r.month: r for r in loads.restatement_audit(rows).collect()}
    march = out[D(2021, 3, 1)]
    assert (march.files, march.versions, march.min_volume_mn, march.max_volume_mn) == (2, 2, 2731.68, 2800.0)
    assert out[D(2020, 4, 1)].versions == 1


def write_part(spark, root, name, rows):
    spark.createDataFrame(rows, GRID).coalesce(1).write.mode("append").parquet(os.path.join(root, name))


def test_streaming_monthly_ingest_survives_a_restart(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    store, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")
    report_files = files(spark, [YEAR_A, YEAR_B])
    a = sheet(YEAR_A, [MONTHLY_HEADER, ["Apr-20", "150", "1000", "2000"], ["Mar-21", "200", "2731.68", "5000"]])
    write_part(spark, landing_dir, "sheet_rows.parquet", a)
    ingest.run_to_end(ingest.start_monthly_ingest(
        ingest.landing_stream(spark, landing_dir, "sheet_rows"), store, checkpoint))
    b = sheet(YEAR_B, [MONTHLY_HEADER, ["Mar-21", "200", "2800", "5000"], ["Apr-21", "210", "2900", "5100"]])
    write_part(spark, landing_dir, "sheet_rows.parquet", b)
    # A new query on the same checkpoint reads only the file that landed since.
    ingest.run_to_end(ingest.start_monthly_ingest(
        ingest.landing_stream(spark, landing_dir, "sheet_rows"), store, checkpoint))
    out = {r.month: (r.volume_mn, r.loaded_from)
           for r in ingest.ingested_months(spark, store, report_files).collect()}
    assert out == {D(2020, 4, 1): (1000.0, YEAR_A), D(2021, 3, 1): (2731.68, YEAR_A),
                   D(2021, 4, 1): (2900.0, YEAR_B)}


def test_csv_export_round_trips_the_stored_tables(spark, scratch):
    store, out = os.path.join(scratch, "store"), os.path.join(scratch, "csv")
    report = {r.object: r for r in loads.csv_export(flat_landing(spark), store, out).collect()}
    assert set(report) == {"upi_monthly", "upi_bank_performance", "v_fy_summary", "v_growth_momentum",
                           "v_bank_market_share"}
    assert all(r.status == "ok" for r in report.values())
    assert report["upi_monthly"].rows == 3 and report["upi_bank_performance"].rows == 5
    stored = spark.read.parquet(os.path.join(store, "upi_monthly"))
    back = spark.read.schema(stored.schema).option("header", True).csv(os.path.join(out, "upi_monthly"))
    assert sorted(back.collect()) == sorted(stored.collect())


def test_files_that_land_later_are_loaded_once(spark, scratch):
    """A second landing in the same session: new files add their rows, rejected ones are listed."""
    landing_dir, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    bad = "landing/bank/r1/0009/upi_member_performance_xyz_2026.xlsx"

    def land(paths, rows, start):
        write_part(spark, landing_dir, "sheet_rows.parquet", rows)
        files(spark, paths, start=start).write.mode("append").parquet(os.path.join(landing_dir, "report_files.parquet"))
        return Landing(spark, landing_dir)

    sbi = ["1", "State Bank of India", "100", "96%", "1%", "2%", "1", "97%"]
    first = land(BANK_FILES[:1], bank_sheet(BANK_FILES[0], [sbi]), dt.datetime(2026, 5, 1))
    assert loads.incremental_bank_load(first, store).count() == 1
    assert flat.bank_table(first).count() == 1
    second = land([BANK_FILES[1], bad], bank_sheet(BANK_FILES[1], [sbi]) + bank_sheet(bad, [sbi]), dt.datetime(2026, 6, 1))
    assert {r.report_month for r in flat.bank_table(second).collect()} == {D(2026, 4, 1), D(2026, 5, 1)}
    # Rows written by a load that stopped before its commit are never seen.
    stray = spark.read.parquet(os.path.join(store, "bank_rows")).withColumn("commit_id", F.lit("stopped"))
    spark.createDataFrame(stray.collect(), stray.schema).write.mode("append").parquet(os.path.join(store, "bank_rows"))
    for _ in range(2):
        assert {r.loaded_from for r in loads.incremental_bank_load(second, store).collect()} == set(BANK_FILES[:2])
    applied = {r.path: (r.status, r.reason, r.new_rows, r.known_rows) for r in loads.applied_bank_files(spark, store).collect()}
    assert applied == {BANK_FILES[0]: ("applied", None, 1, 0), BANK_FILES[1]: ("applied", None, 1, 0), bad: ("rejected", "bad_month_token", 0, 0)}


def test_applied_files_say_what_was_stored_already(spark, scratch):
    loads.incremental_bank_load(flat_landing(spark), scratch, max_files=2)
    rows = loads.incremental_bank_load(flat_landing(spark), scratch).count()
    applied = {r.path: (r.new_rows, r.known_rows) for r in loads.applied_bank_files(spark, scratch).collect()}
    assert applied == dict(zip(BANK_FILES, [(1, 0), (2, 0), (0, 1), (2, 0)])) and sum(n for n, _ in applied.values()) == rows


def test_history_keeps_every_row(spark, scratch):
    for times in (1, 2):
        added = {r.path: r.rows_added for r in loads.append_bank_history(flat_landing(spark), scratch).collect()}
        assert added == dict(zip(BANK_FILES, [1, 2, 1, 2]))
        assert spark.read.parquet(os.path.join(scratch, "bank_history")).count() == 6 * times


def test_sums_lose_no_value(spark):
    values = spark.createDataFrame([(1, 1e23), (1, 1.0), (2, 1e-9), (2, 2.0), (3, 0.1), (3, 0.2), (3, None)], "k int, v double")
    assert {r.k: r.s for r in values.groupBy("k").agg(exact_sum(F.col("v")).alias("s")).collect()} == {
        1: 1e23, 2: 2.000000001, 3: 0.3}


def test_exports_quote_names_and_go_on_after_a_failure(spark, scratch):
    name = 'The "First", Bank'
    report = export_csv(spark, [("broken", lambda: spark.range(1).select("no_such_column")),
                                ("banks", lambda: spark.createDataFrame([(name, 1)], "bank string, n int").coalesce(1))], scratch)
    broken, banks = report.collect()
    assert (broken.object, broken.rows, broken.status) == ("broken", None, "failed") and "no_such_column" in broken.error
    assert (banks.object, banks.rows, banks.status, banks.error) == ("banks", 1, "ok", None)
    part = glob.glob(os.path.join(scratch, "banks", "*.csv"))[0]
    with open(part, newline="") as f:
        assert list(csv.reader(f)) == [["bank", "n"], [name, "1"]]


def test_figure_history_keeps_each_revision(spark):
    bank = "State Bank of India"
    stamp = [dt.datetime(2026, 1, day) for day in range(1, 7)]
    figures = [  # landing day, path, volume, approval
        (1, "a", 10.0, None),
        (2, "b", None, 96.0),   # adds a figure
        (3, "c", 10.0, None),   # says nothing new
        (4, "d", 11.0, 96.0),   # a restatement
        (5, "e", 10.0, 96.0),   # and its withdrawal
        (5, "f", None, None)]
    rows = [(path, month, bank, v, a, None, None, None, None, stamp[day])
            for month in (D(2025, 12, 1), None) for day, path, v, a in figures]
    schema = "path string, report_month date, bank_name string, " + ", ".join(
        f"{m} double" for m in flat.BANK_MEASURES) + ", modified_at timestamp"
    history = loads.bank_figure_history(spark.createDataFrame(rows, schema)).collect()
    for month in (D(2025, 12, 1), None):
        got = sorted((r.version, r.volume_mn, r.approved_pct, r.loaded_from, r.valid_from, r.valid_to)
                     for r in history if r.report_month == month)
        assert got == [(1, 10.0, None, "a", stamp[1], stamp[2]), (2, 10.0, 96.0, "b", stamp[2], stamp[4]),
                       (3, 11.0, 96.0, "d", stamp[4], stamp[5]), (4, 10.0, 96.0, "e", stamp[5], None)]


def test_dashboard_export_says_why_an_object_failed(spark, scratch):
    out = os.path.join(scratch, "csv")
    landing = flat_landing(spark)  # without a rollout table
    report = {r.object: r for r in dashboard.dashboard_export(landing, os.path.join(scratch, "store"), out).collect()}
    assert [r.page for r in report.values()] == [1, 1, 1, 2, 2, 2, 3, 3, 4]
    failed = report.pop("go_live_timeline")
    assert failed.status == "failed" and failed.rows is None and "rollout" in failed.error
    assert {r.status for r in report.values()} == {"ok"} and report["growth_momentum"].rows == 3
    lines = [row for part in sorted(glob.glob(os.path.join(out, "growth_momentum", "*.csv")))
             for row in csv.DictReader(open(part, newline=""))]
    assert [row["month"] for row in lines] == ["2020-04-01", "2021-03-01", "2021-04-01"]
    # Existing folders are never replaced
    again = dashboard.dashboard_export(landing, os.path.join(scratch, "store"), out).collect()
    assert {r.status for r in again} == {"failed"}


def test_rows_with_rare_keys_are_dealt_out_before_they_are_sorted(spark):
    rows = spark.createDataFrame([("a", 2, 1.0), ("a", 1, 3.0), ("a", 1, 2.0), (None, 5, None), (None, 4, 7.0)], "k string, at int, v double")
    found = first_per_key(rows, ["k"], ["at"], ["v"], rare=True)
    assert {tuple(r) for r in found.collect()} == {("a", 1, 2.0), (None, 4, 7.0)}
    assert {tuple(r) for r in first_per_key(rows, ["k"], ["at"], ["v"]).collect()} == {("a", 1, 2.0), (None, 4, 7.0)}


def test_landed_bank_rows_are_not_sorted_where_they_are_read(spark):
    plan = loads.landed_bank_rows(flat_landing(spark))._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("partial_min")
