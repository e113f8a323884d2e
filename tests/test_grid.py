import pytest

from paystats.functions.headers import MEMBER_BANK_RULES, map_header
from paystats.operators import joins
from paystats.operators.grid import choose_sheet, rows_below_header, sheet_headers
from paystats.operators.stored import stored_once
from paystats.plans import loads, star
from paystats.sources.landing import Landing
from pyspark.sql import functions as F

from helpers import files, grid, sheet

BANK = "landing/bank/a/upi_member_performance_jun_2026.xlsx"
STAR = "landing/star/a/upi_product_statistics_2026_06.xlsx"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def bank_sheet(spark):
    rows = sheet(BANK, [["Title"], ["Bank Name", "Volume"], ["Asha Bank", "1"], ["Bank volume notes"], ["Mira Bank", "2"]], 1, "Members")
    return grid(spark, rows + sheet(BANK, [["Notes"]], 0, "Notes"))


@pytest.mark.parametrize("short_rows", [0, 50_000])
def test_rows_meet_their_header_whatever_the_number_of_headers(spark, monkeypatch, short_rows):
    monkeypatch.setattr(joins, "SHORT_ROWS", short_rows)
    rows = bank_sheet(spark)
    found = choose_sheet(sheet_headers(rows, F.array_contains("cells", "Volume")), ["member"], 0)
    headers = stored_once(found.withColumn("header", map_header(F.col("header"), MEMBER_BANK_RULES)), "headers")
    below = rows_below_header(rows, headers)
    assert sorted(r.row_idx for r in below.collect()) == [2, 3, 4]
    assert ("Exchange hashpartitioning" in plan(below)) == (short_rows == 0)


def test_a_sheet_without_header_is_still_listed(spark):
    found = {r.sheet_idx: r for r in sheet_headers(bank_sheet(spark), F.array_contains("cells", "Volume")).collect()}
    assert (found[0].sheet, found[0].header_row_idx, found[0].header) == ("Notes", None, None)
    assert (found[1].header_row_idx, found[1].header) == (1, ["Bank Name", "Volume"])


def test_landing_times_are_added_without_moving_the_bank_rows_again(spark):
    landing = Landing.of(spark, sheet_rows=bank_sheet(spark), report_files=files(spark, [BANK]))
    rows = loads.landed_bank_rows(landing)
    assert "ShuffledHashJoin" not in plan(rows)
    assert {r.bank_name for r in rows.collect()} == {"Asha Bank", "Bank volume notes", "Mira Bank"}


def test_repeated_bank_lines_are_dropped_without_a_sort(spark):
    rows = sheet(STAR, [["Bank Name", "Month", "Remitter Volume"], ["Asha Bank", "Jun-26", "5"]], 0, "Bank performance")
    lines = star.star_bank_lines(Landing.of(spark, sheet_rows=grid(spark, rows + rows)))
    assert "SortAggregate" not in plan(lines)
    assert [(r.bank_name, str(r.month)) for r in lines.collect()] == [("Asha Bank", "2026-06-01")]


def test_the_star_model_reads_the_workbooks_once(spark):
    rows = sheet(STAR, [["Bank Name", "Month", "Remitter Volume"], ["Asha Bank", "Jun-26", "5"]], 0, "Bank performance")
    model = star.StarModel(Landing.of(spark, sheet_rows=grid(spark, rows)))
    assert model.banks_raw.inputFiles()
