"""Workbooks as spreadsheet programs write them: typed cells, rows without numbers and damaged files."""

import datetime as dt
import os
import zipfile

import pytest
from paystats.plans import loads
from paystats.sources.workbook import landed_workbooks, shown_date, shown_number

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def cell(value):
    """Text inline, dates as serials in style 1 (mmm-yy), numbers as they are stored."""
    if isinstance(value, dt.date):
        return f'<c s="1"><v>{(value - dt.date(1899, 12, 30)).days}</v></c>'
    return f'<c t="inlineStr"><is><t>{value}</t></is></c>' if isinstance(value, str) else f"<c><v>{value:.16E}</v></c>"


def write_workbook(path, name, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets><sheet name="{name}" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}"><Relationship Id="a" Target="worksheets/one.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="mmm\\-yy"/></numFmts>'
                                    '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        body = "".join("<row>" + "".join(map(cell, row)) + "</row>" for row in rows)
        z.writestr("xl/worksheets/one.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


def test_cells_count_as_the_text_they_show():
    assert [shown_number(v) for v in ("8.9999999999999997E-2", "12", "1.5E+3", "0", "100")] == ["0.09", "12", "1500", "0", "100"]
    serial = str((dt.date(2023, 4, 5) - dt.date(1899, 12, 30)).days)
    assert [shown_date(serial, code) for code in ("mmm-yy", "mmmm yyyy", "d-mmm-yy", "m/d/yyyy", "yyyy-mm-dd")] == [
        "Apr-23", "April 2023", "5-Apr-23", "4/5/2023", "2023-04-05"]


def test_a_folder_of_workbooks_refreshes_the_dashboard(spark, scratch):
    folder = os.path.join(scratch, "in")
    write_workbook(f"{folder}/landing/monthly/upi_fy2023.xlsx", "Sheet1", [
        ["Month", "No. of banks", "Volume", "Value"], [dt.date(2023, 4, 1), 414.0, 0.09, 14.07], [dt.date(2023, 5, 1), 445.0, 9415.2, 1489.1]])
    write_workbook(f"{folder}/landing/bank/upi_members_apr_2023.xlsx", "Member banks", [
        ["Bank Name", "Volume", "Approved %"], ["Canara Bank", 0.07, 95.5], ["Axis Bank", 12.5, 91.0]])
    # A made-up damaged download
    with open(f"{folder}/landing/bank/upi_members_may_2023.xlsx", "wb") as f:
        f.write(b"PK cut short")
    landed = landed_workbooks(spark, folder)
    assert {r.path: r.decode_error is None for r in landed.report_files().collect()} == {
        "landing/monthly/upi_fy2023.xlsx": True, "landing/bank/upi_members_apr_2023.xlsx": True, "landing/bank/upi_members_may_2023.xlsx": False}
    for _ in range(2):
        out = os.path.join(scratch, f"csv{_}")
        got = sorted(map(tuple, loads.dashboard_refresh(spark, folder, os.path.join(scratch, "store"), out).collect()))
        assert got == [(dt.date(2023, 4, 1), 414, 0.09, 14.07, 2, pytest.approx(12.57)), (dt.date(2023, 5, 1), 445, 9415.2, 1489.1, 0, None)]
        assert len(os.listdir(out)) == 5
    assert [(r.path, r.reason) for r in spark.read.parquet(os.path.join(scratch, "store", "load_rejects")).collect()] == [
        ("landing/bank/upi_members_may_2023.xlsx", "decode_error")]
