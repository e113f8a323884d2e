import datetime as dt
import io
import os
import re
import zipfile

from pyspark.sql import functions as F

from paystats.plans import portal, reports
from paystats.sources.csv_lines import csv_scan
from paystats.sources.pages import RECORD_PATTERN, page_table_gate, text_records
from paystats.sources.workbook import grid_rows, scan_errors, workbook_scan

D = dt.date


def test_text_records(spark):
    text = ("Volumes rose. Sep-24  611  15,042.30  21,08,377.45 and Oct–2024 620 16,000 2,00,000.5 "
            "then Nov-202 1 2 3, Dec-24 1 2 3 and sep-24 1 2 3.")
    pages = spark.createDataFrame([("a.pdf", 1, text)], "path string, page int, text string")
    out = text_records(pages).orderBy("seq").collect()
    assert [(r.seq, r.month, r.banks_live, r.volume_mn, r.value_cr) for r in out] == [
        (1, D(2024, 9, 1), 611, 15042.3, 2108377.45), (2, D(2024, 10, 1), 620, 16000.0, 200000.5),
        (3, D(2024, 12, 1), 1, 2.0, 3.0)]


def test_text_records_match_python_regex_on_data(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "page_text.parquet"))
    got = sorted((r.path, r.page, r.seq) for r in text_records(pages).collect())
    expected = []
    pattern = re.compile(RECORD_PATTERN)
    for r in pages.collect():
        kept = [m for m in pattern.finditer(r.text) if len(m.group(2)) != 3]
        expected += [(r.path, r.page, i + 1) for i in range(len(kept))]
    assert got == sorted(expected)


def test_csv_scan_quotes(spark):
    # Made-up CSV lines for the test.
    lines = spark.createDataFrame([
        ("f.csv", 1, 'Month,Value (Cr),Volume (Mn),Banks Live'),
        ("f.csv", 2, 'Apr-23,"14,07,676.12",8886.17, 703'),
        ("f.csv", 3, '"May ""23""",,"1,2",'),
    ], "path string, line_no long, line string")
    out = {r.line_no: r for r in csv_scan(lines).collect()}
    assert out[2].header == ["Month", "Value (Cr)", "Volume (Mn)", "Banks Live"]
    assert out[2].fields == ["Apr-23", "14,07,676.12", "8886.17", " 703"]
    assert out[3].fields == ['May "23"', "", "1,2", ""]


def test_normalise_and_fallback(spark):
    good = [f"{m}-{y},{100 + i},\"1,{i:03d}.5\",₹ {i}" for i, (m, y) in
            enumerate((m, y) for y in (2022, 2023) for m in range(1, 7))]
    rows = [("landing/portal/portal/r/1/a.csv", 1, "Month,Banks Live,Volume (Mn),Value (Cr)")]
    rows += [("landing/portal/portal/r/1/a.csv", i + 2, f"{y}-{m}" + line[line.index(","):])
             for i, line in enumerate(good) for m, y in [line.split(",")[0].split("-")]]
    rows += [("landing/portal/mirror/r/2/b.csv", 1, "Date,Banks Live Count,Transactions Count (Mn),Amount (₹ Cr)"),
             ("landing/portal/mirror/r/2/b.csv", 2, "Apr-23,1,2,3"),
             ("landing/portal/mirror/r/2/b.csv", 3, "Source: provisional data, subject to revision,,,")]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    normal = portal.normalise_csv(lines)
    got = {r.line_no: r for r in normal.collect()}
    assert len(got) == 12 and got[2].month == D(2022, 1, 1) and got[2].volume_mn == 1000.5
    assert got[2].value_cr == 0.0 and got[3].banks_live == 101
    assert [r.path for r in portal.rejected_files(lines).collect()] == ["landing/portal/mirror/r/2/b.csv"]
    chosen = portal.source_fallback(normal).collect()
    assert {r.source for r in chosen} == {"portal"} and len(chosen) == 12
    assert portal.source_fallback(normal, min_rows=13).count() == 0


def test_page_table_gate_and_report_pages(spark):
    tables = spark.createDataFrame([
        ("r.pdf", 1, 0, 0, [None, None]), ("r.pdf", 1, 0, 1, ["Month", None, "Volume (Mn)", "Value (Cr)"]),
        ("r.pdf", 1, 0, 2, ["Sep-22", "384", "1,398.91", "3,09,006.85"]),
        ("r.pdf", 1, 1, 0, ["Particulars", "Q1"]), ("r.pdf", 1, 1, 1, ["x", "y"]),
        ("r.pdf", 1, 2, 0, ["Month", "Banks Live", "Volume"]),
        ("r.pdf", 3, 0, 0, ["Month", "No. of Banks Live", "Volume (Mn)", "Value (Cr)"]),
        ("r.pdf", 3, 0, 1, ["October 2022", "390", "1,400", "3,10,000"]),
    ], "path string, page int, table_idx int, row_idx int, cells array<string>")
    gate = {(r.page, r.table_idx): r for r in page_table_gate(tables).collect()}
    assert gate[(1, 0)].accepted and gate[(1, 0)].mapped == ["month", None, "volume_mn", "value_cr"]
    assert not gate[(1, 1)].accepted and not gate[(1, 2)].accepted
    pages = spark.createDataFrame([
        ("r.pdf", 1, "Sep-22 1 2 3"), ("r.pdf", 2, "Aug-22  381  1,363.95  3,18,453.88 Sep-22 9 9 9"),
        ("r.pdf", 3, "nothing")], "path string, page int, text string")
    out = {r.month: r for r in reports.report_pages(pages, tables).collect()}
    assert out[D(2022, 9, 1)].volume_mn == 1398.91 and out[D(2022, 9, 1)].banks_live is None
    assert out[D(2022, 8, 1)].banks_live == 381
    assert out[D(2022, 10, 1)].volume_mn == 1400.0


def _xlsx(sheets, date_style=False):
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets>' + "".join(
                       f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships">' + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>'
                                                    for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>Month</t></si><si><r><t>Vol</t></r>'
                   '<r><t>ume</t></r></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{ns}"><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, (_, xml) in enumerate(sheets):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{ns}"><sheetData>{xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_decoder(spark, scratch):
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
            '<row r="4"><c r="A4" s="1"><v>45017</v></c><c r="B4"><v>12.5</v></c>'
            '<c r="C4" t="inlineStr"><is><t>1,234</t></is></c><c r="D4"/></row>')
    os.makedirs(os.path.join(scratch, "landing/monthly"), exist_ok=True)
    with open(os.path.join(scratch, "landing/monthly/a.xlsx"), "wb") as fh:
        fh.write(_xlsx([("Notes", '<row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row>'),
                        ("Statistics", rows)]))
    with open(os.path.join(scratch, "landing/monthly/broken.xlsx"), "wb") as fh:
        # Made-up damaged file for the test.
        fh.write(b"not a zip at all")
    scan = workbook_scan(spark, scratch, relative_to=scratch)
    got = sorted((r.path, r.sheet_idx, r.sheet, r.row_idx, r.cells) for r in grid_rows(scan).collect())
    assert got == [("landing/monthly/a.xlsx", 0, "Notes", 0, ["note"]),
                   ("landing/monthly/a.xlsx", 1, "Statistics", 0, ["Month", None, "Volume"]),
                   ("landing/monthly/a.xlsx", 1, "Statistics", 3, ["2023-04-01", "12.5", "1,234", None])]
    errors = scan_errors(scan).collect()
    assert [e.path for e in errors] == ["landing/monthly/broken.xlsx"] and "BadZipFile" in errors[0].error


def test_the_largest_workbooks_are_read_in_different_tasks(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    for i in range(4 * cores):  # made-up workbooks; those of the first four numbers are the largest
        rows = "".join(f'<row><c><v>{k}</v></c></row>' for k in range(2_000 if i < 4 else 1))
        with open(os.path.join(scratch, f"{i}.xlsx"), "wb") as fh:
            fh.write(_xlsx([("Statistics", rows)]))
    scan = workbook_scan(spark, scratch, relative_to=scratch).withColumn("task", F.spark_partition_id())
    found = scan.groupBy("path", "task").agg(F.count("*").alias("n")).collect()
    assert len(found) == 4 * cores and sum(r.n for r in found) == 4 * 2_000 + 4 * cores - 4
    assert len({r.task for r in found if r.n > 1}) == min(4, cores)
