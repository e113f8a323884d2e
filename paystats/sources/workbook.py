"""Decode ``.xlsx`` workbooks into grid rows on the executors.

Spark has no spreadsheet source, so workbook bytes come in through the ``binaryFile`` source and
``mapInArrow`` opens each one with ``zipfile`` and the standard XML parser: shared and inline
strings, numbers, booleans, sparse and empty cells, and dates, which count as the text they show. A
file that cannot be read gives one row with its ``error`` and NULL grid fields, so one bad file
never stops the scan. A workbook is bounded by the format's own limits, so one file per task
row is safe; the scan's parallelism comes from the number of files, which are dealt out evenly.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystats.functions.months import MONTH_NAMES
from paystats.operators.joins import join_counted
from paystats.operators.stored import stored_once
from paystats.session import ship_package
from paystats.sources.landing import Landing

GRID_SCHEMA = "path string, sheet_idx int, sheet string, row_idx bigint, cells array<string>, error string"

# Rows of a workbook are handed on in chunks of this many, however long its sheets are.
CHUNK_ROWS = 10_000

# A task takes about so many workbooks: starting a task for each would take longer than reading it.
TASK_FILES = 8

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_SHEET_DATA, _ROW, _CELL, _VALUE = (_MAIN + tag for tag in ("sheetData", "row", "c", "v"))
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show dates, by their ids. The short date (14) looks different in every
# country, so it counts as ISO text.
_DATE_FORMATS = {14: "yyyy-mm-dd", 15: "d-mmm-yy", 16: "d-mmm", 17: "mmm-yy", 22: "m/d/yyyy h:mm"}
_EXCEL_EPOCH = _dt.datetime(1899, 12, 30)


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``C7``."""
    return _lettered_column(ref.rstrip("0123456789"))


@lru_cache
def _lettered_column(letters: str) -> int:
    if not re.fullmatch("[A-Z]+", letters):
        raise ValueError(f"no column: {letters}")
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _date_styles(z: zipfile.ZipFile) -> dict[int, str]:
    """The number format of every cell style that shows a date, by the style's index."""
    if "xl/styles.xml" not in z.namelist():
        return {}
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    codes = dict(_DATE_FORMATS)
    for f in root.iterfind(f"{_MAIN}numFmts/{_MAIN}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\', "", f.get("formatCode", "").lower()).split(";")[0]
        codes[int(f.get("numFmtId"))] = code if re.search("[dy]", code) else ""
    styles = root.iterfind(f"{_MAIN}cellXfs/{_MAIN}xf")
    return {i: code for i, xf in enumerate(styles) if (code := codes.get(int(xf.get("numFmtId", "0"))))}


def shown_date(serial: str, code: str) -> str:
    """A date cell as the workbook shows it, such as ``Apr-23`` for ``mmm-yy``; ISO text if it shows a time."""
    moment = _EXCEL_EPOCH + _dt.timedelta(days=float(serial))
    if re.search("[hs]", code):
        return moment.isoformat(sep=" ")
    month = MONTH_NAMES[moment.month - 1].title()
    parts = {"yyyy": f"{moment.year:04}", "yy": f"{moment.year % 100:02}", "mmmm": month, "mmm": month[:3], "mm": f"{moment.month:02}",
             "m": str(moment.month), "dd": f"{moment.day:02}", "d": str(moment.day)}
    return re.sub("yyyy|yy|mmmm|mmm|mm|m|dd|d", lambda part: parts[part[0]], code)


def shown_number(value: str) -> str:
    """A stored number in plain decimals: ``8.9999999999999997E-2`` is 0.09."""
    shown = repr(float(value))
    if "e" in shown or "n" in shown:  # an exponent, inf or nan
        return format(Decimal(shown).normalize(), "f")
    return shown.removesuffix(".0")


def decode_workbook(path: str, content: bytes) -> Iterator[tuple]:
    """Grid rows ``(path, sheet_idx, sheet, row_idx, cells, None)`` of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
                      .iter(f"{_MAIN}si")]
        rels = {r.get("Id"): r.get("Target") for r in
                ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG}Relationship")}
        dates = _date_styles(z)
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for sheet_idx, sheet in enumerate(book.iter(f"{_MAIN}sheet")):
            target = rels[sheet.get(f"{_REL}id")]
            member = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            row_idx = -1
            with z.open(member) as fh:
                grid = None
                for event, row in ElementTree.iterparse(fh, ("start", "end")):
                    tag = row.tag
                    if tag != _ROW or event == "start":
                        if tag == _SHEET_DATA:
                            grid = row
                        continue
                    row_idx = int(row.get("r")) - 1 if row.get("r") else row_idx + 1
                    cells: list[str | None] = []
                    for c in row.iter(_CELL):
                        ref = c.get("r")
                        col = column_index(ref) if ref else len(cells)
                        while len(cells) <= col:
                            cells.append(None)
                        kind, v = c.get("t", "n"), c.find(_VALUE)
                        if kind == "inlineStr":
                            is_node = c.find(f"{_MAIN}is")
                            value = _text(is_node) if is_node is not None else None
                        elif v is None or v.text is None:
                            value = None
                        elif kind == "s":
                            value = shared[int(v.text)]
                        elif kind == "b":
                            value = "TRUE" if v.text == "1" else "FALSE"
                        elif kind == "n":
                            style = c.get("s")
                            code = dates.get(int(style or 0)) if dates else None
                            value = shown_date(v.text, code) if code else shown_number(v.text)
                        else:
                            value = v.text
                        cells[col] = value
                    yield (path, sheet_idx, sheet.get("name"), row_idx, cells, None)
                    grid.clear()  # else every row read so far stays in memory


def _with_error(path: str, content: bytes) -> Iterator[tuple]:
    """Grid rows of a workbook; if it can't be read to the end, one error row follows."""
    try:
        yield from decode_workbook(path, content)
    except Exception as exc:
        yield path, None, None, None, None, f"{type(exc).__name__}: {exc}"


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("sheet_idx", pa.int32()), ("sheet", pa.string()), ("row_idx", pa.int64()),
                        ("cells", pa.list_(pa.string())), ("error", pa.string())])
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = _with_error(path.as_py(), content.as_py())
            while chunk := list(islice(rows, CHUNK_ROWS)):
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*chunk), schema.types)], schema=schema)


def _relative(path: Column, folder: str) -> Column:
    """A scanned path without its scheme and the folder it was found in."""
    prefix = re.escape(re.sub("^file:/*", "/", folder).rstrip("/") + "/")
    return F.regexp_replace(F.regexp_replace(path, "^file:/*", "/"), "^" + prefix, "")


def workbook_tasks(spark: SparkSession, files: int) -> int:
    """How many tasks share ``files`` workbooks: every core has some, and no task has many."""
    return max(1, files // TASK_FILES, min(files, spark.sparkContext.defaultParallelism))


def workbook_scan(spark: SparkSession, folder: str, relative_to: str | None = None) -> DataFrame:
    """Grid rows of every ``.xlsx`` file below ``folder``, with an ``error`` column.

    ``relative_to`` strips that prefix from paths, so they match a manifest of relative paths.
    """
    ship_package(spark)
    found = _workbook_files(spark, folder)
    # Spark packs files into tasks by size, the largest together; decoding takes far longer than moving them
    files = found.select("path", "content").repartition(workbook_tasks(spark, found.select("path").count()))
    if relative_to is not None:
        files = files.withColumn("path", _relative(F.col("path"), relative_to))
    return files.mapInArrow(_decode_batches, GRID_SCHEMA)


def _workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(folder))


def landed_workbooks(spark: SparkSession, folder: str) -> Landing:
    """A folder of real workbooks as a landing: their rows, and a manifest with each file's error.

    Paths are relative to ``folder``. A file that can't be read to its end gives no rows at all. The
    files are decoded once, when this is called.
    """
    scan = stored_once(workbook_scan(spark, folder, relative_to=folder), "workbook_rows")
    errors = scan_errors(scan).groupBy("path").agg(F.min("error").alias("decode_error"))
    found = _workbook_files(spark, folder).select(
        _relative(F.col("path"), folder).alias("path"), F.col("modificationTime").alias("modified_at"), F.col("length").alias("length_bytes"))
    files = stored_once(found.join(errors, "path", "left"), "workbook_files")
    return Landing.of(spark, report_files=files, sheet_rows=join_counted(
        grid_rows(scan), files.where("decode_error IS NOT NULL").select("path"), "path", "left_anti"))


def grid_rows(scan: DataFrame) -> DataFrame:
    """The decoded rows of readable files, in the landing's ``sheet_rows`` shape."""
    return scan.where("error IS NULL").drop("error")


def scan_errors(scan: DataFrame) -> DataFrame:
    """One row per unreadable file with its error."""
    return scan.where("error IS NOT NULL").select("path", "error")
