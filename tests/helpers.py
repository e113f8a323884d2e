"""Builders for small landing tables written by hand in tests."""

import datetime as dt

GRID = "path string, sheet_idx int, sheet string, row_idx bigint, cells array<string>"
FILES = "path string, modified_at timestamp, length_bytes bigint, decode_error string"


def grid(spark, rows):
    return spark.createDataFrame(rows, GRID)


def files(spark, paths, errors=None, start=dt.datetime(2024, 1, 1)):
    errors = errors or {}
    return spark.createDataFrame(
        [(p, start + dt.timedelta(days=i), 100, errors.get(p)) for i, p in enumerate(paths)], FILES)


def sheet(path, rows, sheet_idx=0, name="Sheet1", start=0):
    return [(path, sheet_idx, name, start + i, cells) for i, cells in enumerate(rows)]
