"""Downloaded CSV files landed as lines: split fields, honouring double quotes.

Files come with unknown, differing column names, so lines are split in the data instead of
through a reader with a fixed schema; every file's header travels with its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystats.operators.joins import join_summary

# A comma followed by an even number of double quotes up to the end of the line lies outside
# quotes, so it separates fields.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and turn doubled quotes inside into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """The fields of one CSV line, untrimmed; an empty field is an empty string."""
    return F.transform(F.split(line, FIELD_SEPARATOR, -1), unquote)


def csv_scan(lines: DataFrame) -> DataFrame:
    """One row per data line (line 2 on) with its file's header fields and its own fields.

    Columns: ``path, line_no, header, fields``. The header side has one row per file and
    meets the lines through a size-checked join.
    """
    split = lines.select("path", "line_no", split_fields(F.col("line")).alias("fields"))
    headers = split.where(F.col("line_no") == 1).select("path", F.col("fields").alias("header"))
    body = split.where(F.col("line_no") > 1)
    return join_summary(body, headers, "path", "left").select("path", "line_no", "header", "fields")
