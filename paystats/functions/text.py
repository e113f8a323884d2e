"""Text clean-up shared by the parsers: edge white space, lower-casing and keyword tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_key(c: Column) -> Column:
    """Trimmed, lower-cased text: the form keyword rules are tested on."""
    return F.lower(strip_edges(c))


def squash_spaces(c: Column) -> Column:
    """Lower-case, turn each run of white space into one space and trim the edges."""
    return F.lower(strip_edges(F.regexp_replace(c, r"\s+", " ")))


def has_any(c: Column, words) -> Column:
    """True when ``c`` contains any of ``words`` as a substring."""
    return reduce(lambda a, b: a | b, [c.contains(w) for w in words])


def has_all(c: Column, words) -> Column:
    """True when ``c`` contains every one of ``words`` as a substring."""
    return reduce(lambda a, b: a & b, [c.contains(w) for w in words])


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def joined_lower(cells: Column) -> Column:
    """A row's non-null cells joined by spaces and lower-cased, for header keyword tests."""
    return F.lower(F.array_join(cells, " "))
