"""Numeric text: digit grouping, unit signs and junk such as ``-``, ``NaN``, ``n.a.`` or ``1d``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# A readable number: an optional minus, digits, and an optional point followed by digits.
NUMERIC_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# Characters removed before reading a number, per kind of report.
PLAIN = r"[\s,]"            # commas (Western or Indian grouping) and white space
PERCENT = r"[\s,%]"         # the same plus percent signs
RUPEE = r"[\s,₹]"           # the same plus the rupee sign


def stripped_number_text(c: Column, drop: str = PLAIN) -> Column:
    return F.regexp_replace(c, drop, "")


def parse_number(c: Column, drop: str = PLAIN) -> Column:
    """Number in ``c`` as a double after removing ``drop`` characters; anything else is NULL.

    The guard keeps Spark's lenient cast from accepting ``1d``, ``NaN`` or ``Infinity``.
    """
    s = stripped_number_text(c, drop)
    return F.when(s.rlike(NUMERIC_PATTERN), s.try_cast("double"))


def is_bad_number(c: Column, drop: str = PLAIN) -> Column:
    """True for text that is present, not empty after clean-up, and still not a number."""
    s = stripped_number_text(c, drop)
    return c.isNotNull() & (s != "") & ~s.rlike(NUMERIC_PATTERN)


def truncate_int(c: Column) -> Column:
    """Whole part of a double, toward zero, as an int (NULL when out of range)."""
    return c.try_cast("int")


def truncate_long(c: Column) -> Column:
    """Whole part of a double, toward zero, as a bigint (NULL when out of range)."""
    return c.try_cast("long")


def exact_sum(c: Column, over: WindowSpec | None = None) -> Column:
    """Sum of a double column through decimals, so the result does not depend on partitioning.

    A group with a value that the decimal can't carry exactly (over 22 digits before the point, or
    more than 8 after it) is summed as doubles instead, so no value is lost.
    """
    exact = c.try_cast("decimal(30,8)")
    carried = F.bool_and(c.isNull() | F.coalesce(exact.cast("double") == c, F.lit(False)))
    sums = [carried, F.sum(exact), F.sum(c)]
    all_carried, by_decimal, by_double = sums if over is None else [s.over(over) for s in sums]
    return F.when(all_carried, by_decimal.cast("double")).otherwise(by_double)
