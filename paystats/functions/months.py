"""Month texts in the many formats reports use, parsed with exact whole-text patterns.

Each format is a regular expression over the trimmed, lower-cased text, so month names match in
any case, ``M`` takes one or two digits and ``yy`` exactly two. Two-digit years follow a pivot:
by default 00-68 are 20yy and 69-99 are 19yy; ``century=2000`` reads every ``yy`` as 20yy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystats.functions.text import clean_key

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june",
               "july", "august", "september", "october", "november", "december"]
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# Format name -> (kind of the first part, separator, kind of the second part). Kinds: ``name``
# (full month name), ``abbr`` (three-letter abbreviation), ``M`` (1-2 digit month), ``yyyy``
# (4-digit year), ``yy`` (2-digit year).
FORMATS = {
    "MMMM-yyyy": ("name", "-", "yyyy"),
    "MMM-yyyy": ("abbr", "-", "yyyy"),
    "MMMM yyyy": ("name", " ", "yyyy"),
    "MMM yyyy": ("abbr", " ", "yyyy"),
    "MMMM-yy": ("name", "-", "yy"),
    "MMM-yy": ("abbr", "-", "yy"),
    "M/yyyy": ("M", "/", "yyyy"),
    "yyyy-M": ("yyyy", "-", "M"),
}

# The yearly workbooks' candidate formats, in voting order.
YEARLY_FORMATS = ["MMMM-yyyy", "MMM-yyyy", "MMMM yyyy", "MMM yyyy",
                  "MMMM-yy", "MMM-yy", "M/yyyy", "yyyy-M"]
# Formats tried on portal CSV files, in order; the first that fits a whole file is used.
CSV_FORMATS = ["MMM-yy", "MMMM yyyy", "yyyy-M", "M/yyyy", "MMM yyyy", "d-M-yyyy"]
# Product workbooks and PDF tables: the short form first, then the long one.
REPORT_FORMATS = ["MMM-yy", "MMMM yyyy"]

# One pattern splits every supported shape: two parts around ``-``, ``/`` or a space, and an
# optional third ``-`` part (day-month-year and ISO dates) with an optional ISO time.
_PARTS = (r"^([a-z]+|[0-9]+)([-/ ])([a-z]+|[0-9]+)(-([0-9]+))?"
          r"([ t][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$")


def _digit_len(x: Column) -> Column:
    """The length of a part that holds digits; parts of letters sort after all digits."""
    return F.when(x < "a", F.length(x)).otherwise(F.lit(0))


def _digits(x: Column) -> Column:
    """The number in a part. Other parts aren't cast at all, since each failed cast costs an exception."""
    return F.when((x != "") & (x < "a"), x.try_cast("int"))


def month_parts(text: Column, cleaned: bool = False) -> Column:
    """Split month text once into a struct of everything the formats test.

    Fields: ``sep``; ``a_name`` and ``a_abbr`` (month number when the first part is a full name or
    an abbreviation, else 0); ``a_len``, ``b_len``, ``c_len`` (digit counts of the parts, 0 when
    not all digits or absent); ``a_num``, ``b_num``, ``c_num``; ``has_time``. Compute it in its
    own column and pass that column to :func:`parse_parts`, so the pattern runs once per row and
    each format test is a handful of integer comparisons.
    """
    t = text if cleaned else clean_key(text)
    # What follows the last mark is a line end that the pattern's $ passes over
    marked = F.split(F.regexp_replace(t, _PARTS, "$1|$2|$3|$5|$6|"), "[|]")
    return F.when(t.rlike(_PARTS), let(marked, _named_parts))


def _named_parts(marked: Column) -> Column:
    a, sep, b, c, time = (F.get(marked, F.lit(i)) for i in range(5))
    return F.struct(
        sep.alias("sep"),
        F.array_position(F.array(*[F.lit(n) for n in MONTH_NAMES]), a).cast("int").alias("a_name"),
        F.array_position(F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS]), a).cast("int").alias("a_abbr"),
        _digit_len(a).alias("a_len"), _digit_len(b).alias("b_len"), _digit_len(c).alias("c_len"),
        _digits(a).alias("a_num"), _digits(b).alias("b_num"), _digits(c).alias("c_num"),
        (time != "").alias("has_time"))


def expand_year(two_digits: Column, century: int | None = None) -> Column:
    """Four-digit year from a two-digit number: fixed century, or the 69 pivot when None."""
    y = two_digits
    if century is not None:
        return y + F.lit(century)
    return F.when(y < 69, y + 2000).otherwise(y + 1900)


def _first_of_month(year: Column, month: Column) -> Column:
    ok = month.between(1, 12) & year.between(1, 9999)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def _valid_day(year: Column, month: Column, day: Column) -> Column:
    first = _first_of_month(year, month)
    return F.when(day.between(1, 31) & (day <= F.dayofmonth(F.last_day(first))), first)


def parse_parts(p: Column, fmt: str, century: int | None = None) -> Column:
    """First day of the month that the split text ``p`` names in ``fmt``; NULL when it does not fit.

    ``d-M-yyyy`` and ``iso`` carry a day, which must be a valid date; the result is still the
    first of the month.
    """
    sep, has_time = p["sep"], p["has_time"]
    a_len, b_len, c_len = p["a_len"], p["b_len"], p["c_len"]
    a_num, b_num, c_num = p["a_num"], p["b_num"], p["c_num"]
    if fmt == "d-M-yyyy":
        ok = ((sep == "-") & a_len.between(1, 2) & b_len.between(1, 2) & (c_len == 4) & ~has_time)
        return F.when(ok, _valid_day(c_num, b_num, a_num))
    if fmt == "iso":
        ok = (sep == "-") & (a_len == 4) & (b_len == 2) & (c_len == 2)
        return F.when(ok, _valid_day(a_num, b_num, c_num))
    first, want_sep, second = FORMATS[fmt]
    if first == "name":
        month, ok_a = p["a_name"], p["a_name"] > 0
    elif first == "abbr":
        month, ok_a = p["a_abbr"], p["a_abbr"] > 0
    elif first == "M":
        month, ok_a = a_num, a_len.between(1, 2)
    else:
        month, ok_a = b_num, b_len.between(1, 2)
    if first == "yyyy":
        year, ok_y = a_num, a_len == 4
    elif second == "yy":
        year, ok_y = expand_year(b_num, century), b_len == 2
    else:
        year, ok_y = b_num, b_len == 4
    ok = (sep == want_sep) & ok_a & ok_y & (c_len == 0) & ~has_time
    return F.when(ok, _first_of_month(year, month))


def parse_month(text: Column, fmt: str, century: int | None = None, cleaned: bool = False) -> Column:
    """Month that ``text`` names in format ``fmt`` (see :func:`parse_parts`)."""
    return parse_parts(month_parts(text, cleaned), fmt, century)


def first_matching_parts(p: Column, formats, century: int | None = None,
                         iso: bool = False) -> Column:
    """Per row, the month from the first format in ``formats`` that fits (then ISO if asked)."""
    options = [parse_parts(p, f, century) for f in formats] + ([parse_parts(p, "iso")] if iso else [])
    return F.coalesce(*options) if len(options) > 1 else options[0]


def let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once: a one-element array transform binds it to ``v``.

    The optimizer copies a filtered column's expression into every place that filters on it;
    binding keeps the copied expression small instead of repeating the text extraction and each
    pattern once per field.
    """
    return F.get(F.transform(F.array(value), body), 0)


def first_matching_month(text: Column, formats, century: int | None = None,
                         iso: bool = False) -> Column:
    """Per row, the month of the first format in ``formats`` that fits ``text`` (then ISO)."""
    return let(clean_key(text), lambda t: let(
        month_parts(t, cleaned=True), lambda p: first_matching_parts(p, formats, century, iso)))


def parts_by_choice(p: Column, formats, choice: Column, century: int | None = None,
                    iso_fallback: bool = True) -> Column:
    """Parse with the format at 1-based position ``choice``; position 0 means none was chosen,
    and then each row takes its first matching format (and ISO dates when ``iso_fallback``)."""
    chosen = F.when(choice == 1, parse_parts(p, formats[0], century))
    for i in range(1, len(formats)):
        chosen = chosen.when(choice == i + 1, parse_parts(p, formats[i], century))
    return chosen.otherwise(first_matching_parts(p, formats, century, iso=iso_fallback))


_TOKEN = r"_([a-z]{3}|[0-9]{2})_([0-9]{4})"


def filename_token(name: Column) -> Column:
    """First ``_<3 letters or 2 digits>_<4 digits>`` token of a lower-cased file name, as ``mmm_yyyy``."""
    low = F.lower(name)
    return F.when(low.rlike(_TOKEN),
                  F.concat_ws("_", F.regexp_extract(low, _TOKEN, 1), F.regexp_extract(low, _TOKEN, 2)))


def month_from_token(token: Column) -> Column:
    """Month named by a file-name token: an English abbreviation or 01 to 12, then the year."""
    head = F.split_part(token, F.lit("_"), F.lit(1))
    year = F.split_part(token, F.lit("_"), F.lit(2)).try_cast("int")
    by_name = F.array_position(F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS]), head).cast("int")
    by_number = F.when(head.rlike("^[0-9]{2}$"), head.try_cast("int"))
    month = F.when(by_name > 0, by_name).otherwise(by_number)
    return _first_of_month(year, month)
