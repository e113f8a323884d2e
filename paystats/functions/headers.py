"""Header keyword rules: each rule set maps a trimmed, lower-cased header cell to a canonical column.

A rule set is an ordered list of ``(column, test)``; the first test that holds names the cell, and
cells no rule names stay NULL. When two cells map to the same column the leftmost one is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystats.functions.numbers import parse_number
from paystats.functions.text import clean_key, has_any

Rule = tuple[str, object]

# Yearly monthly-statistics workbooks.
YEARLY_MONTHLY_RULES: list[Rule] = [
    ("month", lambda h: h.contains("month")),
    ("banks_live", lambda h: h.contains("bank")),
    ("volume_mn", lambda h: h.contains("volume")),
    ("value_cr", lambda h: h.contains("value")),
]

# Member-bank performance workbooks.
MEMBER_BANK_RULES: list[Rule] = [
    ("bank_name", lambda h: (h.contains("bank") & has_any(h, ["name", "upi"])) | (h == "bank")),
    ("volume_mn", lambda h: h.contains("volume")),
    ("approved_pct", lambda h: h.contains("approved")),
    ("bd_pct", lambda h: has_any(h, ["bd", "business decline"])),
    ("td_pct", lambda h: has_any(h, ["td", "technical decline"])),
    ("reversal_count_mn", lambda h: h.contains("reversal") & h.contains("count")),
    ("reversal_success_pct", lambda h: h.contains("reversal") & h.contains("success")),
]

# Product-statistics workbooks, monthly sheet. Split columns are tested first.
PRODUCT_MONTHLY_RULES: list[Rule] = [
    ("p2p_vol_mn", lambda h: h.contains("p2p") & h.contains("volume")),
    ("p2p_val_cr", lambda h: h.contains("p2p") & h.contains("value")),
    ("p2m_vol_mn", lambda h: h.contains("p2m") & h.contains("volume")),
    ("p2m_val_cr", lambda h: h.contains("p2m") & h.contains("value")),
    ("month", lambda h: h.contains("month")),
    ("banks_live", lambda h: h.contains("bank") & h.contains("live")),
    ("volume_mn", lambda h: h.contains("volume") | (h.contains("transaction") & ~h.contains("value"))),
    ("value_cr", lambda h: has_any(h, ["value", "amount"])),
]

# Product-statistics workbooks, bank sheet.
PRODUCT_BANK_RULES: list[Rule] = [
    ("bank_name", lambda h: (h.contains("bank") & h.contains("name")) | (h == "bank")),
    ("month", lambda h: h.contains("month")),
    ("remitter_vol_mn", lambda h: h.contains("remitter") & h.contains("vol")),
    ("remitter_val_cr", lambda h: h.contains("remitter") & h.contains("val")),
    ("beneficiary_vol_mn", lambda h: h.contains("beneficiary") & h.contains("vol")),
    ("ben_val_cr", lambda h: h.contains("beneficiary") & h.contains("val")),
]

# Ruled tables found on PDF pages.
PAGE_TABLE_RULES: list[Rule] = [
    ("month", lambda h: h.contains("month")),
    ("banks_live", lambda h: h.contains("bank") & h.contains("live")),
    ("volume_mn", lambda h: has_any(h, ["volume", "no. of"])),
    ("value_cr", lambda h: has_any(h, ["value", "amount"])),
]

# Portal CSV downloads.
CSV_RULES: list[Rule] = [
    ("month", lambda h: has_any(h, ["month", "date"])),
    ("banks_live", lambda h: h.contains("bank") & has_any(h, ["live", "count", "number"])),
    ("volume_mn", lambda h: has_any(h, ["volume", "no.", "count"])
     & ~h.contains("value") & ~h.contains("bank")),
    ("value_cr", lambda h: has_any(h, ["value", "amount", "crore"])),
]


def map_cell(h: Column, rules: list[Rule]) -> Column:
    """Canonical name for one cleaned header cell, NULL when no rule matches."""
    expr = None
    for name, test in rules:
        expr = F.when(test(h), name) if expr is None else expr.when(test(h), name)
    return expr


def map_header(cells: Column, rules: list[Rule], cleaned: bool = False) -> Column:
    """Canonical name per header cell, in cell order (NULL for unmapped or NULL cells)."""
    return F.transform(cells, lambda c: map_cell(c if cleaned else clean_key(c), rules))


def pick(cells: Column, mapped: Column, name: str) -> Column:
    """The cell under the leftmost header mapped to ``name``; NULL when no header maps to it."""
    pos = F.array_position(mapped, F.lit(name)).cast("int")
    return F.when(pos > 0, F.get(cells, pos - 1))


def pick_numbers(cells: Column, mapped: Column, names: list[str], drop: str) -> Column:
    """The numbers under the headers mapped to ``names``, as an array in their order.

    One expression reads them all, which took less time than one for each when measured.
    """
    return F.transform(F.array(*[pick(cells, mapped, name) for name in names]), lambda text: parse_number(text, drop))


def mapped_count(mapped: Column) -> Column:
    """How many distinct canonical columns a header maps to."""
    return F.size(F.array_distinct(F.filter(mapped, lambda x: x.isNotNull())))
