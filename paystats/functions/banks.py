"""Bank type: an exact name lookup first, then ordered keyword rules on the lower-cased name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact, case-sensitive names with a known type (6 PSU, 6 Private, 4 Payment Bank, 3 SFB).
KNOWN_BANK_TYPES = {
    "State Bank of India": "PSU",
    "Bank of Baroda": "PSU",
    "Punjab National Bank": "PSU",
    "Union Bank of India": "PSU",
    "Canara Bank": "PSU",
    "HDFC Bank": "Private",
    "ICICI Bank": "Private",
    "Axis Bank": "Private",
    "Kotak Mahindra Bank": "Private",
    "Yes Bank": "Private",
    "IndusInd Bank": "Private",
    "IDBI Bank": "PSU",
    "Paytm Payments Bank": "Payment Bank",
    "Airtel Payments Bank": "Payment Bank",
    "India Post Payments Bank": "Payment Bank",
    "Jio Payments Bank": "Payment Bank",
    "AU Small Finance Bank": "SFB",
    "Equitas Small Finance Bank": "SFB",
    "ESAF Small Finance Bank": "SFB",
}

# Keyword rules in order; the first type whose substring occurs in the lower-cased name wins.
BANK_TYPE_KEYWORDS = [
    ("Payment Bank", ["payments bank", "payment bank"]),
    ("SFB", ["small finance", "sfb"]),
    ("RRB", ["gramin", "rrb", "rural regional"]),
    ("Co-op", ["co-operative", "cooperative", "co-op"]),
    ("PSU", ["state bank", "bank of baroda", "bank of india", "central bank", "punjab national",
             "union bank", "canara", "uco", "indian bank", "indian overseas", "maharashtra",
             "allahabad", "vijaya", "dena"]),
]
DEFAULT_BANK_TYPE = "Private"

# The payment types of the star model, in id order, with their category.
PAYMENT_TYPES = [
    ("P2P", "retail"),
    ("P2M", "merchant"),
    ("UPI Lite", "merchant"),
    ("UPI 123PAY", "retail"),
    ("Total", "others"),
]


def classify_bank(name: Column, known: dict[str, str] | None = None) -> Column:
    """Bank type of ``name``; ``known`` extends or replaces the exact-name map."""
    table = KNOWN_BANK_TYPES if known is None else known
    lookup = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    low = F.lower(name)
    rules = None
    for bank_type, words in BANK_TYPE_KEYWORDS:
        test = None
        for w in words:
            test = low.contains(w) if test is None else (test | low.contains(w))
        rules = F.when(test, bank_type) if rules is None else rules.when(test, bank_type)
    return F.when(name.isNotNull(),
                  F.coalesce(F.try_element_at(lookup, name), rules.otherwise(DEFAULT_BANK_TYPE)))
