"""Personal data in texts: e-mail and IP addresses, card and phone numbers, bank accounts.

Patterns propose spans, checks confirm them (Luhn for cards, mod 97 for bank accounts, ranges for IP
addresses), and words in front of a span raise its score. Spans of the base kinds always count;
those of the added kinds (``iban``, ``local_phone``) need a score of ``LEAST_SCORE`` and must not
overlap a base span. All patterns run in time linear in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paystats.llm.tables import prepare_workers, read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")
LEAST_SCORE = 0.6
CONTEXT_CHARS = 40

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN_START = re.compile(r"[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9]{4})")
_ANY_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Characters of an account number by its country; the text behind it may look like more of them.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_IBANS = {length: re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){%d}%s(?![A-Za-z0-9])" % (
    length // 4 - 1, r"\x20?[A-Z0-9]{%d}" % (length % 4) if length % 4 else "")) for length in set(_IBAN_LENGTHS.values())}
_LOCAL_PHONE = re.compile(r"[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])")
# Score of a span alone, and words that raise it by CONTEXT_SCORE when they stand before the span.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT_SCORE = 0.3
_CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|client)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|debit|visa|mastercard|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I),
}
_CONTEXT["local_phone"] = _CONTEXT["phone"]


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    """Whether a number of ASCII digits passes the Luhn check."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def iban_valid(account: str) -> bool:
    """Whether an account number (A-Z, 0-9) has 15 to 34 characters and passes the mod-97 check."""
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for m in _DOTTED.finditer(text):
        parts = m[0].split(".")
        at = m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield at, end
            at = end + 1


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn_valid(digits):
                yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for start in _IBAN_START.finditer(text):
        at = start.start()
        if at >= free and not (at and text[at - 1].isalnum()):
            m = _IBANS.get(_IBAN_LENGTHS.get(text[at:at + 2]), _ANY_IBAN).match(text, at)
            if m and iban_valid(m[0].replace(" ", "")):
                yield m.span()
                free = m.end()


def _local_phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _LOCAL_PHONE.finditer(text):
        if not (m.start() and (text[m.start() - 1].isalnum() or text[m.start() - 1] in "+.-")):
            yield m.span()


_FINDERS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones, "iban": _ibans, "local_phone": _local_phones}


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text by kind (in the order of ``KINDS``), then start; ends are exclusive."""
    spans: list[Span] = []
    for kind in KINDS if text else ():
        base = spans if kind in BASE_KINDS else list(spans)
        for start, end in _FINDERS[kind](text):
            known = _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
            score = min(1.0, _SCORES[kind] + (CONTEXT_SCORE if known else 0))
            if kind in BASE_KINDS or score >= LEAST_SCORE and not any(s.start < end and start < s.end for s in base):
                spans.append(Span(kind, start, end, round(score, 2)))
    return spans


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    spans = sorted(find_spans(text), key=lambda s: (s.start, -s.end))
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join(parts) + text[at:] if spans else text


def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[s._asdict() for s in find_spans(t)] for t in texts])


def _redacted(texts: pd.Series) -> pd.Series:
    return pd.Series([redact(t) for t in texts], dtype=object)


def personal_data(spark: SparkSession, text: str = "text") -> Column:
    """The spans of a text column as an array of (kind, start, end, score); offsets are code points.

    A null or empty text gives an empty array.
    """
    prepare_workers(spark)
    return F.pandas_udf(_spans, "array<struct<kind:string,start:long,end:long,score:double>>")(F.col(text))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of ``text`` replaced; rows and other columns stay as they are."""
    prepare_workers(docs.sparkSession)
    return docs.withColumn("text", F.pandas_udf(_redacted, "string")("text"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts, a checksum of the base spans and all spans of every document, in text form."""
    found = docs.select("doc_id", personal_data(docs.sparkSession).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = of_kinds(*BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return personal_data_report(read_table(spark, folder, "documents"))
