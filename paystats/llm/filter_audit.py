"""How text filters interact: what each removes in every order, and its fair share of all removals.

Five filters (``FILTERS``) form a removal game: a coalition's worth is the number of documents that
at least one of its filters fails. Its Hart-Mas-Colell potential is found recursively over the 32
coalitions, and a filter's Shapley value is the grand potential less the potential without it.
Coalitions that differ by one filter give what that filter removes at any step of any order.

A document counts only through the set of filters it fails, so Spark reduces each part of the corpus
to 32 rows of counts, and the game is played on those.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paystats.llm.tables import prepare_workers, read_table

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PCT, MOST_CAPITALS_PCT = 50, 3
# Filter E's bit; the others are properties of the text alone.
_COPY = 1 << FILTERS.index("E")
_COUNTS = ["docs", "good", "toxic"]


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits from the lowest: A under 200 words, B under half of
    the words distinct, C more than 3 % capitals, D holds one of ``#$%&*|``."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [F.size(words) < LEAST_WORDS, 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PCT * F.size(words),
             100 * capitals > MOST_CAPITALS_PCT * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, docs, good, toxic): how many documents of each part fail exactly the filters in mask.

    Copies are found by a checksum of the text. Rows are counted by checksum before the first document
    of each text is looked for, so a text with very many copies is a few rows by then.
    """
    marked = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("label_id")).agg(
        *[F.max((F.col(c) == 1).cast("long")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text.cast("binary"), 256).alias("digest"),
                       text_failures(text).alias("mask"))
    by_id = (rows.join(marked, rows["doc_id"] == marked["label_id"], "left").groupBy("doc_id", "digest", "part", "mask")
             .agg(F.count("*").alias("docs"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in _COUNTS[1:]]))
    known = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", *_COUNTS))
    by_text = by_id.groupBy("digest", "part", "mask").agg(
        F.min(known).alias("first"), *[F.sum(F.when(F.col("doc_id").isNull(), F.col(c)).otherwise(0)).alias(f"unknown_{c}") for c in _COUNTS],
        *[F.sum(c).alias(c) for c in _COUNTS])
    # One row per part that holds the text: only the smallest doc_id of all parts is no copy
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    split = by_text.withColumn("is_first", F.col("first.doc_id") == least).select("part", "mask", *_COUNTS, *[
        (F.col(f"unknown_{c}") + F.when(F.col("is_first"), F.col(f"first.{c}")).otherwise(0)).alias(f"kept_{c}") for c in _COUNTS])
    both = split.select("part", F.inline(F.array(
        F.struct("mask", *[F.col(f"kept_{c}").alias(c) for c in _COUNTS]),
        F.struct(F.col("mask").bitwiseOR(_COPY).alias("mask"), *[(F.col(c) - F.col(f"kept_{c}")).alias(c) for c in _COUNTS]))))
    return both.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in _COUNTS])


def removal_game(counts: dict[int, int], players: int) -> list[int]:
    """For every coalition, as bits, how many documents at least one of its filters fails."""
    return [sum(n for mask, n in counts.items() if mask & coalition) for coalition in range(1 << players)]


def scaled_shapley(worth: list[int], players: int) -> list[int]:
    """Each player's Shapley value times the number of orders, exactly, through the potential.

    The potential of a coalition is its worth plus the potentials of all coalitions with one player
    less, divided by its size. Scaled by the number of orders, every potential is a whole number.
    """
    orders = 1
    for n in range(2, players + 1):
        orders *= n
    potential = [0] * len(worth)
    for coalition in range(1, len(worth)):
        inside = [i for i in range(players) if coalition >> i & 1]
        potential[coalition] = (orders * worth[coalition] + sum(potential[coalition ^ 1 << i] for i in inside)) // len(inside)
    everyone = len(worth) - 1
    return [potential[everyone] - potential[everyone ^ 1 << i] for i in range(players)]


def audit(counts: dict[str, dict[int, int]], filters: str = FILTERS) -> Iterator[tuple]:
    """A row for every step of every order of the filters: filter_order, step and the counts of ``AUDIT_COLUMNS``."""
    players = len(filters)
    worth, good, toxic = (removal_game(counts[c], players) for c in _COUNTS)
    total, everyone, shares = sum(counts["docs"].values()), len(worth) - 1, scaled_shapley(worth, players)
    for order in permutations(range(players)):
        name, before = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = worth[after] - worth[before]
            yield (name, step, total - worth[after], removed, worth[1 << i] - removed, worth[everyone] - worth[everyone ^ 1 << i],
                   good[after] - good[before], toxic[after] - toxic[before], shares[i])
            before = after


AUDIT_COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _audit_part(rows: pd.DataFrame) -> pd.DataFrame:
    counts = {c: dict(zip(rows["mask"].tolist(), rows[c].tolist())) for c in _COUNTS}
    out = pd.DataFrame(list(audit(counts)), columns=["filter_order", "step", *AUDIT_COLUMNS])
    out.insert(0, "part", rows["part"].iloc[0])
    return out


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of all 120 orders, for every part of ``docs`` (doc_id, text, lang).

    ``labels`` (doc_id, quality, toxic) says which documents are good or toxic; a document with several
    labels counts if one says so. A part is a value of lang, null being the empty string. Returns part,
    filter_order, step and, for the filter of that step: kept (documents left after it), removed,
    redundant (failing it, but removed before), unique_fails (failing no other), good_lost, toxic_lost
    and shapley (its removals summed over all orders).

    A null text is empty. Filter E fails texts that a smaller doc_id also has; without a doc_id a row is
    no copy of any other, and rows that share the smallest doc_id aren't copies of each other. An
    empty table has no parts and no rows.
    """
    prepare_workers(docs.sparkSession)
    counts = ", ".join(f"{c} long" for c in AUDIT_COLUMNS)
    return failure_counts(docs, labels).groupBy("part").applyInPandas(
        _audit_part, f"part string, filter_order string, step int, {counts}")


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five filters over the ``documents`` table, by language."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


# What filter_audit_job returns, as DuckDB SQL over ``documents`` and ``labels``, from the filters' definition.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), words AS (
  SELECT *, list_filter(regexp_split_to_array(text, '[\x20\x09-\x0D]+'), lambda w: w <> '') AS w FROM texts
), firsts AS (
  SELECT text, min(doc_id) AS first_id FROM texts GROUP BY text
), marks AS (
  SELECT doc_id, max(CASE WHEN quality = 1 THEN 1 ELSE 0 END) AS good, max(CASE WHEN toxic = 1 THEN 1 ELSE 0 END) AS toxic
  FROM labels GROUP BY doc_id
), docs AS (
  SELECT part, coalesce(good, 0) AS good, coalesce(toxic, 0) AS toxic,
         {'A': len(w) < 200, 'B': 100 * len(list_distinct(w)) < 50 * len(w),
          'C': 100 * length(regexp_replace(words.text, '[^A-Z]', '', 'g')) > 3 * length(words.text),
          'D': regexp_matches(words.text, '[#$%&*|]'), 'E': coalesce(words.doc_id > first_id, false)} AS fails
  FROM words JOIN firsts ON words.text = firsts.text LEFT JOIN marks ON marks.doc_id = words.doc_id
), tests AS (
  SELECT part, good, toxic, list_filter(['A', 'B', 'C', 'D', 'E'], lambda f: CASE f WHEN 'A' THEN fails.A WHEN 'B' THEN fails.B
         WHEN 'C' THEN fails.C WHEN 'D' THEN fails.D ELSE fails.E END) AS failed
  FROM docs
), grouped AS (
  SELECT part, failed, count(*) AS n, sum(good) AS good, sum(toxic) AS toxic FROM tests GROUP BY part, failed
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
  SELECT filter_order, CAST(step AS INTEGER) AS step, filter_order[step] AS f, string_split(left(filter_order, step - 1), '') AS before
  FROM orders, range(1, 6) AS s(step)
), counted AS (
  SELECT part, filter_order, step, f,
         sum(CASE WHEN NOT list_contains(failed, f) AND NOT list_has_any(failed, before) THEN n ELSE 0 END) AS kept,
         sum(CASE WHEN list_contains(failed, f) AND NOT list_has_any(failed, before) THEN n ELSE 0 END) AS removed,
         sum(CASE WHEN list_contains(failed, f) AND list_has_any(failed, before) THEN n ELSE 0 END) AS redundant,
         sum(CASE WHEN failed = [f] THEN n ELSE 0 END) AS unique_fails,
         sum(CASE WHEN list_contains(failed, f) AND NOT list_has_any(failed, before) THEN good ELSE 0 END) AS good_lost,
         sum(CASE WHEN list_contains(failed, f) AND NOT list_has_any(failed, before) THEN toxic ELSE 0 END) AS toxic_lost
  FROM grouped, steps GROUP BY part, filter_order, step, f
)
SELECT part, filter_order, step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed, CAST(redundant AS BIGINT) AS redundant,
       CAST(unique_fails AS BIGINT) AS unique_fails, CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, f) AS BIGINT) AS shapley
FROM counted
"""
