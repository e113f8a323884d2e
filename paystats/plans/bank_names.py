"""Spellings that mean the same bank: other case, punctuation or company suffix, or one letter misprinted.

Names become lists of words. Equal lists mean one bank, and so do lists that differ in one long word by
one letter. Such words are found without comparing all pairs: a word with one letter left out is the
key under which a misprint of that letter, or a word without it, meets it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystats.operators.groups import linked_groups
from paystats.operators.stored import stored_once
from paystats.plans.flat import bank_table
from paystats.plans.star import star_bank_extract
from paystats.sources.landing import Landing

COMPANY_SUFFIXES = ["ltd", "limited"]
# Shorter words differ by one letter too easily.
LONG_WORD = 8


def name_words(name: Column) -> Column:
    """The words that tell banks apart: lower-case letters, marks and digits, without company suffixes."""
    kept = F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{N}\s\u0085\p{Z}]", "")
    return F.filter(F.split(kept, r"[\s\u0085\p{Z}]+"), lambda w: (w != "") & ~w.isin(COMPANY_SUFFIXES))


def misprint_links(words: DataFrame) -> DataFrame:
    """(a, b): distinct word lists (column words) that differ by one letter of one long word."""
    at_word = words.select("words", F.posexplode("words").alias("at", "word")).where(F.length("word") >= LONG_WORD - 1)
    letters = at_word.select("*", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("letter"))
    # Letter 0 leaves the word whole
    left = F.when(F.col("letter") == 0, F.col("word")).otherwise(
        F.concat(F.substring("word", F.lit(1), F.col("letter") - 1), F.substring("word", F.col("letter") + 1, F.length("word"))))
    others = F.transform("words", lambda w, i: F.when(i == F.col("at"), F.lit("")).otherwise(w))
    keyed = stored_once(letters.select("words", "at", "letter", F.length("word").alias("size"), left.alias("left"), others.alias("others")), "word_keys")
    same_place = keyed.where(f"letter > 0 and size >= {LONG_WORD}").groupBy("at", "others", "left", "letter").agg(
        F.min("words").alias("a"), F.collect_set("words").alias("all")).where("size(all) > 1").select("a", F.explode("all").alias("b"))
    whole = keyed.where(f"letter = 0 and size >= {LONG_WORD}").select("at", "others", "left", F.col("words").alias("a"))
    longer = keyed.where("letter > 0").select("at", "others", "left", F.col("words").alias("b"))
    return same_place.union(whole.join(longer, ["at", "others", "left"]).select("a", "b"))


def bank_name_merge(names: DataFrame) -> DataFrame:
    """The spelling that stands for each name of ``names`` (bank_name, one row per use).

    That is the one most used in its group, or the smallest of several. ``spellings`` counts the
    group's names. A name without words is a group of its own.
    """
    used = stored_once(names.where("bank_name is not null").groupBy("bank_name").agg(F.count("*").alias("uses"))
                       .withColumn("words", name_words(F.col("bank_name"))), "names")
    distinct = used.where("size(words) > 0").select("words").distinct()
    groups = linked_groups(distinct.select(F.col("words").alias("node")), misprint_links(distinct))
    known = used.join(groups, used["words"] == groups["node"], "left").select(
        "bank_name", "uses", "group", F.when(F.col("group").isNull(), F.col("bank_name")).alias("alone"))
    merged = known.groupBy("group", "alone").agg(
        F.min(F.struct(-F.col("uses"), "bank_name")).alias("best"), F.count("*").alias("spellings"))
    same = known["group"].eqNullSafe(merged["group"]) & known["alone"].eqNullSafe(merged["alone"])
    return known.join(merged, same).select("bank_name", F.col("best.bank_name").alias("merged_name"), "spellings")


def bank_name_merge_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    return bank_name_merge(bank_table(landing).select("bank_name").unionAll(star_bank_extract(landing).select("bank_name")))
