"""Chat training texts from every speaker's point of view.

A conversation is rendered once for each participant: that speaker becomes the assistant, whose words
are trained on, and all others become users that carry their names. System turns stay as they are.
Long conversations are rendered in parts of ``PART_TURNS`` turn numbers, so that no row grows without
bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paystats.llm.tables import read_table

PART_TURNS = 64
SYSTEM = "system"
UNNAMED = "unnamed"


def _rendered(turns: Column, speaker: Column) -> Column:
    """(text, trained): the joined turns, and the code-point spans of the speaker's own words."""
    def step(done: Column, turn: Column) -> Column:
        own = turn["speaker"] == speaker
        head = F.when(turn["speaker"] == SYSTEM, F.lit("<|system|>\n")).when(own, F.lit("<|assistant|>\n")).otherwise(
            F.concat(F.lit("<|user|> "), turn["speaker"], F.lit("\n")))
        start = done["length"] + F.length(head)
        end = start + F.length(turn["text"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            (end + 1).alias("length"),
            F.concat(done["pieces"], F.array(F.concat(head, turn["text"], F.lit("\n")))).alias("pieces"),
            F.when(own, F.concat(done["trained"], F.array(span))).otherwise(done["trained"]).alias("trained"))

    nothing = F.struct(F.lit(0).alias("length"), F.array().cast("array<string>").alias("pieces"),
                       F.array().cast("array<struct<start:int,end:int>>").alias("trained"))
    return F.aggregate(turns, nothing, step, lambda done: F.struct(
        F.array_join(done["pieces"], "").alias("text"), done["trained"].alias("trained")))


def speaker_perspectives(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """Render conversations (conv_id, turn, text and a column of speakers) for every participant.

    Returns conv_id, speaker, part, n_turns, text and trained, an array of (start, end) offsets of
    the words to train on, in code points with exclusive ends. A part in which the speaker says
    nothing is kept, with no such offsets. Rows repeated in full count once. A null text is empty, a
    null speaker is the user "unnamed" and has no perspective; turns without a number come first.
    Rows without a conv_id are left out, as nothing says what they belong to.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce(speaker, F.lit(UNNAMED)).alias("speaker"), F.coalesce("text", F.lit("")).alias("text"),
        F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS).alias("part")).distinct()
    speakers = turns.where(F.col(speaker).isNotNull() & (F.col(speaker) != SYSTEM)).select("conv_id", F.col(speaker).alias("as_speaker")).distinct()
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    shown = parts.join(speakers, "conv_id").withColumn("shown", _rendered(F.col("turns"), F.col("as_speaker")))
    return shown.select("conv_id", F.col("as_speaker").alias("speaker"), "part", F.size("turns").alias("n_turns"), "shown.text", "shown.trained")


def chat_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every perspective of the ``conversations`` table."""
    return speaker_perspectives(read_table(spark, folder, "conversations"))
