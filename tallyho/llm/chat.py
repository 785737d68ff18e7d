"""Dialogues rendered once from every participant's point of view.

For each participant, what they say becomes the assistant's part and everyone
else becomes a named user; only the assistant's words count in training.
System messages stay what they are.  Long dialogues are cut into parts of
consecutive turns, so that no row grows with the length of a dialogue.  Every
participant gets a row for each part, also where they are silent, and the system
messages of the first part stand at the head of all later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers that one part covers.
TURNS_PER_PART = 64
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"


def _plain(text: Column) -> Column:
    """Text in which the markers of the format are no markers."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def perspectives(
    messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
    text_col: str = "text", turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``conversation_col, part, participant, text, spans``: one row per participant and part.

    ``text`` is the rendered part, ``spans`` lists ``start, end`` (characters of
    ``text``) of what the participant says, the only places that count in
    training.  Messages are ordered by turn, then speaker and text; verbatim
    repeated rows count once.  A null speaker is called "unknown", a null text is
    empty, and messages without a turn make a part of their own, numbered -1.
    Other columns are ignored.
    """
    rows = messages.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("said"),
    )
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1)).cast("long")
    parts = rows.groupBy("conversation", part.alias("part")).agg(
        F.array_sort(F.collect_set(F.struct("turn", "speaker", "said"))).alias("messages")
    )
    people = rows.where(F.col("speaker") != SYSTEM).select(F.col("conversation").alias("of"), F.col("speaker").alias("participant")).distinct()
    numbered = F.when(F.col("part") >= 0, F.col("part"))
    openings = parts.groupBy(F.col("conversation").alias("opened")).agg(
        F.min(numbered).alias("first"),
        F.min_by(F.filter("messages", lambda m: m["speaker"] == SYSTEM), numbered).alias("opening"),
    )
    people = people.join(openings, F.col("of").eqNullSafe(F.col("opened")))
    views = parts.join(people, F.col("conversation").eqNullSafe(F.col("of"))).withColumn(
        "messages", F.when(F.col("part") != F.col("first"), F.concat("opening", "messages")).otherwise(F.col("messages"))
    )

    def piece(message: Column) -> Column:
        own, system = message["speaker"] == F.col("participant"), message["speaker"] == SYSTEM
        head = F.when(system, F.lit(SYSTEM)).when(own, F.lit("assistant")).otherwise(
            F.concat(F.lit("user name="), _plain(message["speaker"]))
        )
        return F.struct(
            F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"), _plain(message["said"]).alias("body"), own.alias("own")
        )

    views = views.select("conversation", "part", "participant", F.transform("messages", piece).alias("pieces"))
    tail = F.lit(CLOSE + "\n")
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def place(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(CLOSE) + 1).alias("at"), F.when(p["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans")
        )

    return views.select(
        F.col("conversation").alias(conversation_col), "part", "participant",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], tail)), "").alias("text"),
        F.aggregate("pieces", empty, place)["spans"].alias("spans"),
    )
