"""Render conversations for training once from the perspective of every speaker.

In each rendering one speaker is the assistant, and all others are users who
are told apart by name. The spans to train on are those that the assistant
wrote, so every turn of a conversation is learned once, in its writer's place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def without_marks(text: Column) -> Column:
    """``text`` with a space in anything that would start or end a turn."""
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def shown_name(speaker: Column) -> Column:
    """A speaker's name on one line, with line ends and backslashes written as escapes."""
    for character, escape in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        speaker = F.replace(speaker, F.lit(character), F.lit(escape))
    return without_marks(speaker)


def rendered(turn: Column, assistant: Column, narrators: list[str]) -> Column:
    """A turn's header, its text with the end mark, and whether the assistant wrote it."""
    speaker = shown_name(F.coalesce(turn["speaker"], F.lit("unknown")))
    header = (F.when(turn["speaker"].isin(narrators), speaker).when(turn["speaker"] == assistant, F.lit("assistant"))
              .otherwise(F.concat(F.lit("user name="), speaker)))
    text = without_marks(F.coalesce(turn["text"], F.lit("")))
    return F.struct(F.concat(F.lit(TURN_START), header, F.lit("\n")).alias("header"),
                    F.concat(text, F.lit(TURN_END)).alias("body"),
                    F.coalesce(turn["speaker"] == assistant, F.lit(False)).alias("trained"))


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                 text: str = "text", narrators: tuple[str, ...] = ("system",)) -> DataFrame:
    """A row for each conversation and speaker: ``conversation``, ``assistant``, ``text``, ``trained``.

    ``trained`` lists the spans of ``text`` (start and end in characters, end
    mark included) that the speaker wrote. Turns go by number, those with
    equal or no number by speaker and text; repeated rows count once.
    Narrators, such as system messages, are never the assistant. A turn
    without a speaker is shown as a user's of unknown name, and one without
    text as empty. Rows without a conversation are in none and are left out,
    as are conversations in which only narrators speak.
    """
    rows = turns.filter(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(speaker).alias("speaker"),
        F.col(text).alias("text")).distinct()
    whole = rows.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    assistants = (turns.select(F.col(conversation).alias("conversation"), F.col(speaker).alias("assistant"))
                  .filter(F.col("assistant").isNotNull() & ~F.col("assistant").isin(list(narrators))).distinct())
    pieces = F.transform("turns", lambda t: rendered(t, F.col("assistant"), list(narrators)))
    shown = whole.join(assistants, "conversation").select("conversation", "assistant", pieces.alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        body = state["at"] + F.length(piece["header"])
        end = body + F.length(piece["body"])
        span = F.array(F.struct(body.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(piece["trained"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return shown.select(
        F.col("conversation").alias(conversation), "assistant",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"])), "\n").alias("text"),
        F.aggregate("pieces", start, add)["spans"].alias("trained"))
