"""Render conversations as chat training text, once from every speaker's side.

For each participant the whole dialogue is rendered with that speaker as the
assistant and everyone else as a named user. ``trained`` lists the character
spans the model should learn: the speaker's own words and the end mark after
each of their turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
NAMELESS = "unknown"
# Turns are grouped by number, so a conversation of any length is spread over
# tasks in parts of this many turn numbers.
PART_TURNS = 1024
_MARKS = r"<\|(im_start|im_end)\|>"


def _spaced_out(text: Column) -> Column:
    """A text in which nothing can be taken for the start or end of a turn."""
    return F.regexp_replace(text, _MARKS, "<| $1 |>")


def _render(turn: Column, speaker: Column) -> Column:
    """(header, body, whether the body is trained) of one turn seen from ``speaker``."""
    own = turn["role"].eqNullSafe(speaker)
    name = F.regexp_replace(_spaced_out(F.coalesce(turn["role"], F.lit(NAMELESS))), r"[\r\n]+", " ")
    header = (
        F.when(own, F.lit("assistant"))
        .when(turn["role"] == SYSTEM, F.lit(SYSTEM))
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.struct(
        F.concat(F.lit(TURN_START), header, F.lit("\n")).alias("header"),
        F.concat(turn["text"], F.lit(TURN_END + "\n")).alias("body"),
        own.alias("own"),
    )


def _trained_spans(rendered: Column) -> Column:
    """[start, end) code-point spans of the trained bodies, without the final line break."""
    start = F.struct(
        F.lit(0).cast("long").alias("at"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
    )

    def step(so_far: Column, turn: Column) -> Column:
        body = so_far["at"] + F.length(turn["header"])
        end = body + F.length(turn["body"])
        span = F.struct(body.alias("start"), (end - 1).alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(turn["own"], F.array_append(so_far["spans"], span))
            .otherwise(so_far["spans"])
            .alias("spans"),
        )

    return F.aggregate(rendered, start, step, lambda out: out["spans"])


def rotate_perspectives(conversations: DataFrame) -> DataFrame:
    """One row per conversation, speaker and part: conv_id, speaker, part, n_turns, text, trained.

    ``conversations`` has conv_id, turn, role (the speaker's name) and text;
    other columns are ignored. Turns come in order of turn number (null first),
    then role, then text; repeated rows are kept as turns of their own. System
    turns stay system turns and are nobody's perspective, as are turns without
    a role, which are shown as a user named ``unknown``. A conversation with
    no named speaker gives no rows. Null text is an empty turn, and marks that
    a text or name itself contains are spaced out so that they can't end a turn,
    as are line breaks in names. Turn
    numbers 0 to 1023 are part 0, the next 1024 part 1, and so on. System turns
    that open the conversation are repeated at the start of every later part, and counted there.
    """
    turns = conversations.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).cast("long").alias("part"),
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            F.col("role").cast("string").alias("role"),
            _spaced_out(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("said"),
    )
    speakers = (
        conversations.where(F.col("role").isNotNull() & (F.col("role") != SYSTEM))
        .select(F.col("conv_id").alias("_conversation"), F.col("role").cast("string").alias("speaker"))
        .distinct()
    )
    parts = turns.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    others = F.transform("turns", lambda turn: ~turn["role"].eqNullSafe(SYSTEM))
    leading = F.when(F.array_contains(others, True), F.array_position(others, True) - 1).otherwise(F.size("turns"))
    openings = (
        parts.select("conv_id", "part", F.slice("turns", 1, leading.cast("int")).alias("opening"))
        .groupBy(F.col("conv_id").alias("_opened"))
        .agg(F.min("part").alias("_first"), F.min_by("opening", "part").alias("_opening"))
    )
    whole = F.when(F.col("part") > F.col("_first"), F.concat("_opening", "turns")).otherwise(F.col("turns"))
    parts = parts.join(openings, F.col("conv_id").eqNullSafe(F.col("_opened"))).select(
        "conv_id", "part", whole.alias("turns")
    )
    seen = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conversation"))).withColumn(
        "rendered", F.transform("turns", lambda turn: _render(turn, F.col("speaker")))
    )
    pieces = F.transform("rendered", lambda turn: F.concat(turn["header"], turn["body"]))
    return seen.select(
        "conv_id",
        "speaker",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(pieces, "").alias("text"),
        _trained_spans(F.col("rendered")).alias("trained"),
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation rendered from each speaker's side."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
