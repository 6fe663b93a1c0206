"""Chat formatting of preference pairs: one shared prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def render_turn(turn: Column) -> Column:
    """A turn with its role and markers. Markers inside the text itself lose their bar, so they can't end a turn."""
    text = F.replace(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit(OPEN), F.lit("<im_start>")), F.lit(CLOSE), F.lit("<im_end>"))
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"), text, F.lit(f"{CLOSE}\n"))


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, render_turn), "")


def trained_spans(turns: Column) -> Column:
    """Where in the rendered turns the loss counts: the text and end marker of each assistant turn.

    An array of ``struct<start, end>`` in characters, end exclusive. All else is masked.
    """
    header = F.length(F.lit(f"{OPEN}assistant\n"))

    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(render_turn(turn))
        span = F.struct((state["at"] + header).alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, start, add, lambda state: state["spans"])


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations begin with: same role and same text."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    first_difference = F.array_position(same, F.lit(False))
    return F.when(first_difference > 0, first_difference - 1).otherwise(F.size(same)).cast("int")


def format_preferences(turns: DataFrame) -> DataFrame:
    """Format preference pairs for training.

    ``turns`` has a row for each turn of both sides of a pair: ``pair_id``, ``side``
    (``chosen`` or ``rejected``), ``turn``, ``role`` and ``text``; more columns are ignored.
    The longest common beginning becomes ``prompt``, rendered once. What follows it on each
    side becomes ``chosen`` and ``rejected``, with ``chosen_spans`` and ``rejected_spans``
    for the characters that the loss counts. ``shared_turns`` is the number of prompt turns.

    A side without turns, or one that ends within the prompt, has an empty completion. Turns
    are in ``turn`` order, null first and ties by role and text; repeated rows are repeated
    turns. Null texts are empty, null roles are rendered as the user's. A row with a null
    ``pair_id`` or another side belongs to no pair.
    """
    row = F.struct("turn", "role", "text")
    side = lambda name: F.sort_array(F.collect_list(F.when(F.col("side") == name, row))).alias(name)
    pairs = turns.filter("pair_id is not null and side in ('chosen', 'rejected')").groupBy("pair_id").agg(side("chosen"), side("rejected"))
    split = pairs.withColumn("shared", shared_turns(F.col("chosen"), F.col("rejected")))
    rest = lambda name: F.slice(F.col(name), F.col("shared") + 1, F.greatest(F.size(name), F.lit(1)))
    split = split.select("pair_id", "shared", F.slice("chosen", F.lit(1), F.col("shared")).alias("prompt"), rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return split.select(
        "pair_id",
        F.col("shared").alias("shared_turns"),
        render(F.col("prompt")).alias("prompt"),
        *(render(F.col(name)).alias(name) for name in ("chosen", "rejected")),
        *(trained_spans(F.col(name)).alias(f"{name}_spans") for name in ("chosen", "rejected")),
    )
