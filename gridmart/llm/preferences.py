"""Preference pairs as training text: one shared prompt and two completions with loss masks.

The prompt is the longest common prefix of turns of the chosen and the rejected conversation and is
rendered once. Each completion is what follows it, cut into segments that are trained on or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                  role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of ``(role, text)`` in turn order.

    Repeated rows count once. Turns of the same number come in order of role and text, a NULL number
    first; NULL roles count as ``user`` and NULL texts as empty.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("user")).alias("role"),
                    F.coalesce(text_column, F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_set(turn))
    return turns.groupBy(id_column).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a turn marker."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(TURN_START), _plain(t["role"]), F.lit("\n"), _plain(t["text"]), F.lit(TURN_END + "\n"))), "")


def _segments(turns: Column) -> Column:
    """Each turn as two segments: its header, and its text with the end marker."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(TURN_START), _plain(t["role"]), F.lit("\n")).alias("text"),
                 F.lit(False).alias("trained")),
        F.struct(F.concat(_plain(t["text"]), F.lit(TURN_END + "\n")).alias("text"),
                 (t["role"] == TRAINED_ROLE).alias("trained")))))


def format_pairs(pairs: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``prompt`` and the masked completions ``chosen`` and ``rejected`` of each preference pair.

    ``pairs`` has an id and two arrays of ``(role, text)``, ``chosen`` and ``rejected``. Completions are
    arrays of ``(text, trained)``; only assistant texts are trained on. A NULL conversation counts as
    empty, and two equal ones give two empty completions. ``prompt_turns`` is the number of shared
    turns. Repeated rows stay repeated; other columns are ignored.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    sides = pairs.select(id_column, *[
        F.transform(F.coalesce(c, empty), lambda t: F.struct(F.coalesce(t["role"], F.lit("user")).alias("role"),
                                                             F.coalesce(t["text"], F.lit("")).alias("text"))).alias(c)
        for c in ("chosen", "rejected")])
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    parting = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | (
        F.get("chosen", i) != F.get("rejected", i)))
    sides = sides.withColumn("prompt_turns", F.get(parting, F.lit(0)))
    rest = lambda c: F.slice(F.col(c), F.col("prompt_turns") + 1, F.greatest(F.size(c), F.lit(1)))
    return sides.select(id_column, "prompt_turns", _rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias(
        "prompt"), _segments(rest("chosen")).alias("chosen"), _segments(rest("rejected")).alias("rejected"))
