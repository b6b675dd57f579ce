"""Preference pairs as training text: one prompt, and a chosen and a rejected completion.

The turns that both conversations begin with are rendered once, as the prompt.  What follows in
each is its completion, in segments of which only the assistant's own words are trained on.

A turn comes as a row with ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and
``text``.  Turns are taken in order of their number, and of role and text where numbers are equal;
rows that repeat a turn in full count once.  A null text is empty, a null role is ``unknown``.  Rows
without pair or of another side are left out.  Where one side has no turns, or both are equal,
its completion has no segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def segments(turns: Column) -> Column:
    """For each turn, its header and its text with a line break, and whether each is trained on."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit("\n")).alias("text"), (t["role"] == "assistant").alias("trained")))))


def preference_texts(turns: DataFrame) -> DataFrame:
    """``pair_id``, ``n_shared_turns``, ``prompt``, and ``chosen`` and ``rejected`` as segments."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sides = (turns.where("pair_id is not null and side in ('chosen', 'rejected')").groupBy("pair_id").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("side") == side, turn))).alias(side) for side in ("chosen", "rejected")]))
    equal = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    split = (sides.withColumn("differs", F.array_position(equal, F.lit(False)))
             .withColumn("n_shared_turns", F.when(F.col("differs") > 0, F.col("differs") - 1)
                         .otherwise(F.size("chosen")).cast("int")))
    rest = {side: F.slice(side, F.col("n_shared_turns") + 1, F.greatest(F.size(side) - F.col("n_shared_turns"), F.lit(0)))
            for side in ("chosen", "rejected")}
    prompt = F.transform(F.slice("chosen", F.lit(1), F.col("n_shared_turns")), lambda t: F.concat(header(t), t["text"], F.lit("\n")))
    return split.select("pair_id", "n_shared_turns", F.array_join(prompt, "").alias("prompt"),
                        *[segments(x).alias(side) for side, x in rest.items()])
