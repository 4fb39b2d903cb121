"""Preference pairs as one prompt and two completions with their trained spans.

Of a chosen and a rejected conversation, the longest common prefix of turns is
rendered once, as prompt. What follows it in each is that side's completion,
in which only the contents of assistant turns are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """One row per conversation: its turns in order, repeated rows once."""
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("user")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.where("conv_id IS NOT NULL").select("conv_id", turn.alias("t")).distinct()
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias(name)))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turns: Column) -> Column:
    return F.concat_ws("", F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit("\n"))))


def _trained(turns: Column) -> Column:
    """``[start, end)`` of every assistant turn's content in the rendered turns, in characters."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(_opening(t))
        end = start + F.length(t["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(t["role"] == "assistant", F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, empty, add, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``(conv_id, prompt_turns, prompt, chosen, chosen_trained, rejected, rejected_trained)``.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``; a conversation
    that only one of them holds has no row. Turns are compared by role and text;
    a NULL role counts as user and a NULL text as empty. Two equal
    conversations are all prompt, with empty completions.
    """
    both = _turns(chosen, "c").join(_turns(rejected, "r"), "conv_id")
    shorter = F.least(F.size("c"), F.size("r"))
    equal = F.zip_with(F.slice("c", 1, shorter), F.slice("r", 1, shorter),
                       lambda c, r: (c["role"] == r["role"]) & (c["text"] == r["text"]))
    common = F.coalesce(F.nullif(F.array_position(equal, False), F.lit(0)) - 1, shorter).cast("int")
    split = both.withColumn("prompt_turns", common)
    rest = {side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in ("c", "r")}
    return split.select("conv_id", "prompt_turns", _rendered(F.slice("c", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
                        _rendered(rest["c"]).alias("chosen"), _trained(rest["c"]).alias("chosen_trained"),
                        _rendered(rest["r"]).alias("rejected"), _trained(rest["r"]).alias("rejected_trained"))
