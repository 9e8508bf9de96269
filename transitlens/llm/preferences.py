"""Chat formatting for preference training, with DataFrame operations only.

A chosen and a rejected conversation usually agree on their first turns.  The
longest common prefix is rendered once, as the prompt; what follows in each is
a completion, with a mask that says which characters a model learns from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """One row a conversation with its turns in order; exact repeats of a turn count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.where("conv_id IS NOT NULL").groupBy("conv_id")
            .agg(F.array_sort(F.collect_set(turn)).alias("t"))
            .select("conv_id", F.transform("t", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias(name)))


def _render(turns: Column) -> Column:
    """``<|role|>``, a line break, the text and ``<|end|>`` with a line break for each turn."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>\n"))), "")


def _mask(turns: Column) -> Column:
    """``start, stop`` in the rendered completion of every assistant text with its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(t["role"]) + 5
        stop = begin + F.length(t["text"]) + 7
        span = F.array(F.struct(begin.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("at"), F.when(t["role"] == "assistant", F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair two tables of turns ``(conv_id, turn, role, text)`` on ``conv_id``.

    Returns ``conv_id, n_shared, prompt, chosen, rejected, chosen_mask,
    rejected_mask``.  Turns are shared up to the first that differs in role or
    text; if one conversation is the start of the other, its completion is
    empty.  Masks list the character spans of assistant turns, which alone are
    learned from.  Null roles count as ``user`` and null texts as empty;
    repeated rows count once; conversations without partner or id are left out.
    """
    both = _turns(chosen, "c").join(_turns(rejected, "r"), "conv_id")
    differs = F.array_position(F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int")
    both = both.withColumn("n_shared", shared)
    rest = lambda c: F.slice(c, F.col("n_shared") + 1, F.greatest(F.size(c) - F.col("n_shared"), F.lit(0)))
    both = both.select("conv_id", "n_shared", F.slice("c", 1, F.col("n_shared")).alias("p"), rest("c").alias("c"), rest("r").alias("r"))
    return both.select("conv_id", "n_shared", _render(F.col("p")).alias("prompt"), _render(F.col("c")).alias("chosen"),
                       _render(F.col("r")).alias("rejected"), _mask(F.col("c")).alias("chosen_mask"),
                       _mask(F.col("r")).alias("rejected_mask"))
