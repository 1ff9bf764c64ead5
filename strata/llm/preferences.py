"""Preference pairs of conversations as training examples.

A chosen and a rejected conversation share their first turns.  Those are the
prompt, rendered once, and what follows on either side is a completion.
Completions are lists of segments, each with a flag that says whether its
tokens count in the loss: the answers of the assistant do, and all else is context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.corpus import bound

LEARNED_ROLE = "assistant"


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    """One row per conversation with its turns in order; rows that repeat a turn exactly count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy(F.col("conv_id").alias(f"{side}_id")).agg(F.array_sort(F.collect_set(turn)).alias(side))


def _shared_turns(chosen: Column, rejected: Column) -> Column:
    """The length of the longest common prefix, by role and text."""
    same = lambda a, b: a.isNotNull() & b.isNotNull() & (a["role"] == b["role"]) & (a["text"] == b["text"])
    first_other = F.array_position(F.zip_with(chosen, rejected, lambda a, b: ~same(a, b)), True)
    return F.when(first_other == 0, F.size(chosen)).otherwise(first_other - 1).cast("int")


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _completion(turns: Column, shared: Column) -> Column:
    def segments(turn: Column) -> Column:
        learned = turn["role"] == LEARNED_ROLE
        return F.array(
            F.struct(_header(turn).alias("text"), F.lit(False).alias("learned")),
            F.struct(F.concat(turn["text"], F.lit("\n")).alias("text"), learned.alias("learned")),
        )

    return F.flatten(F.transform(F.slice(turns, shared + 1, F.size(turns)), segments))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One example for each conversation id: ``conv_id``, ``prompt_turns``, ``prompt``, ``chosen`` and ``rejected``.

    Both tables have the columns ``conv_id``, ``turn``, ``role`` and ``text``;
    others are ignored.  Turns are ordered by ``turn``, then role and text; a
    null role or text counts as empty.  Equal conversations are all prompt with empty
    completions.  A conversation without a counterpart is all completion, and
    the missing side is empty.  An example is one row, so a conversation has
    to fit into one.
    """
    none = F.array().cast("array<struct<turn:bigint,role:string,text:string>>")
    sides = _turns(chosen.withColumn("turn", F.col("turn").cast("long")), "chosen").join(
        _turns(rejected.withColumn("turn", F.col("turn").cast("long")), "rejected"), F.col("chosen_id").eqNullSafe(F.col("rejected_id")), "full"
    )
    paired = sides.select(
        F.coalesce("chosen_id", "rejected_id").alias("conv_id"),
        F.coalesce("chosen", none).alias("chosen"),
        F.coalesce("rejected", none).alias("rejected"),
    ).withColumn("prompt_turns", bound(F.struct("chosen", "rejected"), lambda both: _shared_turns(both["chosen"], both["rejected"])))
    rendered = F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), lambda turn: F.concat(_header(turn), turn["text"], F.lit("\n")))
    return paired.select(
        "conv_id",
        "prompt_turns",
        F.array_join(rendered, "").alias("prompt"),
        _completion(F.col("chosen"), F.col("prompt_turns")).alias("chosen"),
        _completion(F.col("rejected"), F.col("prompt_turns")).alias("rejected"),
    )
