"""Rendering logged conversations for chat training, each conversation once and in full.

Chat logs often hold a snapshot of the whole conversation after every turn. A snapshot's turns are
then a prefix of a longer one's. Each turn gets a hash of all turns up to it; a conversation whose
last such hash occurs inside a longer conversation is dropped, before any text is put together.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.operators.ordered import running

# Turns of one conversation that are summed in one task.
SLICE_TURNS = 1_000


def _wide(value: Column) -> Column:
    return value.cast("decimal(20,0)")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``) that no longer one begins with.

    Turns are equal if number, role and text are. Of equal conversations the one of the least id
    stays. Turns stored twice count once; turns of one number are ordered by their hashes. Turns
    without a conversation id make up one conversation with a null id; a null turn number comes
    first; null roles and texts differ from empty ones."""
    spoken = F.struct(F.coalesce("turn", F.lit(-1)), "role", "text")
    rows = turns.select(
        F.struct("conv_id").alias("_conv"), F.coalesce("turn", F.lit(-1)).alias("_turn"),
        F.xxhash64(F.to_json(spoken)).alias("_one"), F.xxhash64(F.lit(1), F.to_json(spoken)).alias("_two"),
    ).distinct()
    # Sums of hashes that hold the turn's number: equal for equal beginnings, in any slicing.
    summed = running(rows, ["_conv"], ["_turn", "_one", "_two"],
                     [("_sum_one", "sum", _wide(F.col("_one"))), ("_sum_two", "sum", _wide(F.col("_two"))),
                      ("_length", "count", F.lit(1))],
                     slicer=lambda turn: F.floor(turn / SLICE_TURNS))
    begins = summed.where("_length > 1").select(
        (F.col("_length") - 1).alias("_n"), (F.col("_sum_one") - F.col("_one")).cast("string").alias("_a"),
        (F.col("_sum_two") - F.col("_two")).cast("string").alias("_b")).distinct()
    whole = (rows.groupBy("_conv").agg(F.count("*").alias("_n"), F.sum(_wide(F.col("_one"))).alias("_a"),
                                       F.sum(_wide(F.col("_two"))).alias("_b"))
             .withColumn("_a", F.col("_a").cast("string")).withColumn("_b", F.col("_b").cast("string"))
             .groupBy("_n", "_a", "_b").agg(F.min("_conv").alias("_conv")))
    return (whole.join(begins, ["_n", "_a", "_b"], "left_anti")
            .select("_conv.conv_id", F.col("_n").alias("n_turns")))


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and the rendered ``text`` of each maximal conversation.

    Every turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Such marks
    inside a text are taken apart by a blank, so that no text can pose as another turn. Null roles
    and texts are written as empty ones."""
    kept = maximal_conversations(turns).select(F.col("conv_id").alias("_id"), "n_turns")
    rows = turns.join(kept, turns["conv_id"].eqNullSafe(kept["_id"])).select(
        "conv_id", "n_turns", "turn", "role", "text").distinct()
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    said = lambda t: F.concat(F.lit("<|im_start|>"), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit("<|im_end|>"))
    spoken = F.sort_array(F.collect_list(F.struct("turn", F.xxhash64(F.to_json(F.struct(
        F.coalesce("turn", F.lit(-1)), "role", "text"))).alias("h"), "role", "text")))
    return rows.groupBy("conv_id", "n_turns").agg(F.array_join(F.transform(spoken, said), "\n").alias("text"))
