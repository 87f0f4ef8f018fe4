"""Collapse logged conversation snapshots and render the conversations that remain.

A chat client that logs the whole history after every turn leaves many conversations that are a
prefix of a longer one.  Every turn gets a rolling hash of all turns up to it; a conversation whose
last hash also stands inside a longer conversation is a snapshot and goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers whose prefixes are hashed together, so that a long conversation is the work of many tasks.
BLOCK_TURNS = 1000


def escape(text: Column) -> Column:
    """Keep the template's own markers out of the content, so that a text cannot open a turn."""
    return F.replace(F.replace(text, F.lit("<|im_start|>"), F.lit("<| im_start |>")), F.lit("<|im_end|>"), F.lit("<| im_end |>"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ids of conversations that are neither a snapshot nor a repeat of another one.

    ``turns`` has conv_id, turn, role and text.  Two conversations agree on a prefix when their
    turn numbers, roles and texts agree up to it.  Of equal conversations the smallest id stays.
    """
    # The turns' own hashes combine by exclusive or, so a prefix hash is a running aggregate: first
    # within blocks of turns, then over the totals of the blocks before.
    whole = ["conv_id", "block"]
    hashed = turns.select(
        "conv_id", "turn", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"),
        F.xxhash64("turn", "role", "text").alias("a"), F.xxhash64(F.lit(7), "text", "role", "turn").alias("b"),
    )
    blocks = hashed.groupBy(*whole).agg(
        F.count("*").alias("turns"), F.bit_xor("a").alias("block_a"), F.bit_xor("b").alias("block_b")
    )
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    starts = blocks.select(
        *whole,
        F.coalesce(F.sum("turns").over(before), zero).alias("turns_before"),
        F.coalesce(F.bit_xor("block_a").over(before), zero).alias("a_before"),
        F.coalesce(F.bit_xor("block_b").over(before), zero).alias("b_before"),
    )
    ends = blocks.groupBy("conv_id").agg(
        F.sum("turns").alias("size"), F.bit_xor("block_a").alias("a"), F.bit_xor("block_b").alias("b")
    )
    inside = Window.partitionBy(*whole).orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    prefixes = (
        hashed.select(
            *whole,
            F.count("*").over(inside).alias("turns_here"),
            F.bit_xor("a").over(inside).alias("a_here"),
            F.bit_xor("b").over(inside).alias("b_here"),
        )
        .join(starts, whole)
        .join(ends.select("conv_id", F.col("size").alias("total")), "conv_id")
        .select(
            (F.col("turns_before") + F.col("turns_here")).alias("size"),
            F.col("a_before").bitwiseXOR(F.col("a_here")).alias("a"),
            F.col("b_before").bitwiseXOR(F.col("b_here")).alias("b"),
            "total",
        )
        .where("size < total")
        .select("size", "a", "b")
        .distinct()
    )
    return (
        ends.groupBy("size", "a", "b").agg(F.min("conv_id").alias("conv_id"))
        .join(prefixes, ["size", "a", "b"], "left_anti")
        .select("conv_id")
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render every maximal conversation with ChatML-style turn markers.

    Returns conv_id, n_turns and text, one row a conversation of any length.  Turns are
    ordered by number, then role and text.  Exactly repeated rows count once; rows without a conv_id
    or turn number cannot be placed and are left out; a null role reads as ``user``, a null text as
    empty.  An empty table gives an empty result; further columns are ignored.
    """
    turns = (
        conversations.where("conv_id IS NOT NULL AND turn IS NOT NULL")
        .select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
    )
    rendered = F.concat(F.lit("<|im_start|>"), escape(F.col("t.role")), F.lit("\n"), escape(F.col("t.text")), F.lit("<|im_end|>\n"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "line")))
    return (
        turns.join(maximal_conversations(turns), "conv_id", "left_semi")
        .withColumn("t", F.struct("role", "text"))
        .withColumn("line", rendered)
        .groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"), ordered.alias("lines"))
        .select("conv_id", "n_turns", F.array_join("lines.line", "").alias("text"))
    )
