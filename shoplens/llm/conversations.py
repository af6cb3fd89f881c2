"""Chat formatting of logged conversations, without the snapshots they grew from.

A chat service logs a conversation again after each turn, so most logged
conversations are the beginning of a longer one. Rolling hashes over the turns name
every beginning; a conversation that equals a beginning of a longer one is dropped
by an anti-join before the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import read_source

START, END = "<|im_start|>", "<|im_end|>"
BEGINNING = ["position", "left_hash", "right_hash"]


def _part(half: int) -> Column:
    """One half of a turn's hash; it holds the turn's position and tells null from empty."""
    values = [F.lit(half), F.col("position")]
    for name in ("role", "text"):
        values += [F.col(name).isNull(), F.col(name)]
    return F.xxhash64(*values).cast("decimal(20,0)")


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and hash everything up to each of them.

    The hash is a running sum of turn hashes, in two independent halves of 64 bits.
    Turns that share a number are ordered by role, then text. ``has_next`` tells the
    beginnings from the whole conversation.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        turns.select("conv_id", "turn", "role", "text")
        .withColumn("position", F.row_number().over(ordered))
        .withColumn("left_hash", F.sum(_part(1)).over(so_far))
        .withColumn("right_hash", F.sum(_part(2)).over(so_far))
        .withColumn("has_next", F.lead("position").over(ordered).isNotNull())
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of conversations that no longer one begins with.

    Of equal conversations the one with the smallest id stays.
    """
    hashed = rolling_hashes(turns)
    whole = hashed.where(~F.col("has_next")).groupBy(*BEGINNING).agg(F.min("conv_id").alias("conv_id"))
    beginnings = hashed.where("has_next").select(*BEGINNING).distinct()
    return whole.join(beginnings, BEGINNING, "left_anti").select(
        "conv_id", F.col("position").cast("long").alias("n_turns")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render each maximal conversation as one chat transcript.

    Returns ``conv_id``, ``n_turns`` and ``text``. A null role is written as
    ``unknown`` and a null text as the empty text; turns without a conversation id
    form one conversation of their own. Marks of a turn that occur inside a role or text get a
    space (``<| im_end|>``), so that nobody can write turns in another's name. Only turns
    of conversations that stay are gathered.
    """
    conversation = F.struct("conv_id").alias("conversation")  # unlike the id itself, never null
    kept = maximal_conversations(turns).select(conversation, "n_turns")
    role, text = (F.replace(F.coalesce(c, F.lit(other)), F.lit("<|im_"), F.lit("<| im_")) for c, other in (("role", "unknown"), ("text", "")))
    message = F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))
    order = F.struct("turn", "role", "text", message.alias("message")).alias("turn")
    return (
        turns.select(conversation, order)
        .join(kept, "conversation")
        .groupBy("conversation", "n_turns")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conversation.conv_id", "n_turns", F.array_join("turns.message", "").alias("text"))
    )


def chat_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Transcripts of all logged conversations that are not part of a longer one."""
    return format_conversations(read_source(spark, root, "conversations"))
