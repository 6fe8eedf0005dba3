"""Chat formatting of logged conversations, snapshots collapsed.

Chat logs often hold a conversation several times: one snapshot after each
turn. A snapshot is a prefix of a longer conversation, and training on all of
them repeats the early turns. Here every turn gets a hash of all turns up to
it (two 64-bit XORs of hashes that include the turn's place, so it rolls along
a window). A conversation whose last hash is some other conversation's hash
before its end is dropped by an anti-join; of equal ones the smallest id
stays. What remains is rendered as one training text per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import stored


def render_turn(role: Column, text: Column) -> Column:
    """``<|role|>`` line, text, ``<|end|>`` line. The mark's opening within a
    text or role is spaced out, so no text can forge a turn."""
    plain = lambda c, other: F.replace(F.coalesce(c, F.lit(other)), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), plain(role, "unknown"), F.lit("|>\n"), plain(text, ""), F.lit("\n<|end|>\n"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Adds ``place`` (from 1), ``length`` and the hashes ``h1`` and ``h2`` of all turns so far."""
    by_turn = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    rows = turns.withColumn("place", F.row_number().over(by_turn))
    so_far = Window.partitionBy("conversation").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conversation")
    content = [F.col("place"), F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))]
    return rows.withColumns({
        "h1": F.bit_xor(F.xxhash64(F.lit(1), *content)).over(so_far),
        "h2": F.bit_xor(F.xxhash64(F.lit(2), *content)).over(so_far),
        "length": F.count("*").over(whole)})


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation that no longer one begins with: its id,
    ``n_turns``, ``n_snapshots`` (equal conversations, itself included) and
    ``text``.

    A turn logged twice alike counts once. Turns with the same number are
    ordered by role and text. Null roles render as ``unknown``, null texts as
    empty. A turn without a conversation id stands alone as a conversation of
    one turn. An empty table gives an empty result. A conversation becomes one
    text, so its turns must fit one task.
    """
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    alone = F.when(F.col("id").isNull(), F.xxhash64("turn", "role", "text"))
    rows = rows.withColumn("conversation", F.struct("id", alone.alias("alone"))).distinct()
    rows = stored(prefix_hashes(rows), "chat")

    key = ["length", "h1", "h2"]
    ends = (rows.where("place = length").groupBy(*key)
            .agg(F.min("conversation").alias("conversation"), F.count("*").alias("n_snapshots")))
    begun = rows.where("place < length").select(F.col("place").cast("long").alias("length"), "h1", "h2").distinct()
    kept = ends.join(begun, key, "left_anti").select("conversation", "n_snapshots")

    spoken = F.array_sort(F.collect_list(F.struct("place", render_turn(F.col("role"), F.col("text")).alias("said"))))
    texts = rows.groupBy("conversation").agg(F.count("*").alias("n_turns"), F.array_join(spoken["said"], "").alias("text"))
    return texts.join(kept, "conversation").select(F.col("conversation.id").alias(id_col), "n_turns", "n_snapshots", "text")
