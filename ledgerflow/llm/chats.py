"""Training text from logged chats that were saved again after every turn.

A chat log holds snapshots: the same conversation with two turns, then four, then six. Every turn gets a
rolling hash of the conversation up to it. A conversation whose last hash occurs inside a longer one is a
snapshot of it and goes; of equal conversations the smallest id stays. The rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved

#: Turn numbers per slice: a window sorts one slice of a conversation, however long the conversation is.
SLICE = 1000


def maximal_chats(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                  role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Render each conversation that no other conversation continues: ``conv_id``, ``n_turns``, ``text``.

    Turns are ordered by number, then role and text; a turn number used twice is two turns, while exact
    repeats of a row count once. Turns without a number come first. A null role is written ``unknown`` and a
    null text is empty. Turns without a conversation id belong to no conversation and are left out. Markers
    typed by a user are broken up, so that text cannot end a turn. Other columns are ignored.
    """
    rows = turns.select(F.col(id_column).alias("conv_id"), F.coalesce(F.col(turn_column), F.lit(-1)).cast("long").alias("turn"),
                        F.coalesce(F.col(role_column), F.lit("unknown")).alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    prefixes = saved(turn_prefixes(rows.where("conv_id is not null").distinct()), "chat-prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max(F.struct("place", "first", "second")).alias("end"))
    whole = (lengths.select("conv_id", "end.*").groupBy("place", "first", "second").agg(F.min("conv_id").alias("conv_id")))
    inner = (prefixes.join(lengths.select("conv_id", F.col("end.place").alias("n_turns")), "conv_id").where("place < n_turns")
             .select("place", "first", "second").distinct())
    kept = whole.join(inner, ["place", "first", "second"], "left_anti").select("conv_id", F.col("place").alias("n_turns"))
    return (prefixes.join(kept, "conv_id").groupBy("conv_id", "n_turns")
            .agg(F.sort_array(F.collect_list(F.struct("place", rendered_turn().alias("line")))).alias("lines"))
            .select("conv_id", "n_turns", F.array_join("lines.line", "\n").alias("text")))


def rendered_turn():
    """``<|role|>``, the text and an end marker, with markers inside role and text broken up."""
    plain = [F.replace(F.col(name), F.lit("<|"), F.lit("< |")) for name in ("role", "text")]
    return F.concat(F.lit("<|"), plain[0], F.lit("|>\n"), plain[1], F.lit("\n<|end|>"))


def turn_hashes() -> tuple[Column, Column]:
    """Two hashes of a turn with its place; a prefix's hashes without its last turn's are those of the prefix above."""
    return F.xxhash64("place", "role", "text"), F.xxhash64("text", "role", "place", F.lit(1))


def turn_prefixes(rows: DataFrame) -> DataFrame:
    """Add each turn's ``place`` from 1 and a 128-bit hash (``first``, ``second``) of the turns up to it.

    The hash of a prefix is the exclusive-or of its turns' hashes, which include their places. Places and
    hashes are summed inside slices of turn numbers and then over the slices.
    """
    sliced = rows.withColumn("slice", F.floor(F.col("turn") / SLICE))
    in_order = Window.partitionBy("conv_id", "slice").orderBy("turn", "role", "text")
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("conv_id", "slice").agg(F.count("*").alias("size")).withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    one, two = turn_hashes()
    placed = (sliced.join(offsets.drop("size"), ["conv_id", "slice"]).withColumn("place", F.col("offset") + F.row_number().over(in_order))
              .withColumn("one", one).withColumn("two", two))
    earlier = placed.groupBy("conv_id", "slice").agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")).select(
        "conv_id", "slice", *[F.coalesce(F.bit_xor(name).over(before), F.lit(0)).alias(f"{name}_before") for name in ("one", "two")])
    return placed.join(earlier, ["conv_id", "slice"]).select(
        "conv_id", "role", "text", "place", F.bit_xor("one").over(in_order).bitwiseXOR(F.col("one_before")).alias("first"),
        F.bit_xor("two").over(in_order).bitwiseXOR(F.col("two_before")).alias("second"))
