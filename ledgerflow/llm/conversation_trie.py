"""The prefix tree of all conversations, with totals of every subtree.

Chat logs share their beginnings. Every distinct sequence of first turns is a node, and the tokens that a
trainer saves by reading shared turns once are summed over each subtree.

Subtree totals are rolled up in bands of depth. A node adds its value to the ancestors inside its own band
only, so it becomes at most ``height`` rows. The tops of the bands form a tree that is ``height`` times less
deep. The same step completes their totals, and these are then added to the band above. Both the rows per
node and the number of steps stay small, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.chats import turn_hashes, turn_prefixes
from ledgerflow.llm.storage import saved

#: What identifies a node: its depth and a 128-bit hash of its turns. The root has hash 0.
NODE = ["depth", "first", "second"]
#: Conversation ids that share a piece of a node's list: bounds what a task gathers.
PIECE = 4096


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 8) -> tuple[DataFrame, DataFrame]:
    """All nodes of the prefix tree, and the node where every conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by number, those without one
    first, then by role and text; exact repeats of a row count once. A null role or text is empty. Turns
    without a conversation id are left out, and other columns are ignored. ``conversations`` may name more
    ids (``conv_id``) that have no turns: they end at the root.

    The first table has a row per node: ``conv_id`` (the smallest conversation that starts with it),
    ``depth`` (its number of turns, 0 at the root), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_words``: over the subtree, the words of each node's last turn times the
    conversations beyond the first. ``conv_id`` and ``depth`` identify a node. The second table has a row per
    conversation: ``member``, and the ``conv_id`` and ``depth`` of its last node. Without any conversation
    both tables are empty.
    """
    rows = saved(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62))).alias("turn"),
        *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]).distinct(), "trie-turns")
    one, two = turn_hashes()
    steps = turn_prefixes(rows).select(
        "conv_id", F.col("place").alias("depth"), "first", "second", F.col("first").bitwiseXOR(one).alias("first_above"),
        F.col("second").bitwiseXOR(two).alias("second_above"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    starts = ids.distinct().select("conv_id", *[zero.alias(name) for name in steps.columns[1:]])
    paths = saved(steps.union(starts), "trie-paths")

    counted = saved(paths.groupBy(*NODE).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"),
                                             F.max("first_above").alias("first_above"), F.max("second_above").alias("second_above")), "trie-counts")
    children = counted.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("first_above").alias("first"),
                                                  F.col("second_above").alias("second")).agg(F.count("*").alias("n_children"))
    nodes = saved(counted.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero)), "trie-nodes")
    own = nodes.select(*NODE, "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_words"))
    totals = _subtree_totals(own, paths.select("conv_id", *NODE), nodes.agg(F.max("depth")).first()[0] or 0, height)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("first").alias("first_above"), F.col("second").alias("second_above"),
                           F.col("conv_id").alias("parent_conv_id"))
    whole = (nodes.join(totals.drop("conv_id"), NODE).join(parents, ["depth", "first_above", "second_above"], "left")
             .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"))
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select(F.col("conv_id").alias("member"), "end.*")
    return whole, last.join(nodes.select(*NODE, "conv_id"), NODE).select("member", "conv_id", "depth")


def _subtree_totals(own: DataFrame, paths: DataFrame, deepest: int, height: int, unit: int = 1) -> DataFrame:
    """Sums over the subtree of every node whose depth is a multiple of ``unit``.

    ``own`` has the nodes' values and a conversation that passes through each; ``paths`` has all nodes of
    every conversation.
    """
    band = unit * height
    bands = paths.where(F.col("depth") % unit == 0).groupBy("conv_id", F.floor(F.col("depth") / band).alias("band")).agg(
        F.collect_list(F.struct(*NODE)).alias("steps"))
    inside = _added_up(own.withColumn("band", F.floor(F.col("depth") / band)), bands, lambda step: step["depth"] <= F.col("depth"))
    if deepest < band:
        return inside
    inside = saved(inside, "trie-bands")
    tops = saved(_subtree_totals(inside.where(F.col("depth") % band == 0), paths, deepest, height, band), "trie-tops")
    below = _added_up(tops.where("depth > 0").withColumn("band", F.floor(F.col("depth") / band) - 1), bands, lambda step: step["depth"] % band != 0)
    return tops.unionByName(_summed(inside.where(F.col("depth") % band != 0).unionByName(below)))


def _added_up(nodes: DataFrame, bands: DataFrame, reached) -> DataFrame:
    """Add the nodes' values to those nodes of a band on their paths that ``reached`` selects."""
    each = nodes.join(bands, ["conv_id", "band"]).select("conv_id", "n_leaves", "saved_words", F.explode(F.filter("steps", reached)).alias("step"))
    return _summed(each.select("step.*", "conv_id", "n_leaves", "saved_words"))


def _summed(values: DataFrame) -> DataFrame:
    return values.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_words").alias("saved_words"))


def end_checksums(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in ascending order and joined by commas.

    A node at which a third of all conversations end has a long list. Its pieces are built apart from each
    other and only run through the checksum one after the other.
    """
    pieces = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("member")), ",").alias("members"))
    return pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "piece").mapInArrow(
        _checksums, "conv_id long, depth long, ends_sha256 string")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest, done = None, None, []
    for batch in batches:
        for *here, members in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "depth", "members"))):
            if here == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256()
            digest.update(members.encode())
        yield _rows(done)
        done = []
    if node:
        yield _rows([(*node, digest.hexdigest())])


def _rows(done: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*done)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      names=["conv_id", "depth", "ends_sha256"])
