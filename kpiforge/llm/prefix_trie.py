"""Conversations that start alike, as a trie of their turns.

A trie shows which openings are repeated, and how much text a prefix cache or a
packing of shared contexts saves. Turns are hashed first, so no text is shuffled.
Every conversation is cut into blocks of a few turns, and a block's digest stands
for all of them: conversations are grouped by one block after the other. Where
only one block follows a common beginning, its turns are nodes with the same members,
as they are. Only where several blocks follow are these cut into single turns, which
are grouped again. Equal blocks are one row by then, however many copies there are.

A conversation's prefixes are known by XOR sums of hashes of turn and depth, two of
64 bits each. The smallest id of a node's members, with the depth, names the node.
Sums over a subtree need no walk through it: from some depth on, a conversation is
the smallest member of its nodes, and what it repeats is the text above.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.sources.sinks import write_report

KIND = ["block", "from_a", "from_b", "above", "turns"]
_TURNS = """transform(sequence(1, size(turns)), i -> struct(
    turns[i - 1].depth as depth,
    aggregate(slice(turns, 1, i), from_a, (s, t) -> s ^ t.a) as a, aggregate(slice(turns, 1, i), from_b, (s, t) -> s ^ t.b) as b,
    aggregate(slice(turns, 1, i - 1), from_a, (s, t) -> s ^ t.a) as up_a, aggregate(slice(turns, 1, i - 1), from_b, (s, t) -> s ^ t.b) as up_b,
    aggregate(slice(turns, 1, i - 1), above, (s, t) -> s + t.size) as above,
    i = size(turns) as is_last))"""


class Trie(NamedTuple):
    """``nodes`` has one row per distinct beginning, ``ends`` the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """One row per conversation and block, with the sums of all blocks before it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "conv_id", "depth", F.xxhash64("depth", "a").alias("a"), F.xxhash64("b", "depth").alias("b"), "size")
    grouped = placed.groupBy("conv_id", F.floor((F.col("depth") - 1) / size).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "a", "b", "size"))).alias("turns"),
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("size").alias("size"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return grouped.select(
        "conv_id", "block", "turns",
        F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("from_a"), F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("from_b"),
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("above"), "a", "b", "size",
        F.lead("block").over(Window.partitionBy("conv_id").orderBy("block")).isNull().alias("is_end"))


def _refined(kinds: DataFrame, lone: DataFrame, *sums: str) -> DataFrame:
    """Nodes of all distinct blocks; only blocks beside others are grouped by single turns.

    ``sums`` are SQL expressions over a block's columns and those of ``node``, added up for each node.
    """
    marked = kinds.join(lone.withColumn("is_lone", F.lit(True)), KIND[:3], "left")
    turns = marked.withColumn("node", F.explode(F.expr(_TURNS))).select(
        "is_lone", "first", "node.depth", "node.a", "node.b", "node.up_a", "node.up_b", "node.above", *map(F.expr, sums))
    names = turns.columns[8:]
    plain = ["depth", "a", "b", "up_a", "up_b", "above"]
    forked = turns.where("is_lone is null").groupBy(*plain).agg(F.min("first").alias("first"), *[F.sum(name).alias(name) for name in names])
    return turns.where("is_lone").select(*plain, "first", *names).union(forked)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> Trie:
    """Build the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by their number, null first; those with equal numbers come in
    an order that depends on nothing but their role and text. A null role or text counts as empty. Rows
    without conv_id are left out. ``conversations`` may name further ones (conv_id)
    that have no turns. The root, of depth 0, is the beginning that all share.

    ``nodes`` returns conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes below the node, or itself) and saved_size:
    the code points that the node and those below it needn't hold again when every
    beginning is stored once. ``ends`` returns conv_id, node_conv_id and depth. Without
    conversations, both are empty.
    """
    spark = turns.sparkSession
    blocks = write_report(spark, _blocks(turns, block), "trie-blocks")
    kinds = blocks.groupBy(*KIND).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), F.count(F.when(F.col("is_end"), 1)).alias("n_end"))
    kinds = write_report(spark, kinds, "trie-kinds")
    lone = kinds.groupBy(*KIND[:3]).agg(F.count("*").alias("kinds")).where("kinds = 1").drop("kinds")

    # From which depth on a conversation is the smallest member, and whether nothing follows its end.
    ending = "if(node.is_last, n_end, 0L) as n_end"
    smallest = _refined(kinds, lone, "n", ending).groupBy(F.col("first").alias("conv_id")).agg(
        F.min("above").alias("repeats"), F.max(F.col("n") == F.col("n_end")).cast("long").alias("leaf"))
    ids = turns.where("conv_id is not null").select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id").where("conv_id is not null"))).distinct()
    sizes = blocks.groupBy("conv_id").agg(F.sum("size").alias("size"))
    single = write_report(spark, ids.join(sizes, "conv_id", "left").join(smallest, "conv_id", "left").select(
        "conv_id", F.coalesce("repeats", "size", F.lit(0)).alias("repeats"), F.coalesce("leaf", F.lit(0)).alias("leaf")), "trie-conversations")

    # Of a block's members, only the smallest can stop repeating others within the block.
    summed = blocks.join(single, "conv_id").groupBy(*KIND).agg(
        F.count("*").alias("n"), F.min(F.struct("conv_id", "repeats")).alias("least"), F.sum("repeats").alias("repeats"), F.sum("leaf").alias("leaves"))
    summed = summed.select(*KIND, "n", F.col("least.conv_id").alias("first"), F.col("least.repeats").alias("own"), "repeats", "leaves")
    inner = _refined(
        summed, lone, "n", "leaves",
        "repeats - own - (n - 1) * node.above + greatest(own - node.above, 0L) as saved")
    root = single.agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.sum("leaf").alias("leaves"), F.sum("repeats").alias("saved"))
    root = root.where("n > 0").selectExpr(
        "0L as depth", "0L as a", "0L as b", "null as up_a", "null as up_b", "0L as above", "first", "n", "greatest(leaves, 1L) as leaves", "saved")
    nodes = write_report(spark, inner.union(root), "trie-nodes")

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("first").alias("parent_conv_id"))
    linked = nodes.join(children, ["depth", "a", "b"], "left").join(parents, ["depth", "up_a", "up_b"], "left").select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", F.col("n").alias("n_convs"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_size"))
    last = blocks.where("is_end").select(
        "conv_id", F.expr("turns[size(turns) - 1].depth").alias("depth"), F.expr("from_a ^ a").alias("a"), F.expr("from_b ^ b").alias("b"))
    last = single.select("conv_id").join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("depth", "a", "b")])
    ends = last.join(nodes.select("depth", "a", "b", F.col("first").alias("node_conv_id")), ["depth", "a", "b"])
    return Trie(linked, ends.select("conv_id", "node_conv_id", "depth"))
