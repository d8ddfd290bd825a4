"""The prefix trie of conversations: which beginnings are shared, and what sharing them saves.

A node is a distinct sequence of first turns. Building one row per node and conversation would
repeat popular conversations as often as they occur, so they are collapsed first:

1. Equal conversations become one sequence with a weight and the list of its conversations.
2. Sequences that are proper prefixes of others are told apart by an anti-join; the rest are leaves.
3. Every sequence adds its weight to each of its prefixes.

Only hashes, lengths and ids are shuffled; a sequence is never held in one row, so that a very long
conversation is as good as a short one.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.llm.sorted_groups import by_key
from reelstar.session import checkpoint_folder

IDS_PER_ROW = 4096
NODE = ["depth", "node"]


def _turn_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "role", "text")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth from 0: ``conv_id, depth, node, parent, chars, last``.

    ``node`` stands for the turns up to this depth: two 64-bit sums of hashes of place and turn.
    """
    said = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = said.select("conv_id", F.lit(1).alias("said"), "turn", "role", F.length("text").alias("chars"),
                        _turn_key(1).alias("a"), _turn_key(2).alias("b"))
    roots = conversations.filter(F.col("conv_id").isNotNull()).select("conv_id").distinct()
    rows = keyed.unionByName(roots.withColumn("said", F.lit(0)).withColumn("chars", F.lit(0)), allowMissingColumns=True)
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "role", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("depth", F.row_number().over(order) - 1)
    sums = [F.bit_xor(F.xxhash64("depth", x)).over(so_far).alias(x) for x in ("a", "b")]
    rows = rows.select("conv_id", "depth", "chars", F.struct(*sums).alias("node"),
                       F.lead("depth").over(order).isNull().alias("last"),
                       *(F.col(x) for x in ("said", "turn", "role", "a", "b")))
    return rows.select("conv_id", *NODE, F.lag("node").over(order).alias("parent"),
                       F.col("chars").cast("long").alias("chars"), "last")


def _digests(frames):
    """SHA-256 of each node's joined id lists, which come in order and are read once."""
    key, digest = None, None
    for frame in frames:
        done = []
        for depth, a, b, ids in frame[["depth", "a", "b", "ids"]].itertuples(index=False):
            if (depth, a, b) == key:
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append((*key, digest.hexdigest()))
            key, digest = (depth, a, b), sha256(ids.encode())
        yield pd.DataFrame(done, columns=["depth", "a", "b", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["depth", "a", "b", "ends_sha256"])


def end_lists(ends: DataFrame) -> DataFrame:
    """The ids of the conversations that end at each node, ascending, as text.

    A popular node has many rows: ``block`` orders them, and each holds ids of one range of
    ``IDS_PER_ROW`` numbers, so that no list outgrows a row.
    """
    block = F.floor(F.col("conv_id") / IDS_PER_ROW).alias("block")
    ids = F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",")
    return ends.groupBy(*NODE, block).agg(ids.alias("ids"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id`` integer, ``turn, role, text``).

    ``conversations`` may name more ``conv_id``s, which have no turns and end at the root. Columns:

    * ``conv_id``: the smallest conversation that begins with the node's turns; ``depth``: how many
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root
    * ``n_convs, n_children, n_leaves``: conversations, child nodes, and childless nodes at or below
    * ``saved_tokens``: characters of text that need not be processed again at or below the node if
      each node is processed once instead of once per conversation
    * ``ends_sha256``: digest of the comma-joined ids of the conversations that end here

    Turns stand in the order of ``turn``, null first, those of equal ``turn`` in that of role and a
    hash. A null role or text is empty. Rows that repeat each other are turns of their own. Rows
    without ``conv_id`` belong to no conversation. No conversations give no nodes, not even a root.
    """
    checkpoint_folder(turns.sparkSession)
    conversations = turns if conversations is None else conversations
    prefixes = _prefixes(turns, conversations).checkpoint()

    ends = prefixes.filter("last").select("conv_id", *NODE)
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    paths = prefixes.join(sequences.select("conv_id", "weight"), "conv_id").checkpoint()

    inner = paths.filter("not last").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # Of the sequences through a node, the one with the smallest id owns it. It then owns all its
    # deeper nodes too, so each sequence owns its nodes from some depth on.
    owned = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id")).groupBy("conv_id").agg(
        F.min("depth").alias("owned_from"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    own = F.when(F.col("depth") >= F.col("owned_from"), F.col("chars")).otherwise(0)
    # Characters below a node: all of them count once per conversation, those of owned nodes once too often.
    saved = F.sum(F.col("chars") * F.col("weight") - own).over(below)
    rows = paths.join(leaves, "conv_id", "left").join(owned, "conv_id", "left").withColumn("saved", saved)
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum("saved").alias("saved_tokens")).checkpoint()

    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    inner_nodes = nodes.join(children, NODE).select(
        (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    lists = end_lists(ends).select("depth", "node.*", "block", "ids")
    digests = by_key(lists, "depth", "a", "b").sortWithinPartitions("depth", "a", "b", "block").mapInPandas(
        _digests, "depth int, a long, b long, ends_sha256 string").select(
        "depth", F.struct("a", "b").alias("node"), "ends_sha256")
    found = nodes.join(children, NODE, "left").join(digests, NODE, "left").join(inner_nodes, ["depth", "parent"], "left")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
