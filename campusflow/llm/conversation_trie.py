"""The prefix trie of a table of conversations.

A node is a different way for conversations to begin: the root is no turn at all, a node of depth
d is a sequence of d turns. Equal conversations are first collapsed into one sequence with their
number as its weight, so that thousands of copies cost as much as one. Sequences that begin no
other are leaves. The prefixes of the sequences are then added up by weight.

A prefix is known by two 64-bit hashes, each the exclusive or of one hash for every turn and its
place. A running window gives them all, so no text is shuffled and no list of turns is built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.stored import stored
from campusflow.session import ship_package

#: Ids of conversations that end at one node are joined to text in pieces of at most this many.
PIECE = 4096


class Trie(NamedTuple):
    """`nodes` has one row for each node; `ends` says at which node each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the trie of turns (conv_id, turn, role, text).

    `nodes` holds `node` (its key), `conv_id` (the smallest member: a conversation that begins so),
    `depth`, `parent_conv_id` (null for the root), `n_convs` (members), `n_children`, `n_leaves`
    (childless nodes below it, or itself) and `saved_chars`: what is saved by keeping the texts of
    its part of the trie once instead of once for each member. `ends` holds (conv_id, node).

    Turns are ordered by `turn`, null first, then by role and text; a repeated turn counts each
    time. A null role or text is empty. `conversations` (conv_id) may add some without turns. With
    neither there are no nodes. Other columns are ignored. A conversation is numbered in one task,
    which streams its turns, so a very long one takes time but not memory.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select("conv_id", "turn", role.alias("role"), F.length(text).cast("long").alias("chars"),
                          F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "h1", "h2")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = stored(
        placed.select("*", F.xxhash64("h1", "depth").alias("a"), F.xxhash64("h2", "depth").alias("b"))
        .select("conv_id", "depth", "chars", "a", "b", F.bit_xor("a").over(so_far).alias("to_a"),
                F.bit_xor("b").over(so_far).alias("to_b"), F.sum("chars").over(so_far).alias("total"),
                F.lead("depth").over(Window.partitionBy("conv_id").orderBy("depth")).isNull().alias("last"))
        .selectExpr("conv_id", "depth", "chars", "total", "last", "struct(to_a AS a, to_b AS b) AS node",
                    "struct(to_a ^ a AS a, to_b ^ b AS b) AS parent"), "conversation-prefixes")
    root = "struct(0L AS a, 0L AS b) AS node"

    ends = rows.where("last").select("conv_id", "node", "total")
    if conversations is not None:
        ends = ends.unionByName(conversations.select("conv_id").distinct().join(ends, "conv_id", "left_anti")
                                .selectExpr("conv_id", root, "0L AS total"))
    ends = stored(ends, "conversation-ends")

    # Collapse equal conversations, and mark the sequences that are no proper prefix of another.
    sequences = ends.groupBy("node").agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id"),
                                         F.min("total").alias("whole"))
    leaves = sequences.join(rows.select(F.col("parent").alias("node")).distinct(), "node", "left_anti") \
        .select("conv_id", F.lit(1).alias("leaf"))

    # A node's text is kept by its smallest member. The nodes that a sequence keeps are its last ones,
    # so of what lies below a node it keeps all that it has there, or all that it keeps at all.
    kept = rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("chars").alias("chars")) \
        .groupBy("conv_id").agg(F.sum("chars").alias("kept"))
    sequences = stored(
        sequences.join(leaves, "conv_id", "left").join(kept, "conv_id", "left")
        .select("conv_id", "weight", "whole", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("kept", F.lit(0)).alias("kept")),
        "conversation-sequences")

    below = F.expr("whole - total + chars")
    nodes = stored(
        rows.select("conv_id", "depth", "chars", "total", "node", "parent").join(sequences, "conv_id")
        .unionByName(sequences.selectExpr("*", "0L AS depth", "0L AS chars", "0L AS total", root), allowMissingColumns=True)
        .groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
            F.sum(F.col("weight") * below - F.least(below, "kept")).alias("saved_chars")), "conversation-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(
        nodes.join(children, "node", "left").join(parents, "parent", "left")
        .select("node", "conv_id", "depth", "parent_conv_id", "n_convs",
                F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_chars"),
        ends.select("conv_id", "node"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and comma-joined.

    The ids of one node are hashed as they stream by, so any number may end there.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        schema = pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append({"node": node, "ends_sha256": state.hexdigest()})
                node, state = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], schema)

    ship_package(ends.sparkSession)
    ids = F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>"))
    return ends.groupBy("node", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(ids.alias("ids")) \
        .repartition("node").sortWithinPartitions("node", "piece") \
        .mapInArrow(digest, "node struct<a:long,b:long>, ends_sha256 string")
