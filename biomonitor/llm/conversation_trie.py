"""Merge conversations that start alike into a trie of shared turns.

A node is a distinct sequence of first turns; the root is the empty one. Per
node the trie tells how many conversations pass through it and what sharing
the turns below it saves, so that training or caching can store them once.

Totals of subtrees are rolled up in bands of fixed height. A node adds its
figures to its ancestors inside its band only, at most one band's height.
The tops of the bands form a tree of their own, lower by that factor, which is
rolled up in the same way; the finished totals of the tops then go down to the
band above each. Rounds grow with the logarithm of the depth, and rows never by
more than the height of a band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biomonitor.session import materialize

HEIGHT = 16
# Ids that are put together into one piece of text before hashing.
PIECE_IDS = 1 << 16
NODE = "struct<a:bigint,b:bigint>"
HASH_SUM = "decimal(38,0)"
BEFORE = Window.unboundedPreceding


def _ordered(turns: DataFrame) -> DataFrame:
    """Every turn with its place (from 1) in its conversation.

    Turns are dealt out by ranges of (conversation, turn), so that a very long
    conversation is numbered in several parts, which are then put end to end.
    """
    def content(seed: int) -> Column:
        return F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))

    order = [F.col("turn").asc_nulls_first(), "a", "b"]
    parts = materialize(
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", content(1).alias("a"), content(2).alias("b"),
                F.coalesce(F.length("text"), F.lit(0)).alias("chars"), F.monotonically_increasing_id().alias("row"))
        .repartitionByRange("conv_id", *order, "row").drop("row")
        .withColumn("part", F.spark_partition_id()), "turns")
    conversation = Window.partitionBy("conv_id")
    sizes = (parts.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
             .select("conv_id", "part", F.sum("n").over(conversation).alias("turns"),
                     F.coalesce(F.sum("n").over(conversation.orderBy("part").rowsBetween(BEFORE, -1)), F.lit(0))
                     .alias("earlier")))
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    return materialize(parts.withColumn("place", place).join(sizes, ["conv_id", "part"])
                       .select("conv_id", "part", (F.col("earlier") + F.col("place")).alias("depth"), "turns",
                               "a", "b", "chars"), "turns")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The way of every conversation through the trie, from the root at depth
    0: ``conv_id``, ``depth``, ``node``, ``chars`` (characters of the node's
    last text) and ``ends`` (whether the conversation stops there).

    A node is named by two 64-bit hashes of its turns and their places.
    """
    ordered = _ordered(turns)
    hashes = [F.xxhash64("depth", name).cast("decimal(20,0)").alias(f"hash_{name}") for name in "ab"]
    rows = ordered.select("*", *hashes)
    parts = Window.partitionBy("conv_id").orderBy("part").rowsBetween(BEFORE, -1)
    carried = (rows.groupBy("conv_id", "part").agg(*(F.sum(f"hash_{x}").cast(HASH_SUM).alias(x) for x in "ab"))
               .select("conv_id", "part", *(F.coalesce(F.sum(x).over(parts).cast(HASH_SUM), F.lit(0).cast(HASH_SUM))
                                            .alias(f"from_{x}") for x in "ab")))
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(BEFORE, 0)
    sums = [F.sum(f"hash_{x}").over(so_far).cast(HASH_SUM).alias(f"sum_{x}") for x in "ab"]
    total = [(F.col(f"sum_{x}") + F.col(f"from_{x}")).cast(HASH_SUM) for x in "ab"]
    steps = (rows.select("conv_id", "part", "depth", "turns", "chars", *sums).join(carried, ["conv_id", "part"])
             .select("conv_id", "depth", F.struct(F.xxhash64(F.lit(1), *total).alias("a"),
                                                  F.xxhash64(F.lit(2), *total).alias("b")).alias("node"),
                     "chars", (F.col("depth") == F.col("turns")).alias("ends")))
    known = ordered.where("depth = 1").select("conv_id", "turns")
    if conversations is not None:
        known = known.unionByName(conversations.where("conv_id IS NOT NULL")
                                  .select("conv_id", F.lit(0).cast("long").alias("turns")))
    root = known.groupBy("conv_id").agg(F.max("turns").alias("turns")).select(
        "conv_id", F.lit(0).cast("long").alias("depth"),
        F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("node"),
        F.lit(0).alias("chars"), (F.col("turns") == 0).alias("ends"))
    return materialize(root.unionByName(steps), "conversation-paths")


def band_ancestors(paths: DataFrame, height: int) -> DataFrame:
    """``node`` and ``above``: its ancestors from the top of its band to its
    parent, for all nodes but the root. The lowest nodes of a band are the
    tops of the next."""
    depth = F.col("depth")
    bands = F.array_compact(F.array(F.when(depth > 0, F.floor((depth - 1) / height)),
                                    F.when(depth % height == 0, F.floor(depth / height))))
    higher = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(BEFORE, -1)
    return (paths.select("conv_id", "depth", "node", F.explode(bands).alias("band"))
            .withColumn("above", F.collect_list("node").over(higher))
            .where(F.col("band") * height < depth)
            .groupBy("node").agg(F.first("above").alias("above")))


def subtree_totals(values: DataFrame, paths: DataFrame, names: list[str], height: int = HEIGHT) -> DataFrame:
    """Sum the columns ``names`` of ``values`` (``node``, ``depth``, ``above``)
    over each node's subtree, itself included."""
    top = F.col("depth") % height == 0
    band_top = F.when(top, F.col("node")).otherwise(F.col("above")[0])
    upper = values.groupBy(band_top.alias("node")).agg(
        F.max(F.floor(F.col("depth") / height)).alias("depth"), *(F.sum(name).alias(name) for name in names))
    upper_paths = paths.where(top).withColumn("depth", F.floor(F.col("depth") / height))
    if upper_paths.where("depth > 0").isEmpty():
        done = upper.select("node", *names)
    else:
        upper = materialize(upper.join(band_ancestors(upper_paths, height), "node", "left"), "band-tops")
        done = materialize(subtree_totals(upper, upper_paths, names, height), "band-totals")
    finished = done.select("node", *(F.col(name).alias(f"all_{name}") for name in names))
    inner = F.slice("above", 2, height)
    given = values.join(finished, "node", "left").select(
        F.explode(F.when(top, inner).otherwise(F.concat(inner, F.array("node")))).alias("node"),
        *(F.when(top, F.col(f"all_{name}")).otherwise(F.col(name)).alias(name) for name in names))
    return given.groupBy("node").agg(*(F.sum(name).alias(name) for name in names)).unionByName(done)


def id_list_digests(members: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its ``conv_id`` list, ascending and joined by
    commas. Long lists are joined in pieces by many tasks; only the pieces of
    text meet, and pass through the hash one after another."""
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (batch[name].to_numpy() for name in ("a", "b", "conv_id"))
            new = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            starts = np.unique(np.concatenate([[0], new, np.arange(0, len(ids), PIECE_IDS)])) if len(ids) else []
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(ids) else []
            yield pa.RecordBatch.from_arrays([pa.array(a[starts]) if len(ids) else pa.array([], pa.int64()),
                                              pa.array(b[starts]) if len(ids) else pa.array([], pa.int64()),
                                              pa.array(ids[starts]) if len(ids) else pa.array([], pa.int64()),
                                              pa.array(texts, pa.string())], ["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(node: tuple, state) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])],
                                              ["a", "b", "ends_sha256"])
        node = state = None
        for batch in batches:
            for a, b, ids in zip(*(batch[name].to_pylist() for name in ("a", "b", "ids"))):
                if (a, b) == node:
                    state.update(b",")
                else:
                    if node:
                        yield row(node, state)
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
        if node:
            yield row(node, state)

    pieces = (members.select("node.a", "node.b", "conv_id").repartitionByRange("a", "b", "conv_id")
              .sortWithinPartitions("a", "b", "conv_id")
              .mapInArrow(join_ids, "a long, b long, first long, ids string"))
    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(digest, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``).

    - ``conv_id``: the smallest conversation through the node, ``depth`` its
      number of turns, ``parent_conv_id`` the parent's ``conv_id``
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations through the
      node, its children, and childless nodes in its subtree
    - ``saved_tokens``: characters that need not be stored again in the subtree
    - ``ends_sha256``: digest of the ids of the conversations that end there

    Turns are taken by ``turn``, null first, and equal ones by content; repeated
    rows are turns of their own. A null role or text counts as empty. Rows
    without ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may name ids without any turn, which end at the root.
    Without conversations there is no node.
    """
    paths = conversation_paths(turns, conversations)
    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
                                      F.max("chars").alias("chars"), F.count("*").alias("n_convs"))
    nodes = materialize(nodes.join(band_ancestors(paths, height), "node", "left")
                        .withColumn("parent", F.element_at("above", -1)), "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    values = materialize(nodes.join(children, "node", "left").select(
        "node", "depth", "above", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), "trie-values")
    totals = subtree_totals(values, paths, ["n_leaves", "saved_tokens"], height)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(values.select("node", "n_children"), "node").join(totals, "node")
            .join(id_list_digests(paths.where("ends")), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
