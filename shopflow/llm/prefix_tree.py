"""The tree of shared beginnings of conversations.

Training or serving conversations that start alike can share the work on their
common turns. A node is a distinct beginning; its figures say how many
conversations share it and how many words that saves.

1. Identical conversations collapse into one weighted sequence, with a digest of
   the list of those that end there.
2. Sequences that are a proper beginning of another one are dropped by an
   anti-join; the others are the leaves.
3. The beginnings of all sequences are aggregated with the weights.

A beginning is known by a running digest of its turns, so texts are read once and
never shuffled. Every node belongs to the sequence of its smallest conversation,
which owns the lower end of its own path. A sequence therefore adds up what its
own nodes save and hands the sum to all nodes above, and no step gathers the
conversations of a node: a first turn that all share is a partial sum per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.lookups import lookup
from shopflow.scratch import Scratch

_WORD = r"[^\x20\x09-\x0D]+"
_ID_BLOCK_BITS = 12  # ids of so many bits are joined to one text before they are hashed


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and beginning: ``node``, ``depth``, ``words`` of the last turn and whether it ``ends`` there."""
    spoken = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("real"), "turn", *(F.xxhash64(F.lit(i), *spoken).alias(f"digest{i}") for i in (1, 2)),
        F.regexp_count(spoken[1], F.lit(_WORD)).cast("long").alias("words"))
    roots = (conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id is not null").distinct()
             .select("conv_id", F.lit(0), F.lit(None), F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long")))
    order = Window.partitionBy("conv_id").orderBy("real", F.col("turn").asc_nulls_first(), "digest1", "digest2")
    so_far = lambda i: F.bit_xor(F.when(F.col("real") == 1, F.xxhash64("depth", f"digest{i}")).otherwise(F.lit(0).cast("long"))).over(order)
    return (rows.union(roots).withColumn("depth", F.row_number().over(order).cast("long") - 1)
            .select("conv_id", "depth", F.struct("depth", so_far(1).alias("a"), so_far(2).alias("b")).alias("node"),
                    "words", F.lead("depth").over(order).isNull().alias("ends")))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's id texts joined by commas; a node's rows stand together, in order."""
    node, digest = None, None

    for batch in batches:
        schema = pa.schema([batch.schema.field("node"), ("ends_sha256", pa.string())])
        found = []
        for row_node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if row_node != node:
                if digest:
                    found.append({"node": node, "ends_sha256": digest.hexdigest()})
                node, digest = row_node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pylist(found, schema=schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema=schema)


def _end_lists(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the digest of their ids in numeric order."""
    blocks = (ends.groupBy("node", F.shiftright("conv_id", _ID_BLOCK_BITS).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInArrow(_hash_lists, f"node {ends.schema['node'].dataType.simpleString()}, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, null first, and turns with the same number by a
    digest of role and text; a null role or text counts as empty. Rows without ``conv_id`` are
    left out. ``conversations`` may name further ones, in ``conv_id``, that have no turns.

    Returns ``conv_id`` (the smallest that starts so) and ``depth`` (turns), which identify a
    node, ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children below, itself included), ``saved_tokens`` (over the node and all below:
    words of its last turn times the conversations that share it but one) and ``ends_sha256``
    (of the comma-joined ids of the conversations that end there). Without conversations the
    result is empty.
    """
    scratch = Scratch(turns.sparkSession, "prefix_tree")
    beginnings = scratch.write(_beginnings(turns, turns.select("conv_id").limit(0) if conversations is None else conversations), "beginnings")
    ends = beginnings.where("ends").select("node", "conv_id")
    sequences = scratch.write(ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "sequences")
    leaves = (sequences.join(beginnings.where("not ends").select("node").distinct(), "node", "left_anti")
              .select("conv_id", F.lit(1).alias("leaf")))
    above = Window.partitionBy("conv_id").orderBy("depth")
    paths = scratch.write(
        beginnings.join(sequences.select("conv_id", "weight"), "conv_id").join(leaves, "conv_id", "left")
        .select("conv_id", "depth", "node", "words", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf"),
                F.lag("node").over(above).alias("parent")), "paths")

    shared = scratch.write(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.max("words").alias("words")), "shared")
    own = shared.select("conv_id", F.col("node.depth").alias("depth"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    handed = paths.join(own, ["conv_id", "depth"], "left").select(
        "node", "leaf", F.when(F.col("saved").isNotNull(), F.struct("parent", F.lag("saved", -1).over(below).isNotNull().alias("inside"))).alias("top"),
        F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved"),
        F.lag("saved").over(below).isNotNull().cast("long").alias("child"))
    tree = scratch.write(
        handed.groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
                                   F.sum("child").alias("n_children"), F.max("top").alias("top"))
        .join(shared, "node").join(_end_lists(ends), "node", "left")
        .select("node", "conv_id", "top.parent", F.when(F.col("top.inside"), F.col("conv_id")).alias("parent_conv_id"),
                "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")), "tree")

    # What is left are the first own nodes of sequences.
    known = tree.where("parent is null or parent_conv_id is not null").drop("parent")
    others = lookup(tree.where("parent is not null and parent_conv_id is null").drop("parent_conv_id"),
                    tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent").drop("parent")
    return known.unionByName(others).select(
        "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
