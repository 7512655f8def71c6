"""A trie of conversations by their common beginnings, with totals over each subtree.

Every turn knows its prefix by two 64-bit numbers, so turns with equal beginnings meet in one node by
plain aggregation. A node with a single conversation has totals that are known at once. The others are
taken from the deepest level upwards: a node's totals wait in a priority queue until its parent's turn
comes. Subtrees with a small share of all conversations are the shards, worked on in parallel; what they
send to parents outside goes through Spark's shuffle, summed beforehand, to the few nodes above them.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisio.llm.common import prepare_workers, text_or_empty
from revisio.llm.runs import joined_digests, run_starts, running, sorted_blocks
from revisio.session import cut_lineage

#: A node above the shards is the root or has more than this share of all conversations. At most 10,000 nodes of a level
#: have it, so at most 10,000 times as many as a mean conversation has turns; and a shard's queue holds at
#: most half this share, as each waiting total is of two conversations or more.
TOP_SHARE = 1 / 10_000
NODE, PARENT = ["depth", "a", "b"], ["parent_depth", "parent_a", "parent_b"]
SENT = ["children", "passed", "leaves", "saved"]


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``depth`` (from 1), the prefix up to it (``a``, ``b``), the prefix
    before it (``parent_a``, ``parent_b``) and the text's length in ``chars``."""
    role, text = text_or_empty("role"), text_or_empty()
    order = ["placed", "turn", "content"]
    light = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").isNotNull().alias("placed"), F.coalesce("turn", F.lit(0)).alias("turn"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"),
        F.length(text).cast("long").alias("chars"))
    rows = running(sorted_blocks(light, "conv_id", *order), "conv_id", order, F.lit(1), F.sum, lambda x, y: x + y, "depth")
    for seed, name in enumerate(("a", "b")):
        # the combination of a number for each turn and its depth stands for the whole sequence
        rows = rows.withColumn("own", F.xxhash64(F.lit(seed), "depth", "content"))
        rows = running(rows, "conv_id", ["depth"], F.col("own"), F.bit_xor, lambda x, y: x.bitwiseXOR(y), name)
        rows = rows.withColumn(f"parent_{name}", F.col(name).bitwiseXOR(F.col("own")))
    return cut_lineage(rows.select("conv_id", *NODE, "parent_a", "parent_b", "chars"))


def _sum_upwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals of nodes that come shard by shard, the deepest level first."""
    queue: list[tuple] = []  # (-depth, a, b) of a parent, and what one child sends it
    shard = None
    for batch in batches:
        if batch.empty:
            continue
        rows, shards = [], batch[["shard_a", "shard_b"]].to_numpy()
        starts = set(run_starts(shards))
        values = batch[[*NODE, *PARENT, "n_convs", "ends", "own", *SENT]].to_numpy().tolist()
        for i, (depth, a, b, up, up_a, up_b, n, ends, own, children, passed, leaves, saved) in enumerate(values):
            if i in starts and shard != (shard := tuple(shards[i])):
                queue.clear()  # only the last shard's root is left, whose parent is elsewhere
            while queue and queue[0][:3] == (-depth, a, b):
                _, _, _, more, more_leaves, more_saved = heappop(queue)
                children, passed, leaves, saved = children + 1, passed + more, leaves + more_leaves, saved + more_saved
            alone = n - ends - passed  # conversations that go on by themselves from here
            children, leaves, saved = children + alone, leaves + alone, saved + own
            leaves = leaves if children else 1
            rows.append((depth, a, b, children, leaves, saved))
            heappush(queue, (-up, up_a, up_b, n, leaves, saved))
        yield pd.DataFrame(rows, columns=[*NODE, "n_children", "n_leaves", "saved_tokens"])


def _totals(nodes: DataFrame) -> DataFrame:
    """``n_children``, ``n_leaves`` and ``saved_tokens`` of ``nodes`` with ``shard_a`` and ``shard_b``."""
    return (nodes.repartition("shard_a", "shard_b").sortWithinPartitions("shard_a", "shard_b", F.desc("depth"), "a", "b")
            .mapInPandas(_sum_upwards, "depth long, a long, b long, n_children long, n_leaves long, saved_tokens long"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, top_share: float = TOP_SHARE) -> DataFrame:
    """A row for each distinct sequence of first turns in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in order, nulls first; those at one place by a digest of their content. Null roles and
    texts count as empty; rows without ``conv_id`` are left out. ``conversations`` (``conv_id``) may name
    conversations without turns. Returns ``conv_id`` (the smallest with this beginning), ``depth``,
    ``parent_conv_id`` (null for the root, the empty beginning), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters not stored again, over the subtree) and ``ends_sha256``, the digest of the
    ids, joined by commas in order, of conversations that end here. Without conversations there is no row.
    """
    prepare_workers(turns.sparkSession)
    paths = prefixes(turns)
    convs = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        convs = ids.join(convs, "conv_id", "full")
    none = F.struct(*(F.lit(0).cast("long").alias(c) for c in NODE))
    convs = cut_lineage(convs.select("conv_id", F.coalesce("end", none).alias("end")).select("conv_id", "end.*"))
    n = convs.count()

    root = convs.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("parent_a").alias("parent_a"),
        F.min("parent_b").alias("parent_b"), F.max("chars").alias("chars"))
    ends = convs.groupBy(*NODE).agg(F.count("*").alias("ends"))
    zero = [F.lit(0).cast("long").alias(c) for c in (*NODE, "parent_a", "parent_b", "chars")]
    nodes = cut_lineage(nodes.unionByName(root.select("*", *zero)).join(ends, NODE, "left")
                        .withColumn("ends", F.coalesce("ends", F.lit(0))).withColumn("parent_depth", F.col("depth") - 1)
                        .withColumn("own", (F.col("n_convs") - 1) * F.col("chars")).drop("chars"))
    is_top = ((F.col("n_convs") > n * top_share) | (F.col("depth") == 0)) & (F.col("n_convs") > 1)
    top, shared = nodes.where(is_top), nodes.where(~is_top & (F.col("n_convs") > 1))

    # a conversation's first node below the top is the root of its shard
    shards = paths.join(F.broadcast(top.select(*NODE)), NODE, "left_anti").groupBy("conv_id").agg(
        F.min(F.struct(*NODE)).alias("root")).select("conv_id", F.col("root.a").alias("shard_a"), F.col("root.b").alias("shard_b"))
    nothing = [F.lit(0).cast("long").alias(c) for c in SENT]
    below = cut_lineage(_totals(shared.join(shards, "conv_id").select("*", *nothing)))
    sent = (below.join(shared, NODE).join(F.broadcast(top.select(F.col("depth").alias("parent_depth"), F.col("a").alias("parent_a"),
                                                                F.col("b").alias("parent_b"))), PARENT)
            .groupBy(*PARENT).agg(F.count("*").alias("children"), F.sum("n_convs").alias("passed"),
                                  F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
            .toDF(*NODE, *SENT))
    above = _totals(top.join(sent, NODE, "left").fillna(0, SENT)
                    .withColumns({"shard_a": F.lit(0).cast("long"), "shard_b": F.lit(0).cast("long")}))
    single = nodes.where("n_convs = 1").select(*NODE, (1 - F.col("ends")).alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                                               F.lit(0).cast("long").alias("saved_tokens"))
    totals = below.unionByName(above).unionByName(single)

    digests = joined_digests(convs.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").withColumn("id", F.col("conv_id").cast("string")),
                             NODE, "id", ",", "ends_sha256")
    return (_with_parents(nodes, is_top).join(totals, NODE).join(digests, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _with_parents(nodes: DataFrame, is_top: Column) -> DataFrame:
    """``nodes`` with ``parent_conv_id``. Only parents at the top may have very many children."""
    parents = nodes.select(*(F.col(c).alias(p) for c, p in zip(NODE, PARENT)), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    top = F.broadcast(parents.where(is_top).drop("n_convs"))
    return nodes.join(top, PARENT).unionByName(
        nodes.join(top, PARENT, "left_anti").join(parents.where(~is_top).drop("n_convs"), PARENT, "left"))
