"""Near-duplicate vectors of equal label, found in a forest of random-projection trees.

Each tree splits the vectors of a label at the median of a random projection, again and again, until
a leaf holds at most ``LEAF``. Vectors near a median go to both sides, so close pairs seldom part.
Equal vectors are one node. The links within leaves only form components: a large group of near copies
is split over many leaves, and most of its pairs share none. All pairs of a component are then compared
by their cosine in double precision, in pairs of blocks, so no task takes a whole large component.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.common import connected_components, map_groups, prepare_workers
from revisio.session import cut_lineage
from revisio.sources.tables import load

#: Trees, vectors in a leaf, and the share of a node's vectors on each side of its median that spill.
TREES, LEAF, SPILL = 8, 2048, 0.1
#: Vectors in a block of a component, the blocks up to which this holds, numbers in a block of any
#: component, and vectors to each side of one comparison. Each vector is sent once for each block.
BLOCK, SPREAD, BLOCK_NUMBERS, TILE = 512, 12, 4_000_000, 2048


def _directions(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype("f8")
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that no square is lost
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _joined(group: pd.DataFrame, cosine: float) -> list[tuple]:
    """Each linked node of a leaf with one node of its component there."""
    x = _directions(group["vector"])
    linked = x @ x.T >= cosine
    np.fill_diagonal(linked, False)
    nodes, root, rest = group["node"].to_numpy(), np.arange(len(x)), linked.any(axis=1)
    some = np.flatnonzero(rest)
    for i in some:
        queue = [i] if rest[i] else []
        rest[i] = False
        while queue:
            new = np.flatnonzero(linked[queue.pop()] & rest)
            root[new], rest[new] = i, False
            queue.extend(new)
    return [(int(nodes[i]), int(nodes[root[i]])) for i in some]


def _counted(group: pd.DataFrame, cosine: float) -> list[tuple]:
    """Links of each node to the other block of its group, or within the block if there is but one."""
    x, copies, nodes = _directions(group["vector"]), group["copies"].to_numpy(), group["node"].to_numpy()
    links, first = np.zeros(len(x), dtype="i8"), (group["block"] == group["low"]).to_numpy()
    one = bool((group["low"] == group["high"]).iloc[0])
    left = np.flatnonzero(first)
    right = left if one else np.flatnonzero(~first)
    for i in range(0, len(left), TILE):
        a = left[i:i + TILE]
        for j in range(0, len(right), TILE):
            b = right[j:j + TILE]
            linked = x[a] @ x[b].T >= cosine
            if one:
                linked &= a[:, None] != b
            links[a] += linked @ copies[b]
            if not one:
                links[b] += copies[a] @ linked
    return [(int(n), int(c)) for n, c in zip(nodes, links) if c]


def _count_links(members: DataFrame, cosine: float) -> DataFrame:
    """``(node, links)`` by comparing all pairs of each component of ``members`` (``node``,
    ``component``, ``vector``, ``copies``), dealt out as pairs of blocks."""
    blocks = members.groupBy("component").agg(F.expr(
        f"greatest(least({SPREAD}, ceil(count(*) / {BLOCK})), ceil(sum(size(vector)) / {BLOCK_NUMBERS}))").alias("blocks"))
    met = (members.join(blocks, "component")
           .withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
           .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
           .select("node", "component", "vector", "copies", "block",
                   F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    counted = map_groups(met, ["component", "low", "high"], partial(_counted, cosine=cosine), "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def _leaves(nodes: DataFrame, size: int) -> DataFrame:
    """``(node, leaf)`` for every leaf that holds a node of ``(node, kind, vector)``."""
    largest = nodes.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    levels = math.ceil(max(0, math.log(max(largest, 1) / size) / -math.log(0.5 + SPILL)))
    if not levels:
        return nodes.select("node", F.col("kind").alias("leaf"))

    @F.pandas_udf("array<array<double>>")
    def projected(vectors: pd.Series) -> pd.Series:
        def project(v: np.ndarray) -> list:
            if len(v) not in axes:
                axes[len(v)] = np.random.default_rng(len(v)).normal(size=(TREES, levels, len(v)))
            v = v.astype("f8") / np.abs(v).max()
            return (axes[len(v)] @ (v / np.linalg.norm(v))).tolist()

        axes: dict[int, np.ndarray] = {}
        return vectors.map(project)

    rows = nodes.select("node", "kind", F.posexplode(projected("vector")).alias("tree", "p")).select(
        "node", F.xxhash64("kind", "tree").alias("leaf"), "p")
    for level in range(levels):
        rows, at = cut_lineage(rows), F.get("p", F.lit(level))
        cuts = rows.groupBy("leaf").agg(
            F.count("*").alias("n"),
            F.percentile_approx(at, [0.5 - SPILL, 0.5 + SPILL], 1000).alias("cut")).where(F.col("n") > size)
        sides = F.when(F.col("n").isNull(), F.array("leaf")).otherwise(F.filter(F.array(
            F.when(at <= F.col("cut")[1], F.xxhash64("leaf", F.lit(0))),
            F.when(at >= F.col("cut")[0], F.xxhash64("leaf", F.lit(1)))), lambda leaf: leaf.isNotNull()))
        rows = rows.join(cuts, "leaf", "left").select("node", F.explode(sides).alias("leaf"), "p")
    return rows.select("node", "leaf")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, leaf: int = LEAF) -> DataFrame:
    """Links and component of each row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Rows of equal label and length are linked if their cosine is at least ``cosine``. Returns
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest id reachable
    by links, itself included) and ``kept`` (whether that is the row itself). Rows without a label,
    and vectors that are null, empty, zero or hold a null or non-finite number, are linked with none."""
    prepare_workers(vectors.sparkSession)
    e = F.col("embedding")
    finite = F.forall(e, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(e, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", e, F.when(usable, F.xxhash64("label", e)).alias("node"))
    nodes = cut_lineage(rows.where("node is not null").groupBy("node").agg(
        F.first(F.xxhash64("label", F.size(e))).alias("kind"), F.first(e).alias("vector"),
        F.count("*").alias("copies")))
    met = map_groups(nodes.select("node", "vector").join(_leaves(nodes, leaf).distinct(), "node"),
                     ["leaf"], partial(_joined, cosine=cosine), "a long, b long")
    components = connected_components(met)
    links = _count_links(nodes.select("node", "vector", "copies").join(components, "node"), cosine)
    found = (nodes.select("node", "copies").join(links, "node", "left").join(components, "node", "left")
             .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    grouped = cut_lineage(rows.select("vec_id", "node").join(found, "node", "left"))
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    return (grouped.join(smallest, "component", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("smallest", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of near-duplicate embeddings from a cosine of 0.93."""
    return near_duplicate_vectors(load(spark, base_dir, "embeddings"))
