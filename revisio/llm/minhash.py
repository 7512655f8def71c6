"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders all shingles, and a document keeps its ``SKETCH`` smallest. Documents at
the threshold share at least ``AGREE`` of these but for about one pair in two million at a similarity of
0.85, and one in 30,000 at 0.8, so they share
one of the ``SKETCH - AGREE + 1`` values that fewest documents keep. Inverted lists of only these
rare values therefore meet every such pair, while passages that many documents quote open no list.
Within a list the sketch of the union estimates the similarity; documents that pass go with their
full sets into one group, where the exact similarity decides.

Documents with equal sets are one node from the start. Lists and groups beyond ``BLOCK`` documents
are cut into blocks that each meet a few of all the group's documents first. That joins a large group of
near copies, of which each is then sent once; only what stays apart is compared with all the rest, in
pairs of blocks. Only one link for each document is emitted, never all pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.common import connected_components, join_groups, keep_keys, map_groups, prepare_workers
from revisio.llm.shingles import shingle_set
from revisio.session import cut_lineage, written
from revisio.sources.tables import load

SKETCH, AGREE = 32, 16
#: Documents, and shingles of their full sets, in one block of a list or group.
BLOCK, BLOCK_SHINGLES = 512, 4_000_000
#: Documents, on average, that every block of a large list or group meets first.
FIRST = 24


def _fingerprint(s: np.ndarray) -> int:
    """A number for a whole shingle set."""
    return (int((s * np.uint64(0x9E3779B97F4A7C15) ^ (s >> np.uint64(29))).sum(dtype="u8")) ^ len(s)) - (1 << 63)


def _digest(texts) -> pd.DataFrame:
    rows = []
    for text in texts:
        s = shingle_set(text)
        rows.append((len(s), _fingerprint(s), s[:SKETCH].tobytes()))
    return pd.DataFrame(rows, columns=["n_shingles", "node", "sketch"])


def sketch_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` (a fingerprint of id and text), ``n_shingles``, ``node`` (a fingerprint of the whole
    set; null without words) and ``sketch`` (its smallest numbers, packed) of each document."""
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("n_shingles long, node long, sketch binary")
    def digest(texts: pd.Series) -> pd.DataFrame:
        return _digest(texts)

    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), digest(F.coalesce("text", F.lit("")).cast("binary")).alias("d"))
            .select("doc_id", "row", "d.n_shingles", F.when(F.col("d.n_shingles") > 0, F.col("d.node")).alias("node"),
                    "d.sketch"))


def estimate(one: np.ndarray, others: np.ndarray, size: int = SKETCH) -> np.ndarray:
    """Similarity of a sketch to each row of ``others``: the share of the union's smallest
    ``size`` numbers that both have. Sketches are padded at the end with the largest number."""
    pad = np.uint64(0xFFFFFFFFFFFFFFFF)
    both = np.sort(np.concatenate([np.broadcast_to(one, others.shape), others], axis=1), axis=1)
    twice = np.zeros(both.shape, dtype=bool)
    twice[:, 1:] = both[:, 1:] == both[:, :-1]
    real = both != pad
    rank = np.cumsum(real & ~twice, axis=1)  # a number's place in the union
    kept = real & (rank <= size)
    return (twice & kept).sum(axis=1) / np.maximum(1, np.minimum(size, rank[:, -1]))


def _stars(nodes: np.ndarray, linked) -> list[tuple[int, int]]:
    """The smallest node of each component with each other one. ``nodes`` are sorted, and
    ``linked(i, rest)`` says which places of ``rest`` the place ``i`` is linked to."""
    found, rest = [], np.arange(len(nodes))
    while len(rest):
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            queue.extend(rest[hit])
            found.extend((nodes[root], nodes[i]) for i in rest[hit])
            rest = rest[~hit]
    return found


def _unpack(packed) -> np.ndarray:
    out = np.full((len(packed), SKETCH), 0xFFFFFFFFFFFFFFFF, dtype="u8")
    for row, b in zip(out, packed):
        s = np.frombuffer(b, dtype="u8")
        row[:len(s)] = s
    return out


def _estimated_links(group: pd.DataFrame) -> list[tuple]:
    """Components of one list's documents by links whose estimated similarity may reach the threshold."""
    nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
    sketches = _unpack(group["sketch"].to_numpy()[first])
    return _stars(nodes, lambda i, rest: estimate(sketches[i], sketches[rest]) >= AGREE / SKETCH)


def exact_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs with ``100 * intersection >= percent * union``."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column) > 1
    place = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)[shared[column]]
    column = place[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), dtype="f4")  # exact up to 2 ** 24 shingles
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = max(1, 8_000_000 // len(sets))
    for low in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [low, low + step])
        has = np.zeros((len(sets), min(step, int(shared.sum()) - low)), dtype="f4")
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    common = common.astype("i8")
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _exact_links(group: pd.DataFrame, percent: int) -> list[tuple]:
    """Components of one candidate group's documents by the exact similarity of their full sets."""
    nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
    if len(nodes) < 2:
        return []
    linked = exact_links([np.frombuffer(b, dtype="u8") for b in group["shingles"].to_numpy()[first]], percent)
    return _stars(nodes, lambda i, rest: linked[i, rest])


def links_within(rows: DataFrame, key: str, compare) -> DataFrame:
    """Links ``(a, b)`` that join what ``compare`` links among the rows of each ``key``.

    ``rows`` have ``node``, what ``compare`` needs, and ``blocks``, in how many parts their key is to be cut.
    ``compare`` gives the links within a table of rows. Nodes that are already joined are not compared again."""
    rows = written(rows)
    large, ends = rows.where("blocks > 1"), "a long, b long"
    first = rows.where("blocks = 1").withColumn("block", F.lit(0).cast("long"))
    if large.isEmpty():
        return map_groups(first, [key, "block"], compare, ends)

    def own(blocks: str) -> Column:
        return F.expr(f"pmod(xxhash64(node), {blocks})")

    def each(blocks: str) -> Column:
        return F.expr(f"sequence(0L, {blocks} - 1)")

    meets_all = F.expr(f"pmod(xxhash64(node, 1), blocks * {BLOCK}) < {FIRST}")
    dealt = large.withColumn("block", F.explode(F.when(meets_all, each("blocks")).otherwise(F.array(own("blocks")))))
    links = written(map_groups(first.unionByName(dealt), [key, "block"], compare, ends))

    # what is joined by now is a part; the largest part of a key meets the others, and these each other
    large = (large.join(connected_components(links).withColumnRenamed("component", "part"), "node", "left")
             .withColumn("part", F.coalesce("part", "node")))
    parts = large.groupBy(key, "part").agg(F.count("*").alias("n"), F.max("blocks").alias("blocks"))
    apart = written(parts.groupBy(key).agg(
        F.max_by("part", "n").alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"), F.max("blocks").alias("blocks"))
        .where("n > n_main").select(key, "main", F.expr("ceil(blocks * n_main / n)").alias("mains"),
                                    F.expr("ceil(blocks * (n - n_main) / n)").alias("others")))
    large = large.join(apart, key)
    main, other = large.where("part = main"), large.where("part <> main")
    pairs = (main.withColumn("low", own("mains")).withColumn("high", F.explode(each("others")))
             .unionByName(other.withColumn("high", own("others")).withColumn("low", F.explode(each("mains"))))
             .withColumn("side", F.lit(0)))
    among = (other.withColumn("mine", own("others")).withColumn("yours", F.explode(each("others")))
             .where("others = 1 or mine <> yours").withColumn("low", F.least("mine", "yours"))
             .withColumn("high", F.greatest("mine", "yours")).drop("mine", "yours").withColumn("side", F.lit(1)))
    return links.unionByName(map_groups(pairs.unionByName(among), [key, "side", "low", "high"], compare, ends))


def candidate_links(sketches: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all nodes whose sketches say that they may be near-duplicates."""
    nodes = cut_lineage(sketches.where("node is not null").groupBy("node").agg(F.first("sketch").alias("sketch")))

    @F.pandas_udf("array<long>")
    def numbers(packed: pd.Series) -> pd.Series:
        return packed.map(lambda b: np.frombuffer(b, dtype="i8"))

    kept = nodes.select("node", F.explode(numbers("sketch")).alias("value"))
    # values that the same documents keep make one list, named by these documents
    lists = kept.groupBy("value").agg(F.count("*").alias("documents"), F.bit_xor(F.xxhash64("node")).alias("list"))
    # an unshared value is rarer than all others, so it takes a place but opens no list
    rarest = (kept.join(lists.where("documents > 1"), "value")
              .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("documents", "value", "list"))).alias("all"),
                                   F.count("*").alias("n")))
    postings = (rarest.join(nodes, "node")
                .withColumn("agree", F.expr(f"least({AGREE}, ceil(octet_length(sketch) / 16))"))
                .withColumn("taken", F.expr("slice(all, 1, cast(greatest(0, n - agree + 1) as int))"))
                .select("node", "sketch", F.explode(F.expr(
                    "array_distinct(transform(taken, x -> struct(x.documents, x.list)))")).alias("l"))
                .select("node", "sketch", "l.list", F.expr(f"ceil(l.documents / {BLOCK})").alias("blocks")))
    return links_within(postings, "list", _estimated_links).distinct()


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Each document with the size of its shingle set and its component of near-duplicates.

    Documents are linked if the intersection of their sets is at least ``percent`` hundredths (80
    or more) of the union. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable by links, itself included) and ``kept`` (whether that is the document itself), one
    row per input row. Texts that are null or have no words are linked with nothing. A document
    without an id is never kept for others; rows that repeat an id and text share their result, and an
    id that occurs with different texts has a result for each.
    """
    if percent < 80:
        raise ValueError("the sketches find pairs of a similarity of 0.8 or more")
    sketches = cut_lineage(sketch_texts(docs))
    candidates = connected_components(candidate_links(sketches))

    members = sketches.join(candidates, "node").groupBy("node", "component").agg(
        F.min("row").alias("row"), F.max("n_shingles").alias("n"))
    members = cut_lineage(members)
    sizes = members.groupBy("component").agg(F.expr(
        f"greatest(ceil(count(*) / {BLOCK}), ceil(sum(n) / {BLOCK_SHINGLES}))").alias("blocks"))

    @F.pandas_udf("node long, shingles binary")
    def full_set(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t) for t in texts]
        return pd.DataFrame({"node": [_fingerprint(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    texts = keep_keys(docs.select(F.xxhash64("doc_id", "text").alias("row"), "text"), members, "row")
    # joined by the set's own fingerprint, so it doesn't matter whether ids are missing or repeated
    sets = (texts.select(full_set(F.coalesce("text", F.lit("")).cast("binary")).alias("s")).select("s.*")
            .join(members.join(sizes, "component").select("node", "component", "blocks"), "node"))
    links = links_within(sets, "component", partial(_exact_links, percent=percent))
    found = connected_components(links)

    grouped = cut_lineage(sketches.select("doc_id", "n_shingles", "node").join(found, "node", "left")
                          .withColumn("component", F.coalesce("component", "node")).drop("node"))
    smallest = cut_lineage(grouped.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("group_size")).where("group_size > 1"))
    return (join_groups(grouped, smallest, "component")
            .withColumn("component_id", F.coalesce("smallest", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of near-duplicate documents, linked from a similarity of 0.85."""
    return near_duplicates(load(spark, base_dir, "documents"))
