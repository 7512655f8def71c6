"""Helpers the corpus jobs share: fingerprints, folds, size-checked joins, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.session import cut_lineage, ship_package, written

#: Rows of two longs or so that may be broadcast: about 16 MB.
BROADCAST_ROWS = 500_000
BATCH_BYTES, DEFAULT_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in Python workers, and send them smaller batches of texts
    unless the session sets another size than the default: results are several times as large."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES) == DEFAULT_BYTES:
        spark.conf.set(BATCH_BYTES, str(2 << 20))


_HELD: dict[str, dict] = {}


def held(job: str, name, build: Callable):
    """What ``build`` makes, kept by this Python worker under ``name`` while it works for ``job``. The first
    call for another job frees what earlier ones kept, so stages that share workers don't pile up."""
    if job not in _HELD:
        _HELD.clear()
        _HELD[job] = {}
    if name not in _HELD[job]:
        _HELD[job][name] = build()
    return _HELD[job][name]


def text_or_empty(col: str = "text") -> Column:
    """A null text counts as an empty one."""
    return F.coalesce(F.col(col), F.lit(""))


def in_held_out_fold(doc_id: Column) -> Column:
    """True for the fifth of documents that no model may learn from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def keep_keys(df: DataFrame, keys: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``on`` is in ``keys``, or with ``left_anti`` is not. A counted, small
    key table is broadcast so that wide rows need not move; a larger one is joined by shuffle."""
    keys = cut_lineage(keys.select(on))
    if keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    return df.join(keys, on, how)


#: A group with more than this share of all rows is hot. There are at most 10,000 such groups.
HOT_SHARE = 1 / 10_000


def join_groups(rows: DataFrame, groups: DataFrame, on: str) -> DataFrame:
    """``rows`` with the columns of their group, or nulls. ``groups`` has one row for each value of ``on``
    and the number of its rows in ``group_size``. Hot groups are few, so they are broadcast and their rows
    stay where they are; all others are joined by shuffle. Pass checkpointed tables: both are read twice."""
    is_hot = F.col("group_size") > rows.count() * HOT_SHARE
    hot = F.broadcast(groups.where(is_hot))
    return rows.join(hot, on).unionByName(rows.join(hot, on, "left_anti").join(groups.where(~is_hot), on, "left"))


def map_groups(rows: DataFrame, keys: list[str], work: Callable[[pd.DataFrame], list[tuple]],
               schema: str) -> DataFrame:
    """``work`` on each group of ``rows`` with equal ``keys``, for many small groups: a task takes
    its groups one after another from sorted rows and holds one group and one batch at a time."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if batch.empty:
                continue
            ids = batch[keys].to_numpy()
            starts = [0, *((ids[1:] != ids[:-1]).any(axis=1).nonzero()[0] + 1)]
            found = [x for a, b in zip(starts, starts[1:]) for x in work(batch.iloc[a:b])]
            rest = batch.iloc[starts[-1]:]
            yield pd.DataFrame(found, columns=names)
        if rest is not None:
            yield pd.DataFrame(work(rest), columns=names)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents outside
    the held-out fold, chosen by a hash of the id. Null ids and labels are left out; if an id has
    several labels the highest counts."""
    place = F.xxhash64("doc_id")
    known = cut_lineage(labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~in_held_out_fold(F.col("doc_id")))
                        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
                        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi"))
    # a cut by hash leaves little more than is wanted, so that no task sorts much of a large table
    last = min(2**63 - 1, (12 * rows << 64) // (10 * max(1, known.count())) - 2**63)
    chosen = known.where(place <= last).orderBy(place, "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(cut_lineage(chosen)), "doc_id")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links`` (columns ``a``, ``b``).

    Each round maps every node to the first of its neighbours and itself and contracts the links by
    that map, until none is left; then the maps are composed. Nodes are ordered by number in the
    first round, which is all that stars around their smallest node need, and at random afterwards,
    so that long chains shrink too. ``component`` is some node of the component. Everything stays
    distributed, and each round is written to the shared folder.
    """
    links = written(links.select("a", "b").distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links, maps = links.where("a <> b"), []
    while not links.isEmpty():
        def order(node: str, salt: int = len(maps)) -> Column:
            return F.struct((F.xxhash64(node, F.lit(salt)) if salt else F.col(node)).alias("p"), F.col(node).alias("n"))

        both = links.union(links.select("b", "a"))
        first = written(both.groupBy("a").agg(F.min(order("b")).alias("m"))
                            .select("a", F.least(F.col("m"), order("a"))["n"].alias("to")))
        maps.append(first)
        links = written(
            links.join(first, "a").select(F.col("to").alias("ta"), "b")
            .join(first.select(F.col("a").alias("b"), F.col("to").alias("tb")), "b").where("ta <> tb")
            .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct())
    found = nodes.select("node", F.col("node").alias("component"))
    for first in maps:
        found = found.join(first.select(F.col("a").alias("component"), "to"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component"))
    return written(found)
