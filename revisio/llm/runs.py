"""Rows in order: sorted blocks that spread one long group over many tasks, and digests of runs."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisio.session import cut_lineage


def sorted_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` sorted by ``order`` over all partitions, with the partition's number as ``part``.
    A group with many rows spans several partitions. The result is checkpointed, so it keeps its
    partitions however often it is read."""
    return cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("part", F.spark_partition_id()))


def run_starts(ids) -> list[int]:
    """Where runs of equal rows of the two-dimensional array ``ids`` start."""
    return [0, *((ids[1:] != ids[:-1]).any(axis=1).nonzero()[0] + 1).tolist()]


def joined_digests(rows: DataFrame, keys: list[str], item: str, separator: str, name: str) -> DataFrame:
    """SHA-256 in lower-case hexadecimal of each run's ``item`` texts, joined by ``separator``.

    Rows of equal ``keys`` (longs) must lie in one partition next to each other, in the order wanted.
    They are hashed as they pass, so a run may be longer than memory."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = digest = None
        for batch in batches:
            if batch.empty:
                continue
            ids, items, done = batch[keys].to_numpy(), batch[item].to_numpy(), []
            starts = run_starts(ids)
            for a, b in zip(starts, [*starts[1:], len(ids)]):
                if key == (now := tuple(ids[a].tolist())):
                    digest.update(separator.encode())
                else:
                    if key is not None:
                        done.append((*key, digest.hexdigest()))
                    key, digest = now, sha256()
                digest.update(separator.join(items[a:b]).encode())
            yield pd.DataFrame(done, columns=[*keys, name])
        if key is not None:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=[*keys, name])

    return rows.select(*keys, item).mapInPandas(run, ", ".join([*(f"{k} long" for k in keys), f"{name} string"]))


def running(blocks: DataFrame, key: str, order: list[str], value: Column, total, joined, name: str) -> DataFrame:
    """Rows of ``sorted_blocks`` with the running ``total`` (``F.sum`` or the like) of ``value`` within each
    ``key``, by ``order``. Each block is totalled by itself; ``joined`` adds what earlier blocks of the key
    bring, of which there are few. So no task takes a whole long group."""
    blocks = blocks.withColumn(name, value)
    parts = blocks.groupBy(key, "part").agg(total(name).alias("_total"))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(key, "part", F.coalesce(total("_total").over(earlier), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(key, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (blocks.join(carried, [key, "part"]).withColumn(name, joined(total(name).over(within), F.col("_carried")))
            .drop("_carried"))
