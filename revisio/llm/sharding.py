"""Shards of nearly equal bytes that keep equal texts together.

Equal texts form an atomic group, and groups are ordered by a hash of their text. The shards are
runs of this order: a binary search finds the smallest capacity at which filling shards greedily
needs no more than the wanted number, and the cuts keep to it.

The order never comes to the driver. The search works on cells, which are ranges of the hash with
their summed sizes. Taking a cell as divisible anywhere gives a lower bound of the capacity, taking
it as whole an upper bound. While these differ, the few cells in which a cut may fall are split
further, so each step collects a bounded number of sums however many groups there are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisio.llm.common import text_or_empty
from revisio.session import cut_lineage
from revisio.sources.tables import load

#: Bits of the hash that name the first cells, and bits added by each split.
FIRST_BITS, SPLIT_BITS = 14, 8
#: Rows that are numbered together within a shard.
NUMBERED_ROWS = 20_000


def greedy_cuts(sizes: list[int], ends: list[int], capacity: int, divisible: list[bool] | None = None) -> list[int]:
    """Positions in bytes at which shards of at most ``capacity`` end if each is filled in turn.

    ``ends`` has the running sums of ``sizes``. Cells are whole unless ``divisible``; none that is
    whole may exceed the capacity."""
    cuts, at = [], 0
    while at < ends[-1]:
        full = at + capacity
        k = bisect_right(ends, full)  # the first cell that doesn't fit
        if k < len(ends):
            full = full if divisible and divisible[k] else ends[k] - sizes[k]
        at = min(full, ends[-1])
        cuts.append(at)
    return cuts


def least_capacity(sizes: list[int], shards: int, divisible: list[bool] | None = None) -> int:
    """The smallest capacity at which greedy filling needs at most ``shards`` shards."""
    ends = list(accumulate(sizes))
    largest = max((s for i, s in enumerate(sizes) if not (divisible and divisible[i])), default=1)
    low, high = max(largest, -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, ends, middle, divisible)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def even_starts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Cells at which the shards after the first begin: of all cuts that keep to ``capacity``, each
    is the one that leaves the rest of the bytes most evenly to the rest of the shards."""
    edges = [0, *ends]
    last = [len(ends)]  # the cell from which on 0, 1, ... shards can hold the rest
    for _ in range(shards):
        last.append(bisect_left(edges, edges[last[-1]] - capacity))
    starts, at = [], 0
    for left in range(shards - 1, 0, -1):
        even = edges[at] + (edges[-1] - edges[at]) / (left + 1)
        cell = bisect_left(edges, even)
        cell -= cell > at and even - edges[cell - 1] < edges[cell] - even
        at = min(max(cell, at, last[left]), bisect_right(edges, edges[at] + capacity) - 1)
        starts.append(at)
    return starts


def _splits(groups: DataFrame, bits: int, names: list[int] | None = None) -> list[tuple[int, int, int, int]]:
    """``(first hash, bits, size, groups)`` of the cells that ``bits`` name, or of the parts of those
    in ``names``."""
    finer = bits if names is None else min(bits + SPLIT_BITS, 64)
    if names is not None:
        groups = groups.where(F.shiftright("hash", 64 - bits).isin(names))
    cell = F.shiftright("hash", 64 - finer) if finer < 64 else F.col("hash")
    rows = groups.groupBy(cell.alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    return [(r.cell << (64 - finer), finer, r.size, r.n) for r in rows]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """Hashes at which the shards after the first begin, for groups of distinct ``hash`` and ``size``."""
    cells = sorted(_splits(groups, FIRST_BITS))
    while cells:
        sizes, divisible = [c[2] for c in cells], [c[3] > 1 for c in cells]
        ends = list(accumulate(sizes))
        # cells so large that they could hold several cuts are split before all others
        unsure = {i for i, s in enumerate(sizes) if divisible[i] and 4 * shards * s > ends[-1]}
        if not unsure:
            low, high = least_capacity(sizes, shards, divisible), least_capacity(sizes, shards)
            if low == high:
                return [cells[i][0] for i in even_starts(ends, high, shards) if i < len(cells)]
            # at any capacity between, each cut lies between these two positions
            for a, b in zip(greedy_cuts(sizes, ends, low), greedy_cuts(sizes, ends, high, divisible)):
                unsure.update(i for i in range(bisect_right(ends, a), min(bisect_right(ends, b) + 1, len(cells)))
                              if divisible[i])
        parts = []
        for bits in {cells[i][1] for i in unsure}:
            parts += _splits(groups, bits, [cells[i][0] >> (64 - bits) for i in unsure if cells[i][1] == bits])
        cells = sorted([c for i, c in enumerate(cells) if i not in unsure] + parts)
    return []


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """A shard and a place in it for every row of ``docs``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 more), ``text_crc32``, ``shard``
    from 0 and ``slot``, which numbers each shard's rows from 0 without gaps. A null text has no
    bytes and goes with the empty ones. Small tables may leave the last shards empty."""
    text = text_or_empty()
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash")))
    groups = cut_lineage(rows.groupBy("hash").agg(F.sum("size").alias("size")))
    starts = shard_starts(groups, shards)
    shard = F.size(F.filter(F.array(*map(F.lit, starts)).cast("array<bigint>"), lambda start: start <= F.col("hash")))
    # rows are numbered in blocks, which also part a shard that one text fills
    blocks = rows.count() // (shards * NUMBERED_ROWS) + 1
    placed = rows.withColumn("shard", shard).withColumn("block", F.pmod(F.xxhash64("doc_id", "hash"), F.lit(blocks)))
    before = (placed.groupBy("shard", "block").count()
              .select("shard", "block", (F.sum("count").over(Window.partitionBy("shard").orderBy("block"))
                                         - F.col("count")).alias("before")))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "hash")) - 1
    return (placed.withColumn("place", place).join(before, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; ``law`` says so. Another number of shards
    would move rows between old ones, so ``grown_shard`` is null."""
    return assign_shards(load(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
