"""Documents that hold passages of a benchmark, also with the passages' parts in another order.

A document is a suspect for an item if they share a run of ``SEED`` words. Greedy string tiling
then covers the item with the document's runs, and the covered share decides. The benchmark is sent
to the workers in parts of a bounded size, so that documents are never shuffled; a larger benchmark
makes more parts.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisio.llm.common import held, prepare_workers
from revisio.llm.tiling import tile
from revisio.session import cut_lineage
from revisio.sources.tables import load

SEED = 4
#: Bytes of benchmark text in one part, as broadcast.
PART_BYTES = 8_000_000
WORD = re.compile(r"\w+")


class BenchmarkIndex:
    """Items as word numbers, and the items that hold each run of ``SEED`` words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers: dict[str, int] = {}
        self.items = [(item, [self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall(text.lower())])
                      for item, text in items]
        self.seeds: dict[tuple, set[int]] = defaultdict(set)
        words = list(self.numbers)
        for k, (_, ids) in enumerate(self.items):
            for i in range(len(ids) - SEED + 1):
                self.seeds[tuple(words[n - 1] for n in ids[i:i + SEED])].add(k)

    def matches(self, text: str, coverage: float) -> list[tuple[int, float, int]]:
        """``(item, covered share, tiles)`` of the items whose share is at least ``coverage``."""
        words = WORD.findall(text.lower())
        runs = [words[i:] for i in range(SEED)]
        if self.seeds.keys().isdisjoint(zip(*runs)):
            return []
        places = defaultdict(list)
        for i, run in enumerate(zip(*runs)):
            for k in self.seeds.get(run, ()):
                places[k].append(i)
        found = []
        for k, starts in sorted(places.items()):
            item, ids = self.items[k]
            near, end = [], 0  # the words that seeds cover; a zero parts those that don't adjoin
            for i in starts:
                if i > end:
                    near.append(0)
                near.extend(self.numbers[w] for w in words[max(i, end):i + SEED])
                end = i + SEED
            tiles = tile(ids, near, [n > 0 for n in near], SEED)
            share = sum(n for _, _, n in tiles) / len(ids)
            if share >= coverage:
                found.append((item, share, len(tiles)))
        return found


def benchmark_matches(benchmark: DataFrame, coverage: float = 0.5):
    """A function from a string column to the benchmark items that a text holds, as an array of
    ``item_id``, ``coverage`` and ``n_tiles``.

    Words are compared without case and punctuation. Null texts, and items or texts of fewer than
    ``SEED`` words, match nothing; repeated items count once."""
    spark = benchmark.sparkSession
    prepare_workers(spark)
    items = cut_lineage(benchmark.where("text is not null").select("item_id", "text").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    job = uuid.uuid4().hex
    kind = "array<struct<item_id: long, coverage: double, n_tiles: int>>"

    def part(n: int):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == n).collect()
        sent = spark.sparkContext.broadcast([tuple(r) for r in rows])

        @F.pandas_udf(kind)
        def matches(texts: pd.Series) -> pd.Series:
            index = held(job, n, lambda: BenchmarkIndex(sent.value))
            names = ("item_id", "coverage", "n_tiles")
            return pd.Series([[dict(zip(names, m)) for m in index.matches(t, coverage)] for t in texts],
                             dtype=object)

        return matches

    searches = [part(n) for n in range(parts)]

    def matched(text: Column) -> Column:
        text = F.coalesce(text, F.lit(""))
        return reduce(F.concat, [search(text) for search in searches])

    return matched


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least half: ``doc_id``,
    ``item_id``, ``coverage`` (share of the item's words) and ``n_tiles`` (runs they lie in)."""
    matched = benchmark_matches(load(spark, base_dir, "benchmark"))
    return (load(spark, base_dir, "documents").select("doc_id", F.explode(matched(F.col("text"))).alias("m"))
            .select("doc_id", "m.*"))
