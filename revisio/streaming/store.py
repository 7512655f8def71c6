"""Append-only versioned tables for incremental jobs, without a table format.

Every micro-batch (or merge step) writes its rows into ``<root>/batch=<id>``, overwriting only
that folder, so replaying a batch after a failure rewrites the same files and never duplicates
rows. Readers fold the versions with an order-independent rule (the latest batch per key, or an
idempotent maximum), so arrival order and replays do not change the result.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch"


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COL}={batch_id:012d}")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one batch's rows, replacing any earlier attempt of the same batch.

    ``partition_by`` lays the batch out by period so later reads can prune to the periods a new
    batch touches. A period's rows meet in one task first (in several if they are many), so the number
    of files follows the periods and not the tasks as well."""
    w = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(batch_path(root, batch_id))


def batch_ids(spark: SparkSession, root: str, finished: bool = True) -> list[int]:
    """Sorted numbers of the batches under ``root``; by default only of those whose write finished,
    because a write that was killed leaves a folder with part of its rows."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    folders = [st.getPath() for st in fs.listStatus(path) if st.getPath().getName().startswith(f"{BATCH_COL}=")]
    return sorted(int(f.getName().split("=", 1)[1]) for f in folders
                  if not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def read_versions(spark: SparkSession, root: str, schema: T.StructType, ids: Sequence[int] | None = None) -> DataFrame:
    """All finished batches of a versioned table, or those with ``ids``, with the ``batch`` number as a column."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    paths = [batch_path(root, n) for n in (batch_ids(spark, root) if ids is None else ids)]
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*paths)


def latest_per_key(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    keys = list(keys)
    rest = [c for c in versions.columns if c not in keys and c != BATCH_COL]
    g = versions.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(BATCH_COL)).alias("_r"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def next_batch_id(spark: SparkSession, root: str) -> int:
    """One more than the largest batch begun so far (0 for a new table)."""
    return max(batch_ids(spark, root, finished=False), default=-1) + 1


# ---------------------------------------------------------------- tables kept in parts

PART_COL = "key_part"
PARTS_SCHEMA = T.StructType([T.StructField(PART_COL, T.StringType()), T.StructField("written_by", T.LongType())])


def _lists(root: str) -> str:
    return os.path.join(root, "parts")


def current_parts(spark: SparkSession, root: str) -> dict[str, int]:
    """The batch that holds each part of the table under ``root`` by its latest finished list."""
    lists = _lists(root)
    rows = read_versions(spark, lists, PARTS_SCHEMA, batch_ids(spark, lists)[-1:]).collect()
    return {r[PART_COL]: r.written_by for r in rows}


def read_parts(spark: SparkSession, root: str, schema: T.StructType, parts: dict[str, int]) -> DataFrame:
    """The rows of ``parts``, with the part's name in ``key_part``. No other folder is read."""
    of_batch: dict[int, list[str]] = {}
    for part, bid in parts.items():
        of_batch.setdefault(bid, []).append(part)
    found = read_versions(spark, root, T.StructType([*schema.fields, PARTS_SCHEMA[PART_COL]]), sorted(of_batch))
    wanted = F.lit(False)
    for bid, names in of_batch.items():
        wanted = wanted | ((F.col(BATCH_COL) == bid) & F.col(PART_COL).isin(names))
    return found.filter(wanted).drop(BATCH_COL)


def write_parts(df: DataFrame, root: str, batch_id: int, parts: dict[str, int]) -> None:
    """Write the parts in ``df`` anew as batch ``batch_id``, then ``parts``, the list of where all parts are now.

    The new rows count once the list is finished, so a write that was killed changes nothing."""
    spark = df.sparkSession
    write_batch(df, root, batch_id, partition_by=[PART_COL])
    write_batch(spark.createDataFrame(sorted(parts.items()), PARTS_SCHEMA).coalesce(1), _lists(root), batch_id)
