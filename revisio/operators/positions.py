"""Places of rows within large groups, without a window over a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, keys: Sequence[str], ranges: Sequence[str], order: Sequence[str],
                  name: str = "position") -> DataFrame:
    """``df`` with each row's place, from 1, among the rows of equal ``keys`` by ``ranges`` and then ``order``.

    ``ranges`` are columns that cut a group into bounded parts, such as a year or a number divided by
    10,000. A task sorts one part at a time; where the part begins follows from the counts of the parts
    before it. Nulls come first, in keys too they are equal. Rows that tie in everything take any order.
    """
    keys, ranges = list(keys), list(ranges)
    part = keys + ranges
    counts = df.groupBy(*part).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*keys).orderBy(*ranges).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(c).alias(f"_of_{c}") for c in part],
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    placed = df.withColumn("_place", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in part]
    return placed.join(starts, same).select(*df.columns, (F.col("_before") + F.col("_place")).alias(name))
