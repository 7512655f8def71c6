"""Keep one whole row per key.

Uses ``max_by``/``min_by`` over a struct of the row inside a ``groupBy``, so Spark combines rows
map-side before the shuffle and never sorts a whole key group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], keep: str = "last") -> DataFrame:
    """One row per ``keys``: the whole row with the largest (``keep='last'``) or smallest ``order``.

    The kept row is taken as it is, nulls included; values are never mixed across rows.
    ``order`` should be unique within a key; exact copies make ties harmless.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    pick = F.max_by if keep == "last" else F.min_by
    return (df.groupBy(*keys)
              .agg(pick(F.struct(*rest), ordering).alias("_kept"))
              .select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in rest]))
