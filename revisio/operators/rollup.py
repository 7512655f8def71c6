"""Roll events and daily values up to periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisio.functions.clean import finite, is_finite


def sum_finite(c: str) -> Column:
    """Sum of the finite values of a column; null (not 0) when there are none."""
    return F.sum(finite(c))


def first_finite(c: str, order: Column | str) -> Column:
    """Value of the earliest row (by ``order``) whose value is finite, each column on its own."""
    o = F.col(order) if isinstance(order, str) else order
    return F.min_by(finite(c), F.when(is_finite(c), o))


def sum_by_period(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key, the sum of finite values of each column (null if none)."""
    return df.groupBy(*keys).agg(*[sum_finite(c).alias(c) for c in cols])


def first_valid_by_period(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Column | str) -> DataFrame:
    """Per key, the earliest finite value of each column; one output row may mix source rows."""
    return df.groupBy(*keys).agg(*[first_finite(c, order).alias(c) for c in cols])


def month_spine(df: DataFrame, by: Sequence[str], month_idx: str) -> DataFrame:
    """Every month from each key's first to its last month, as ``(by..., month_idx)``.

    The spine per key is bounded by its calendar span, so the explode stays small per row.
    """
    span = df.groupBy(*by).agg(F.min(month_idx).alias("_lo"), F.max(month_idx).alias("_hi"))
    return span.select(*by, F.explode(F.sequence("_lo", "_hi")).alias(month_idx))
