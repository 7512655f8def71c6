"""Slopes over panels: one intercept per unit, and errors that allow for shared shocks in a period.

Rows are reduced to a few sums per key and cluster with built-in aggregates, combined before the
shuffle, so a key may hold any number of rows. Only its clusters, which a calendar bounds, meet in
one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revisio.functions.clean import is_finite


def within_units(rows: DataFrame, unit: Sequence[str], columns: Sequence[str], least: int = 2) -> DataFrame:
    """``rows`` with ``columns`` less their mean in each ``unit``, which absorbs one intercept per unit.

    Units of fewer than ``least`` rows are left out. A column that is constant in a unit becomes exactly
    0. A unit's own history must be bounded, for example by the calendar."""
    own = Window.partitionBy(*unit)
    centred = {c: F.when(F.min(c).over(own) == F.max(c).over(own), 0.0).otherwise(F.col(c) - F.avg(c).over(own))
               for c in columns}
    return rows.withColumn("_n", F.count(F.lit(1)).over(own)).withColumns(centred).filter(F.col("_n") >= least).drop("_n")


def clustered_slope(rows: DataFrame, keys: Sequence[str], cluster: str, y: str, x: str) -> DataFrame:
    """Per key: ``n``, ``n_clusters``, the least-squares slope ``beta`` of ``y`` on ``x`` with an intercept,
    and its error ``se`` clustered by ``cluster``.

    Rows where either is null or not finite are left out, and keys without any other row have none in
    the result. ``se = sqrt(G / (G - 1) * sum over clusters of (sum r * e) ** 2) / sum r ** 2`` with r = x less
    its mean, e the residual and G the number of clusters. Both are null if x is constant, and ``se`` with
    a single cluster."""
    parts = (rows.filter(is_finite(x) & is_finite(y)).groupBy(*keys, cluster)
             .agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                  F.covar_pop(x, x).alias("xx"), F.covar_pop(x, y).alias("xy"), F.min(x).alias("low"), F.max(x).alias("high")))
    key = Window.partitionBy(*keys)
    total = F.sum("n").over(key)
    far_x = F.col("mx") - F.sum(F.col("n") * F.col("mx")).over(key) / total
    far_y = F.col("my") - F.sum(F.col("n") * F.col("my")).over(key) / total
    parts = parts.withColumns({"far_x": far_x, "far_y": far_y})
    sums = parts.withColumns({"xx": F.col("n") * (F.col("xx") + F.col("far_x") * F.col("far_x")),
                              "xy": F.col("n") * (F.col("xy") + F.col("far_x") * F.col("far_y"))})
    varied = F.min("low").over(key) < F.max("high").over(key)
    sums = sums.withColumn("beta", F.when(varied, F.sum("xy").over(key) / F.sum("xx").over(key)))
    left = F.col("xy") - F.col("beta") * F.col("xx")
    g = F.count(F.lit(1))
    return sums.groupBy(*keys).agg(
        F.sum("n").alias("n"), g.alias("n_clusters"), F.first("beta").alias("beta"),
        F.when(g > 1, F.sqrt(g / F.greatest(g - 1, F.lit(1)) * F.sum(left * left)) / F.sum("xx")).alias("se"))
