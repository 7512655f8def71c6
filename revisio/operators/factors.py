"""Principal-component factors per key, fitted from aggregated moments.

Spark aggregates means and population covariances over all rows of each key (a partial,
map-side aggregate, so a key holding a third of the data is no harder than a small one). Only a
k-by-k matrix per key, k at most 8, reaches NumPy, inside ``mapInPandas`` on the executors. The
loadings are then joined back and rows are scored with built-in column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisio.functions.clean import is_finite
from revisio.session import ship_package


def _pairs(k: int):
    return [(i, j) for i in range(k) for j in range(i, k)]


def moments(df: DataFrame, by: Sequence[str], cols: Sequence[str], where: Column | None = None,
            extra: Sequence[Column] = ()) -> DataFrame:
    """Per key: row count, column means and the upper triangle of the population covariance.

    With ``where``, the moments cover only the rows meeting it, while ``extra`` aggregates (for
    example null counts) still see every row: one pass and one shuffle serve both.
    """
    def on(c):
        return F.col(c) if where is None else F.when(where, F.col(c))
    n = F.count(F.lit(1)) if where is None else F.count(F.when(where, F.lit(1)))
    aggs = [n.alias("n")]
    aggs += [F.avg(on(c)).alias(f"m_{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(on(cols[i]), on(cols[j])).alias(f"c_{i}_{j}") for i, j in _pairs(len(cols))]
    return df.groupBy(*by).agg(*aggs, *extra)


def _cov_matrix(row: pd.Series, k: int) -> np.ndarray:
    c = np.empty((k, k))
    for i, j in _pairs(k):
        c[i, j] = c[j, i] = row[f"c_{i}_{j}"]
    return c


def _top_eigvecs(c: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``m`` leading unit eigenvectors (as rows) and their eigenvalues, largest first."""
    w, v = np.linalg.eigh(c)
    order = np.argsort(w)[::-1][:m]
    return w[order], v[:, order].T


def standardized_pc1(mom: DataFrame, by: Sequence[str], k: int, anchor: int, min_n: int,
                     sd_floor: float | None, zero_sd_as_one: bool, keep: Sequence[str] = ()) -> DataFrame:
    """First component of the standardised columns, scaled by the slope of ``anchor`` on it.

    Returns per key ``mean``, ``sd`` and ``w``, where the score of a row is
    ``sum_j w[j] * (x_j - mean[j]) / sd[j]`` and equals ``pc1 / slope(anchor on pc1)``, so the sign
    of the eigenvector cancels. ``w`` is null when the key has fewer than ``min_n`` rows, when a
    standard deviation is below ``sd_floor``, or when the slope is zero.
    """
    by = list(by) + list(keep)
    out_schema = T.StructType(
        [mom.schema[b] for b in by]
        + [T.StructField("mean", T.ArrayType(T.DoubleType())),
           T.StructField("sd", T.ArrayType(T.DoubleType())),
           T.StructField("w", T.ArrayType(T.DoubleType()))])

    def solve(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                n = int(r["n"])
                mean = [float(r[f"m_{i}"]) if r[f"m_{i}"] is not None else float("nan") for i in range(k)]
                cov = _cov_matrix(r, k) if n > 0 else np.full((k, k), np.nan)
                sd = np.sqrt(np.clip(np.diag(cov), 0.0, None)) if n > 0 else np.full(k, np.nan)
                w = None
                ok = n >= max(min_n, 1) and np.all(np.isfinite(cov))
                if ok and sd_floor is not None and np.any(sd < sd_floor):
                    ok = False
                if ok:
                    sd_used = np.where(sd == 0, 1.0, sd) if zero_sd_as_one else sd
                    corr = cov / np.outer(sd_used, sd_used)
                    lam, vecs = _top_eigvecs(corr, 1)
                    v = vecs[0]
                    # slope of the anchor on pc1: cov(anchor, pc1) / var(pc1)
                    cov_anchor_pc = float(np.sum(v * cov[anchor, :] / sd_used))
                    var_pc = float(v @ corr @ v)
                    if cov_anchor_pc != 0 and np.isfinite(cov_anchor_pc):
                        slope = cov_anchor_pc / var_pc
                        w = [float(x) for x in v / slope]
                    sd = sd_used
                rows.append(tuple(r[b] for b in by) + (mean, [float(x) for x in sd], w))
            yield pd.DataFrame(rows, columns=by + ["mean", "sd", "w"])

    ship_package(mom.sparkSession)
    return mom.mapInPandas(solve, out_schema)


def centered_components(mom: DataFrame, by: Sequence[str], k: int, n_components: int, min_n: int,
                        sign_rules: Sequence[tuple[Sequence[int], str]], keep: Sequence[str] = ()) -> DataFrame:
    """Leading components of the centred, unscaled columns with sign rules.

    ``sign_rules[c] = (positions, 'sum')`` negates component ``c`` when the sum of its loadings at
    ``positions`` is below zero. Returns ``mean`` and ``loadings`` (one array per component); keys
    with fewer than ``min_n`` rows get null loadings.
    """
    by = list(by) + list(keep)
    out_schema = T.StructType(
        [mom.schema[b] for b in by]
        + [T.StructField("mean", T.ArrayType(T.DoubleType())),
           T.StructField("loadings", T.ArrayType(T.ArrayType(T.DoubleType())))])

    def solve(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                n = int(r["n"])
                mean = [float(r[f"m_{i}"]) if r[f"m_{i}"] is not None else float("nan") for i in range(k)]
                loads = None
                if n >= min_n:
                    cov = _cov_matrix(r, k)
                    if np.all(np.isfinite(cov)):
                        _, vecs = _top_eigvecs(cov, n_components)
                        loads = []
                        for c in range(n_components):
                            v = vecs[c]
                            positions, _rule = sign_rules[c]
                            if float(np.sum(v[list(positions)])) < 0:
                                v = -v
                            loads.append([float(x) for x in v])
                rows.append(tuple(r[b] for b in by) + (mean, loads))
            yield pd.DataFrame(rows, columns=by + ["mean", "loadings"])

    ship_package(mom.sparkSession)
    return mom.mapInPandas(solve, out_schema)


def score_standardized(cols: Sequence[str], mean: str = "mean", sd: str = "sd", w: str = "w") -> Column:
    """``sum_j w[j] * (x_j - mean[j]) / sd[j]``; null if any column is not finite or ``w`` is null."""
    terms = [F.element_at(w, i + 1) * (F.col(c) - F.element_at(mean, i + 1)) / F.element_at(sd, i + 1)
             for i, c in enumerate(cols)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    complete = is_finite(cols[0])
    for c in cols[1:]:
        complete = complete & is_finite(c)
    return F.when(complete, total)


def score_centered(cols: Sequence[str], component: int, mean: str = "mean", loadings: str = "loadings") -> Column:
    """Centred row times the loadings of one component."""
    vec = F.element_at(loadings, component + 1)
    terms = [F.element_at(vec, i + 1) * (F.col(c) - F.element_at(mean, i + 1)) for i, c in enumerate(cols)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
