"""Responses to news against NumPy regressions with a dummy for each forecaster or quarter."""

from __future__ import annotations

import numpy as np
import pytest

from revisio.operators.panel import clustered_slope
from revisio.plans import news


def _clustered(y, x, cluster, dummies):
    """Slope on x beside ``dummies``, and its error clustered without a correction for their number."""
    b, *_ = np.linalg.lstsq(np.column_stack([x, dummies]), y, rcond=None)
    e = y - np.column_stack([x, dummies]) @ b
    r = x - dummies @ np.linalg.lstsq(dummies, x, rcond=None)[0]
    sums = np.array([np.sum((r * e)[cluster == c]) for c in np.unique(cluster)])
    g = len(sums)
    return b[0], np.sqrt(g / (g - 1) * np.sum(sums**2)) / np.sum(r**2)


def test_slopes_far_from_zero_and_constant_regressors(spark):
    rng = np.random.default_rng(1)
    x, c = 1e6 + rng.normal(size=80), rng.integers(0, 9, 80)
    y = 0.3 * (x - 1e6) + rng.normal(size=80)
    rows = [("A", int(k), float(a), float(b)) for k, a, b in zip(c, x, y)] + [("A", 1, float("nan"), 1.0), ("A", 1, 1.0, None)]
    rows += [("B", 1, 0.1, 1.0), ("B", 2, 0.1, 2.0), ("C", 1, 1.0, 1.0), ("C", 1, 2.0, 3.0)]
    got = {r.k: r for r in clustered_slope(spark.createDataFrame(rows, "k string, c int, x double, y double"), ["k"], "c", "y", "x").collect()}
    beta, se = _clustered(y, x - 1e6, c, np.ones((80, 1)))
    assert (got["A"].n, got["A"].n_clusters) == (80, len(set(c)))
    assert got["A"].beta == pytest.approx(beta, rel=1e-6) and got["A"].se == pytest.approx(se, rel=1e-6)
    assert got["B"].beta is got["B"].se is got["C"].se is None and got["C"].beta == 2


def test_gap_responses_equal_a_dummy_for_each_forecaster(spark):
    rng = np.random.default_rng(2)
    months = [f"{2000 + i // 12}-{i % 12 + 1:02d}" for i in range(30)]
    shocks = {m: float(rng.normal()) for i, m in enumerate(months) if i % 4}
    gaps, observed = [], []
    for person in range(12):
        level = {m: float(rng.normal() + person) for m in months if rng.random() < 0.8}
        gaps += [("A", person, m, v) for m, v in level.items()]
        observed += [(person, m, level[n] - level[m], shocks[m]) for m, n in zip(months, months[1:])
                     if m in level and n in level and m in shocks]
    first = gaps[0]  # a second value for one month, a mean of both; and rows that don't count
    gaps[0] = (*first[:3], first[3] - 1)
    gaps += [(*first[:3], first[3] + 1), (*first[:3], float("nan")), ("A", None, "2000-01", 5.0), ("A", 99, "2000-02", 1.0),
             ("A", 99, "2000-03", 2.0), ("B", 1, "2000-01", 1.0)]
    others = [c for c in news.GAP_COLUMNS if c != "dg_2"]
    df = spark.createDataFrame(gaps, "area string, idn long, ym string, dg_2 double").selectExpr("*", *[f"double(null) as {c}" for c in others])
    monthly = spark.createDataFrame([("A", m, s) for m, s in shocks.items()], "area string, month string, shock double")
    got = {(r.area, r.variable, r.horizon): r for r in news.gap_responses(df, monthly).collect()}
    person, month, y, x = (np.array(v) for v in zip(*observed))
    beta, se = _clustered(y, x, month, (person[:, None] == np.unique(person)).astype(float))
    row = got["A", "rgdp", 2]
    assert (row.n, row.n_forecasters, row.n_months) == (len(y), 12, len(set(month)))
    assert row.beta == pytest.approx(beta) and row.se == pytest.approx(se)
    assert len(got) == 30 and got["B", "rgdp", 2].n == got["A", "cpi", 0].n == 0 and got["A", "cpi", 0].beta is None


def test_explained_shares_equal_numpy_and_both_explain_most(spark):
    rng = np.random.default_rng(3)
    columns, n = news.PREDICTORS["both"], 60
    x = rng.normal(size=(n, len(columns)))
    x[:, 3] = 2 * x[:, 1] + 1  # collinear with an earlier one
    x[:, 8] = 0.1  # constant
    shocks = np.column_stack([x[:, 0] + x[:, 10] + rng.normal(size=n), rng.normal(size=n), np.full(n, 0.1), x[:, 1]])
    rows = [("A", "bcff", f"{i:04d}", i, *map(float, shocks[i]), *map(float, x[i])) for i in range(n)]
    rows += [("A", "bcff", "0003", 900, *[9.0] * 25), ("A", "bcff", "9999", 901, *[None] * 25)]  # a repeat and a gap
    rows += [("B", "bcei", f"{i:04d}", i, *map(float, shocks[i]), *map(float, x[i])) for i in range(10)]
    schema = "area string, series string, ym string, row_no long, " + ", ".join(f"{c} double" for c in [*news.SHOCKS, *columns])
    got = {(r.area, r.shock, r.predictors): r for r in news.explained_shocks(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 2 * 4 * 3
    for s, shock in enumerate(news.SHOCKS[:2]):
        for name, cols in news.PREDICTORS.items():
            design = np.column_stack([np.ones(n), x[:, [columns.index(c) for c in cols]]])
            k, y = np.linalg.matrix_rank(design), shocks[:, s]
            left = np.sum((y - design @ np.linalg.lstsq(design, y, rcond=None)[0]) ** 2)
            total = np.sum((y - y.mean()) ** 2)
            row = got["A", shock, name]
            assert row.n == n and row.r2 == pytest.approx(1 - left / total)
            assert row.f == pytest.approx((total - left) / (k - 1) / (left / (n - k)))
        assert got["A", shock, "both"].r2 >= max(got["A", shock, p].r2 for p in ("market", "gaps"))
    assert got["A", "ed4", "both"].r2 is None and got["A", "mps", "market"].r2 == pytest.approx(1)
    assert got["B", "mp1", "both"].n == 10 and got["B", "mp1", "both"].r2 is None and got["B", "mp1", "market"].r2 is not None


def test_error_rigidity_at_both_levels(spark):
    rng = np.random.default_rng(4)
    answers = {(p, q): rng.normal(size=5).round(3) for p in range(6) for q in range(20) if rng.random() < 0.8}
    actual = {q: float(rng.normal()) for q in range(23) if q != 7}
    from revisio.plans.survey import LEVELS
    rest = [c for c in LEVELS if c not in ("q0", "q1", "q2", "q3", "q4")]
    df = spark.createDataFrame([("A", "cpi", p, 2000 + q // 4, q % 4 + 1, *map(float, v)) for (p, q), v in answers.items()]
                               + [("B", "cpi", 9, 2000, 1, *[1.0] * 5)],
                               "area string, variable string, respondent_id long, year int, quarter int, "
                               "q0 double, q1 double, q2 double, q3 double, q4 double").selectExpr("*", *[f"double(null) as {c}" for c in rest])
    releases = spark.createDataFrame([("A", "cpi", 2000 + q // 4, q % 4 + 1, v) for q, v in actual.items()],
                                     "area string, variable string, year int, quarter int, first_release double")
    got = {(r.area, r.h, r.level): r for r in news.error_rigidity(df, releases).collect()}
    mean = {q: np.mean([v for (_, t), v in answers.items() if t == q], axis=0) for q in range(20)}
    for h in range(4):
        single = [(q, actual[q + h] - v[h], v[h] - answers[p, q - 1][h + 1]) for (p, q), v in answers.items()
                  if (p, q - 1) in answers and q + h in actual]
        together = [(q, actual[q + h] - mean[q][h], mean[q][h] - mean[q - 1][h + 1]) for q in range(1, 20) if q + h in actual]
        for level, rows in (("respondent", single), ("consensus", together)):
            q, error, revision = (np.array(v) for v in zip(*rows))
            beta, se = _clustered(error, revision, q, np.ones((len(q), 1)))
            row = got["A", h, level]
            assert row.n == len(q) and row.beta == pytest.approx(beta) and row.se == pytest.approx(se)
    assert len(got) == 16 and got["B", 0, "respondent"].n == 0 and got["B", 0, "consensus"].beta is None
