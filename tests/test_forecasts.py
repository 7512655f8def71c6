"""Jobs that score forecasts, follow the policy factor over time and relate daily rates to shocks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from revisio.plans import consensus, events, survey


def test_forecasts_count_only_with_both_outcomes(spark):
    answers = spark.createDataFrame(
        [("A", "cpi", 1, 2020, 1, 2.0, 3.0, None, float("nan"), 1.0), ("A", "cpi", 2, 2020, 1, 4.0, 1.0, None, 1.0, 1.0),
         ("B", "cpi", 3, 2020, 1, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "area string, variable string, respondent_id long, year int, quarter int, q0 double, q1 double, q2 double, "
        "q3 double, q4 double")
    releases = spark.createDataFrame(
        [("A", "cpi", 2019, 4, 1.0), ("A", "cpi", 2020, 1, 3.0), ("A", "cpi", 2020, 2, 2.0), ("A", "cpi", 2020, 4, 5.0)],
        "area string, variable string, year int, quarter int, first_release double")
    got = {(r.area, r.h): r for r in survey.score_forecasts(answers, releases).collect()}
    assert len(got) == 10
    now, later = got["A", 0], got["A", 1]
    assert (now.n, now.n_respondents, now.bias, now.mae, now.rmse, now.naive_rmse) == (2, 2, 0.0, 1.0, 1.0, 2.0)
    assert (later.n, later.bias, later.mae, later.naive_rmse) == (2, 0.0, 1.0, 1.0)
    assert got["A", 3].n == 1 and got["A", 3].bias == 4.0
    assert got["A", 4].n == 0 and got["B", 0].n == 0 and got["B", 0].rmse is None


def test_factor_windows_match_numpy(spark):
    rng, size = np.random.default_rng(3), 6
    z = rng.normal(size=(12, 4)) + rng.normal(size=(12, 1))
    rows = [(i, "A", dt.date(2020, 1, 1) + dt.timedelta(i // 2), *map(float, v)) for i, v in enumerate(z)]
    rows += [(50, "A", dt.date(2020, 1, 2), None, 1.0, 1.0, 1.0)]  # incomplete: in no window
    rows += [(100 + i, "B", dt.date(2021, 1, 1 + i), 0.1, *map(float, v[1:])) for i, v in enumerate(z[:6])]
    rows += [(200, "C", dt.date(2021, 1, 1), 1.0, 2.0, 3.0, 4.0)]
    df = spark.createDataFrame(rows, "event_id long, area string, date date, ed1 double, ed2 double, ed3 double, ed4 double")
    got = {r.event_id: r for r in events.factor_windows(df, size).collect()}
    assert set(got) == {*range(5, 12), 105}
    for last in range(5, 12):
        values, vectors = np.linalg.eigh(np.corrcoef(z[last - size + 1:last + 1].T))
        want = vectors[:, -1] * np.sign(vectors[-1, -1])
        assert [got[last][f"load_ed{i}"] for i in range(1, 5)] == pytest.approx(want)
        assert got[last].share == pytest.approx(values[-1] / 4)
        assert got[last].start_date == dt.date(2020, 1, 1) + dt.timedelta((last - size + 1) // 2)
    assert got[105].share is None and got[105].load_ed4 is None
    for block in (2, 5, 7):  # however the announcements are shared out
        assert {r.event_id: r for r in events.factor_windows(df, size, block).collect()} == got


def test_month_records_gain_macro_values_and_factors(spark):
    records = spark.createDataFrame([("A", "2020-01", 2020), ("A", "2020-02", 2020)], "area string, month string, year int")
    for c in ("nzlb", "scheduled", "rtn", "gbraw", "series"):
        records = records.selectExpr("*", f"1 as {c}")
    from revisio.plans.macro import DOUBLE_BASE
    macro = spark.createDataFrame([(1, "A", dt.date(2020, 1, 1), 9.0), (2, "A", dt.date(2020, 1, 15), 1.123456)],
                                  "row_no long, area string, daten date, ffr double")
    macro = macro.selectExpr("*", "0 as zlb", *[f"double('nan') as {c}" for c in DOUBLE_BASE if c != "ffr"])
    factors = spark.createDataFrame([("A", dt.date(2020, 2, 9), 1.0, 2.0), ("A", dt.date(2020, 2, 3), 0.5, None)],
                                    "area string, date date, gss_pc1 double, gss_pc2 double")
    got = {r.month: r for r in consensus.with_month_values(records, macro, factors).collect()}
    assert got["2020-01"].fred == {"ffr": 1.12346, "ebp": None, "gs1": None} and got["2020-02"].fred == {}
    assert got["2020-01"].shocks == {"gss_pc1": None, "gss_pc2": None}
    assert got["2020-02"].shocks == {"gss_pc1": 0.5, "gss_pc2": None}
