"""Announcement jobs: date parsing, cleaning, dedupe, month flags, factors and quarantine."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from made_tables import write_tables
from revisio.functions.dates import parse_event_date
from revisio.plans import events as E

NAN, INF = float("nan"), float("inf")


def _events(spark, rows):
    """Policy events with every measure null except the ones given per row."""
    cols = ["event_id", "area", "date_text"] + E.FLAGS + E.MEASURES + ["loaded_at"]
    full = []
    for r in rows:
        base = {c: None for c in cols}
        base["loaded_at"] = dt.datetime(2020, 1, 1)
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    schema = ("event_id long, area string, date_text string, "
              + ", ".join(f"{c} int" for c in E.FLAGS) + ", "
              + ", ".join(f"{c} double" for c in E.MEASURES) + ", loaded_at timestamp")
    return spark.createDataFrame(full, schema)


def test_date_formats_first_match_wins(spark):
    texts = [" 1990-01-22 ", "2/4/1994", "12/31/1999", "19940204", "TBD", "", None, "2023-02-30", "1994-5-2",
             "1994-02-04 10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_event_date("t").alias("d")).collect()]
    assert got == [dt.date(1990, 1, 22), dt.date(1994, 2, 4), dt.date(1999, 12, 31), dt.date(1994, 2, 4),
                   None, None, None, None, None, None]


def test_event_table_keeps_last_whole_row_and_drops_undated(spark, scratch_dir):
    rows = [
        dict(event_id=1, area="A", date_text="2000-01-05", main=1, mp1=0.5, ust2y=1.0),
        dict(event_id=2, area="A", date_text="1/5/2000", main=0, mp1=None, ust2y=2.0),   # same date, later id
        dict(event_id=2, area="A", date_text="1/5/2000", main=0, mp1=None, ust2y=2.0),   # re-sent copy
        dict(event_id=3, area="A", date_text="TBD", main=1, mp1=9.0),                    # undatable
        dict(event_id=4, area="A", date_text="20000210", main=1, mp1=NAN, ust5y=1.5, tips5y=0.5),
    ]
    base = write_tables(spark, scratch_dir, {"policy_events": _events(spark, rows),
                                             "term_quotes": spark.createDataFrame(
                                                 [], "row_no long, area string, quote_date string, horizon string, "
                                                     "modified double, source_ed2 double")})
    out = {r.date: r for r in E.event_table_build(spark, base).collect()}
    assert set(out) == {dt.date(2000, 1, 5), dt.date(2000, 2, 10)}
    jan = out[dt.date(2000, 1, 5)]
    assert jan.event_id == 2 and jan.mp1 is None and jan.ust2y == 2.0  # whole row, nulls kept, never summed
    assert jan.scheduled == 1 and jan.possible == 1 and jan.month == "2000-01"
    feb = out[dt.date(2000, 2, 10)]
    assert feb.mp1 is None and feb.bei5y == pytest.approx(1.0)
    sums = {r.month: r for r in E.monthly_event_sums(spark, base).collect()}
    assert sums["2000-01"].ust2y == 2.0 and sums["2000-01"].ust3m is None


def test_next_month_flag_rolls_over_december(spark, scratch_dir):
    rows = [dict(event_id=i, area="A", date_text=d) for i, d in
            enumerate(["2000-12-13", "2001-01-31", "2001-03-20"], start=1)]
    base = write_tables(spark, scratch_dir, {"policy_events": _events(spark, rows)})
    got = {r.event_id: r.next_month for r in E.next_month_flag(spark, base).collect()}
    assert got == {1: 1, 2: 0, 3: 0}


def test_fallback_only_when_column_entirely_missing(spark, scratch_dir):
    rows = [dict(event_id=1, area="A", bs=None, mps=7.0), dict(event_id=2, area="A", bs=1.0, mps=8.0),
            dict(event_id=3, area="B", bs=NAN, mps=5.0), dict(event_id=4, area="B", bs=None, mps=None)]
    base = write_tables(spark, scratch_dir, {"policy_events": _events(spark, rows)})
    got = {r.event_id: (r.bs_used, r.fallback) for r in E.fallback_factor_column(spark, base).collect()}
    assert got == {1: (None, False), 2: (1.0, False), 3: (5.0, True), 4: (None, True)}


def _pc1_factor(x):
    """NumPy version of the policy factor: standardised PCA, scaled by the slope of ed4 on pc1."""
    z = (x - x.mean(0)) / x.std(0)
    _, _, vt = np.linalg.svd(z, full_matrices=False)
    pc = z @ vt[0]
    slope = np.polyfit(pc, x[:, 3], 1)[0]
    return 0.01 * pc / slope


def test_policy_factor_matches_numpy(spark, scratch_dir):
    rng = np.random.default_rng(7)
    common = rng.normal(size=30)
    x = np.column_stack([common * s + rng.normal(scale=0.3, size=30) for s in (1.0, 0.8, 0.6, 0.9)])
    rows = [dict(event_id=i + 1, area="A", date_text=f"2001-01-{i + 1:02d}", ed1=float(a), ed2=float(b),
                 ed3=float(c), ed4=float(d)) for i, (a, b, c, d) in enumerate(x)]
    rows.append(dict(event_id=100, area="A", date_text="2001-02-01", ed1=1.0, ed2=None, ed3=1.0, ed4=1.0))
    rows += [dict(event_id=200 + i, area="B", date_text=f"2001-01-{i + 1:02d}", ed1=1.0 * i, ed2=2.0, ed3=1.0 * i,
                 ed4=1.0 * i)
             for i in range(3)]  # three rows only: no factor
    base = write_tables(spark, scratch_dir, {"policy_events": _events(spark, rows)})
    got = {r.event_id: r.mps for r in E.pca_policy_factor(spark, base).collect()}
    want = _pc1_factor(x)
    for i in range(30):
        assert got[i + 1] == pytest.approx(want[i], rel=1e-9, abs=1e-12)
    assert got[100] is None and all(got[200 + i] is None for i in range(3))


def test_term_factors_match_numpy_with_sign_rules(spark, scratch_dir):
    rng = np.random.default_rng(3)
    n = 12
    level = rng.normal(size=n)
    slope = rng.normal(size=n)
    raw = np.column_stack([level * (1 + 0.1 * h) + slope * (h - 3) * 0.5 + rng.normal(scale=0.05, size=n)
                           for h in range(8)])
    rows, rn = [], 0
    for i in range(n):
        for h, name in enumerate(E.TERM_HORIZONS):
            rn += 1
            rows.append((rn, "A", f"2002-03-{i + 1:02d}", name, float(raw[i, h]), 12.5))
    rows.append((rn + 1, "A", "2002-03-01", "ED9", 5.0, 12.5))  # unknown horizon is ignored
    tq = spark.createDataFrame(rows, "row_no long, area string, quote_date string, horizon string, "
                                     "modified double, source_ed2 double")
    base = write_tables(spark, scratch_dir, {"term_quotes": tq})
    got = {r.date.day: (r.gss_pc1, r.gss_pc2) for r in E.term_structure_factors(spark, base).collect()}
    c = raw - raw.mean(0)
    w, v = np.linalg.eigh(np.cov(c.T))
    v1, v2 = v[:, -1], v[:, -2]
    if v1[1:].sum() < 0:
        v1 = -v1
    if v2[0] < 0:
        v2 = -v2
    for i in range(n):
        assert got[i + 1][0] == pytest.approx(float(c[i] @ v1), abs=1e-9)
        assert got[i + 1][1] == pytest.approx(float(c[i] @ v2), abs=1e-9)


def test_quarantine_lists_reasons_in_order(spark, scratch_dir):
    rows = [dict(event_id=1, area="A", date_text="TBD", main=None, mp1=INF),
            dict(event_id=2, area="A", date_text="2020-01-01", main=1, loaded_at=dt.datetime(2020, 3, 1)),
            dict(event_id=3, area="A", date_text="2020-01-01", main=1, ed4=NAN),
            dict(event_id=4, area="A", date_text="2020-01-01", main=1)]
    base = write_tables(spark, scratch_dir, {"policy_events": _events(spark, rows)})
    got = {r.event_id: r.reasons for r in E.event_validation_quarantine(spark, base).collect()}
    assert got == {1: ["bad_date", "no_main_flag", "nonfinite_shock"], 2: ["late"], 3: ["nonfinite_shock"]}


def test_monthly_shock_modes(spark, scratch_dir):
    rows = [dict(event_id=1, area="A", date_text="2005-05-03", main=1, mp1=1.0),
            dict(event_id=2, area="A", date_text="2005-05-10", main=0, mp1=2.0),
            dict(event_id=3, area="A", date_text="2005-05-20", main=1, mp1=NAN),
            dict(event_id=4, area="A", date_text="2005-06-02", main=0, mp1=4.0)]
    base = write_tables(spark, scratch_dir, {
        "policy_events": _events(spark, rows),
        "term_quotes": spark.createDataFrame([], "row_no long, area string, quote_date string, horizon string, "
                                                 "modified double, source_ed2 double")})
    def run(mode):
        return {r.month: (r.shock, r.n_events) for r in E.monthly_shock_aggregation(spark, base, mode=mode).collect()}
    assert run("main") == {"2005-05": (1.0, 3)}
    assert run("month-first") == {"2005-05": (1.0, 3), "2005-06": (4.0, 1)}
    assert run("month-last") == {"2005-05": (2.0, 3), "2005-06": (4.0, 1)}
    assert run("month-sum") == {"2005-05": (3.0, 3), "2005-06": (4.0, 1)}


def test_main_only_factor_scores_every_complete_event(spark, scratch_dir):
    from revisio.plans import consensus

    rng = np.random.default_rng(21)
    common = rng.normal(size=25)
    x = np.column_stack([common * s + rng.normal(scale=0.4, size=25) for s in (1.0, 0.7, 0.9, 1.1)])
    main = (np.arange(25) % 3 != 0).astype(int)
    rows = [dict(event_id=i + 1, area="A", date_text=f"2003-02-{i + 1:02d}", main=int(m), unscheduled=int(i % 2),
                 ed1=float(a), ed2=float(b), ed3=float(c), ed4=float(d))
            for i, ((a, b, c, d), m) in enumerate(zip(x, main))]
    rows.append(dict(event_id=99, area="A", date_text="2003-03-01", main=1, ed1=1.0, ed2=None, ed3=1.0, ed4=1.0))
    base = write_tables(spark, scratch_dir, {"policy_events": _events(spark, rows)})
    got = {r.event_id: r for r in consensus.scored_event_records(spark, base).collect()}
    fit = x[main == 1]
    sd = fit.std(0)
    sd[sd == 0] = 1.0
    z = (fit - fit.mean(0)) / sd
    _, _, vt = np.linalg.svd(z, full_matrices=False)
    b = np.polyfit(z @ vt[0], fit[:, 3], 1)[0]
    for i in range(25):
        want = round(0.01 * float(((x[i] - fit.mean(0)) / sd) @ vt[0]) / b, 5)
        assert got[i + 1].mps == pytest.approx(want, abs=1e-5)
        assert got[i + 1].scheduled == (1 if i % 2 == 0 else 0)
    assert got[99].mps is None
