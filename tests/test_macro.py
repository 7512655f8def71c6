"""Staff forecast revisions, macro roll-ups, lags, blocks and horizon outcomes."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from made_tables import write_tables
from revisio.plans import macro

MACRO_SCHEMA = ("row_no long, area string, daten date, zlb int, unrate double, cpiaucsl double, pcepi double, "
                "indpro double, ffr double, ebp double, tffr double, gs1 double, var_y2 double, var_logcpi double, "
                "var_logip double, var_ebp double, nfp_surp double, nfp_12m double, sp500_3m double, "
                "slope_3m double, bcom_3m double, tr_skew double")


def _staff(spark, rows):
    return spark.createDataFrame(rows, "area string, meeting_date string, round_date string, variable string, "
                                       "b1 double, f0 double, f1 double, f2 double, f3 double, f4 double")


def test_revision_realigns_when_quarter_rolls(spark, scratch_dir):
    rows = [("A", "20000201", "20000125", "gRGDP", 1.0, 2.0, 3.0, None, None, None),
            ("A", "20000321", "20000310", "gRGDP", 1.5, 2.5, None, None, None, None),   # same quarter
            ("A", "20000516", "20000505", "gRGDP", 1.5, 2.5, None, None, None, None),   # quarter rolled
            ("A", "20000628", "20000301", "gRGDP", 1.5, 2.5, None, None, None, None),   # quarter went back
            ("A", "20000801", "bad", "gRGDP", 1.5, 2.5, None, None, None, None)]        # unreadable: left out
    base = write_tables(spark, scratch_dir, {"staff_forecasts": _staff(spark, rows)})
    got = {r.meeting_date: (r.d_b1, r.d_f0) for r in macro.staff_forecast_revisions(spark, base).collect()}
    assert got[dt.date(2000, 2, 1)] == (None, None)
    assert got[dt.date(2000, 3, 21)] == (0.5, 0.5)
    assert got[dt.date(2000, 5, 16)] == (-1.0, None)     # b1 - prev f0, f0 - prev f1 (null)
    assert got[dt.date(2000, 6, 28)] == (None, None)
    assert len(got) == 4


def _macro_rows(spark, rows):
    full = []
    for r in rows:
        base = {c.split()[0]: None for c in MACRO_SCHEMA.split(", ")}
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, MACRO_SCHEMA)


def test_monthly_rules(spark, scratch_dir):
    rows = [dict(row_no=1, area="A", daten=dt.date(2001, 1, 1), tffr=1.0, cpiaucsl=100.0, unrate=5.0),
            dict(row_no=2, area="A", daten=dt.date(2001, 2, 1), tffr=1.5, cpiaucsl=-1.0, var_logcpi=float("nan")),
            dict(row_no=3, area="A", daten=dt.date(2001, 2, 15), tffr=1.25, unrate=5.5),   # revision of Feb
            dict(row_no=4, area="A", daten=dt.date(2001, 4, 1), tffr=2.0, unrate=6.0)]     # March missing
    base = write_tables(spark, scratch_dir, {"macro_monthly": _macro_rows(spark, rows)})
    tr = {r.month: r.dtffr for r in macro.target_rate_change(spark, base).collect()}
    assert tr["2001-01"] is None and tr["2001-02"] == 0.25 and tr["2001-04"] == 0.75  # across the gap
    fill = {r.row_no: (r.var_logcpi, r.filled_cpi) for r in macro.log_level_fill(spark, base).collect()}
    assert fill[1][0] == pytest.approx(100 * math.log(100.0)) and fill[1][1]
    assert fill[2] == (None, False)
    lags = {(r.month, r.spacing, r.k): r.value for r in macro.lagged_controls(spark, base, n=2).collect()}
    assert lags[("2001-04", "calendar", 1)] is None and lags[("2001-04", "event", 1)] == 5.5
    assert lags[("2001-04", "calendar", 2)] == 5.5
    hz = {(r.month, r.outcome, r.h): r.change for r in macro.horizon_outcomes(spark, base, horizon=3).collect()}
    assert hz[("2001-02", "unrate", 0)] == pytest.approx(0.5)
    assert hz[("2001-02", "unrate", 2)] == pytest.approx(1.0)
    assert hz[("2001-02", "unrate", 1)] is None   # March is absent


def test_contiguous_blocks(spark, scratch_dir):
    months = [(1993, m) for m in (1, 2, 3, 5, 6, 7)] + [(1994, m) for m in (1, 2)]
    rows = [dict(row_no=i, area="A", daten=dt.date(y, m, 1), zlb=0) for i, (y, m) in enumerate(months)]
    base = write_tables(spark, scratch_dir, {"macro_monthly": _macro_rows(spark, rows)})
    got = {r.month: (r.block, r.block_len, r.longest, r.full_window)
           for r in macro.contiguous_blocks(spark, base, p=2).collect()}
    assert got["1993-01"] == (1, 3, True, False)    # earliest of two longest runs
    assert got["1993-03"] == (1, 3, True, True)
    assert got["1993-07"] == (2, 3, False, True)
    assert got["1994-02"] == (3, 2, False, False)


def test_sample_drops_the_pandemic_year_and_lower_bound_months(spark, scratch_dir):
    months = [(2020, 2, 0), (2020, 3, 0), (2021, 3, None), (2021, 4, 1), (2021, 5, 0), (2021, 6, None), (1992, 12, 0), (1993, 1, 0)]
    rows = [dict(row_no=i, area="A", daten=dt.date(y, m, 1), zlb=z) for i, (y, m, z) in enumerate(months)]
    base = write_tables(spark, scratch_dir, {"macro_monthly": _macro_rows(spark, rows)})

    def kept(**choices):
        return sorted(r.month for r in macro.sample_selection(spark, base, **choices).collect())

    assert kept() == ["1993-01", "2020-02", "2021-05", "2021-06"]
    assert kept(include_zlb=True) == ["1993-01", "2020-02", "2021-04", "2021-05", "2021-06"]
    assert kept(include_covid=True, years=(2020, 2021)) == ["2020-02", "2020-03", "2021-03", "2021-05", "2021-06"]
    blocks = {r.month: tuple(r)[2:] for r in macro.contiguous_blocks(spark, base, p=1).collect()}
    assert blocks == {"1993-01": (1, 1, False, False), "2020-02": (2, 1, False, False), "2021-05": (3, 2, True, False),
                      "2021-06": (3, 2, True, True)}


def test_macro_table_fills_gaps_from_each_source(spark):
    from revisio.plans.events import MONTHLY_SUM_COLUMNS

    def table(schema, *rows):
        names = [f.split()[0] for f in schema.split(", ")]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)

    months = table(
        MACRO_SCHEMA,
        {"row_no": 1, "area": "A", "daten": dt.date(2000, 1, 1), "tffr": 9.0},  # replaced by the next row
        {"row_no": 2, "area": "A", "daten": dt.date(2000, 1, 1), "tffr": 5.0, "cpiaucsl": math.e, "indpro": 50.0,
         "var_logip": 7.0, "ebp": 0.3, "nfp_12m": 9.0},
        {"row_no": 3, "area": "A", "daten": dt.date(2000, 3, 1), "tffr": 5.5, "var_y2": 2.5, "cpiaucsl": -1.0})
    event_schema = "area string, month string, date date, " + ", ".join(
        f"{c} double" for c in dict.fromkeys([*MONTHLY_SUM_COLUMNS, *macro.MARKET_CONTROLS]))
    announcements = table(
        event_schema,
        {"area": "A", "month": "2000-01", "date": dt.date(2000, 1, 5), "ust2y": 0.25, "nfp_12m": 1.0},
        {"area": "A", "month": "2000-01", "date": dt.date(2000, 1, 20), "ust2y": 0.5, "nfp_surp": 0.7},
        {"area": "A", "month": "2000-02", "date": dt.date(2000, 2, 2), "ust2y": 4.0})  # no macro month
    yields = table("area string, month string, rate_2y double", {"area": "A", "month": "2000-01", "rate_2y": 1.5},
                   {"area": "A", "month": "2000-03", "rate_2y": 8.0})
    staff = _staff(spark, [("A", "20000118", "20000112", "gRGDP", 1.0, 2.0, 3.0, None, None, None)])
    out = macro.macro_table(months, announcements, yields, staff)
    assert out.columns == macro.MACRO_TABLE_COLUMNS
    got = {r.month: r for r in out.collect()}
    assert set(got) == {"2000-01", "2000-03"}
    first, second = got["2000-01"], got["2000-03"]
    assert (first.tffr, first.dtffr, first.var_logip, first.var_ebp, first.var_y2) == (5.0, None, 7.0, 0.3, 1.5)
    assert first.var_logcpi == pytest.approx(100)
    assert (first.nfp_surp, first.nfp_12m, first.ust2y, first.sp500) == (0.7, 9.0, 0.75, None)
    assert (first.gRGDPF0, first.gRGDPF2, first.UNEMPF0) == (2.0, None, None)
    assert (second.dtffr, second.var_y2, second.var_logcpi, second.ust2y, second.gRGDPF0) == (0.5, 2.5, None, None, None)
