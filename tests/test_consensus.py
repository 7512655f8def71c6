"""Consensus exports: packed vectors, month records, panel records and forecast gaps."""

from __future__ import annotations

from made_tables import write_tables
from revisio.plans import consensus

PREFIXES = ["dp", "dg", "df", "du", "cpi", "rgdp", "ff", "un"]
STAFF = ["gpcpif", "grgdpf", "unempf", "ffr"]
OTHER = ["mp1", "mp1_std", "ff4", "ff4_std", "ed4", "ed4_std", "mps", "mps_std", "nfp_surp", "nfp_12m", "sp500_3m",
         "slope_3m", "bcom_3m", "tr_skew", "possible", "nzlb"]
COLS = ([f"{p}_{h}" for p in PREFIXES for h in range(5)] + OTHER + [f"{p}{h}" for p in STAFF for h in range(5)])


def _exports(spark, rows):
    full = []
    for r in rows:
        base = {c: None for c in ["row_no", "area", "series", "ym"] + COLS}
        base.update(r)
        full.append(tuple(base.values()))
    schema = "row_no long, area string, series string, ym string, " + ", ".join(f"{c} double" for c in COLS)
    return spark.createDataFrame(full, schema)


def _gaps(spark, rows):
    cols = [f"{p}_{h}" for p in ["dp", "dg", "df"] for h in range(5)]
    return spark.createDataFrame(rows, "area string, idn long, ym string, " + ", ".join(f"{c} double" for c in cols)
                                 + ", bcff_time int")


def test_month_records_and_vectors(spark, scratch_dir):
    nan = float("nan")
    rows = [
        dict(row_no=1, area="A", series="bcff", ym="2000-01", dp_0=0.123456789, dp_1=nan, nzlb=0.0, possible=1.0,
             cpi_0=2.0, nfp_surp=1.5, gpcpif0=3.0),
        dict(row_no=2, area="A", series="bcff", ym="2000-01", dp_0=9.0),                 # later duplicate: ignored
        dict(row_no=3, area="A", series="bcei", ym="2000-01", du_0=0.5, un_2=4.0, dg_1=1.0),
        dict(row_no=4, area="A", series="combined", ym="2000-02", df_4=-1.0),            # bcff lacks this month
    ]
    base = write_tables(spark, scratch_dir, {"consensus_exports": _exports(spark, rows)})
    vec = {(r.series, r.month): r.vectors for r in consensus.pack_horizon_vectors(spark, base).collect()}
    assert vec[("bcff", "2000-01")] == {"dp": [0.12346, None, None, None, None], "cpi": [2.0, None, None, None, None]}
    recs = {r.month: r for r in consensus.consensus_month_records(spark, base).collect()}
    jan, feb = recs["2000-01"], recs["2000-02"]
    assert jan.nzlb is False and jan.scheduled is True and jan.rtn["nfp_surp"] == 1.5
    assert jan.gbraw["cpi"] == [3.0, None, None, None, None] and set(jan.gbraw) == {"cpi", "rgdp", "un", "ffr"}
    assert set(jan.series) == {"bcff", "bcei"}
    assert jan.series["bcff"].cbi["un"] == [0.5, None, None, None, None]   # borrowed from bcei
    assert jan.series["bcff"].raw["un"] == [None, None, 4.0, None, None]
    assert feb.nzlb is True and feb.scheduled is None and feb.gbraw == {} and feb.rtn["tr_skew"] is None
    assert set(feb.series["combined"].cbi) == {"ffr"}
    spine = {r.month: (r.n_series, r.has_bcff) for r in consensus.month_spine_union(spark, base).collect()}
    assert spine == {"2000-01": (2, True), "2000-02": (1, False)}
    gaps = {(r.series, r.month, r.variable, r.horizon): r.gap for r in consensus.forecast_gap(spark, base).collect()}
    assert gaps[("bcff", "2000-01", "cpi", 0)] == 1.0 and gaps[("bcff", "2000-01", "cpi", 1)] is None
    assert len(gaps) == 3 * 20


def test_panel_records_keep_repeats_and_flags(spark, scratch_dir):
    ex = _exports(spark, [dict(row_no=1, area="A", series="bcff", ym="2000-01", nzlb=1.0, possible=0.0)])
    row = ("A", 7, "2000-01", 0.1, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None)
    empty = ("A", 8, "2000-01") + (None,) * 15 + (1,)
    gaps = _gaps(spark, [row, row, ("A", None, "2000-01") + row[3:], empty,
                         ("A", 9, "2000-03", None, None, None, None, None, 1.0) + (None,) * 9 + (1,)])
    base = write_tables(spark, scratch_dir, {"consensus_exports": ex, "forecaster_gaps": gaps})
    recs = consensus.forecaster_panel_records(spark, base).collect()
    assert sorted((r.id, r.month) for r in recs) == [(7, "2000-01"), (7, "2000-01"), (9, "2000-03")]
    r7 = [r for r in recs if r.id == 7][0]
    assert r7.nzlb is True and r7.scheduled is False and r7.bcff_time == 0 and r7.cbi == {"cpi": [0.1, None, None, None, None]}
    r9 = [r for r in recs if r.id == 9][0]
    assert r9.nzlb is True and r9.scheduled is None and r9.bcff_time == 1 and set(r9.cbi) == {"rgdp"}
