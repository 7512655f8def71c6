"""Landed feed parsing, source choice, splicing and as-of rate changes."""

from __future__ import annotations

import datetime as dt

import pytest

from made_tables import write_tables
from revisio.plans import daily

BOM = "﻿"


def _lines(spark, files):
    rows = []
    for file_id, area, feed, lines in files:
        rows += [(file_id, area, feed, i, line) for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_id long, area string, feed string, line_no int, line string")


def _json(date, rate, kind="EFFR"):
    r = "null" if rate is None else str(rate)
    return '{"refRates":[{"type":"%s","effectiveDate":"%s","percentRate":%s}]}' % (kind, date, r)


FILES = [
    (1, "A", "ffr_hist", [BOM + "date,FFR", "", "2016-02-26,0.37", "2016-02-29, .", "2016-03-01,0.36",
                          "2016-03-01,0.38", "bad,1.0"]),
    (2, "A", "effr_json", [_json("2016-03-01", None), _json("2016-03-02", 0.37),
                           _json("2016-03-02", 9.9, "OBFR"), "{not json"]),
    (3, "A", "dtb3", ["date,yield_3m", "2016-02-26,1.5x", "2016-02-29,NA", "2016-03-01,0.31"]),
    (4, "A", "dgs3mo", ["observation_date,DGS3MO"]),                       # header only: empty
    (5, "A", "gsw", ["Some preamble", "Dates are business days", "", "Date,SVENY02,SVENY01",
                     "2016-02-26,0.80,0.60", "2016-03-02,,0.61"]),
    (6, "B", "dff", ["observation_date,DFF", "2016-02-26,0.36"]),
    (7, "B", "ffr_hist", ["date,FFR", "2016-02-26,9.99"]),
]


def test_csv_and_preamble_and_json_parse(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, {"feed_lines": _lines(spark, FILES)})
    csv = {(r.file_id, r.line_no): (r.series, r.date, r.value) for r in daily.feed_csv_parse(spark, base).collect()}
    assert csv[(1, 3)] == ("FFR", dt.date(2016, 2, 26), 0.37)
    assert csv[(1, 4)] == ("FFR", dt.date(2016, 2, 29), None)
    assert csv[(3, 2)][2] is None and (1, 7) not in csv and (4, 1) not in csv
    pre = {r.date: (r.rate_1y, r.rate_2y) for r in daily.feed_preamble_parse(spark, base).collect()}
    assert pre == {dt.date(2016, 2, 26): (0.60, 0.80), dt.date(2016, 3, 2): (0.61, None)}
    js = sorted((r.date, r.rate) for r in daily.feed_json_records(spark, base).collect())
    assert js == [(dt.date(2016, 3, 1), None), (dt.date(2016, 3, 2), 0.37)]


def test_sources_splice_and_table(spark, scratch_dir):
    base = write_tables(spark, scratch_dir, {"feed_lines": _lines(spark, FILES)})
    src = {(r.area, r.series): (r.source, r.n_rows) for r in daily.daily_rate_sources(spark, base).collect()}
    assert src[("A", "rate_ffr")] == ("ffr_hist+effr_json", 4)
    assert src[("A", "rate_3m")] == ("dtb3", 3)
    assert src[("B", "rate_ffr")] == ("dff", 1)
    spliced = {r.date: (r.rate, r.source) for r in daily.splice_rate_sources(spark, base).filter("area = 'A'").collect()}
    assert spliced[dt.date(2016, 3, 1)] == (None, "effr_json")      # the recent feed wins even with null
    table = {(r.area, r.date): r for r in daily.daily_rate_table_build(spark, base).collect()}
    assert table[("A", dt.date(2016, 3, 1))].rate_3m == 0.31
    assert table[("B", dt.date(2016, 2, 26))].rate_ffr == 0.36  # dff preferred over history
    assert ("A", dt.date(2016, 2, 29)) not in table               # every series null: dropped


def test_window_change_is_as_of(spark):
    d = spark.createDataFrame([("A", dt.date(2020, 1, 1), 1.0, None, None, None),
                               ("A", dt.date(2020, 1, 3), 2.0, None, None, None),
                               ("A", dt.date(2020, 1, 9), None, 5.0, None, None)],
                              "area string, date date, rate_ffr double, rate_3m double, rate_1y double, rate_2y double")
    ev = spark.createDataFrame([("A", dt.date(2020, 1, 3))], "area string, date date")
    got = {r.rate: (r.before, r.after, r.change) for r in daily.window_rate_change(ev, d, 1, 1).collect()}
    assert got["rate_ffr"] == (1.0, 2.0, 1.0)
    assert got["rate_3m"] == (None, None, None)
    assert len(got) == 4


def test_monthly_means_fill_interior_months(spark, scratch_dir):
    files = [(1, "A", "gsw", ["Date,SVENY01,SVENY02", "2016-01-05,1.0,2.0", "2016-01-06,3.0,", "2016-03-01,5.0,6.0"])]
    base = write_tables(spark, scratch_dir, {"feed_lines": _lines(spark, files)})
    got = {r.month: (r.rate_1y, r.rate_2y) for r in daily.daily_to_monthly_mean(spark, base).collect()}
    assert got == {"2016-01": (2.0, 2.0), "2016-02": (None, None), "2016-03": (5.0, 6.0)}
    assert pytest.approx(2.0) == got["2016-01"][0]


def test_lines_are_not_sorted_to_meet_the_facts_of_their_file(spark):
    from revisio.plans.daily import rate_observations

    lines = spark.range(0, 1000, 1, 4).selectExpr(
        "id % 3 as file_id", "'A' as area", "'dff' as feed", "cast(id as int) as line_no", "'2010-01-04,0.5' as line")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as with more files than are worth copying to every task
    try:
        plan = rate_observations(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
