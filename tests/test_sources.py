"""Shaping loaded tables to a known schema."""

from __future__ import annotations

from pyspark.sql import types as T

from revisio.sources import conform

SCHEMA = T.StructType([T.StructField("date", T.StringType()), T.StructField("scheduled", T.IntegerType()),
                       T.StructField("brw", T.DoubleType())])


def test_aliases_types_and_optional_columns(spark):
    df = spark.createDataFrame([("2001-01-03", "1", 9)], "Date string, scheduled string, extra int")
    out = conform(df, SCHEMA, aliases={"Date": "date"}, required=["date"])
    assert out.schema == SCHEMA
    assert out.collect()[0].asDict() == {"date": "2001-01-03", "scheduled": 1, "brw": None}


def test_missing_required_column_gives_empty_table(spark):
    df = spark.createDataFrame([(1,)], "scheduled int")
    out = conform(df, SCHEMA, required=["date"])
    assert out.schema == SCHEMA and out.count() == 0


def test_snapshot_runs_are_published_not_overwritten(spark, scratch_dir):
    import os

    from revisio.sources.sinks import latest_run_dir, new_run_dir, publish, write_json

    root = os.path.join(scratch_dir, "snap")
    first = new_run_dir(root)
    write_json(spark.createDataFrame([(1, None)], "a int, b string"), os.path.join(first, "t"))
    publish(spark, first)
    second = new_run_dir(root)
    write_json(spark.createDataFrame([(2, "x")], "a int, b string"), os.path.join(second, "t"))
    assert latest_run_dir(spark, root) == first          # the second run is not published yet
    publish(spark, second)
    assert latest_run_dir(spark, root) == second
    assert os.path.isdir(os.path.join(first, "t"))        # the earlier run is kept
    text = "".join(open(os.path.join(first, "t", f)).read() for f in os.listdir(os.path.join(first, "t"))
                   if f.endswith(".json"))
    assert '"b":null' in text                               # nulls are written explicitly


def test_times_are_utc_whatever_the_local_zone(spark, monkeypatch):
    import datetime as dt
    import time

    from pyspark.sql import functions as F

    from revisio.sources.sinks import utc_time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        given = spark.range(1).select(F.lit(utc_time(dt.datetime(2024, 1, 1, 12))).cast("timestamp").cast("string"))
        assert given.first()[0] == "2024-01-01 12:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_announcements_without_dates_are_an_error(spark):
    import pytest

    from revisio.plans.events import event_rows

    with pytest.raises(ValueError, match="date_text"):
        event_rows(spark.createDataFrame([(1, "A")], "event_id long, area string"))


def test_folder_of_files_equals_the_table_of_their_lines(spark, scratch_dir):
    import os

    from revisio.plans.daily import daily_table, folder_rate_table
    from revisio.sources.feeds import read_feed_folder

    days = [f"2010-{m:02d}-{d:02d}" for m in range(1, 13) for d in range(1, 29)]
    files = {("A", "dff"): ["﻿observation_date,DFF", "", *[f"{d},{i}" for i, d in enumerate(days * 40)]],
             ("A", "gsw"): ["about the file", "2010-01-01,9,9", "", "Date,SVENY02,SVENY01", "2010-01-05,2.5,1.5"],
             ("B C", "effr_json"): ['{"refRates":[{"type":"EFFR","effectiveDate":"2016-03-01","percentRate":0.3}]}'],
             ("B C", "dtb3"): ["date,yield_3m", "2010-01-04, 0.1", "2010-01-04,0.2", "2010-01-06,."], ("D", "dff"): []}
    rows = []
    for n, ((area, feed), lines) in enumerate(files.items()):
        rows += [(n, area, feed, i, line) for i, line in enumerate(lines, start=1)]
        path = os.path.join(scratch_dir, f"area={area.replace(' ', '%20')}", f"feed={feed}")
        os.makedirs(path)
        with open(os.path.join(path, "rates.txt"), "w", encoding="utf-8", newline="\r\n" if n % 2 else "\n") as f:
            f.writelines(line + "\n" for line in lines)
    table = spark.createDataFrame(rows, "file_id long, area string, feed string, line_no int, line string")
    want = sorted(map(tuple, daily_table(table).collect()))
    normal = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (normal, "20000"):  # the first file is larger than 20,000 bytes
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            assert sorted(map(tuple, folder_rate_table(spark, scratch_dir).collect())) == want
            lines = read_feed_folder(spark, scratch_dir).filter("feed = 'dff'")
            assert [r.line_no for r in lines.sort("line_no").collect()] == list(range(1, len(days) * 40 + 3))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", normal)
