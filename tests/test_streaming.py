"""Incremental jobs: keyed merges are idempotent and a stream over landed files matches the batch job."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from revisio.streaming import jobs
from revisio.streaming.store import read_versions, write_batch


def test_merge_batches_keeps_largest_and_reapplies_cleanly(spark, scratch_dir):
    b1 = spark.createDataFrame([("A", "2000-01", 1, 1.0), ("A", "2000-02", 2, 2.0)], "area string, month string, row_no long, v double")
    b2 = spark.createDataFrame([("A", "2000-01", 5, None), ("B", "2000-01", 3, 3.0)], "area string, month string, row_no long, v double")
    out = jobs.merge_batches(spark, [b1, b2, b1], os.path.join(scratch_dir, "target"), ["area", "month"], ["row_no"])
    got = {(r.area, r.month): (r.row_no, r.v) for r in out.collect()}
    assert got == {("A", "2000-01"): (5, None), ("A", "2000-02"): (2, 2.0), ("B", "2000-01"): (3, 3.0)}


def test_latest_decisions_stream_any_arrival_order(spark, scratch_dir):
    schema = ("run_id string, decided_at timestamp, publish boolean, "
              "decisions array<struct<id:string,status:string,replacement_text:string>>")
    t0 = dt.datetime(2024, 1, 1)
    landing = os.path.join(scratch_dir, "landing")
    # newer payload lands first, the older one and a copy of the newer one later
    batches = [[("r", t0 + dt.timedelta(days=1), True, [("a", "accepted", "x")])],
               [("r", t0, False, [("a", "rejected", "y"), ("b", "pending", None)]),
                ("r", t0 + dt.timedelta(days=1), True, [("a", "accepted", "x")])]]
    state = os.path.join(scratch_dir, "state")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"p{i}"))
    src = spark.readStream.schema(spark.createDataFrame([], schema).schema).option("recursiveFileLookup", "true").parquet(landing)
    got = {r.id: (r.status, r.replacement_text) for r in jobs.latest_decisions(src, state).collect()}
    assert got == {"a": ("accepted", "x"), "b": ("pending", None)}


def test_merge_after_a_killed_write_keeps_all_rows(spark, scratch_dir):
    target, schema = os.path.join(scratch_dir, "target"), "area string, row_no long"
    jobs.merge_batches(spark, [spark.createDataFrame([("A", 1), ("B", 2)], schema)], target, ["area"], ["row_no"])
    # what a killed write leaves: some rows and no mark of success
    left = os.path.join(target, "batch=000000000001")
    spark.createDataFrame([("A", 1)], schema).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
    assert not os.path.exists(os.path.join(left, "_SUCCESS"))
    out = jobs.merge_batches(spark, [spark.createDataFrame([("C", 3)], schema)], target, ["area"], ["row_no"])
    assert sorted(r.area for r in out.collect()) == ["A", "B", "C"]


def test_merge_rewrites_only_the_parts_it_touches(spark, scratch_dir):
    target, schema = os.path.join(scratch_dir, "target"), "area string, month string, row_no long"

    def merge(*rows):
        out = jobs.merge_batches(spark, [spark.createDataFrame(list(rows), schema)], target, ["area", "month"], ["row_no"], "left(month, 4)")
        return sorted(map(tuple, out.collect()), key=str), {r[0].rsplit("/", 2)[1]: r[0] for r in out.select(F.input_file_name()).collect()}

    _, before = merge(("A", "2000-01", 1), ("A", "2001-01", 2), ("B", "2001-02", 3), ("A", None, 4))
    rows, after = merge(("A", "2001-01", 9), ("A", "2002-01", 5))
    assert rows == sorted([("A", "2000-01", 1), ("A", "2001-01", 9), ("B", "2001-02", 3), ("A", None, 4), ("A", "2002-01", 5)], key=str)
    assert {p for p in before if after[p] == before[p]} == {"key_part=2000", "key_part=none"}
    assert merge()[1] == after  # a batch without rows writes nothing


def test_preferred_file_without_values_takes_over_its_area(spark, scratch_dir):
    from revisio.plans.daily import daily_table

    schema = "file_id long, area string, feed string, line_no int, line string"
    first = [(1, "A", "ffr_hist", 1, "date,FFR"), (1, "A", "ffr_hist", 2, "2010-01-04,0.5")]
    later = [(2, "A", "dff", 1, "observation_date,DFF"), (2, "A", "dff", 2, "2010-01-04,.")]
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    for n, rows in enumerate((first, later)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"p{n}"))
        source = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        got = jobs.ingest_feed_files(source, state)
    want = daily_table(spark.createDataFrame(first + later, schema))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))


def test_revision_stream_follows_respondents_who_change_area(spark, scratch_dir):
    import random

    from revisio.plans.survey import LEVELS, revision_distribution, revisions_from_responses

    rng, t0 = random.Random(3), dt.datetime(2000, 1, 1)
    rows = [(n, rng.choice("AAB"), person, 2000 + q // 4, q % 4 + 1, rng.choice(["cpi", "cpi", "rgdp"]),
             *[round(rng.uniform(0, 3), 1) for _ in LEVELS], t0 + dt.timedelta(days=rng.randint(0, 900)))
            for n, (person, q) in enumerate((p, q) for p in range(7) for q in range(12) for _ in range(rng.randint(1, 2)))]
    # both respondents of area C move to D by a later submission, which leaves C without any
    rows += [(900 + 10 * k + p, area, 50 + p, 2001, 2, "cpi", *[float(k + p)] * len(LEVELS), t0 + dt.timedelta(days=k))
             for k, area in enumerate("CD") for p in range(2)]
    schema = ("response_id long, area string, respondent_id long, year int, quarter int, variable string, "
              + ", ".join(f"{c} double" for c in LEVELS) + ", submitted_at timestamp")
    revisions = revisions_from_responses(spark.createDataFrame(rows, schema))
    want = [revision_distribution(revisions, v).withColumn("variable", F.lit(v)) for v in ("cpi", "rgdp")]
    want = want[0].unionByName(want[1])
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    rng.shuffle(rows)
    late = [r for r in rows if r[1] == "D"]
    rows = [r for r in rows if r[1] != "D"]
    for n, part in enumerate((rows[:70], rows[70:], late)):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(landing, f"p{n}"))
        source = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        got = jobs.revision_distribution_stream(source, state)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.select(got.columns).collect()), key=repr)
    assert got.filter("area = 'C'").count() == 0 < got.filter("area = 'D'").count()


def test_revision_figures_are_stored_once_however_many_micro_batches_arrive(spark, scratch_dir):
    from revisio.plans.survey import LEVELS

    schema = ("response_id long, area string, respondent_id long, year int, quarter int, variable string, "
              + ", ".join(f"{c} double" for c in LEVELS) + ", submitted_at timestamp")
    landing, stored, found = os.path.join(scratch_dir, "landing"), [], []
    for person in range(4):  # each file has answers for the same area and quarters
        rows = [(10 * person + q, "A", person, 2000, q, "cpi", *[float(person * q)] * len(LEVELS), dt.datetime(2001, 1, q)) for q in (1, 2)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    for files in (1, 4):
        state = os.path.join(scratch_dir, f"state-{files}")
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(landing)
        found.append(sorted(map(tuple, jobs.revision_distribution_stream(source, state).collect())))
        folders = [d for d, _, names in os.walk(state) if "_SUCCESS" in names and f"{os.sep}answers{os.sep}" not in d]
        stored.append(sum(spark.read.parquet(d).count() for d in folders))
    assert found[0] == found[1] and len(found[0]) == 18
    assert stored[0] == stored[1] > 0


def test_a_stored_period_has_one_file_however_many_tasks_had_its_rows(spark, scratch_dir):
    rows = spark.range(0, 400, 1, 8).select((F.col("id") % 5).alias("period"), "id")
    write_batch(rows, scratch_dir, 0, partition_by=["period"])
    files = [f for _, _, names in os.walk(scratch_dir) for f in names if f.endswith(".parquet")]
    assert len(files) == 5
    assert read_versions(spark, scratch_dir, rows.schema).count() == 400


def test_monthly_rollup_keeps_no_stream_state_and_revises_late_rows(spark, scratch_dir):
    schema = "area string, event_id long, date_text string, " + ", ".join(
        f"{c} double" for c in ["ust3m", "ust6m", "ust2y", "ust5y", "ust10y", "ust30y", "tips5y", "tips10y", "tips30y", "sp500", "usdjpy"])
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")

    def land(*events):
        rows = [(area, i, day, v, *[None] * 10) for area, i, day, v in events]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        out = jobs.monthly_rollup_stream(spark.readStream.schema(schema).parquet(landing), state)
        return {(r.area, r.month): r.ust3m for r in out.collect()}

    assert land(("A", 5, "2001-02-03", 1.0), ("A", 6, "2001-02-20", 2.0)) == {("A", "2001-02"): 3.0}
    # an older row of a known date, a newer one, and a copy
    assert land(("A", 4, "2001-02-03", 9.0), ("A", 7, "2001-02-20", 4.0), ("A", 5, "2001-02-03", 1.0),
                ("B", 1, "2001-02-03", 8.0)) == {("A", "2001-02"): 5.0, ("B", "2001-02"): 8.0}
    assert not os.path.exists(os.path.join(state, "checkpoint", "state"))
