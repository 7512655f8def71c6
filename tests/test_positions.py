"""Places within groups equal those of one sort over the whole group."""

from __future__ import annotations

import random

from revisio.operators.positions import with_position


def test_positions_equal_a_sort_of_the_whole_group(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(60)]), n) for n in range(500)]
    df = spark.createDataFrame(rows, "run string, number int, id int").selectExpr("*", "floor(number / 7) as range")
    got = {r.id: r.position for r in with_position(df, ["run"], ["range"], ["number", "id"]).collect()}
    want = {}
    for run in ("a", "b", None):
        group = sorted((r for r in rows if r[0] == run), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        want |= {r[2]: place for place, r in enumerate(group, 1)}
    assert got == want


def test_one_large_group_is_sorted_by_many_tasks(spark):
    df = spark.range(200_000).selectExpr("'run' as run", "id", "floor(id / 10000) as range")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = with_position(df, ["run"], ["range"], ["id"])
        assert placed.filter("position <> id + 1").isEmpty()
        assert placed.selectExpr("spark_partition_id() as task").distinct().count() > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_rows(spark):
    df = spark.createDataFrame([], "run string, range int, id int")
    assert with_position(df, ["run"], ["range"], ["id"]).collect() == []
