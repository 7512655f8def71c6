"""Streaming and incremental jobs.

Each job takes a source DataFrame (a ``readStream`` over landed files, or batches of rows),
keeps its state in Spark (a streaming aggregation checkpointed under the job's state folder)
and writes results into versioned tables (``revisio.streaming.store``). Results are folded with
order-independent rules, so late rows, re-sent copies and replays after a restart converge to the
same table as the batch job over the whole input.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisio.functions.clean import finite
from revisio.functions.dates import month_label, parse_event_date, quarter_index
from revisio.operators.dedupe import keep_row
from revisio.streaming.store import (PART_COL, batch_ids, current_parts, latest_per_key, next_batch_id, read_parts,
                                     read_versions, write_batch, write_parts)


#: Every so many micro-batches one is stored together with all before it.
FOLD_AFTER = 50


def _run(query_writer, checkpoint: str) -> None:
    """Run a streaming write over everything available now, then stop (restartable)."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _greatest(rows: DataFrame, keys: Sequence[str], state_root: str) -> DataFrame:
    """The greatest ``s`` per key over everything a stream has brought so far.

    Each micro-batch is reduced on its own and stored, so the stream holds no state between them.
    Once ``FOLD_AFTER`` batches were stored since the last one that holds all, the next holds all again.
    """
    out, spark = os.path.join(state_root, "current"), rows.sparkSession

    def best(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.max("s").alias("s"))

    def step(batch: DataFrame, bid: int) -> None:
        if bid % FOLD_AFTER == FOLD_AFTER - 1:
            batch = batch.unionByName(since_fold(before=bid))
        write_batch(best(batch), out, bid)

    def since_fold(before: int | None = None) -> DataFrame:
        ids = [n for n in batch_ids(spark, out) if before is None or n < before]
        folds = [n for n in ids if n % FOLD_AFTER == FOLD_AFTER - 1]
        return read_versions(spark, out, rows.schema, [n for n in ids if not folds or n >= folds[-1]]).drop("batch")

    _run(rows.writeStream.foreachBatch(step), os.path.join(state_root, "checkpoint"))
    return best(since_fold())


# ---------------------------------------------------------------- decisions

def latest_decisions(source: DataFrame, state_root: str) -> DataFrame:
    """Current saved item per ``(run_id, id)`` from a stream of decision payloads.

    The greatest ``(decided_at, status, replacement_text)`` counts per key (latest payload, ties to
    the greatest text, null lowest), so arrival order does not matter.
    """
    items = source.select("run_id", F.explode("decisions").alias("item"), "decided_at")
    rows = items.select("run_id", F.col("item.id").alias("id"), F.struct(
        "decided_at", F.col("item.status").alias("status"), F.col("item.replacement_text").alias("replacement_text")).alias("s"))
    return _greatest(rows, ["run_id", "id"], state_root).select(
        "run_id", "id", "s.status", "s.replacement_text", "s.decided_at")


# ---------------------------------------------------------------- survey answers

ANSWER_KEY = ["respondent_id", "year", "quarter", "variable"]


def latest_answers_stream(source: DataFrame, state_root: str) -> DataFrame:
    """Latest answer per respondent, quarter and variable from a stream of submissions."""
    rows = source.select(*ANSWER_KEY, F.struct("submitted_at", "response_id", "area").alias("s"))
    return _greatest(rows, ANSWER_KEY, state_root).select("s.response_id", "s.area", *ANSWER_KEY, "s.submitted_at")


def revision_distribution_stream(source: DataFrame, state_root: str, revised_only: bool = True) -> DataFrame:
    """Revision distributions kept current while answers stream in, late ones and resubmissions too.

    Micro-batches only store their answers, laid out by year. Once all that has arrived is stored, the
    distributions it changes are recomputed together, so the work follows the answers and not the number of
    micro-batches. A run that was stopped before leaves its answers to the next one.
    """
    from revisio.plans.survey import ANSWER_COLUMNS

    spark = source.sparkSession
    answers_root, figures_root = (os.path.join(state_root, d) for d in ("answers", "figures"))

    def stored_answers(rows: DataFrame) -> DataFrame:
        return rows.select(*ANSWER_COLUMNS).withColumn("qi", quarter_index("year", "quarter"))

    def step(batch: DataFrame, bid: int) -> None:
        write_batch(stored_answers(batch), answers_root, bid, partition_by=["variable", "year"])

    _run(source.writeStream.foreachBatch(step), os.path.join(state_root, "checkpoint"))
    schema, done = stored_answers(source).schema, max(batch_ids(spark, figures_root), default=-1)
    waiting = [n for n in batch_ids(spark, answers_root) if n > done]
    years = {r.year for r in read_versions(spark, answers_root, schema, waiting).select("year").distinct().collect()}
    # an answer changes revisions up to the end of the next year, and those compare with the year before
    near = sorted({y + n for y in years if y is not None for n in (-1, 0, 1)})
    figures = changed_distributions(read_versions(spark, answers_root, schema).filter(F.col("year").isin(near)), done, revised_only)
    if waiting:
        write_batch(figures, figures_root, waiting[-1])
    group = ["variable", "area", "year", "quarter", "horizon"]
    current = latest_per_key(read_versions(spark, figures_root, figures.schema), group)
    return current.filter("answered").select(*group, "total", "n_revised", "share_pct", "n", "p5", "median", "p95")


def changed_distributions(answers: DataFrame, done: int, revised_only: bool) -> DataFrame:
    """Revision distributions of the areas and quarters that answers of batches after ``done`` change.

    An answer changes its respondent's revisions in its own quarter, in the next one and, for first quarters,
    in the whole next year (the 10-year item). That counts in every area in which the respondent ever
    answered for these quarters, so that one who moves also leaves the old area's figures; ``answered`` is
    false where nobody is left. Answers are shuffled once by respondent and once by area and quarter.
    """
    from revisio.plans.survey import (HORIZONS_BY_VARIABLE, REVISION_LABELS, REVISION_TOLERANCE, column_statistics,
                                      revision_arrays, revision_statistics)

    variable, tolerance, listed = F.col("variable"), F.lit(None).cast("double"), F.lit(False)
    for name, horizons in HORIZONS_BY_VARIABLE.items():
        tolerance = F.when(variable == name, F.lit(REVISION_TOLERANCE[name])).otherwise(tolerance)
        listed = listed | ((variable == name) & F.col("horizon").isin(horizons))
    revisions = revision_arrays(answers.filter(variable.isin(list(HORIZONS_BY_VARIABLE))), ["batch"],
                                new=F.max(F.col("batch") > done), areas=F.collect_set("area"))
    history = Window.partitionBy("respondent_id", "variable").orderBy(quarter_index("year", "quarter"))
    last_quarter = F.max("new").over(history.rangeBetween(-1, -1))
    first_of_last_year = F.max(F.when(F.col("quarter") == 1, F.col("new"))).over(history.rangeBetween(-7, -4))
    rows = revisions.withColumn("changed", F.col("new") | F.coalesce(last_quarter, F.lit(False))
                                | F.coalesce(first_of_last_year, F.lit(False)))
    rows = rows.withColumnRenamed("area", "home").withColumn("area", F.explode("areas"))
    rows = rows.withColumn("answered", F.col("area") == F.col("home"))
    values = {label: F.when(F.col("answered"), F.col("revisions")[i]["revision"]) for i, label in enumerate(REVISION_LABELS)}
    found = column_statistics(rows, ["variable", "area", "year", "quarter"], values, "horizon",
                              lambda v: revision_statistics(v, tolerance, revised_only), ["changed", "answered"])
    return found.filter(F.col("changed") & listed).drop("changed")


# ---------------------------------------------------------------- events

def monthly_rollup_stream(source: DataFrame, state_root: str) -> DataFrame:
    """Monthly sums of announcement responses kept current from a stream of raw events.

    Each micro-batch stores its last row (largest event_id) per area and date, laid out by year, and then
    recomputes the sums of the months that these dates belong to from all stored rows. So a late or re-sent
    row revises its date exactly once, and the stream holds no state between batches.
    """
    from revisio.plans.events import BREAKEVENS, MONTHLY_SUM_COLUMNS

    spark = source.sparkSession
    raw_cols = sorted({c for _, n, r in BREAKEVENS for c in (n, r)} | set(MONTHLY_SUM_COLUMNS) - {b for b, _, _ in BREAKEVENS})
    ev = source.withColumn("date", parse_event_date("date_text")).filter(F.col("date").isNotNull())
    rows = ev.select("area", "date", month_label("date").alias("month"), F.year("date").alias("year"), "event_id", *raw_cols)
    dates_root, months_root = os.path.join(state_root, "dates"), os.path.join(state_root, "months")

    def step(batch: DataFrame, bid: int) -> None:
        write_batch(keep_row(batch, ["area", "date"], ["event_id"]), dates_root, bid, partition_by=["year"])
        touched = read_versions(spark, dates_root, rows.schema, [bid]).select("area", "month", "year").distinct()
        # the store is laid out by year, so the semi-join prunes to the touched years
        stored = read_versions(spark, dates_root, rows.schema).drop("batch").join(touched, ["area", "month", "year"], "left_semi")
        current = keep_row(stored, ["area", "date"], ["event_id"])
        vals = current.select("area", "month", *[finite(c).alias(c) for c in raw_cols])
        vals = vals.withColumns({b: F.col(n) - F.col(r) for b, n, r in BREAKEVENS})
        sums = vals.groupBy("area", "month").agg(*[F.sum(c).alias(c) for c in MONTHLY_SUM_COLUMNS])
        write_batch(sums, months_root, bid)

    _run(rows.writeStream.foreachBatch(step), os.path.join(state_root, "checkpoint"))
    v = spark.read.option("basePath", months_root).parquet(months_root)
    return latest_per_key(v, ["area", "month"]).select("area", "month", *MONTHLY_SUM_COLUMNS)


# ---------------------------------------------------------------- feeds

def ingest_feed_files(source: DataFrame, state_root: str) -> DataFrame:
    """Daily rate table kept current while landed feed files arrive, in any order.

    Each micro-batch holds whole files. Their observations are stored; then the daily table of
    every area the batch touched is rebuilt from all of that area's observations, so a preferred
    source that arrives late takes over its series. A file processed twice adds identical
    observations, which the per-date rule folds away.
    """
    from revisio.plans.daily import RATE_SERIES, first_available, rate_candidates, rate_observations, rate_table

    spark = source.sparkSession
    obs_root = os.path.join(state_root, "observations")
    table_root = os.path.join(state_root, "daily")
    areas_root = os.path.join(state_root, "areas")

    def step(batch: DataFrame, bid: int) -> None:
        obs = rate_observations(batch)
        write_batch(obs, obs_root, bid, partition_by=["area"])
        here = os.path.join(obs_root, f"batch={bid:012d}")
        touched = spark.read.option("basePath", here).parquet(here).select("area").distinct()
        # the store is laid out by area, so the semi-join prunes to the areas this batch touched
        allobs = read_versions(spark, obs_root, obs.schema).drop("batch").join(touched, "area", "left_semi")
        write_batch(rate_table(first_available(rate_candidates(allobs))), table_root, bid)
        # an area may have no rows left, so the batches that rebuilt an area are stored too
        write_batch(touched, areas_root, bid)

    _run(source.writeStream.foreachBatch(step), os.path.join(state_root, "checkpoint"))
    v = spark.read.option("basePath", table_root).parquet(table_root)
    rebuilt = spark.read.option("basePath", areas_root).parquet(areas_root)
    latest = rebuilt.groupBy("area").agg(F.max("batch").alias("batch"))
    return v.join(latest, ["area", "batch"], "left_semi").select("area", "date", *RATE_SERIES)


# ---------------------------------------------------------------- batch merges

def merge_batches(spark: SparkSession, batches: Sequence[DataFrame], target_root: str, keys: Sequence[str],
                  order: Sequence[str], part_by: str = "'all'") -> DataFrame:
    """Merge batches, in order, into a keyed target: per key the row with the largest ``order``
    seen so far replaces the stored row whole; nothing is deleted, and re-applying a batch yields the
    same content.

    ``part_by`` is an SQL expression of the keys, such as a date's year, that cuts the target into parts
    (a few thousand at most). A batch reads and rewrites only the parts that it has rows for."""
    schema = batches[0].schema
    for b in batches:
        rows = b.select(*schema.names, F.coalesce(F.expr(part_by).cast("string"), F.lit("none")).alias(PART_COL))
        touched = [r[0] for r in rows.select(PART_COL).distinct().collect()]
        if not touched:
            continue
        bid, parts = next_batch_id(spark, target_root), current_parts(spark, target_root)
        stored = read_parts(spark, target_root, schema, {p: parts[p] for p in touched if p in parts})
        merged = keep_row(stored.unionByName(rows), [*keys, PART_COL], order, keep="last")
        write_parts(merged.select(*schema.names, PART_COL), target_root, bid, parts | dict.fromkeys(touched, bid))
    return read_parts(spark, target_root, schema, current_parts(spark, target_root)).select(*schema.names)


def cut_batches(df: DataFrame, col: str, cuts: Sequence) -> list[DataFrame]:
    """Split rows at ascending cut points of ``col``: (-inf, c1), [c1, c2), ..., [cn, +inf)."""
    bounds = [None] + list(cuts) + [None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(col) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(col) < F.lit(hi))
        out.append(df.filter(cond))
    return out
