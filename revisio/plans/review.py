"""Text-review jobs over whole tables of suggested edits and saved decision payloads.

A review run holds suggested edits; the people reviewing them save decision payloads (arrays of
id, status and replacement text). These jobs overlay the latest saved decision on every suggestion, report
progress, build the review queue, diff texts token by token, and build or publish payloads.
Everything keys on ``(run_id, id)``; only the per-run payload gathers a run's rows together.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisio.operators.dedupe import keep_row
from revisio.operators.positions import with_position
from revisio.operators.textdiff import diff_count_batches, diff_ops_batches
from revisio.session import ship_package, state_dir
from revisio.sources.sinks import new_run_dir, publish as publish_run, utc_time, write_json
from revisio.sources.tables import load

STATUSES = ["pending", "accepted", "rejected"]
CATEGORIES = ["grammar", "style", "content"]
CONTEXT_CHARS = 140
#: Suggestions that are ranked together.
QUEUE_RANGE = 10_000


# ---------------------------------------------------------------- building blocks

def saved_items(decisions: DataFrame) -> DataFrame:
    """Current saved item per ``(run_id, id)`` from decision payloads.

    The item from the payload with the latest ``decided_at`` wins; ties go to the greatest
    ``(status, replacement_text)`` in binary order, null lowest (struct ordering does exactly that).
    """
    items = decisions.select("run_id", "decided_at", F.explode("decisions").alias("item"))
    best = (items.groupBy("run_id", F.col("item.id").alias("id"))
                 .agg(F.max(F.struct("decided_at", F.col("item.status").alias("status"),
                                     F.col("item.replacement_text").alias("replacement_text"))).alias("_s")))
    return best.select("run_id", "id", "_s.status", "_s.replacement_text", "_s.decided_at")


def distinct_suggestions(suggestions: DataFrame) -> DataFrame:
    """One suggestion per ``(run_id, id)`` (exact repeated rows collapse)."""
    return keep_row(suggestions, ["run_id", "id"], ["suggestion_key"], keep="last")


def overlay(suggestions: DataFrame, decisions: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Current status and replacement text of every suggestion.

    A saved item wins outright, even a null or 'pending' one. Otherwise the suggestion's own
    status applies (null or empty meaning 'pending') and its replacement text (null meaning '').
    Saved items for ids the run lacks are dropped.
    """
    s = distinct_suggestions(suggestions)
    d = saved_items(decisions).withColumn("_saved", F.lit(True))
    j = s.join(d.select("run_id", "id", "_saved", F.col("status").alias("_st"),
                        F.col("replacement_text").alias("_rt")), ["run_id", "id"], "left")
    decided = F.coalesce(F.col("_saved"), F.lit(False))
    own_status = F.when(F.col("status").isNull() | (F.col("status") == ""), F.lit("pending")).otherwise(F.col("status"))
    return j.select("run_id", "id", "seq", "category", "original_text",
                    F.when(decided, F.col("_st")).otherwise(own_status).alias("status"),
                    F.when(decided, F.col("_rt")).otherwise(F.coalesce(F.col("replacement_text"), F.lit(""))).alias("replacement_text"),
                    decided.alias("decided"), *extra_cols)


def _review_overlay(spark: SparkSession, base_dir: str, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    return overlay(load(spark, base_dir, "edit_suggestions"), load(spark, base_dir, "edit_decisions"), extra_cols)


def token_diff(pairs: DataFrame, keys=("run_id", "id"), before="original_text", after="replacement_text") -> DataFrame:
    """``(keys, pos, op, token)`` for every text pair (see ``revisio.operators.textdiff``)."""
    keys = list(keys)
    schema = T.StructType([pairs.schema[k] for k in keys] + [
        T.StructField("pos", T.IntegerType()), T.StructField("op", T.StringType()),
        T.StructField("token", T.StringType())])
    ship_package(pairs.sparkSession)
    return pairs.select(*keys, before, after).mapInPandas(
        lambda it: diff_ops_batches(it, keys, before, after), schema)


def token_diff_counts(pairs: DataFrame, keys=("run_id", "id"), before="original_text",
                      after="replacement_text") -> DataFrame:
    """Per pair: equal, removed and added token counts, computed without materialising the ops."""
    keys = list(keys)
    schema = T.StructType([pairs.schema[k] for k in keys] + [
        T.StructField("n_equal", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("n_added", T.LongType())])
    ship_package(pairs.sparkSession)
    return pairs.select(*keys, before, after).mapInPandas(
        lambda it: diff_count_batches(it, keys, before, after), schema)


# ---------------------------------------------------------------- named jobs

def review_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current decision per suggestion."""
    return _review_overlay(spark, base_dir)


def review_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: counts by status and by category, and whether nothing is left pending."""
    o = _review_overlay(spark, base_dir)
    g = o.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count(F.when(F.col("status") == s, True)).alias(s) for s in STATUSES],
        *[F.count(F.when(F.col("category") == c, True)).alias(c) for c in CATEGORIES])
    return g.withColumn("done", (F.col("total") > 0) & (F.col("pending") == 0))


def review_queue(spark: SparkSession, base_dir: str, category: str = "all") -> DataFrame:
    """Review queue: pending first, then by original number; trimmed surrounding context.

    A run is ranked in ranges of its numbers, so that many tasks share a large one."""
    o = _review_overlay(spark, base_dir, extra_cols=("context_before", "context_after"))
    if category != "all":
        o = o.filter(F.col("category") == category)
    o = o.select(
        "run_id", "id", F.col("seq").alias("number"), "category", "status", "replacement_text",
        F.expr(f"right(coalesce(context_before, ''), {CONTEXT_CHARS})").alias("ctx_before"),
        F.expr(f"left(coalesce(context_after, ''), {CONTEXT_CHARS})").alias("ctx_after"),
        F.when(F.col("status") == "pending", 0).otherwise(1).alias("turn"),
        F.floor(F.col("seq") / QUEUE_RANGE).alias("range"))
    return with_position(o, ["run_id"], ["turn", "range"], ["number", "id"]).select(
        "run_id", "id", F.col("position").cast("int").alias("position"), "number", "category", "status",
        "replacement_text", "ctx_before", "ctx_after")


def edit_token_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token-level LCS diff between each suggestion's original and current replacement text."""
    return token_diff(_review_overlay(spark, base_dir))


def edit_diff_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per suggestion: tokens kept, removed and added, and whether the text changes."""
    c = token_diff_counts(_review_overlay(spark, base_dir))
    return c.withColumn("changed", (F.col("n_removed") + F.col("n_added")) > 0)


def decision_payloads(overlay_rows: DataFrame, decided_at: dt.datetime, publish: bool) -> DataFrame:
    """One payload per run: every suggestion's current status and text, in run order."""
    g = overlay_rows.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "id", "status", "replacement_text"))).alias("_items"),
        F.count(F.when(F.col("status") == "accepted", True)).alias("n_accepted"))
    return g.select(
        "run_id", F.lit(decided_at).cast("timestamp").alias("decided_at"), F.lit(publish).alias("publish"),
        "n_accepted",
        F.transform("_items", lambda x: F.struct(x["id"].alias("id"), x["status"].alias("status"),
                                                 x["replacement_text"].alias("replacement_text"))).alias("decisions"))


def decision_payload_export(spark: SparkSession, base_dir: str, decided_at: dt.datetime | None = None,
                            publish: bool = False, out_dir: str | None = None) -> DataFrame:
    """Build each run's decision payload and write one JSON payload per run.

    Each export is published as a new run folder under ``out_dir`` (default:
    ``decision_payloads`` in the session's checkpoint folder); the latest published run is the
    current export.
    """
    payloads = decision_payloads(_review_overlay(spark, base_dir), utc_time(decided_at), publish)
    run = new_run_dir(out_dir or os.path.join(state_dir(spark), "decision_payloads"))
    target = os.path.join(run, "payloads")
    write_json(payloads, target)
    publish_run(spark, run)
    return spark.read.schema(payloads.schema).json(target)


def accepted_edits_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted edits of runs whose latest payload asks to publish (any true among ties)."""
    d = load(spark, base_dir, "edit_decisions")
    latest = d.groupBy("run_id").agg(
        F.max(F.struct("decided_at", F.coalesce(F.col("publish"), F.lit(False)).alias("p"))).alias("_l"))
    runs = latest.filter(F.col("_l.p")).select("run_id")
    o = overlay(load(spark, base_dir, "edit_suggestions"), d)
    return (o.filter(F.col("status") == "accepted").join(runs, "run_id", "left_semi")
             .select("run_id", "id", "seq", "original_text", "replacement_text"))


def acceptance_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted share of decided suggestions per category (case-sensitive; null is a group)."""
    o = _review_overlay(spark, base_dir)
    g = o.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("status") == "accepted", True)).alias("accepted"),
        F.count(F.when(F.col("status") == "rejected", True)).alias("rejected"),
        F.countDistinct("run_id").alias("n_runs"))
    denom = F.col("accepted") + F.col("rejected")
    return g.select("category", "n", "accepted", "rejected",
                    F.when(denom > 0, F.col("accepted") / denom).alias("accept_rate"), "n_runs")
