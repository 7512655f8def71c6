"""Review overlay rules, progress, queue order and publishing."""

from __future__ import annotations

import datetime as dt

from made_tables import write_tables
from revisio.plans import review

SUG_SCHEMA = ("suggestion_key long, run_id string, source_path string, generated_at timestamp, seq int, id string, "
              "category string, status string, original_text string, replacement_text string, "
              "context_before string, context_after string, rationale string")
DEC_SCHEMA = ("run_id string, decided_at timestamp, publish boolean, "
              "decisions array<struct<id:string,status:string,replacement_text:string>>")
T0 = dt.datetime(2024, 5, 1, 10, 0)


def _tables(spark, scratch_dir):
    # made-up review runs for the test
    g = dt.datetime(2024, 4, 30)
    sug = spark.createDataFrame([
        (1, "r1", "p", g, 1, "s1", "grammar", None, "x", "y", "abc" * 100, "def" * 100, "w"),
        (1, "r1", "p", g, 1, "s1", "grammar", None, "x", "y", "abc" * 100, "def" * 100, "w"),  # exact repeat
        (2, "r1", "p", g, 2, "s2", "style", "", "x", None, None, None, "w"),
        (3, "r1", "p", g, 3, "s3", "Grammar", "accepted", "x", "z", "", "", "w"),
        (4, "r1", "p", g, 4, "s4", None, "rejected", "x", "q", "", "", "w"),
        (5, "r2", "p", g, 1, "s1", "content", "pending", "u", "v", "", "", "w"),
    ], SUG_SCHEMA)
    dec = spark.createDataFrame([
        ("r1", T0, False, [("s1", "accepted", "Y1"), ("s9", "accepted", "orphan")]),
        ("r1", T0 + dt.timedelta(hours=1), True, [("s1", None, None)]),       # later payload wins, even null
        ("r1", T0, None, [("s3", "rejected", "a"), ("s3", "rejected", "b")]),  # tie: greatest text
        ("r2", T0, False, [("s1", "accepted", "V")]),
        ("r2", T0, True, [("s1", "accepted", "V")]),                           # same time: any true publishes
    ], DEC_SCHEMA)
    return write_tables(spark, scratch_dir, {"edit_suggestions": sug, "edit_decisions": dec})


def test_overlay_rules(spark, scratch_dir):
    base = _tables(spark, scratch_dir)
    got = {(r.run_id, r.id): (r.status, r.replacement_text, r.decided) for r in review.review_overlay(spark, base).collect()}
    assert got == {("r1", "s1"): (None, None, True), ("r1", "s2"): ("pending", "", False),
                   ("r1", "s3"): ("rejected", "b", True), ("r1", "s4"): ("rejected", "q", False),
                   ("r2", "s1"): ("accepted", "V", True)}


def test_progress_queue_and_publish(spark, scratch_dir):
    base = _tables(spark, scratch_dir)
    prog = {r.run_id: r for r in review.review_progress(spark, base).collect()}
    assert (prog["r1"].total, prog["r1"].pending, prog["r1"].rejected, prog["r1"].grammar, prog["r1"].done) == (4, 1, 2, 1, False)
    assert prog["r2"].done
    q = {r.id: r for r in review.review_queue(spark, base).filter("run_id = 'r1'").collect()}
    assert q["s2"].position == 1 and q["s1"].position == 2  # pending first, then by number
    assert len(q["s1"].ctx_before) == 140 and q["s1"].ctx_before.endswith("abc")
    assert q["s1"].ctx_after == ("def" * 100)[:140]
    pub = [(r.run_id, r.id) for r in review.accepted_edits_publish(spark, base).collect()]
    assert pub == [("r2", "s1")]
    rates = {r.category: (r.n, r.accepted, r.rejected, r.accept_rate) for r in review.acceptance_rate_by_category(spark, base).collect()}
    assert rates["Grammar"] == (1, 0, 1, 0.0) and rates[None] == (1, 0, 1, 0.0) and rates["style"][3] is None


def test_payloads_hold_every_current_decision_in_run_order(spark, scratch_dir):
    base = _tables(spark, scratch_dir)
    out = review.decision_payload_export(spark, base, decided_at=T0, publish=True, out_dir=f"{scratch_dir}/payloads")
    got = {r.run_id: (r.publish, r.n_accepted, [tuple(d) for d in r.decisions]) for r in out.collect()}
    assert got == {
        "r1": (True, 0, [("s1", None, None), ("s2", "pending", ""), ("s3", "rejected", "b"), ("s4", "rejected", "q")]),
        "r2": (True, 1, [("s1", "accepted", "V")])}
    assert out.select("decided_at").distinct().count() == 1
