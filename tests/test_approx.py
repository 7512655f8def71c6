"""Approximate survey statistics stay within their stated bounds against exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from revisio.plans import survey


def test_respondent_counts_exact_when_small_and_close_otherwise(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    a = survey.approx_respondent_counts(spark, base)
    s = spark.read.parquet(os.path.join(base, "survey_responses.parquet"))
    e = s.groupBy("area", "variable", "year", "quarter").agg(F.countDistinct("respondent_id").alias("exact"),
                                                             F.count(F.lit(1)).alias("rows"))
    j = a.join(e, ["area", "variable", "year", "quarter"])
    assert j.count() == e.count() == a.count()
    bad = j.filter(((F.col("exact") < 100) & (F.col("respondents") != F.col("exact")))
                   | (F.abs(F.col("respondents") - F.col("exact")) > 0.05 * F.col("exact"))
                   | (F.col("n_rows") != F.col("rows")))
    assert bad.count() == 0


def test_approximate_percentiles_have_a_rank_within_bound(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    ap = survey.approx_revision_percentiles(spark, base)
    r = survey.survey_panel_revisions(spark, base)
    tol = F.when(F.col("variable") == "rgdp", 0.05).otherwise(0.0)
    sample = r.filter(F.abs("revision") > tol)
    keys = ["area", "variable", "year", "quarter", "horizon"]
    j = sample.join(ap.filter(F.col("n") >= 2), keys)
    for col, p in (("p5", 0.05), ("median", 0.5), ("p95", 0.95)):
        g = j.groupBy(*keys, "n", col).agg(F.count(F.when(F.col("revision") < F.col(col), 1)).alias("lt"),
                                           F.count(F.when(F.col("revision") <= F.col(col), 1)).alias("le"))
        ok = (F.col("le") >= p * F.col("n") - 0.01 * F.col("n") - 1) & \
             (F.col("lt") + 1 <= p * F.col("n") + 0.01 * F.col("n") + 1)
        assert g.filter(~ok).count() == 0, col
