"""Survey jobs: hand-computed revision statistics and the reference SQL of the flagship job."""

from __future__ import annotations

import datetime as dt
import pytest
from pyspark.sql import Row

from made_tables import write_tables
from revisio.plans import survey

NAN = float("nan")


def _answer(rid, resp, year, quarter, variable, sub, **levels):
    base = {c: None for c in survey.LEVELS}
    base.update(levels)
    return Row(response_id=rid, area="AAA", respondent_id=resp, year=year, quarter=quarter, variable=variable,
               **base, submitted_at=dt.datetime(year, 3 * quarter - 1, 10, 12, 0) + dt.timedelta(days=sub))


def _frame(spark, rows):
    return spark.createDataFrame(rows, schema=(
        "response_id long, area string, respondent_id long, year int, quarter int, variable string, "
        + ", ".join(f"{c} double" for c in survey.LEVELS) + ", submitted_at timestamp"))


def test_distribution_matches_hand_computed_case(spark):
    # revisions 0, 1, 2, 4 and one missing: total 4, revised 3, share 75, p5 1.1, median 2, p95 3.8
    prev = [_answer(i, i, 2020, 1, "cpi", 0, q1=1.0) for i in range(1, 6)]
    cur_vals = [1.0, 2.0, 3.0, 5.0, None]
    cur = [_answer(10 + i, i, 2020, 2, "cpi", 0, q0=v) for i, v in zip(range(1, 6), cur_vals)]
    out = survey.revision_distribution(survey.panel_revisions(survey.latest_answers(_frame(spark, prev + cur))), "cpi")
    row = out.filter("year = 2020 AND quarter = 2 AND horizon = '0'").collect()[0]
    assert (row.total, row.n_revised, row.share_pct, row.n) == (4, 3, 75, 3)
    assert row.p5 == pytest.approx(1.1) and row.median == pytest.approx(2.0) and row.p95 == pytest.approx(3.8)
    # every listed horizon has a row even with no revisions
    assert out.filter("year = 2020 AND quarter = 2").count() == len(survey.CPI_HORIZONS)


def test_gdp_threshold_is_strict(spark):
    # moves 0.05, -0.05 and 0.2: only 0.2 counts; too few values for percentiles
    prev = [_answer(i, i, 2021, 3, "rgdp", 0, q1=0.0) for i in range(1, 4)]
    cur = [_answer(10 + i, i, 2021, 4, "rgdp", 0, q0=d) for i, d in zip(range(1, 4), [0.05, -0.05, 0.2])]
    out = survey.revision_distribution(survey.panel_revisions(survey.latest_answers(_frame(spark, prev + cur))), "rgdp")
    row = out.filter("quarter = 4 AND horizon = '0'").collect()[0]
    assert (row.total, row.n_revised, row.share_pct, row.n) == (3, 1, 33, 1)
    assert row.p5 is None and row.median is None and row.p95 is None


def test_year_roll_shifts_annual_horizons(spark):
    rows = [_answer(1, 7, 2019, 4, "rgdp", 0, yr_b=2.0, yr_c=3.0, yr_d=4.0),
            _answer(2, 7, 2020, 1, "rgdp", 0, yr_b=3.5, yr_c=4.5, yr_d=9.0, q_m1=1.0),
            _answer(3, 7, 2020, 1, "rgdp", 5, yr_b=3.25, yr_c=4.5, yr_d=9.0)]  # later resubmission wins
    revs = {r.horizon: r.revision for r in survey.panel_revisions(survey.latest_answers(_frame(spark, rows)))
            .filter("year = 2020").collect()}
    assert revs["B"] == pytest.approx(0.25)  # 3.25 - previous yr_c
    assert revs["C"] == pytest.approx(0.5)   # 4.5 - previous yr_d
    assert revs["D"] is None                 # no earlier target in a first quarter
    assert revs["-1"] is None                # the resubmission has no q_m1


@pytest.mark.parametrize("job", [survey.survey_consensus, survey.revision_dispersion])
def test_answers_are_not_copied_per_horizon_before_they_are_summed_up(spark, scratch_dir, job):
    answers = [_answer(i, i, 2001, 1, "cpi", i, q0=float(i), q1=NAN) for i in range(1, 4)]
    base = write_tables(spark, scratch_dir, {"survey_responses": _frame(spark, answers)})
    plan = job(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate ") == 1 and plan.index("Generate ") < plan.index("Aggregate ")
