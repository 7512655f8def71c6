"""Survey-of-forecasters jobs: latest answers, revisions, distributions, consensus, validation.

The survey table is the largest input and one area holds a tenth of it. Every step keys on the
respondent (``respondent_id, variable, quarter``) or on ``(area, year, quarter, horizon)``, both
of which spread evenly; exact percentiles keep only a group's distinct values, and an approximate
variant serves very large panels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisio.functions.clean import finite, is_finite
from revisio.functions.dates import quarter_index, quarter_label
from revisio.operators.dedupe import keep_row
from revisio.sources.sinks import publish_table
from revisio.sources.tables import load

# Forecast level columns, their horizon labels and positions (last quarter, this quarter, 1-4
# quarters ahead, annual 1-3 calendar years ahead, 5-year and 10-year averages).
LEVELS = ["q_m1", "q0", "q1", "q2", "q3", "q4", "yr_b", "yr_c", "yr_d", "y5", "y10"]
LEVEL_LABELS = ["-1", "0", "1", "2", "3", "4", "B", "C", "D", "5Y", "10Y"]
# Horizons reported per variable, and the move that counts as a revision (strictly above).
CPI_HORIZONS = ["-1", "0", "1", "2", "3", "B", "C", "5Y", "10Y"]
GDP_HORIZONS = ["-1", "0", "1", "2", "3", "B", "C", "D", "10Y"]
REVISION_TOLERANCE = {"cpi": 0.0, "rgdp": 0.05}
HORIZONS_BY_VARIABLE = {"cpi": CPI_HORIZONS, "rgdp": GDP_HORIZONS}

REVISION_LABELS = ["-1", "0", "1", "2", "3", "B", "C", "D", "5Y", "10Y"]
REVISION_KEY = ["area", "respondent_id", "year", "quarter", "variable"]

ANSWER_COLUMNS = ["response_id", "area", "respondent_id", "year", "quarter", "variable"] + LEVELS + ["submitted_at"]


# ---------------------------------------------------------------- building blocks

def column_statistics(rows: DataFrame, keys: Sequence[str], values: dict[str, Column], name: str,
                      statistics: Callable[[Column], dict[str, Column]], flags: Sequence[str] = ()) -> DataFrame:
    """The ``statistics`` of each of several ``values`` per group: one row per group and value, named in ``name``.
    Boolean columns named in ``flags`` are true for a group if they are in any of its rows.

    Rows stay as wide as they are and meet by group before any exact percentile is built, because a
    percentile's partial results, and a copy of the row per value, take several times the room."""
    cells = rows.select(*keys, *flags, *[v.alias(f"_v{i}") for i, v in enumerate(values.values())]).repartition(*keys)
    found = [statistics(F.col(f"_v{i}")) for i in range(len(values))]
    wide = cells.groupBy(*keys).agg(*[F.max(f).alias(f) for f in flags],
                                    *[c.alias(f"_{i}_{k}") for i, stats in enumerate(found) for k, c in stats.items()])
    return wide.select(*keys, *flags, F.inline(F.array(*[
        F.struct(F.lit(label).alias(name), *[F.col(f"_{i}_{k}").alias(k) for k in found[i]])
        for i, label in enumerate(values)])))


def latest_answers(responses: DataFrame) -> DataFrame:
    """One answer per respondent, year, quarter and variable: latest ``submitted_at``, ties to the
    larger ``response_id``. Exact repeats collapse because they share both."""
    kept = keep_row(responses.select(*ANSWER_COLUMNS), ["respondent_id", "year", "quarter", "variable"],
                    ["submitted_at", "response_id"], keep="last")
    return kept.select(*ANSWER_COLUMNS)


def panel_revisions(latest: DataFrame) -> DataFrame:
    """Each answer's revision against the same respondent's answer a calendar quarter earlier.

    One window over a respondent's own history per variable (bounded by the calendar) finds the
    previous quarter's answer and the first quarter of the previous year (for the 10-year item)
    with range frames on the quarter index, so a skipped quarter gives null. NaN counts as missing.
    """
    cur = latest.select("area", "respondent_id", "year", "quarter", "variable",
                        quarter_index("year", "quarter").alias("qi"),
                        *[finite(c).alias(c) for c in LEVELS])
    return _revisions_from(cur).select(*REVISION_KEY, F.inline("revisions"))


def latest_by_respondent(responses: DataFrame, more: Sequence[str] = (), **about: Column) -> DataFrame:
    """Latest answer per quarter, hash-partitioned by ``(respondent_id, variable)`` so that later
    windows over a respondent's history need no further shuffle. ``about`` adds aggregates of all
    submissions that the respondent made for the quarter, which may use the columns ``more``."""
    r = responses.select(*ANSWER_COLUMNS, *more).repartition("respondent_id", "variable")
    w = Window.partitionBy("respondent_id", "variable", "year", "quarter").orderBy(
        F.col("submitted_at").desc(), F.col("response_id").desc())
    every = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    r = r.withColumns({"_rn": F.row_number().over(w), **{name: c.over(every) for name, c in about.items()}})
    return r.filter(F.col("_rn") == 1).drop("_rn", *more)


def revisions_from_responses(responses: DataFrame) -> DataFrame:
    """``revision_arrays`` of raw answers with one row per horizon."""
    return revision_arrays(responses).select(*REVISION_KEY, F.inline("revisions"))


def revision_arrays(responses: DataFrame, more: Sequence[str] = (), **about: Column) -> DataFrame:
    """Revisions straight from raw answers with a single shuffle on ``(respondent_id, variable)``; one row
    per answer, whose ``revisions`` hold horizon and revision in the order of ``REVISION_LABELS``.

    The latest submission per quarter and the previous-quarter lookups are both windows within a
    respondent's own history, so one hash partitioning serves the dedupe and the lookups. ``more`` and
    ``about`` add columns as in ``latest_by_respondent``.
    """
    latest = latest_by_respondent(responses, more, **about)
    cur = latest.select("area", "respondent_id", "year", "quarter", "variable", *about,
                        quarter_index("year", "quarter").alias("qi"),
                        *[finite(c).alias(c) for c in LEVELS])
    return _revisions_from(cur, list(about))


def _revisions_from(cur: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Revision rows from answers carrying ``qi`` (one answer per respondent, variable and qi), with the
    columns ``keep``."""
    w = Window.partitionBy("respondent_id", "variable").orderBy("qi")
    prev_cols = ["q0", "q1", "q2", "q3", "q4", "yr_b", "yr_c", "yr_d", "y5"]
    at_prev = w.rangeBetween(-1, -1)
    lookups = {f"p_{c}": F.first(c).over(at_prev) for c in prev_cols}
    # y10 of the first quarter one year earlier: 4 + (quarter - 1) quarters back
    q1_y10 = F.when(F.col("quarter") == 1, F.col("y10"))
    back = {k: F.first(q1_y10).over(w.rangeBetween(-4 - k, -4 - k)) for k in range(4)}
    p_y10 = F.when(F.col("quarter") == 1, back[0]).when(F.col("quarter") == 2, back[1]) \
             .when(F.col("quarter") == 3, back[2]).when(F.col("quarter") == 4, back[3])
    j = cur.select("*", *[v.alias(k) for k, v in lookups.items()], p_y10.alias("p_y10"))
    q1 = F.col("quarter") == 1
    revs = [
        ("-1", F.col("q_m1") - F.col("p_q0")),
        ("0", F.col("q0") - F.col("p_q1")),
        ("1", F.col("q1") - F.col("p_q2")),
        ("2", F.col("q2") - F.col("p_q3")),
        ("3", F.col("q3") - F.col("p_q4")),
        ("B", F.col("yr_b") - F.when(q1, F.col("p_yr_c")).otherwise(F.col("p_yr_b"))),
        ("C", F.col("yr_c") - F.when(q1, F.col("p_yr_d")).otherwise(F.col("p_yr_c"))),
        ("D", F.when(~q1, F.col("yr_d") - F.col("p_yr_d"))),
        ("5Y", F.col("y5") - F.col("p_y5")),
        ("10Y", F.col("y10") - F.col("p_y10")),
    ]
    arr = F.array(*[F.struct(F.lit(lbl).alias("horizon"), v.cast("double").alias("revision")) for lbl, v in revs])
    return j.select(*REVISION_KEY, *keep, arr.alias("revisions"))


def revision_statistics(v: Column, tolerance: Column, revised_only: bool) -> dict[str, Column]:
    """How many of the revisions ``v`` of a group exceed ``tolerance``, and p5/median/p95 of these or of all.
    Percentiles interpolate at ``p*(n-1)`` and are null with fewer than two values."""
    revised = F.abs(v) > tolerance
    sample = F.when(revised, v) if revised_only else v
    total, n_revised, n = F.count(v), F.count(F.when(revised, True)), F.count(sample)
    p = F.percentile(sample, F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)))
    return {"total": total, "n_revised": n_revised,
            "share_pct": F.when(total > 0, F.round(F.lit(100.0) * n_revised / total)).cast("int"), "n": n,
            **{name: F.when(n >= 2, p[i]) for i, name in enumerate(["p5", "median", "p95"])}}


def revision_distribution(revisions: DataFrame, variable: str, revised_only: bool = True,
                          horizons: list[str] | None = None, tolerance: float | None = None) -> DataFrame:
    """Per area, year, quarter and horizon: how many revised, and p5/median/p95 of the revisions.

    Every listed horizon gets a row for each area and quarter with any answer, even with no
    revisions (the revision rows already carry every label, nulls included).
    """
    horizons = horizons or HORIZONS_BY_VARIABLE[variable]
    tol = REVISION_TOLERANCE[variable] if tolerance is None else tolerance
    r = revisions.filter((F.col("variable") == variable) & F.col("horizon").isin(horizons))
    found = revision_statistics(F.col("revision"), F.lit(tol), revised_only)
    return r.groupBy("area", "year", "quarter", "horizon").agg(*[c.alias(name) for name, c in found.items()])


def horizons_long(latest: DataFrame, include_lagged: bool = False) -> DataFrame:
    """One row per answer and horizon level, labelled and ordered, null values kept."""
    entries = [(lbl, pos, c) for pos, (lbl, c) in enumerate(zip(LEVEL_LABELS, LEVELS))
               if include_lagged or lbl != "-1"]
    arr = F.array(*[F.struct(F.lit(lbl).alias("label"), F.lit(pos).alias("position"),
                             finite(c).alias("value")) for lbl, pos, c in entries])
    return latest.select("area", "respondent_id", "year", "quarter", "variable", F.inline(arr))


# ---------------------------------------------------------------- named jobs

def survey_latest_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest submission per respondent, quarter and variable, values as stored."""
    return latest_answers(load(spark, base_dir, "survey_responses"))


def survey_panel_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every answer's revision since the respondent's previous-quarter answer, per horizon label."""
    return revisions_from_responses(load(spark, base_dir, "survey_responses"))


def revision_distribution_cpi(spark: SparkSession, base_dir: str, revised_only: bool = True) -> DataFrame:
    """Cross-sectional distribution of CPI forecast revisions (any move counts as a revision)."""
    return revision_distribution(survey_panel_revisions(spark, base_dir), "cpi", revised_only)


def revision_distribution_gdp(spark: SparkSession, base_dir: str, revised_only: bool = True) -> DataFrame:
    """Cross-sectional distribution of real GDP forecast revisions (moves above 0.05 count)."""
    return revision_distribution(survey_panel_revisions(spark, base_dir), "rgdp", revised_only)


def survey_quarter_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey quarters with answers per area and variable; the latest is marked as the default."""
    s = load(spark, base_dir, "survey_responses").select("area", "variable", "year", "quarter").distinct()
    s = s.withColumn("ordinal", F.col("year") * 4 + F.col("quarter"))
    latest = s.groupBy("area", "variable").agg(F.max("ordinal").alias("_max"))
    return (s.join(latest, ["area", "variable"])
             .select("area", "variable", "year", "quarter", quarter_label("year", "quarter").alias("label"),
                     "ordinal", (F.col("ordinal") == F.col("_max")).alias("is_default")))


def first_releases(actuals: DataFrame) -> DataFrame:
    """First published value per area, variable and quarter: earliest release with a finite value."""
    ok = is_finite("value")
    return (actuals.groupBy("area", "variable", "year", "quarter")
                   .agg(F.min_by(F.col("value"), F.when(ok, F.struct("release_date", "value"))).alias("first_release")))


def nowcast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-release outcome of the previous quarter minus the respondent's nowcast of it.

    The nowcast (the same respondent's ``q0`` one quarter earlier) comes from a range frame over
    the respondent's own history; first releases join on area, variable and quarter.
    """
    latest = latest_by_respondent(load(spark, base_dir, "survey_responses"))
    w = Window.partitionBy("respondent_id", "variable").orderBy("qi").rangeBetween(-1, -1)
    cur = latest.withColumn("qi", quarter_index("year", "quarter")).select(
        "area", "respondent_id", "variable", "year", "quarter", (F.col("qi") - 1).alias("tqi"),
        F.first(finite("q0")).over(w).alias("nowcast"))
    fr = first_releases(load(spark, base_dir, "actual_releases")).select(
        "area", "variable", quarter_index("year", "quarter").alias("tqi"), "first_release")
    j = cur.join(fr, ["area", "variable", "tqi"], "left")
    return j.select("area", "respondent_id", "variable", "year", "quarter", "first_release", "nowcast",
                    (F.col("first_release") - F.col("nowcast")).alias("error"))


def survey_horizons_long(spark: SparkSession, base_dir: str, include_lagged: bool = False) -> DataFrame:
    """Survey answers unpivoted to labelled horizon rows (the lagged quarter only on request)."""
    return horizons_long(survey_latest_answers(spark, base_dir), include_lagged)


def survey_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consensus per area, variable, quarter and horizon: count, mean, median and sample sd."""
    latest = latest_by_respondent(load(spark, base_dir, "survey_responses"))

    def statistics(v: Column) -> dict[str, Column]:
        return {"n": F.count(v), "mean": F.avg(v), "median": F.percentile(v, F.lit(0.5)),
                "sd": F.when(F.count(v) >= 2, F.stddev_samp(v))}

    return column_statistics(latest, ["area", "variable", "year", "quarter"],
                             {label: finite(c) for label, c in zip(LEVEL_LABELS, LEVELS)}, "label", statistics)


def revision_share_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly share of respondents who revise, per area, variable and horizon."""
    r = survey_panel_revisions(spark, base_dir)
    tol = F.when(F.col("variable") == "rgdp", F.lit(REVISION_TOLERANCE["rgdp"])).otherwise(F.lit(REVISION_TOLERANCE["cpi"]))
    g = r.groupBy("area", "variable", "year", "horizon").agg(
        F.count("revision").alias("total"),
        F.count(F.when(F.abs("revision") > tol, True)).alias("n_revised"))
    return g.select("*", F.when(F.col("total") > 0, F.col("n_revised") / F.col("total")).alias("share"))


def approx_revision_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p5, median and p95 of revisions (revised values only) for very large panels.

    ``percentile_approx`` keeps a bounded sketch per group instead of every distinct value; with
    the default accuracy the rank error is at most n/10000.
    """
    r = survey_panel_revisions(spark, base_dir)
    tol = F.when(F.col("variable") == "rgdp", F.lit(REVISION_TOLERANCE["rgdp"])).otherwise(F.lit(REVISION_TOLERANCE["cpi"]))
    listed = ((F.col("variable") == "cpi") & F.col("horizon").isin(CPI_HORIZONS)) | \
             ((F.col("variable") == "rgdp") & F.col("horizon").isin(GDP_HORIZONS))
    sample = F.when(F.abs("revision") > tol, F.col("revision"))
    g = r.filter(listed).groupBy("area", "variable", "year", "quarter", "horizon").agg(
        F.count(sample).alias("n"),
        F.percentile_approx(sample, [0.05, 0.5, 0.95], accuracy).alias("_p"))
    return g.select("area", "variable", "year", "quarter", "horizon", "n",
                    *[F.when(F.col("n") >= 2, F.col("_p")[i]).alias(name)
                      for i, name in enumerate(["p5", "median", "p95"])])


def approx_respondent_counts(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Rows (exact) and distinct respondents (mergeable HLL sketch) per area, variable and quarter.

    The sketch is exact while a group is small and within about 1% relative error beyond.
    """
    s = load(spark, base_dir, "survey_responses")
    g = s.groupBy("area", "variable", "year", "quarter").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("respondent_id", lg_k)).alias("respondents"))
    return g


def survey_validation_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Survey answers set aside with every reason that applies, in a fixed order.

    One hash partitioning on the answer key serves the removal of exact repeats and the check
    for a later submission of the same respondent, quarter and variable.
    """
    key = ["respondent_id", "year", "quarter", "variable"]
    s = load(spark, base_dir, "survey_responses").repartition(*key).distinct()
    last = F.max(F.struct("submitted_at", "response_id")).over(Window.partitionBy(*key))
    j = s.withColumn("_last", last)
    nan_value = F.lit(False)
    empty = F.lit(True)
    for c in LEVELS:
        nan_value = nan_value | (F.col(c).isNotNull() & ~is_finite(c))
        empty = empty & ~is_finite(c)
    superseded = F.struct("submitted_at", "response_id") < F.col("_last")
    # End of the quarter after the survey quarter = start of the quarter two ahead.
    qi2 = quarter_index("year", "quarter") + 2
    deadline = F.make_timestamp_ntz(F.floor(qi2 / 4).cast("int"), ((qi2 % 4) * 3 + 1).cast("int"),
                                    F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    ts_type = s.schema["submitted_at"].dataType.simpleString()
    reasons = F.array(
        F.when(~F.col("quarter").between(1, 4), F.lit("bad_quarter")),
        F.when(nan_value, F.lit("nan_value")),
        F.when(empty, F.lit("empty")),
        F.when(superseded, F.lit("superseded")),
        F.when(F.col("submitted_at") >= deadline.cast(ts_type), F.lit("late")))
    out = j.select("response_id", "area", "respondent_id", "year", "quarter", "variable",
                   F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))
    return publish_table(out.filter(F.size("reasons") > 0), "survey_quarantine", out_dir)


def revision_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disagreement in revisions per area, variable, quarter and horizon.

    Over every non-null revision (moves of any size): n, the population standard deviation, and
    the interquartile range from exact quartiles interpolated at ``p*(n-1)``. Spread is null with
    fewer than two revisions. Complements the share who revise: many small moves and a few large
    ones can share a median but not a spread.
    """
    def statistics(v: Column) -> dict[str, Column]:
        quartiles, two = F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))), F.count(v) >= 2
        return {"n": F.count(v), "sd": F.when(two, F.stddev_pop(v)), "iqr": F.when(two, quartiles[1] - quartiles[0])}

    return column_statistics(revision_arrays(load(spark, base_dir, "survey_responses")),
                             ["area", "variable", "year", "quarter"],
                             {label: F.col("revisions")[i]["revision"] for i, label in enumerate(REVISION_LABELS)},
                             "horizon", statistics)


def releases_by_survey(releases: DataFrame, ahead: dict[str, int]) -> DataFrame:
    """First releases laid out by the survey quarter ``qi`` that they serve: per area and variable, each
    column of ``ahead`` has the outcome of so many quarters later. Answers then need one join."""
    q = quarter_index("year", "quarter")
    serves = F.array(*[F.struct((q - n).alias("qi"), F.lit(name).alias("use")) for name, n in ahead.items()])
    return (releases.select("area", "variable", finite("first_release").alias("value"), F.inline(serves))
            .groupBy("area", "variable", "qi").agg(*[F.max(F.when(F.col("use") == u, F.col("value"))).alias(u) for u in ahead]))


def score_forecasts(latest: DataFrame, releases: DataFrame, horizons: int = 5) -> DataFrame:
    """Errors of forecasts for this quarter and the next ones, beside a no-change forecast.

    ``releases`` have one row per area, variable and quarter."""
    known = releases_by_survey(releases, {"last": -1, **{f"a{h}": h for h in range(horizons)}})
    rows = latest.withColumn("qi", quarter_index("year", "quarter")).join(known, ["area", "variable", "qi"], "left").select(
        "area", "variable", "respondent_id", "last", F.inline(F.array(*[
            F.struct(F.lit(h).alias("h"), finite(f"q{h}").alias("forecast"), F.col(f"a{h}").alias("actual"))
            for h in range(horizons)])))
    counts = F.col("forecast").isNotNull() & F.col("actual").isNotNull() & F.col("last").isNotNull()
    error, naive = F.when(counts, F.col("actual") - F.col("forecast")), F.when(counts, F.col("actual") - F.col("last"))
    return rows.groupBy("area", "variable", "h").agg(
        F.count(error).alias("n"), F.countDistinct(F.when(counts, F.col("respondent_id"))).alias("n_respondents"),
        F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"))


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bias, absolute and squared error of survey forecasts by horizon, against first releases."""
    return score_forecasts(latest_answers(load(spark, base_dir, "survey_responses")),
                           first_releases(load(spark, base_dir, "actual_releases")))
