"""Announcement (policy event) jobs: validation, cleaning, factors and the event table.

Raw announcements arrive with mixed date text, re-sent copies, NaN and infinite measures and
unknown flags. These jobs turn them into one clean row per area and announcement date, fit the
policy-surprise factor and the term-structure factors per area, and roll events up to months.
Area-level facts (``mps`` entirely missing, factor loadings) are computed with ``groupBy`` and
joined back, never with a window over a whole area, because one area may hold a third of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisio.functions.clean import finite, finite_round, is_finite
from revisio.functions.dates import month_index, month_label, parse_event_date, quarter_label, try_date
from revisio.operators.dedupe import keep_row
from revisio.operators.factors import (
    centered_components,
    moments,
    score_centered,
    score_standardized,
    standardized_pc1,
)
from revisio.operators.positions import with_position
from revisio.operators.rollup import first_valid_by_period, sum_by_period
from revisio.sources.sinks import publish_table
from revisio.sources.tables import conform, load

FLAGS = ["main", "unscheduled", "scheduled", "possible", "nzlb"]
SHOCKS = ["mp1", "mp2", "ff1", "ff2", "ff3", "ff4", "ff5", "ff6",
          "ed1", "ed2", "ed3", "ed4", "ed5", "ed6", "ed7", "ed8"]
RESPONSES = ["ust3m", "ust6m", "ust2y", "ust5y", "ust10y", "ust30y",
             "tips5y", "tips10y", "tips30y", "sp500", "usdjpy"]
CONTROLS = ["nfp_surp", "nfp_12m", "sp500_3m", "slope_3m", "bcom_3m", "tr_skew"]
EXTERNAL = ["brw", "ns"]
PROVIDED = ["mps", "bs"]
MEASURES = SHOCKS + RESPONSES + CONTROLS + EXTERNAL + PROVIDED
# Breakeven inflation: (output, nominal yield change, real yield change) per maturity.
BREAKEVENS = [("bei5y", "ust5y", "tips5y"), ("bei10y", "ust10y", "tips10y"), ("bei30y", "ust30y", "tips30y")]
# Responses summed per month in the macro table, in output order.
MONTHLY_SUM_COLUMNS = ["ust3m", "ust6m", "ust2y", "ust5y", "ust10y", "ust30y", "tips5y", "tips10y",
                       "tips30y", "bei5y", "bei10y", "bei30y", "sp500", "usdjpy"]
PC_COLUMNS = ["ed1", "ed2", "ed3", "ed4"]
# Term-structure horizons, exactly as labelled in the quotes, in output order.
TERM_HORIZONS = ["FF2", "ED2", "ED3", "ED4", "ED5", "ED6", "ED7", "ED8"]

# Raw announcement columns; only the identifying ones are required, measures may be absent.
RAW_EVENT_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("area", T.StringType()),
     T.StructField("date_text", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in FLAGS]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES])
RAW_EVENT_REQUIRED = ["event_id", "area", "date_text"]

EVENT_TABLE_COLUMNS = (["area", "date", "month", "event_id"] + FLAGS + SHOCKS + RESPONSES
                       + [b for b, _, _ in BREAKEVENS] + CONTROLS + EXTERNAL + PROVIDED
                       + ["gss", "gss_pc1", "gss_pc2"])


# ---------------------------------------------------------------- building blocks on DataFrames

def distinct_events(policy_events: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per event_id. Re-sent rows are exact copies, so a hash ``distinct`` over just the
    columns a job needs (``event_id`` included) removes them without reading the rest."""
    if cols is not None:
        policy_events = policy_events.select("event_id", *[c for c in cols if c != "event_id"])
    return policy_events.distinct()


def with_event_date(df: DataFrame) -> DataFrame:
    """Adds ``date`` parsed from ``date_text`` (first matching format wins, else null)."""
    return df.withColumn("date", parse_event_date("date_text"))


def clean_measures(df: DataFrame, digits: int | None = None, cols=MEASURES) -> DataFrame:
    """NaN and infinite measures become null; optional rounding, halves away from zero."""
    return df.withColumns({c: finite_round(c, digits) for c in cols})


def add_breakevens(df: DataFrame) -> DataFrame:
    """Breakeven inflation per maturity: nominal minus real yield change, null unless both finite."""
    return df.withColumns({out: finite(nom) - finite(real) for out, nom, real in BREAKEVENS})


def default_flags(df: DataFrame) -> DataFrame:
    """Unknown ``scheduled`` becomes ``1 - unscheduled`` (null taken as 0); unknown ``possible`` is 1."""
    return df.withColumns({
        "scheduled": F.coalesce(F.col("scheduled"), F.lit(1) - F.coalesce(F.col("unscheduled"), F.lit(0))),
        "possible": F.coalesce(F.col("possible"), F.lit(1)),
    })


def _complete(cols) -> Column:
    cond = is_finite(cols[0])
    for c in cols[1:]:
        cond = cond & is_finite(c)
    return cond


def policy_factor(events: DataFrame, by=("area",), extra: Sequence[Column] = ()) -> DataFrame:
    """``mps`` per event: first component of standardised ed1-ed4, scaled to move ed4 one for one.

    ``events`` are distinct, dated rows. Fitted per key on rows with finite ed1..ed4; keys with
    fewer than 4 such rows or a near-constant column get null for every row. ``extra`` per-key
    aggregates ride along in the same pass and come back as columns.
    """
    by = list(by)
    mom = moments(events, by, PC_COLUMNS, where=_complete(PC_COLUMNS), extra=extra)
    keep = [c for c in mom.columns if c not in by and c != "n" and not c.startswith(("m_", "c_"))]
    fit = standardized_pc1(mom, by, k=4, anchor=3, min_n=4, sd_floor=1e-12, zero_sd_as_one=False, keep=keep)
    return (events.join(fit, by, "left")
                  .withColumn("mps", 0.01 * score_standardized(PC_COLUMNS))
                  .drop("mean", "sd", "w"))


def term_quote_wide(term_quotes: DataFrame) -> DataFrame:
    """One row per area and date with the eight horizon columns: per horizon, the quote of the
    smallest row_no whose value is neither null nor NaN (one ``groupBy``, no pivot pass)."""
    q = (term_quotes
         .withColumn("date", try_date(F.substring("quote_date", 1, 10), r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"))
         .filter(F.col("date").isNotNull() & F.col("horizon").isin(TERM_HORIZONS))
         .withColumn("raw", F.col("modified") * F.col("source_ed2") / F.lit(12.5)))
    usable = F.col("raw").isNotNull() & ~F.isnan("raw")
    return (q.groupBy("area", "date")
             .agg(*[F.min_by(F.col("raw"), F.when(usable & (F.col("horizon") == h), F.col("row_no"))).alias(h)
                    for h in TERM_HORIZONS]))


def term_factors(term_quotes: DataFrame, by=("area",)) -> DataFrame:
    """Two sign-fixed principal components of the eight-horizon surprise per area and date."""
    by = list(by)
    wide = term_quote_wide(term_quotes)
    complete = wide.filter(_complete(TERM_HORIZONS))
    mom = moments(complete, by, TERM_HORIZONS)
    ed_positions = [i for i, h in enumerate(TERM_HORIZONS) if h.startswith("ED")]
    fit = centered_components(mom, by, k=len(TERM_HORIZONS), n_components=2, min_n=4,
                              sign_rules=[(ed_positions, "sum"), ([0], "sum")])
    scored = (complete.join(fit.filter(F.col("loadings").isNotNull()), by, "inner")
                      .withColumn("gss_pc1", score_centered(TERM_HORIZONS, 0))
                      .withColumn("gss_pc2", score_centered(TERM_HORIZONS, 1)))
    return scored.select(*by, "date", F.col("gss_pc1").alias("gss"), "gss_pc1", "gss_pc2")


def _area_all_null(df: DataFrame, col: str, flag: str) -> DataFrame:
    """Per area: whether ``col`` is null on every row (a one-row-per-area aggregate)."""
    return df.groupBy("area").agg((F.count(col) == 0).alias(flag))


BASE_ROW_COLUMNS = (["area", "date", "month", "event_id"] + FLAGS + SHOCKS + RESPONSES
                    + [b for b, _, _ in BREAKEVENS] + CONTROLS + EXTERNAL + PROVIDED)


def conform_announcements(policy_events: DataFrame) -> DataFrame:
    """Announcements in their known shape. Everything is built from them, so a table without their
    key columns is an error and not an empty result."""
    missing = [c for c in RAW_EVENT_REQUIRED if c not in policy_events.columns]
    if missing:
        raise ValueError(f"the announcements lack {', '.join(missing)}")
    return conform(policy_events, RAW_EVENT_SCHEMA)


def event_rows(policy_events: DataFrame) -> DataFrame:
    """One clean row per area and announcement date, without the fitted factors.

    The whole raw row with the largest event_id wins (re-sent copies are identical, so no
    separate dedupe is needed); measures are made finite, breakevens derived and flags filled.
    One shuffle, on ``(area, date)``.
    """
    policy_events = conform_announcements(policy_events)
    dated = with_event_date(policy_events).filter(F.col("date").isNotNull())
    raw = [c for c in ["event_id"] + FLAGS + MEASURES]
    last = keep_row(dated.select("area", "date", *raw), ["area", "date"], ["event_id"], keep="last")
    rows = default_flags(add_breakevens(clean_measures(last)))
    return rows.withColumn("month", month_label("date")).select(*BASE_ROW_COLUMNS)


def area_factor_fit(policy_events: DataFrame) -> DataFrame:
    """Per area: the policy-factor fit on distinct dated events, and whether ``mps`` and ``bs`` are
    missing on every such event (one aggregate, one small NumPy step)."""
    cols = ["area", "date_text"] + PC_COLUMNS + ["mps", "bs"]
    policy_events = conform_announcements(policy_events)
    ev = with_event_date(distinct_events(policy_events, cols)).filter(F.col("date").isNotNull())
    ev = clean_measures(ev, cols=PC_COLUMNS + ["mps", "bs"])
    mom = moments(ev, ["area"], PC_COLUMNS, where=_complete(PC_COLUMNS),
                  extra=[(F.count("mps") == 0).alias("_mps_missing"), (F.count("bs") == 0).alias("_bs_missing")])
    return standardized_pc1(mom, ["area"], k=4, anchor=3, min_n=4, sd_floor=1e-12, zero_sd_as_one=False,
                            keep=["_mps_missing", "_bs_missing"])


def event_table(policy_events: DataFrame, term_quotes: DataFrame) -> DataFrame:
    """The cleaned event table: one row per area and announcement date, with factors.

    The factor is fitted on every distinct dated event; the row kept per date (the largest
    event_id, never a sum) is then scored with its area's fit. An area whose ``mps`` is missing
    everywhere takes the fitted factor, and one whose ``bs`` is missing everywhere takes ``mps``.
    """
    rows = event_rows(policy_events).join(area_factor_fit(policy_events), "area", "left")
    fitted = 0.01 * score_standardized(PC_COLUMNS)
    rows = rows.withColumn("mps", F.when(F.col("_mps_missing"), fitted).otherwise(F.col("mps")))
    rows = rows.withColumn("bs", F.when(F.col("_bs_missing"), F.col("mps")).otherwise(F.col("bs")))
    rows = rows.join(term_factors(term_quotes), ["area", "date"], "left")
    return rows.select(*EVENT_TABLE_COLUMNS)


def aggregate_shocks(events: DataFrame, shock: str = "mp1", mode: str = "main") -> DataFrame:
    """One shock per area and month from event-table rows.

    ``main``: the latest event with main = 1; ``month-first``/``month-last``: the earliest or latest
    event; ``month-sum``: their sum. Only events with a finite shock qualify; months without one
    have no row. ``n_events`` counts every event-table row of the month.
    """
    ok = is_finite(shock)
    if mode == "main":
        agg = F.max_by(F.col(shock), F.when(ok & (F.col("main") == 1), F.col("date")))
    elif mode == "month-first":
        agg = F.min_by(F.col(shock), F.when(ok, F.col("date")))
    elif mode == "month-last":
        agg = F.max_by(F.col(shock), F.when(ok, F.col("date")))
    elif mode == "month-sum":
        agg = F.sum(finite(shock))
    else:
        raise ValueError(f"unknown aggregation mode {mode!r}")
    return (events.groupBy("area", "month")
                  .agg(agg.alias("shock"), F.count(F.lit(1)).alias("n_events"))
                  .filter(F.col("shock").isNotNull()))


# ---------------------------------------------------------------- named jobs

def parse_event_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announcement dates parsed from mixed-format text (every row, repeats kept)."""
    pe = load(spark, base_dir, "policy_events")
    return pe.select("event_id", "date_text", parse_event_date("date_text").alias("date"))


def clean_event_measures(spark: SparkSession, base_dir: str, digits: int | None = None) -> DataFrame:
    """Event measures as finite doubles (every row, repeats kept), optionally rounded."""
    pe = load(spark, base_dir, "policy_events")
    return pe.select("event_id", "area", *[finite_round(c, digits).alias(c) for c in MEASURES])


def period_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day, month and quarter labels and the quarter ordinal of each dated announcement."""
    ev = (with_event_date(distinct_events(load(spark, base_dir, "policy_events"), ["area", "date_text"]))
          .filter(F.col("date").isNotNull()))
    return ev.select(
        "event_id", "area", "date",
        F.date_format("date", "yyyy-MM-dd").alias("day"),
        month_label("date").alias("month"),
        quarter_label(F.year("date"), F.quarter("date")).alias("quarter_label"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        (F.year("date") * 4 + F.quarter("date")).alias("ordinal"))


def breakeven_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breakeven inflation changes per announcement (nominal minus real, per maturity)."""
    ev = add_breakevens(distinct_events(load(spark, base_dir, "policy_events"),
                                        ["area"] + [c for _, n, r in BREAKEVENS for c in (n, r)]))
    return ev.select("event_id", "area", *[b for b, _, _ in BREAKEVENS])


def default_event_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announcement flags with unknown ``scheduled`` and ``possible`` filled by rule."""
    ev = default_flags(distinct_events(load(spark, base_dir, "policy_events"), ["area"] + FLAGS))
    return ev.select("event_id", "area", "main", "unscheduled", "nzlb", "scheduled", "possible")


def fallback_factor_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """``bs`` per event, or the area's ``mps`` where the area has no usable ``bs`` at all."""
    ev = clean_measures(distinct_events(load(spark, base_dir, "policy_events"), ["area", "bs", "mps"]),
                        cols=["bs", "mps"])
    flag = _area_all_null(ev, "bs", "fallback")
    return (ev.join(flag, "area", "left")
              .select("event_id", "area",
                      F.when(F.col("fallback"), F.col("mps")).otherwise(F.col("bs")).alias("bs_used"),
                      "fallback"))


def complete_rows_filter(spark: SparkSession, base_dir: str, mode: str = "all") -> DataFrame:
    """Events whose ed1..ed4 are all finite (``mode='all'``) or at least one is (``'any'``)."""
    ev = distinct_events(load(spark, base_dir, "policy_events"), ["area"] + PC_COLUMNS)
    checks = [is_finite(c) for c in PC_COLUMNS]
    cond = checks[0]
    for c in checks[1:]:
        cond = (cond & c) if mode == "all" else (cond | c)
    return ev.filter(cond).select("event_id", "area", *PC_COLUMNS)


def event_dedupe_last_per_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole raw row with the largest event_id per area and parsed date, nulls kept."""
    pe = load(spark, base_dir, "policy_events")
    ev = with_event_date(pe).filter(F.col("date").isNotNull())
    cols = ["date"] + pe.columns
    return keep_row(ev.select(*cols), ["area", "date"], ["event_id"], keep="last").select(*cols)


def next_month_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 if the area has any dated announcement in the following calendar month, else 0."""
    ev = (with_event_date(distinct_events(load(spark, base_dir, "policy_events"), ["area", "date_text"]))
          .filter(F.col("date").isNotNull()))
    ev = ev.withColumn("midx", month_index("date"))
    months = ev.select("area", (F.col("midx") - 1).alias("midx"), F.lit(1).alias("next_month")).distinct()
    return (ev.join(months, ["area", "midx"], "left")
              .select("event_id", "area", "date", F.coalesce("next_month", F.lit(0)).alias("next_month")))


def standardize_shocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of ed1..ed4 per area on complete dated events, population standard deviation."""
    ev = (with_event_date(distinct_events(load(spark, base_dir, "policy_events"), ["area", "date_text"] + PC_COLUMNS))
          .filter(F.col("date").isNotNull()))
    ev = ev.filter(_complete(PC_COLUMNS))
    stats = ev.groupBy("area").agg(*[F.avg(c).alias(f"_m_{c}") for c in PC_COLUMNS],
                                   *[F.stddev_pop(c).alias(f"_s_{c}") for c in PC_COLUMNS])
    j = ev.join(stats, "area", "left")
    return j.select("event_id", "area", *[
        F.when(F.col(f"_s_{c}") != 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(f"z_{c}")
        for c in PC_COLUMNS])


def shock_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares slope of ed4 on mp1 per area (with intercept)."""
    ev = (distinct_events(load(spark, base_dir, "policy_events"), ["area", "mp1", "ed4"])
          .filter(is_finite("mp1") & is_finite("ed4")))
    g = ev.groupBy("area").agg(F.count(F.lit(1)).alias("n"),
                               F.covar_pop("mp1", "ed4").alias("_c"), F.var_pop("mp1").alias("_v"))
    return g.select("area", "n", F.when((F.col("n") >= 2) & (F.col("_v") != 0),
                                        F.col("_c") / F.col("_v")).alias("slope"))


def pca_policy_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy-surprise factor per distinct dated event, fitted per area."""
    pe = load(spark, base_dir, "policy_events").select("event_id", "area", "date_text", *PC_COLUMNS)
    ev = clean_measures(with_event_date(distinct_events(pe)).filter(F.col("date").isNotNull()), cols=PC_COLUMNS)
    return policy_factor(ev).select("event_id", "area", "mps")


def pivot_term_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term-structure quotes pivoted to one row per area and date."""
    return term_quote_wide(load(spark, base_dir, "term_quotes"))


def term_structure_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two sign-fixed term-structure factors per area and complete date."""
    return term_factors(load(spark, base_dir, "term_quotes"))


def build_event_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned event table of the tables under ``base_dir`` (not written)."""
    return event_table(load(spark, base_dir, "policy_events"), load(spark, base_dir, "term_quotes"))


def event_table_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the cleaned event table (one row per area and announcement date)."""
    return publish_table(build_event_table(spark, base_dir), "event_table", out_dir)


def event_validation_quarantine(spark: SparkSession, base_dir: str, late_days: int = 30,
                                out_dir: str | None = None) -> DataFrame:
    """Raw announcements set aside with every reason that applies, in a fixed order.

    Only ``bad_date`` rows are excluded from the event table; the other reasons are warnings.
    """
    pe = load(spark, base_dir, "policy_events")
    ev = with_event_date(distinct_events(pe, ["area", "date_text", "main", "loaded_at"] + SHOCKS))
    ts_type = pe.schema["loaded_at"].dataType.simpleString()
    nonfinite = F.lit(False)
    for c in SHOCKS:
        nonfinite = nonfinite | (F.col(c).isNotNull() & ~is_finite(c))
    reasons = F.array(
        F.when(F.col("date").isNull(), F.lit("bad_date")),
        F.when(F.col("main").isNull(), F.lit("no_main_flag")),
        F.when(nonfinite, F.lit("nonfinite_shock")),
        F.when(F.col("loaded_at") > F.date_add("date", late_days).cast(ts_type), F.lit("late")))
    out = ev.select("event_id", "area", "date_text",
                    F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))
    return publish_table(out.filter(F.size("reasons") > 0), "event_quarantine", out_dir)


def events_with_month_macro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event-table row with its month's macro rows (a repeated month joins twice)."""
    ev = event_rows(load(spark, base_dir, "policy_events"))
    mm = load(spark, base_dir, "macro_monthly").select(
        "area", month_label("daten").alias("month"), "row_no", "unrate", "cpiaucsl", "ffr", "ebp")
    return (ev.select("area", "date", "month", "event_id", "mp1")
              .join(mm, ["area", "month"], "left")
              .select("area", "date", "event_id", "mp1", "row_no", "unrate", "cpiaucsl", "ffr", "ebp"))


def monthly_event_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area and month, the sum of finite responses over event-table rows (null if none)."""
    return sum_by_period(event_rows(load(spark, base_dir, "policy_events")), ["area", "month"], MONTHLY_SUM_COLUMNS)


def first_valid_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area and month, the earliest finite value of each market control."""
    return first_valid_by_period(event_rows(load(spark, base_dir, "policy_events")), ["area", "month"], CONTROLS, "date")


def monthly_shock_aggregation(spark: SparkSession, base_dir: str, shock: str = "mp1",
                              mode: str = "main") -> DataFrame:
    """One shock value per area and month by the main, month-first, month-last or month-sum rule."""
    return aggregate_shocks(event_frame_for(spark, base_dir, [shock]), shock, mode)


FACTOR_COLUMNS = {"mps", "bs", "gss", "gss_pc1", "gss_pc2"}


def event_frame_for(spark: SparkSession, base_dir: str, columns) -> DataFrame:
    """Event-table rows, with the fitted factors only when one of ``columns`` needs them."""
    if FACTOR_COLUMNS & set(columns):
        return build_event_table(spark, base_dir)
    return event_rows(load(spark, base_dir, "policy_events"))


def factor_windows(events: DataFrame, size: int = 40, block: int = 10_000) -> DataFrame:
    """The policy factor's loadings on every ``size`` consecutive announcements of an area.

    ``events`` are distinct, dated rows; those with finite ed1..ed4 count. Covariances come from a
    sliding frame over ``block`` announcements and the ``size - 1`` before them, so an area with many is
    shared by many tasks; workers solve a table of 4-by-4 matrices at once."""
    pairs = [(a, b) for i, a in enumerate(PC_COLUMNS) for b in PC_COLUMNS[i:]]
    numbered = with_position(events.filter(_complete(PC_COLUMNS)).select(
        "event_id", "area", "date", F.year("date").alias("year"), *PC_COLUMNS), ["area"], ["year"], ["date", "event_id"], "_n")
    own = F.floor((F.col("_n") - 1) / block)
    # the last rows of a block also open the next, where windows begin that end there
    blocks = F.sequence(own, F.floor((F.col("_n") + size - 2) / block))
    in_block = Window.partitionBy("area", "_block").orderBy("_n")
    frame = in_block.rowsBetween(1 - size, 0)
    rows = (numbered.withColumn("_block", F.explode(blocks))
            .select("event_id", "area", F.first("date").over(frame).alias("start_date"), F.col("date").alias("end_date"),
                    "_n", (F.col("_block") == own).alias("_own"),
                    F.array(*[F.covar_pop(a, b).over(frame) for a, b in pairs]).alias("_c"))
            .filter((F.col("_n") >= size) & F.col("_own")).drop("_n", "_own"))
    at = np.triu_indices(len(PC_COLUMNS))
    loadings = [f"load_{c}" for c in PC_COLUMNS]

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            cov = np.zeros((len(pdf), len(PC_COLUMNS), len(PC_COLUMNS)))
            cov[:, at[0], at[1]] = cov[:, at[1], at[0]] = np.stack(pdf.pop("_c"))
            sd = np.sqrt(np.maximum(np.diagonal(cov, axis1=1, axis2=2), 0))
            varied = (sd >= 1e-12).all(axis=1)
            sd[~varied] = 1
            values, vectors = np.linalg.eigh(cov / (sd[:, :, None] * sd[:, None, :]))
            first = vectors[:, :, -1] * np.where(vectors[:, -1:, -1] < 0, -1, 1)
            pdf[[*loadings, "share"]] = np.where(
                varied[:, None], np.column_stack([first, values[:, -1] / len(PC_COLUMNS)]), np.nan)
            yield pdf

    return rows.mapInPandas(solve, "event_id long, area string, start_date date, end_date date, "
                            + ", ".join(f"{c} double" for c in [*loadings, "share"]))


def shock_factor_stability(spark: SparkSession, base_dir: str, size: int = 40) -> DataFrame:
    """How the policy factor's loadings move over time: one fit per ``size`` announcements in a row."""
    pe = load(spark, base_dir, "policy_events").select("event_id", "area", "date_text", *PC_COLUMNS)
    return factor_windows(with_event_date(distinct_events(pe)).filter(F.col("date").isNotNull()), size)
