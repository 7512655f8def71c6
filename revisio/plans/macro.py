"""Monthly macro jobs: the macro table, staff-forecast controls, shocks by month, lags and samples.

Monthly tables hold at most one row per area and calendar month after the revision rule (the
larger ``row_no`` wins), so windows partitioned by area (and outcome) are bounded by the
calendar, never by data volume. Calendar-spaced lags use range frames on a month index, so a
missing month gives null instead of silently reaching further back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisio.functions.clean import finite, is_finite
from revisio.functions.dates import month_index, month_label, try_date
from revisio.operators.dedupe import keep_row
from revisio.operators.rollup import first_finite, sum_finite
from revisio.sources.sinks import publish_table
from revisio.sources.tables import load

BASE_COLUMNS = ["zlb", "unrate", "cpiaucsl", "pcepi", "indpro", "ffr", "ebp", "tffr", "gs1",
                "var_y2", "var_logcpi", "var_logip", "var_ebp"]
MARKET_CONTROLS = ["nfp_surp", "nfp_12m", "sp500_3m", "slope_3m", "bcom_3m", "tr_skew"]
DOUBLE_BASE = [c for c in BASE_COLUMNS if c != "zlb"] + MARKET_CONTROLS
# Staff forecast variables and the level columns each contributes.
STAFF_LEVELS = [("gRGDP", ["b1", "f0", "f1", "f2", "f3"]), ("gPGDP", ["b1", "f0", "f1", "f2", "f3"]), ("UNEMP", ["f0"])]
STAFF_REVISIONS = [("gRGDP", ["b1", "f0", "f1", "f2"]), ("gPGDP", ["b1", "f0", "f1", "f2"])]
# Outcomes of the monthly projections: (name, source column, transform).
OUTCOMES = [("unrate", "unrate", "level"), ("ffr", "ffr", "level"), ("ebp", "ebp", "level"),
            ("cpiaucsl", "cpiaucsl", "log100"), ("pcepi", "pcepi", "log100"), ("indpro", "indpro", "log100")]
# Defaults of the estimation sample: years, and the pandemic window dropped unless included.
SAMPLE_YEARS = (1993, 2025)
PANDEMIC_MONTHS = ("2020-03", "2021-03")


def _staff_col(variable: str, field: str) -> str:
    return f"{variable}{field.upper()}"


# ---------------------------------------------------------------- building blocks

def macro_months(macro: DataFrame) -> DataFrame:
    """One row per area and month (the larger row_no), with ``month`` and ``midx``; NaN and
    infinities in doubles become null."""
    m = macro.withColumn("month", month_label("daten"))
    m = keep_row(m, ["area", "month"], ["row_no"], keep="last")
    return m.withColumns({c: finite(c) for c in DOUBLE_BASE}).withColumn("midx", month_index("daten"))


def with_target_change(months: DataFrame) -> DataFrame:
    """``dtffr`` = tffr minus the previous present month's tffr (null first or if missing)."""
    w = Window.partitionBy("area").orderBy("midx")
    return months.withColumn("dtffr", F.col("tffr") - F.lag("tffr", 1).over(w))


def log_fill(value: str, index: str) -> tuple[Column, Column]:
    """(filled value, whether the fallback was used): 100*ln(index) where the value is missing."""
    fallback = F.when(is_finite(index) & (F.col(index) > 0), F.lit(100.0) * F.log(F.col(index)))
    used = ~is_finite(value) & fallback.isNotNull()
    return F.coalesce(finite(value), fallback), used


def staff_rounds(staff: DataFrame) -> DataFrame:
    """Staff rounds with revisions since the previous round of the same area and variable.

    Rounds are ordered by meeting date; the quarter comes from the round's own date. When that
    quarter moved forward (by any amount) horizons shift by one; when it moved back, null.
    """
    s = staff.distinct()
    s = s.select("area", "variable",
                 try_date(F.col("meeting_date"), r"^\d{8}$", "yyyyMMdd").alias("meeting_date"),
                 try_date(F.col("round_date"), r"^\d{8}$", "yyyyMMdd").alias("round_date"),
                 *[finite(c).alias(c) for c in ["b1", "f0", "f1", "f2", "f3", "f4"]])
    s = s.filter(F.col("meeting_date").isNotNull() & F.col("round_date").isNotNull())
    s = s.withColumn("q", F.year("round_date") * 4 + F.quarter("round_date"))
    w = Window.partitionBy("area", "variable").orderBy("meeting_date")
    prev = {c: F.lag(c, 1).over(w) for c in ["q", "b1", "f0", "f1", "f2", "f3", "f4"]}
    s = s.withColumns({f"_p_{c}": v for c, v in prev.items()})
    same = F.col("q") == F.col("_p_q")
    rolled = F.col("q") > F.col("_p_q")

    def rev(cur: str, same_prev: str, rolled_prev: str) -> Column:
        return (F.when(same, F.col(cur) - F.col(f"_p_{same_prev}"))
                 .when(rolled, F.col(cur) - F.col(f"_p_{rolled_prev}")))

    revs = {"d_b1": rev("b1", "b1", "f0")}
    revs.update({f"d_f{h}": rev(f"f{h}", f"f{h}", f"f{h + 1}") for h in range(4)})
    return s.withColumns(revs).drop(*[c for c in s.columns if c.startswith("_p_")])


def staff_controls(staff: DataFrame) -> DataFrame:
    """Per area and meeting month, the earliest finite staff level and revision of each column."""
    r = staff_rounds(staff).withColumn("month", month_label("meeting_date"))
    aggs = []
    for var, fields in STAFF_LEVELS:
        aggs += [first_finite_where(F.col("variable") == var, f, "meeting_date").alias(_staff_col(var, f))
                 for f in fields]
    for var, fields in STAFF_REVISIONS:
        aggs += [first_finite_where(F.col("variable") == var, f"d_{f}", "meeting_date").alias("D" + _staff_col(var, f))
                 for f in fields]
    g = r.groupBy("area", "month").agg(*aggs)
    return g.select("area", "month", *STAFF_OUTPUT)


def first_finite_where(cond: Column, c: str, order: str) -> Column:
    """Earliest finite value of ``c`` among rows meeting ``cond``."""
    ok = cond & is_finite(c)
    return F.min_by(F.when(ok, F.col(c)), F.when(ok, F.col(order)))


STAFF_OUTPUT = (["gRGDPB1", "gRGDPF0", "gRGDPF1", "gRGDPF2", "gRGDPF3", "DgRGDPB1", "DgRGDPF0", "DgRGDPF1",
                 "DgRGDPF2", "gPGDPB1", "gPGDPF0", "gPGDPF1", "gPGDPF2", "gPGDPF3", "DgPGDPB1", "DgPGDPF0",
                 "DgPGDPF1", "DgPGDPF2", "UNEMPF0"])

MACRO_TABLE_COLUMNS = (["area", "month", "date", "zlb", "unrate", "cpiaucsl", "pcepi", "indpro", "ffr", "ebp",
                        "tffr", "dtffr", "gs1", "var_y2", "var_logcpi", "var_logip", "var_ebp"]
                       + MARKET_CONTROLS
                       + ["ust3m", "ust6m", "ust2y", "ust5y", "ust10y", "ust30y", "tips5y", "tips10y", "tips30y",
                          "bei5y", "bei10y", "bei30y", "sp500", "usdjpy"]
                       + STAFF_OUTPUT)


def macro_table(macro: DataFrame, events: DataFrame, yields_monthly: DataFrame, staff: DataFrame) -> DataFrame:
    """The monthly macro table: base values, filled log levels, target change, event sums and
    controls, and staff forecast columns, one row per area and month of the macro input."""
    from revisio.plans.events import MONTHLY_SUM_COLUMNS

    m = with_target_change(macro_months(macro))
    cpi, _ = log_fill("var_logcpi", "cpiaucsl")
    ip, _ = log_fill("var_logip", "indpro")
    m = m.withColumns({"var_logcpi": cpi, "var_logip": ip,
                       "var_ebp": F.coalesce(F.col("var_ebp"), F.col("ebp")),
                       "date": F.col("daten")})
    ev = events.groupBy("area", "month").agg(
        *[sum_finite(c).alias(c) for c in MONTHLY_SUM_COLUMNS],
        *[first_finite(c, "date").alias(f"_ev_{c}") for c in MARKET_CONTROLS])
    j = (m.join(ev, ["area", "month"], "left")
          .join(yields_monthly.select("area", "month", F.col("rate_2y").alias("_y2")), ["area", "month"], "left")
          .join(staff_controls(staff), ["area", "month"], "left"))
    j = j.withColumns({c: F.coalesce(F.col(c), F.col(f"_ev_{c}")) for c in MARKET_CONTROLS})
    j = j.withColumn("var_y2", F.coalesce(F.col("var_y2"), F.col("_y2")))
    return j.select(*MACRO_TABLE_COLUMNS)


def shock_spine(macro: DataFrame, shocks: DataFrame) -> DataFrame:
    """Every macro month per area with its shock, 0 where no event occurred."""
    spine = macro.select("area", month_label("daten").alias("month")).distinct()
    j = spine.join(shocks.select("area", "month", "shock"), ["area", "month"], "left")
    return j.select("area", "month", F.coalesce("shock", F.lit(0.0)).alias("shock"),
                    F.col("shock").isNull().alias("imputed"))


def sample_filter(months: DataFrame, events: DataFrame | None = None, years=SAMPLE_YEARS,
                  include_zlb: bool = False, include_covid: bool = False, covid=PANDEMIC_MONTHS,
                  exclude_unscheduled: bool = False) -> DataFrame:
    """Months kept for estimation: within ``years``, outside zero-lower-bound months unless
    included (null zlb is kept), outside the pandemic window unless included, and, on request,
    not months whose events were all unscheduled."""
    y = F.substring("month", 1, 4).cast("int")
    keep = y.between(years[0], years[1])
    if not include_zlb:
        keep = keep & ~F.coalesce(F.col("zlb") == 1, F.lit(False))
    if not include_covid:
        keep = keep & ~F.col("month").between(covid[0], covid[1])
    out = months.filter(keep)
    if exclude_unscheduled and events is not None:
        all_unsched = (events.groupBy("area", "month")
                             .agg(F.bool_and(F.coalesce(F.col("scheduled") == 0, F.lit(False))).alias("_u"))
                             .filter("_u"))
        out = out.join(all_unsched, ["area", "month"], "left_anti")
    return out


def calendar_lags(df: DataFrame, by: list[str], value: str, n: int, idx: str = "midx",
                  prefix: str | None = None) -> DataFrame:
    """Adds ``{prefix}_l{k}`` = value at period t-k for k = 1..n, null when that period is absent."""
    prefix = prefix or value
    w = Window.partitionBy(*by).orderBy(idx)
    return df.withColumns({f"{prefix}_l{k}": F.first(value).over(w.rangeBetween(-k, -k)) for k in range(1, n + 1)})


def row_lags(df: DataFrame, by: list[str], value: str, n: int, order: str = "midx",
             prefix: str | None = None) -> DataFrame:
    """Adds ``{prefix}_e{k}`` = value of the k-th previous present row."""
    prefix = prefix or value
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumns({f"{prefix}_e{k}": F.lag(value, k).over(w) for k in range(1, n + 1)})


def outcome_levels(months: DataFrame) -> DataFrame:
    """Long ``(area, midx, outcome, x)``: levels, or 100*ln for index outcomes (null unless > 0)."""
    def tr(src, how):
        if how == "level":
            return F.col(src)
        return F.when(F.col(src) > 0, F.lit(100.0) * F.log(F.col(src)))
    arr = F.array(*[F.struct(F.lit(name).alias("outcome"), tr(src, how).cast("double").alias("x"))
                    for name, src, how in OUTCOMES])
    return months.select("area", "midx", "month", F.inline(arr))


def horizon_changes(levels: DataFrame, horizon: int) -> DataFrame:
    """``change(h) = x(t+h) - x(t-1)`` by calendar month for h = 0..H, one row per t and h."""
    w = Window.partitionBy("area", "outcome").orderBy("midx")
    base = F.first("x").over(w.rangeBetween(-1, -1))
    leads = [F.first("x").over(w.rangeBetween(h, h)) if h else F.col("x") for h in range(horizon + 1)]
    wide = levels.select("area", "month", "midx", "outcome", base.alias("_x0"),
                         *[lead.alias(f"_x{h + 1}") for h, lead in enumerate(leads)])
    arr = F.array(*[F.struct(F.lit(h).alias("h"), (F.col(f"_x{h + 1}") - F.col("_x0")).alias("change"))
                    for h in range(horizon + 1)])
    return wide.select("area", "month", "midx", "outcome", F.inline(arr))


# ---------------------------------------------------------------- named jobs

def log_level_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-level series filled with 100*ln(index) where missing and the index is positive."""
    m = load(spark, base_dir, "macro_monthly")
    cpi, cpi_used = log_fill("var_logcpi", "cpiaucsl")
    ip, ip_used = log_fill("var_logip", "indpro")
    return m.select("row_no", "area", "daten", cpi.alias("var_logcpi"), ip.alias("var_logip"),
                    cpi_used.alias("filled_cpi"), ip_used.alias("filled_ip"))


def target_rate_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly change of the target policy rate against the previous present month."""
    m = with_target_change(macro_months(load(spark, base_dir, "macro_monthly")))
    return m.select("area", "month", "tffr", "dtffr")


def staff_forecast_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff forecast revisions since the previous round, re-aligned when the quarter rolls."""
    r = staff_rounds(load(spark, base_dir, "staff_forecasts"))
    return r.select("area", "variable", "meeting_date", "round_date", "d_b1", "d_f0", "d_f1", "d_f2", "d_f3")


def staff_controls_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area and month, the first available staff level and revision of each column."""
    return staff_controls(load(spark, base_dir, "staff_forecasts"))


def macro_table_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the monthly macro table per area."""
    return publish_table(build_macro_table(spark, base_dir), "macro_table", out_dir)


def build_macro_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly macro table of the tables under ``base_dir`` (not written)."""
    from revisio.plans.daily import monthly_yield_means
    from revisio.plans.events import event_rows

    return macro_table(load(spark, base_dir, "macro_monthly"), event_rows(load(spark, base_dir, "policy_events")),
                       monthly_yield_means(load(spark, base_dir, "feed_lines")),
                       load(spark, base_dir, "staff_forecasts"))


def zero_shock_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each area's monthly shock over its macro months, 0 where no event occurred."""
    from revisio.plans.events import monthly_shock_aggregation

    return shock_spine(load(spark, base_dir, "macro_monthly"), monthly_shock_aggregation(spark, base_dir))


def sample_selection(spark: SparkSession, base_dir: str, years=SAMPLE_YEARS, include_zlb: bool = False,
                     include_covid: bool = False, covid=PANDEMIC_MONTHS,
                     exclude_unscheduled: bool = False) -> DataFrame:
    """The monthly estimation sample per area."""
    months = macro_months(load(spark, base_dir, "macro_monthly")).select("area", "month", "zlb")
    events = None
    if exclude_unscheduled:
        from revisio.plans.events import event_rows
        events = event_rows(load(spark, base_dir, "policy_events"))
    return sample_filter(months, events, years, include_zlb, include_covid, covid,
                         exclude_unscheduled).select("area", "month")


def lagged_controls(spark: SparkSession, base_dir: str, column: str = "unrate", n: int = 12) -> DataFrame:
    """Lags 1..n of a monthly column by calendar spacing and by row spacing."""
    m = macro_months(load(spark, base_dir, "macro_monthly")).select("area", "month", "midx", finite(column).alias("v"))
    m = row_lags(calendar_lags(m, ["area"], "v", n), ["area"], "v", n)
    arr = F.array(*[F.struct(F.lit(sp).alias("spacing"), F.lit(k).alias("k"), F.col(f"v_{tag}{k}").alias("value"))
                    for sp, tag in (("calendar", "l"), ("event", "e")) for k in range(1, n + 1)])
    return m.select("area", "month", F.inline(arr))


def contiguous_blocks(spark: SparkSession, base_dir: str, p: int = 12) -> DataFrame:
    """Gap-free monthly runs of the estimation sample, the longest run, and full lag windows."""
    s = sample_selection(spark, base_dir).withColumn(
        "midx", F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1)
    w = Window.partitionBy("area").orderBy("midx")
    s = s.withColumn("_grp", F.col("midx") - F.row_number().over(w))
    s = s.withColumn("block", F.dense_rank().over(Window.partitionBy("area").orderBy("_grp")))
    wb = Window.partitionBy("area", "_grp")
    s = s.withColumn("block_len", F.count(F.lit(1)).over(wb).cast("int"))
    s = s.withColumn("_pos", F.row_number().over(wb.orderBy("midx")))
    wa = Window.partitionBy("area")
    s = s.withColumn("_best", F.min(F.struct((-F.col("block_len")).alias("l"), F.col("block").alias("b"))).over(wa))
    return s.select("area", "month", F.col("block").cast("int").alias("block"), "block_len",
                    (F.col("block") == F.col("_best.b")).alias("longest"),
                    (F.col("_pos") - 1 >= p).alias("full_window"))


def horizon_outcomes(spark: SparkSession, base_dir: str, horizon: int = 24) -> DataFrame:
    """Outcome change from the month before to h months after, for h = 0..H."""
    levels = outcome_levels(macro_months(load(spark, base_dir, "macro_monthly")))
    return horizon_changes(levels, horizon).select("area", "month", "outcome", "h", "change")

