"""Consensus-forecast jobs: packed horizon vectors, month records, forecaster panel records,
scored events and the forecast snapshot.

Each consensus export (series ``bcff``, ``bcei``, ``combined``) keeps its first row per month.
Month records gather at most one row per series, so the per-month ``collect_list`` is bounded by
the number of series. Numbers are rounded to 5 decimals and NaN or infinities become null.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revisio.functions.clean import finite_round, is_finite
from revisio.functions.dates import month_label
from revisio.functions.vectors import pack_vector, pack_vector_map
from revisio.operators.dedupe import keep_row
from revisio.operators.factors import moments, score_standardized, standardized_pc1
from revisio.session import state_dir
from revisio.sources.sinks import new_run_dir, publish, utc_time, write_json
from revisio.sources.tables import load

SERIES = ["bcff", "bcei", "combined"]
CANONICAL_SERIES = "bcff"
DONOR_SERIES = "bcei"
VECTOR_PREFIXES = ["dp", "dg", "df", "du", "cpi", "rgdp", "ff", "un"]
MARKET_CONTROLS = ["nfp_surp", "nfp_12m", "sp500_3m", "slope_3m", "bcom_3m", "tr_skew"]
SHOCK_KEYS = ["mp1", "ff4", "ed4", "mps", "mp1_std", "ff4_std", "ed4_std", "mps_std"]
# Gap variables: (name, staff forecast prefix, private forecast prefix).
GAP_VARIABLES = [("cpi", "gpcpif", "cpi_"), ("rgdp", "grgdpf", "rgdp_"), ("un", "unempf", "un_"), ("ffr", "ffr", "ff_")]
# Staff level vectors of the canonical series.
STAFF_VECTORS = [("cpi", "gpcpif"), ("rgdp", "grgdpf"), ("un", "unempf"), ("ffr", "ffr")]
DIGITS = 5
# Defaults recorded with the forecast snapshot.
SNAPSHOT_DEFAULTS = {"default_series": "bcff", "min_year": 1988, "exclude_zlb": False}
PC_COLUMNS = ["ed1", "ed2", "ed3", "ed4"]


def _vec(prefix: str, sep: str = "_") -> Column:
    return pack_vector(prefix, 5, DIGITS, sep=sep)


def first_exports(exports: DataFrame) -> DataFrame:
    """The first row (smallest row_no) per area, series and month."""
    return keep_row(exports, ["area", "series", "ym"], ["row_no"], keep="first")


def packed_vectors(rows: DataFrame) -> Column:
    """Map of every horizon prefix to its 5-vector, leaving out all-null vectors."""
    return pack_vector_map([(p, _vec(p)) for p in VECTOR_PREFIXES])


def donor_vectors(first: DataFrame) -> DataFrame:
    """The donor series' unemployment gap and level vectors per area and month."""
    return first.filter(F.col("series") == DONOR_SERIES).select(
        "area", "ym", _vec("du").alias("_du"), _vec("un").alias("_un"), F.lit(True).alias("_donor"))


def month_records(exports: DataFrame) -> DataFrame:
    """One nested record per area and month from the three consensus series."""
    first = first_exports(exports)
    j = first.join(donor_vectors(first), ["area", "ym"], "left")
    donor = F.coalesce(F.col("_donor"), F.lit(False))
    entry = F.struct(
        pack_vector_map([("cpi", _vec("dp")), ("rgdp", _vec("dg")), ("ffr", _vec("df")),
                         ("un", F.when(donor, F.col("_du")))]).alias("cbi"),
        pack_vector_map([("cpi", _vec("cpi")), ("rgdp", _vec("rgdp")), ("ffr", _vec("ff")),
                         ("un", F.when(donor, F.col("_un")))]).alias("raw"),
        F.create_map(*[x for k in SHOCK_KEYS for x in (F.lit(k), finite_round(k, DIGITS))]).alias("shocks"))
    canon = F.when(F.col("series") == CANONICAL_SERIES, F.struct(
        F.col("nzlb").alias("nzlb"), F.col("possible").alias("possible"),
        F.create_map(*[x for k in MARKET_CONTROLS for x in (F.lit(k), finite_round(k, DIGITS))]).alias("rtn"),
        F.create_map(*[x for name, pre in STAFF_VECTORS for x in (F.lit(name), _vec(pre, sep=""))]).alias("gbraw")))
    g = j.groupBy("area", "ym").agg(
        F.map_from_entries(F.collect_list(F.struct("series", entry))).alias("series"),
        F.first(canon, ignorenulls=True).alias("_c"))
    empty_rtn = F.create_map(*[x for k in MARKET_CONTROLS for x in (F.lit(k), F.lit(None).cast("double"))])
    return g.select(
        "area", F.col("ym").alias("month"), F.substring("ym", 1, 4).cast("int").alias("year"),
        F.coalesce(F.col("_c.nzlb") == 1, F.lit(True)).alias("nzlb"),
        (F.col("_c.possible") == 1).alias("scheduled"),
        F.coalesce(F.col("_c.rtn"), empty_rtn).alias("rtn"),
        F.coalesce(F.col("_c.gbraw"), F.create_map().cast("map<string,array<double>>")).alias("gbraw"),
        "series")


def month_flags(exports: DataFrame) -> DataFrame:
    """``nzlb`` and ``scheduled`` per area and month, from the canonical series."""
    c = first_exports(exports.filter(F.col("series") == CANONICAL_SERIES))
    return c.select("area", F.col("ym").alias("month"),
                    F.coalesce(F.col("nzlb") == 1, F.lit(True)).alias("nzlb"),
                    (F.col("possible") == 1).alias("scheduled"))


def panel_records(gaps: DataFrame, exports: DataFrame) -> DataFrame:
    """Forecaster panel rows with packed gap vectors and the month's policy flags."""
    p = gaps.filter(F.col("idn").isNotNull()).select(
        "area", F.col("idn").alias("id"), F.col("ym").alias("month"),
        F.coalesce(F.col("bcff_time"), F.lit(0)).alias("bcff_time"),
        pack_vector_map([("cpi", _vec("dp")), ("rgdp", _vec("dg")), ("ffr", _vec("df"))]).alias("cbi"))
    p = p.filter(F.size("cbi") > 0)
    j = p.join(month_flags(exports), ["area", "month"], "left")
    return j.select("area", "id", "month", F.substring("month", 1, 4).cast("int").alias("year"),
                    F.coalesce(F.col("nzlb"), F.lit(True)).alias("nzlb"), "scheduled", "bcff_time", "cbi")


def scored_events(policy_events: DataFrame) -> DataFrame:
    """Every dated event scored with a factor fitted on main announcements only."""
    from revisio.plans.events import distinct_events, with_event_date

    cols = ["area", "date_text", "main", "unscheduled", "mp1", "ff4", "ed4"] + MARKET_CONTROLS + PC_COLUMNS
    ev = with_event_date(distinct_events(policy_events, cols)).filter(F.col("date").isNotNull())
    complete = is_finite("ed1") & is_finite("ed2") & is_finite("ed3") & is_finite("ed4")
    mom = moments(ev, ["area"], PC_COLUMNS, where=complete & (F.col("main") == 1))
    fit = standardized_pc1(mom, ["area"], k=4, anchor=3, min_n=2, sd_floor=None, zero_sd_as_one=True)
    j = ev.join(fit, "area", "left")
    return j.select(
        "event_id", "area", "date", F.date_format("date", "yyyy-MM").alias("month"), "main",
        F.when(F.col("unscheduled") == 0, 1).when(F.col("unscheduled") == 1, 0).alias("scheduled"),
        finite_round("mp1", DIGITS).alias("mp1"), finite_round("ff4", DIGITS).alias("ff4"),
        finite_round("ed4", DIGITS).alias("ed4"),
        F.round(F.lit(0.01) * score_standardized(PC_COLUMNS), DIGITS).alias("mps"),
        *[finite_round(c, DIGITS).alias(c) for c in MARKET_CONTROLS])


# ---------------------------------------------------------------- named jobs

def pack_horizon_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each consensus row's horizon columns packed into 5-vectors keeping null positions."""
    f = first_exports(load(spark, base_dir, "consensus_exports"))
    return f.select("area", "series", F.col("ym").alias("month"), packed_vectors(f).alias("vectors"))


def borrow_unemployment_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every consensus series gets the donor series' unemployment vectors for the same month."""
    f = first_exports(load(spark, base_dir, "consensus_exports"))
    j = f.select("area", "series", "ym").join(donor_vectors(f), ["area", "ym"], "left")
    return j.select("area", "series", F.col("ym").alias("month"), F.col("_du").alias("du"), F.col("_un").alias("un"))


def forecast_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff minus private forecast per variable and horizon, inferred from column names."""
    f = first_exports(load(spark, base_dir, "consensus_exports"))
    arr = F.array(*[F.struct(F.lit(v).alias("variable"), F.lit(h).alias("horizon"),
                             (F.when(is_finite(f"{staff}{h}") & is_finite(f"{private}{h}"),
                                     F.col(f"{staff}{h}") - F.col(f"{private}{h}"))).alias("gap"))
                    for v, staff, private in GAP_VARIABLES for h in range(5)])
    return f.select("area", "series", F.col("ym").alias("month"), F.inline(arr))


def month_spine_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union of months over the consensus series per area, with the series covering each."""
    e = load(spark, base_dir, "consensus_exports").select("area", "series", "ym")
    g = e.groupBy("area", "ym").agg(F.countDistinct("series").cast("int").alias("n_series"),
                                    *[F.max(F.col("series") == s).alias(f"has_{s}") for s in SERIES])
    return g.select("area", F.col("ym").alias("month"), "n_series", *[f"has_{s}" for s in SERIES])


def consensus_month_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested record per area and month: flags, controls, staff levels and packed vectors."""
    return month_records(load(spark, base_dir, "consensus_exports"))


def forecaster_panel_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecaster panel rows as records with packed gap vectors and policy flags."""
    return panel_records(load(spark, base_dir, "forecaster_gaps"), load(spark, base_dir, "consensus_exports"))


def scored_event_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events scored with a policy factor fitted on main announcements, measures rounded."""
    return scored_events(load(spark, base_dir, "policy_events"))


def panel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, months and distinct forecasters of the raw forecaster panel per area."""
    g = load(spark, base_dir, "forecaster_gaps")
    return g.groupBy("area").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("ym").alias("n_months"),
                                 F.countDistinct("idn").alias("n_forecasters"))


def forecast_snapshot_write(spark: SparkSession, base_dir: str, built_at: dt.datetime | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Write month records, panel records and scored events as JSON, and return per-area counts.

    Each run is published as a new folder under ``out_dir`` (default: ``forecast_snapshot`` in
    the session's checkpoint folder); the latest published run is the snapshot, so a rerun
    replaces it whole. Counts are read back from the written files, so the pipelines run once.
    """
    built_at = utc_time(built_at)
    out = new_run_dir(out_dir or os.path.join(state_dir(spark), "forecast_snapshot"))
    tables = {"monthly": consensus_month_records(spark, base_dir),
              "panel": forecaster_panel_records(spark, base_dir),
              "events": scored_event_records(spark, base_dir)}
    counts = []
    for name, df in tables.items():
        write_json(df, os.path.join(out, name))
        back = spark.read.schema(T.StructType([df.schema["area"]] + ([df.schema["id"]] if name == "panel" else [])))
        back = back.json(os.path.join(out, name))
        aggs = [F.count(F.lit(1)).alias({"monthly": "n_months", "panel": "n_panel", "events": "n_events"}[name])]
        if name == "panel":
            aggs.append(F.countDistinct("id").alias("n_forecasters"))
        counts.append(back.groupBy("area").agg(*aggs))
    summary = counts[0].join(counts[1], "area", "full").join(counts[2], "area", "full")
    summary = summary.select(
        "area", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["n_months", "n_panel", "n_forecasters", "n_events"]],
        F.lit(built_at).cast("timestamp").alias("built_at"),
        F.lit(SNAPSHOT_DEFAULTS["default_series"]).alias("default_series"),
        F.lit(SNAPSHOT_DEFAULTS["min_year"]).alias("min_year"),
        F.lit(SNAPSHOT_DEFAULTS["exclude_zlb"]).alias("exclude_zlb"))
    write_json(summary, os.path.join(out, "manifest"))
    publish(spark, out)
    return spark.read.schema(summary.schema).json(os.path.join(out, "manifest"))


def with_month_values(records: DataFrame, macro: DataFrame, factors: DataFrame) -> DataFrame:
    """Month records with ``fred``, the month's macro values (no keys if the area lacks the month),
    and ``shocks``, the term-structure factors of the month's first date."""
    from revisio.plans.macro import macro_months

    def values(*cols: str) -> Column:
        return F.create_map(*[x for c in cols for x in (F.lit(c), finite_round(c, DIGITS))])

    fred = macro_months(macro).select("area", "month", values("ffr", "ebp", "gs1").alias("fred"))
    first = (factors.groupBy("area", month_label("date").alias("month"))
             .agg(F.min_by(F.struct("gss_pc1", "gss_pc2"), "date").alias("_f")).select("area", "month", "_f.*"))
    return (records.join(fred, ["area", "month"], "left").join(first, ["area", "month"], "left")
            .withColumn("fred", F.coalesce("fred", F.create_map().cast("map<string,double>")))
            .withColumn("shocks", values("gss_pc1", "gss_pc2"))
            .select("area", "month", "year", "nzlb", "scheduled", "shocks", "rtn", "fred", "gbraw", "series"))


def full_month_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consensus month records completed with macro values and term-structure factors."""
    from revisio.plans.events import term_factors

    return with_month_values(month_records(load(spark, base_dir, "consensus_exports")),
                             load(spark, base_dir, "macro_monthly"), term_factors(load(spark, base_dir, "term_quotes")))
