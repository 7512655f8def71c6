"""Daily rate jobs: parse landed feed files, choose a source per series, splice, align, roll up.

Per area and series the first available source wins (for example the daily funds-rate file,
else history spliced with the recent JSON feed). All feeds are parsed into one long table of
observations with a priority, one ``groupBy(area, date)`` aligns all sources, and the winning
source per series is chosen from that small table. A daily table has at most one row
per area and calendar day, which bounds every per-area window used here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisio.functions.dates import month_index, month_index_label
from revisio.operators.dedupe import keep_row
from revisio.operators.rollup import month_spine
from revisio.session import cut_lineage
from revisio.sources.feeds import file_headers, parse_csv_lines, parse_json_lines, parse_preamble_lines, read_feed_folder
from revisio.sources.sinks import publish_table
from revisio.sources.tables import load

RATE_SERIES = ["rate_ffr", "rate_3m", "rate_1y", "rate_2y"]
SPLICED_FFR = "ffr_hist+effr_json"
# (feed, series, source label, priority: lower wins, rank inside a spliced source: higher wins)
CSV_FEED_ROLES = [
    ("dff", "rate_ffr", "dff", 1, 0),
    ("ffr_hist", "rate_ffr", SPLICED_FFR, 2, 0),
    ("dgs3mo", "rate_3m", "dgs3mo", 1, 0),
    ("dtb3", "rate_3m", "dtb3", 2, 0),
]
JSON_FEED_ROLE = ("effr_json", "rate_ffr", SPLICED_FFR, 2, 1)
PREAMBLE_ROLES = [("rate_1y", "gsw", 1, 0), ("rate_2y", "gsw", 1, 0)]
# (series, priority) -> source label, in order of priority
SOURCE_LABELS = dict(sorted(((series, priority), label) for series, label, priority, _ in
                            [role[1:] for role in [*CSV_FEED_ROLES, JSON_FEED_ROLE]] + PREAMBLE_ROLES))


def _role(feed_col: Column, idx: int) -> Column:
    expr = None
    for role in CSV_FEED_ROLES:
        expr = (F.when(feed_col == role[0], F.lit(role[idx])) if expr is None
                else expr.when(feed_col == role[0], F.lit(role[idx])))
    return expr


def rate_observations(lines: DataFrame) -> DataFrame:
    """Every dated value of every feed as ``(area, series, source, priority, rank, feed, file_id,
    line_no, date, value)``; a dated row with a missing value is kept."""
    headers = file_headers(lines.filter(F.col("feed").isin([r[0] for r in CSV_FEED_ROLES] + ["gsw"])))
    csv = parse_csv_lines(lines, headers).select(
        "area", _role(F.col("feed"), 1).alias("series"), _role(F.col("feed"), 2).alias("source"),
        _role(F.col("feed"), 3).alias("priority"), _role(F.col("feed"), 4).alias("rank"),
        "feed", "file_id", "line_no", "date", "value")
    feed, series, source, prio, rank = JSON_FEED_ROLE
    js = parse_json_lines(lines).select(
        "area", F.lit(series).alias("series"), F.lit(source).alias("source"), F.lit(prio).alias("priority"),
        F.lit(rank).alias("rank"), F.lit(feed).alias("feed"), "file_id", "line_no", "date",
        F.col("rate").alias("value"))
    pre = parse_preamble_lines(lines, headers)
    pre = pre.select("area", "file_id", "line_no", "date", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.lit(src).alias("source"), F.lit(p).alias("priority"),
                 F.lit(r).alias("rank"), F.lit("gsw").alias("feed"), F.col(s).alias("value"))
        for s, src, p, r in PREAMBLE_ROLES])))
    pre = pre.select("area", "series", "source", "priority", "rank", "feed", "file_id", "line_no", "date", "value")
    return csv.unionByName(js).unionByName(pre)


def rate_candidates(obs: DataFrame) -> DataFrame:
    """One row per area and date. For every series and source, ``<series>_<priority>`` holds the
    ``value`` that counts (spliced rank, then larger line_no), and is null if the source lacks the date.

    A date's values come from different files, so they meet before they are aggregated: combining them
    earlier would sort each task's rows and save none."""
    order = F.struct("rank", "line_no", "file_id")
    return obs.repartition("area", "date").groupBy("area", "date").agg(*[
        F.max_by(F.struct("value"), F.when((F.col("series") == s) & (F.col("priority") == p), order)).alias(f"{s}_{p}")
        for s, p in SOURCE_LABELS])


def first_available(candidates: DataFrame) -> DataFrame:
    """Per area and date, each series' candidate from the first source that has any dated row in
    the area, and that source's ``<series>_source``. An area has one row a day at most."""
    area, out = Window.partitionBy("area"), []
    for series in RATE_SERIES:
        sources = [(F.col(f"{s}_{p}"), p, label) for (s, p), label in SOURCE_LABELS.items() if s == series]
        first = F.coalesce(*[F.max(F.when(c.isNotNull(), p)).over(area) for c, p, _ in sources])
        out += [F.coalesce(*[F.when(first == p, c) for c, p, _ in sources]).alias(series),
                F.coalesce(*[F.when(first == p, F.lit(label)) for _, p, label in sources]).alias(f"{series}_source")]
    return candidates.select("area", "date", *out)


def rate_table(available: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per area and date with the four chosen rate series; all-null dates dropped."""
    wide = available.select("area", "date", *[F.col(s)["value"].alias(s) for s in RATE_SERIES])
    present = sum(F.col(s).isNotNull().cast("int") for s in RATE_SERIES)
    wide = wide.filter(present > 0)
    return wide.withColumn("n_present", present) if with_count else wide


def daily_table(lines: DataFrame, with_count: bool = False) -> DataFrame:
    """The daily rate table of landed feed lines."""
    return rate_table(first_available(rate_candidates(rate_observations(lines))), with_count)


# ---------------------------------------------------------------- named jobs

def feed_csv_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed dated values of landed CSV rate files."""
    return parse_csv_lines(load(spark, base_dir, "feed_lines"))


def feed_preamble_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated 1- and 2-year yields of files that start with free text."""
    return parse_preamble_lines(load(spark, base_dir, "feed_lines"))


def feed_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective funds-rate records unnested from JSON rate documents."""
    return parse_json_lines(load(spark, base_dir, "feed_lines"))


def source_report(available: DataFrame) -> DataFrame:
    """Per area and series: the chosen source and the number of dates it contributes."""
    rows = available.select("area", F.inline(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(f"{s}_source").alias("source"), F.col(s).isNotNull().alias("dated"))
        for s in RATE_SERIES])))
    return rows.filter("dated").groupBy("area", "series").agg(
        F.first("source").alias("source"), F.count(F.lit(1)).alias("n_rows"))


def daily_rate_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which feed supplies each area's rate series, and how many dates it gives."""
    return source_report(first_available(rate_candidates(rate_observations(load(spark, base_dir, "feed_lines")))))


def splice_rate_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funds-rate history spliced with the recent feed; the recent feed wins each shared date."""
    obs = rate_observations(load(spark, base_dir, "feed_lines")).filter(F.col("feed").isin("ffr_hist", "effr_json"))
    g = obs.groupBy("area", "date").agg(
        F.max_by(F.struct(F.col("value").alias("rate"), F.col("feed").alias("source")),
                 F.struct("rank", "line_no", "file_id")).alias("_w"))
    return g.select("area", "date", "_w.rate", "_w.source")


def align_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four chosen daily series aligned on date, with the number present."""
    return daily_table(load(spark, base_dir, "feed_lines"), with_count=True)


def daily_rate_table_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write each area's daily rate table from landed feed files, and record the source
    chosen for every series beside it."""
    import os

    available = cut_lineage(first_available(rate_candidates(rate_observations(load(spark, base_dir, "feed_lines")))))
    publish_table(source_report(available), "daily_rate_sources", os.path.join(out_dir, "sources") if out_dir else None)
    return publish_table(rate_table(available), "daily_rate_table", os.path.join(out_dir, "table") if out_dir else None)


def folder_rate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's daily rate table straight from a folder of landed rate files, by the same rules as
    ``daily_rate_table_build``. See ``read_feed_folder`` for the folder's layout."""
    return daily_table(read_feed_folder(spark, folder))


def monthly_yield_means(lines: DataFrame) -> DataFrame:
    """Monthly means of the preamble-file yields per area, every month of the span present."""
    rows = parse_preamble_lines(lines)
    rows = keep_row(rows, ["file_id", "date"], ["line_no"], keep="last")
    rows = rows.withColumn("midx", month_index("date"))
    means = rows.groupBy("area", "midx").agg(F.avg("rate_1y").alias("rate_1y"), F.avg("rate_2y").alias("rate_2y"))
    spine = month_spine(rows, ["area"], "midx")
    return (spine.join(means, ["area", "midx"], "left")
                 .select("area", month_index_label("midx").alias("month"), "rate_1y", "rate_2y"))


def daily_to_monthly_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly means of daily 1- and 2-year yields; empty interior months present as null."""
    return monthly_yield_means(load(spark, base_dir, "feed_lines"))


def rates_as_of(dates: DataFrame, daily: DataFrame, offsets: Iterable[int]) -> DataFrame:
    """Per area, date, rate and offset in days: the rate's last ``value`` on or before the shifted
    date, and the last date with a value at all, ``ends``.

    An as-of lookup without a range join: lookup points are unioned with the observations and
    ``last(value, ignorenulls)`` runs over each area's and rate's dates, which are bounded by the
    calendar.
    """
    obs = daily.select("area", F.inline(F.array(*[
        F.struct(F.lit(s).alias("rate"), F.col("date").alias("t"), F.col(s).alias("value")) for s in RATE_SERIES])))
    obs = obs.filter(F.col("value").isNotNull()).withColumns(
        {"kind": F.lit(0), "date": F.lit(None).cast("date"), "offset": F.lit(None).cast("int")})
    looks = dates.select("area", "date").distinct().select(
        "area", "date", F.explode(F.array(*map(F.lit, RATE_SERIES))).alias("rate"),
    ).withColumn("offset", F.explode(F.array(*map(F.lit, sorted(set(offsets)))))).withColumns(
        {"t": F.date_add("date", F.col("offset")), "kind": F.lit(1), "value": F.lit(None).cast("double")})
    series = Window.partitionBy("area", "rate")
    past = series.orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (obs.unionByName(looks)
               .select("area", "date", "rate", "offset", "kind", F.last("value", ignorenulls=True).over(past).alias("value"),
                       F.max(F.when(F.col("kind") == 0, F.col("t"))).over(series).alias("ends"))
               .filter(F.col("kind") == 1).drop("kind"))


def window_rate_change(events: DataFrame, daily: DataFrame, pre: int, post: int) -> DataFrame:
    """Per event and rate: last value on or before ``date + post`` minus last on or before ``date - pre``."""
    def at(offset: int) -> Column:
        return F.max(F.when(F.col("offset") == offset, F.col("value")))

    g = rates_as_of(events, daily, (-pre, post)).groupBy("area", "date", "rate").agg(
        at(-pre).alias("before"), at(post).alias("after"))
    return g.withColumn("change", F.col("after") - F.col("before"))


def event_window_rate_change(spark: SparkSession, base_dir: str, pre: int = 1, post: int = 1) -> DataFrame:
    """Change in each daily rate around each announcement (``pre``/``post`` in calendar days)."""
    from revisio.plans.events import event_rows

    events = event_rows(load(spark, base_dir, "policy_events"))
    return window_rate_change(events, daily_table(load(spark, base_dir, "feed_lines")), pre, post)
