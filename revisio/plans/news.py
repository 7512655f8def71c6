"""How forecasters take in news: their response to policy shocks, whether their errors could have been
foreseen, and how much of a shock was foreseeable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisio.functions.clean import finite
from revisio.functions.dates import month_index_label, quarter_index, ym_to_month_index
from revisio.operators.panel import clustered_slope, within_units
from revisio.operators.regression import explained_shares
from revisio.plans.consensus import MARKET_CONTROLS, first_exports
from revisio.plans.events import monthly_shock_aggregation
from revisio.plans.survey import first_releases, latest_answers, panel_revisions, releases_by_survey
from revisio.session import cut_lineage
from revisio.sources.tables import load

#: Gap columns of the forecaster panel by variable, each with horizons 0 to 4.
GAP_PREFIXES = {"cpi": "dp", "rgdp": "dg", "ffr": "df"}
GAP_COLUMNS = [f"{prefix}_{h}" for prefix in GAP_PREFIXES.values() for h in range(5)]
SHOCKS = ["mp1", "ff4", "ed4", "mps"]
#: What may foretell a shock: market conditions, the staff's gaps to private forecasts, or both.
PREDICTORS = {"market": MARKET_CONTROLS, "gaps": GAP_COLUMNS, "both": [*MARKET_CONTROLS, *GAP_COLUMNS]}


def gap_responses(gaps: DataFrame, shocks: DataFrame) -> DataFrame:
    """Per area, variable and horizon: slope of the change of a forecaster's gap over the next month on
    the month's shock, with one intercept per forecaster and errors clustered by month."""
    own = Window.partitionBy("area", "idn").orderBy("midx").rangeBetween(1, 1)
    months = (gaps.filter(F.col("idn").isNotNull()).groupBy("area", "idn", ym_to_month_index("ym").alias("midx"))
              .agg(*[F.avg(finite(c)).alias(c) for c in GAP_COLUMNS]).filter(F.col("midx").isNotNull()))
    changes = (months.select("area", "idn", "midx", *[(F.first(c).over(own) - F.col(c)).alias(c) for c in GAP_COLUMNS])
               .withColumn("month", month_index_label("midx"))
               .join(shocks.select("area", "month", F.col("shock").alias("x")), ["area", "month"]))
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.lit(h).alias("horizon"), F.col(f"{prefix}_{h}").alias("y"))
                      for v, prefix in GAP_PREFIXES.items() for h in range(5)])
    key = ["area", "variable", "horizon"]
    rows = changes.select("area", "idn", "month", "x", F.inline(cells)).filter(F.col("y").isNotNull())
    rows = cut_lineage(within_units(rows, [*key, "idn"], ["y", "x"]))
    slopes = clustered_slope(rows, key, "month", "y", "x")
    people = rows.groupBy(*key, "idn").agg(F.lit(1)).groupBy(*key).agg(F.count(F.lit(1)).alias("n_forecasters"))
    every = gaps.select("area").distinct().select("area", F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.lit(h).alias("horizon")) for v in GAP_PREFIXES for h in range(5)])))
    count = [F.coalesce(c, F.lit(0)).cast("long").alias(name)
             for c, name in (("n", "n"), ("n_forecasters", "n_forecasters"), ("n_clusters", "n_months"))]
    return every.join(slopes, key, "left").join(people, key, "left").select(*key, *count, "beta", "se")


def panel_gap_response(spark: SparkSession, base_dir: str, shock: str = "mp1") -> DataFrame:
    """How forecasters' gaps to the staff forecast move in the month after a policy shock."""
    return gap_responses(load(spark, base_dir, "forecaster_gaps"), monthly_shock_aggregation(spark, base_dir, shock))


def explained_shocks(exports: DataFrame) -> DataFrame:
    """Per area, series, shock and set of predictors: R² and F of the shock on the set, over the months
    where all predictors are known."""
    key = ["area", "series"]
    months = cut_lineage(first_exports(exports).select(*key, *SHOCKS, *PREDICTORS["both"]))
    found = explained_shares(months, key, SHOCKS, PREDICTORS).withColumnsRenamed({"response": "shock", "model": "predictors"})
    every = months.select(*key).distinct().select(*key, F.inline(F.array(*[
        F.struct(F.lit(s).alias("shock"), F.lit(p).alias("predictors")) for s in SHOCKS for p in PREDICTORS])))
    return every.join(found, [*key, "shock", "predictors"], "left").withColumn("n", F.coalesce("n", F.lit(0)))


def shock_predictability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each policy shock market conditions and forecast gaps already explain."""
    return explained_shocks(load(spark, base_dir, "consensus_exports"))


def error_rigidity(answers: DataFrame, releases: DataFrame, horizons: int = 4) -> DataFrame:
    """Per area, variable, h and level: slope of forecast errors on forecast revisions.

    ``answers`` have one row per respondent, quarter and variable, ``releases`` one per area, variable and
    quarter. The ``respondent`` level takes each answer's own revision since the quarter before; the
    ``consensus`` level takes that of the mean forecast, whoever answered. Errors are clustered by quarter."""
    series, at = ["area", "variable"], ["area", "variable", "qi"]
    answers = cut_lineage(answers.withColumn("qi", quarter_index("year", "quarter")))
    own = (panel_revisions(answers).filter(F.col("horizon").isin([str(h) for h in range(horizons)]))
           .groupBy("area", "respondent_id", "variable", quarter_index("year", "quarter").alias("qi"))
           .agg(*[F.max(F.when(F.col("horizon") == str(h), F.col("revision"))).alias(f"r{h}") for h in range(horizons)]))
    single = answers.select("area", "respondent_id", "variable", "qi", *[finite(f"q{h}").alias(f"f{h}") for h in range(horizons)])
    single = single.join(own, ["area", "respondent_id", "variable", "qi"])
    means = answers.groupBy(*at).agg(*[F.avg(finite(f"q{h}")).alias(f"f{h}") for h in range(horizons + 1)])
    before = Window.partitionBy(*series).orderBy("qi").rangeBetween(-1, -1)
    mean = means.withColumns({f"r{h}": F.col(f"f{h}") - F.first(f"f{h + 1}").over(before) for h in range(horizons)})

    parts = [f"{c}{h}" for c in "fr" for h in range(horizons)]
    both = (single.select(*at, F.lit("respondent").alias("level"), *parts)
            .unionByName(mean.select(*at, F.lit("consensus").alias("level"), *parts)))
    known = releases_by_survey(releases, {f"a{h}": h for h in range(horizons)})
    rows = both.join(known, at).select(*at, "level", F.inline(F.array(*[
        F.struct(F.lit(h).alias("h"), F.col(f"r{h}").alias("revision"), (F.col(f"a{h}") - F.col(f"f{h}")).alias("error"))
        for h in range(horizons)])))
    key = [*series, "h", "level"]
    slopes = clustered_slope(rows, key, "qi", "error", "revision")
    every = answers.select(*series).distinct().select(*series, F.inline(F.array(*[
        F.struct(F.lit(h).alias("h"), F.lit(level).alias("level")) for h in range(horizons) for level in ("consensus", "respondent")])))
    enough = F.col("n") > 2
    return every.join(slopes, key, "left").select(
        *key, F.coalesce("n", F.lit(0)).alias("n"), F.when(enough, F.col("beta")).alias("beta"), F.when(enough, F.col("se")).alias("se"))


def forecast_error_rigidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether forecast errors can be predicted from revisions: a positive slope is underreaction to news,
    a negative one overreaction."""
    return error_rigidity(latest_answers(load(spark, base_dir, "survey_responses")),
                          first_releases(load(spark, base_dir, "actual_releases")))
